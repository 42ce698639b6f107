"""Whole texts to token ids with a tokenizers file, remembering pieces already encoded.

Byte-level BPE tokenizers with the usual split pattern start a new token at every space that has
something other than white space after it, and what follows does not depend on what came before.
Ids of the pieces between spaces can therefore be kept and joined. Texts with longer runs of white
space around a space are cut only where that rule holds, so the ids are always those of the
tokenizer for the whole text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import count, islice

import numpy as np

#: Pieces remembered in one Python worker, about 250 bytes each.
MAX_PIECES = 800_000
#: Characters of new pieces given to the tokenizer at once.
BATCH_CHARS = 1 << 12

_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters and what follows them: the tokenizer always starts anew where letters end.
_STEM = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([\x00-@\[-`{-\x7f].*)?", re.DOTALL)


def load_tokenizer(path: str):
    """The tokenizer of a tokenizers JSON file, single-threaded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_apart(tokenizer, texts: list[str]) -> list[np.ndarray]:
    """The ids of each short text by itself.

    Texts are joined by one of the tokenizer's special strings, which it never merges with what
    stands beside it: one long call costs less than many short ones.
    """
    specials = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()
                if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)}
    out: list[np.ndarray] = []
    mark, string = next(iter(specials.items()), (None, ""))
    if mark is None or any(string in t for t in texts):
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS or i + 1 == len(texts):
            ids = tokenizer.encode_batch_fast([string.join(texts[first:i + 1])], add_special_tokens=False)[0].ids
            ids = np.array(ids, np.uint32)
            at = np.flatnonzero(ids == mark)
            starts, ends = np.concatenate([[0], at + 1]), np.concatenate([at, [len(ids)]])
            out += [ids[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            first, size = i + 1, 0
    return out


class PieceMemory:
    """Values of pieces of text that add up to the value of the whole, such as ids or counts.

    `encode` gives the values of a list of texts; `lead` is what every piece starts with and its
    key leaves out. `known` holds values that are never forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list], lead: str = "", known: dict | None = None,
                 max_pieces: int = MAX_PIECES):
        self.encode, self.lead, self.max_pieces = encode, lead, max_pieces
        self.kept = max(len(known or {}), max_pieces // 2)
        self.pieces: dict = dict(known or {})
        self.endings: dict = {}

    def learn(self, pieces: set[str]) -> None:
        """Finds the values of all new pieces, most of them as a stem and an ending seen before."""
        if len(self.pieces) > self.kept + self.max_pieces // 2:  # what came first is what comes often
            self.pieces = dict(islice(self.pieces.items(), self.kept))
        if len(self.endings) > self.max_pieces // 4:
            self.endings = {}
        new = pieces.difference(self.pieces)
        cut = {p: m.groups() for p in new if (m := _STEM.fullmatch(p)) and m[2]}
        whole = [*new.difference(cut), *{stem for stem, _ in cut.values()}.difference(new, self.pieces)]
        ends = list({end for _, end in cut.values()}.difference(self.endings))
        values = self.encode([self.lead + p for p in whole] + ends)
        self.pieces.update(zip(whole, values[:len(whole)], strict=True))
        self.endings.update(zip(ends, values[len(whole):], strict=True))
        self.pieces.update((p, self.pieces[stem] + self.endings[end]) for p, (stem, end) in cut.items())


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class _PieceIds(dict):
    """The ids of pieces that follow a space, found when a piece is first asked for.

    Letters after a space always form one unit of the tokenizer, so its model can be asked directly;
    a piece with other ASCII characters after its letters is joined from the ids of both parts.
    """

    _characters = _byte_characters()
    _letters = {c: "".join(_byte_characters()[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    def __init__(self, encode: Callable[[str], bytes], tokenizer, known: dict | None = None):
        super().__init__(known or {})
        self.encode, self.model, self.endings = encode, tokenizer.model, {}

    def __missing__(self, piece: str) -> bytes:
        found = _STEM.fullmatch(piece)
        if found is None:
            ids = self.encode(" " + piece)
        elif ending := found[2]:
            if ending not in self.endings:
                self.endings[ending] = self.encode(ending)
            ids = self[found[1]] + self.endings[ending]
        else:
            units = self._characters[32] + (piece if piece.isascii() else piece.translate(self._letters))
            ids = array("I", [t.id for t in self.model.tokenize(units)]).tobytes()
        self[piece] = ids
        return ids


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        self.tokenizer, self.max_pieces = load_tokenizer(path), max_pieces
        self.pieces = _PieceIds(self._encode_whole, self.tokenizer)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (not parts.get("normalizer") and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space", True)
                         and all(not (t["lstrip"] or t["rstrip"] or " " in t["content"] or t["content"][0].isalpha())
                                 for t in parts.get("added_tokens") or []))

    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Cuts a text before spaces; each piece but the first lacks the space it starts with."""
        if " " in text and _SPACE_IN_RUN.search(text):
            return _SAFE_SPACE.split(text)
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, without added special tokens; null counts as empty."""
        if not self.by_piece:
            return [self._encode_whole(t or "") for t in texts]
        out = []
        for text in texts:
            if len(self.pieces) + len(self.pieces.endings) > self.max_pieces:  # what came first is what comes often
                self.pieces = _PieceIds(self._encode_whole, self.tokenizer, dict(islice(self.pieces.items(), self.max_pieces // 2)))
            head, *rest = self._cut(text or "")
            out.append(self._encode_whole(head) + b"".join(map(self.pieces.__getitem__, rest)))
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and file."""
    if sys.byteorder != "little":
        raise RuntimeError("token ids are laid out for little-endian machines")
    return TextEncoder(path)


def release_encoders() -> None:
    """Frees the pieces remembered in this worker process, for work that needs its memory."""
    text_encoder.cache_clear()


def runs(texts: list[str | None], max_chars: int = 1 << 20):
    """Consecutive runs of texts of about `max_chars`, as (first, end)."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= max_chars or i + 1 == len(texts):
            yield first, i + 1
            first, size = i + 1, 0
