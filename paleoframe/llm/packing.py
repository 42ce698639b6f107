"""Packing whole documents into as few token sequences as possible.

Every document becomes token ids and an end id. Only documents longer than a sequence are cut, into
full sequences and one shorter piece. Pieces are then packed in groups of bounded size: best fit by
falling length, followed by a local search that exchanges or moves pieces between sequences with
room left, so that full ones get fuller until some become empty. A group wastes less than a few
sequences however large it is, so packing groups apart costs almost nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paleoframe.llm.tokens import runs, text_encoder
from paleoframe.operators.common import materialize

PIECES_PER_GROUP = 40_000
#: Places looked at for one piece before the search goes on to the next.
TRIES = 40


def _lowest(mask: int, least: int) -> int:
    """The lowest set bit of `mask` from `least` on, or -1."""
    rest = mask >> least
    return least + (rest & -rest).bit_length() - 1 if rest else -1


class _Places:
    """Things filed under a size, with the nearest size that has any."""

    def __init__(self, capacity: int):
        self.by_size: list[dict] = [{} for _ in range(capacity + 1)]
        self.mask = 0

    def add(self, size: int, thing) -> None:
        self.by_size[size][thing] = None
        self.mask |= 1 << size

    def drop(self, size: int, thing) -> None:
        del self.by_size[size][thing]
        if not self.by_size[size]:
            self.mask &= ~(1 << size)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: the longest items first, each where it leaves the least room."""
    bins: list[list[int]] = []
    rooms = _Places(capacity)
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        room = _lowest(rooms.mask, sizes[item])
        if room < 0:
            at, room = len(bins), capacity
            bins.append([])
        else:
            at = next(iter(rooms.by_size[room]))
            rooms.drop(room, at)
        bins[at].append(item)
        if room > sizes[item]:
            rooms.add(room - sizes[item], at)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Moves or exchanges items between bins with room, from the emptiest bin to fuller ones.

    Tried in this order: one item goes into another bin's room; one item changes places with a
    smaller one; two items change places with one that is smaller than both together. Every step
    takes length from the emptier bin and gives it to a fuller one, so the sum of squared fills
    grows and the search ends. Emptied bins are dropped.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    rooms, swaps = _Places(capacity), _Places(capacity)

    def file(at: int, add: bool) -> None:
        room = capacity - fill[at]
        if room > 0 and bins[at]:
            (rooms.add if add else rooms.drop)(room, at)
            for i in bins[at]:
                (swaps.add if add else swaps.drop)(min(capacity, size[i] + room), (at, i))

    def partner(total: int, low: int) -> tuple[int, int] | None:
        """A fuller bin and an item in it that `total` can replace, making that bin fuller."""
        space, tries = _lowest(swaps.mask, total), TRIES
        while space >= 0 and tries > 0:
            for at, item in swaps.by_size[space]:
                tries -= 1
                if size[item] < total and fill[at] >= low:
                    return at, item
                if tries <= 0:
                    break
            space = _lowest(swaps.mask, space + 1)
        return None

    def exchange(source: int, gives: tuple[int, ...], to: int, item: int | None) -> None:
        file(to, False)
        for i in gives:
            bins[source].remove(i)
            bins[to].append(i)
        if item is not None:
            bins[to].remove(item)
            bins[source].append(item)
        moved = sum(size[i] for i in gives) - (0 if item is None else size[item])
        fill[source] -= moved
        fill[to] += moved
        file(to, True)

    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: fill[b])
    for b in open_bins:
        file(b, True)
    for source in open_bins:
        if fill[source] >= capacity or not bins[source]:
            continue
        file(source, False)
        found = True
        while found and bins[source]:
            found = False
            items = sorted(bins[source], key=lambda i: -size[i])
            for i in items:
                room = _lowest(rooms.mask, size[i])
                if room >= 0:
                    exchange(source, (i,), next(iter(rooms.by_size[room])), None)
                elif other := partner(size[i], fill[source]):
                    exchange(source, (i,), *other)
                else:
                    continue
                found = True
                break
            pairs = ((i, j) for n, i in enumerate(items[:TRIES]) for j in items[n + 1:TRIES])
            for i, j in pairs if not found else ():
                if size[i] + size[j] <= capacity and (other := partner(size[i] + size[j], fill[source])):
                    exchange(source, (i, j), *other)
                    found = True
                    break
        file(source, True)
    return [b for b in bins if b]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the place in it of every item, and the number of bins."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    whole = np.flatnonzero(lengths == capacity)
    number[whole] = np.arange(len(whole))
    rest = np.flatnonzero(lengths < capacity)
    bins = improve(best_fit(lengths[rest], capacity), lengths[rest], capacity)
    for n, b in enumerate(bins, len(whole)):
        items = rest[b]
        number[items] = n
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return number, offset, len(whole) + len(bins)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document's ids are those of its whole text followed by `end_id`; null text is empty and gives
    the end id alone. Of a document longer than `capacity`, the first piece takes the remainder.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in runs(texts):
                rows = []
                for doc, tokens in zip(ids[first:last], encoder.encode(texts[first:last]), strict=True):
                    tokens = memoryview(tokens + end)
                    n = len(tokens) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        rows.append((doc, piece, start, stop - start, zlib.crc32(tokens[4 * start:4 * stop])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True),
                                                    (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """`cut_documents` with the sequence_id and offset of every piece; offsets have no gaps.

    The pieces (a few dozen bytes each) are written once, as their number decides how many groups
    there are. Repeated documents are packed each by itself; an empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id))
    groups = max(1, math.ceil(pieces.count() / pieces_per_group))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := list(batches)):
            return
        group = pa.Table.from_batches(rows)
        number, offset, _ = pack_lengths(group.column("length").to_numpy(), capacity)
        sequence = number + (TaskContext.get().partitionId() << 32)
        yield from (group.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches(max_chunksize=10_000))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.repartition(groups).mapInArrow(pack, schema)
