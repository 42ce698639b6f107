"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A batch of texts is handled as one array of UTF-8 bytes, so that the cost is a few array
operations per byte whatever the number or length of the texts. A word is a longest run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20
#: Words are hashed together over spans of at most this many bytes.
SPAN_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(SPAN_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and, with one entry more than texts, where each begins.

    A null text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `max_bytes`: first row, row after the last, bytes, starts."""
    data, at = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other letters stay as they are."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text."""
    return stretches(~((data == 32) | ((data - np.uint8(9)) < 5)), at)


def stretches(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`words`, where a word is a longest run of bytes marked by `inside`."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = at[:-1][at[1:] > at[:-1]]
    first[full] = inside[full]
    ends = at[1:][at[1:] > at[:-1]] - 1
    last[ends] = inside[ends]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, at)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = int(np.searchsorted(end, start[a] + SPAN_BYTES, side="right"))
        if b <= a:  # one word longer than a span
            digest = hashlib.blake2b(data[start[a]:end[a]].tobytes(), digest_size=8).digest()
            out[a] = int.from_bytes(digest, "little")
            a += 1
            continue
        low = start[a]
        sums = np.zeros(end[b - 1] - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:end[b - 1]]] * _POWERS[:len(sums) - 1], out=sums[1:])
        out[a:b] = (sums[end[a:b] - low] - sums[start[a:b] - low]) * _INVERSES[start[a:b] - low]
        a = b
    return mix(out)


def shingle_hashes(hashes: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `k` consecutive words of each text, in order and with repeats, and the
    number of shingles before each text. A text of 1 to k-1 words has its whole sequence as one."""
    n = np.diff(at)
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    to = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(to[-1], np.uint64)
    if not len(out):
        return out, to
    whole = hashes * _WORD_FACTORS[0]
    for i in range(1, k):
        whole[:max(0, len(hashes) - i)] += hashes[i:] * _WORD_FACTORS[i]
    source = np.arange(len(out)) + np.repeat(at[:-1] - to[:-1], counts)
    out[:] = whole[source]
    for d in np.flatnonzero((n > 0) & (n < k)):
        short = hashes[at[d]:at[d + 1]]
        out[to[d]] = (short * _WORD_FACTORS[:len(short)]).sum(dtype=np.uint64) + np.uint64(len(short))
    return mix(out), to


def shingles(data: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """`shingle_hashes` of texts given as bytes, in lower case."""
    data = lower_ascii(data)
    start, end, to = words(data, at)
    return shingle_hashes(word_hashes(data, start, end), to, k)
