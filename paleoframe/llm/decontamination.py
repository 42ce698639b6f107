"""Finds short benchmark items inside documents of any length.

MinHash tells how similar two sets are, which is next to nothing for a short item and a long
document. Items are therefore put into size classes, and for each class every document is covered by
overlapping windows of about an item's size. An item whose minimum under any of the hash functions
is also a window's minimum becomes a candidate, which is then checked by counting the item's
shingles in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paleoframe.llm.text_arrays import shingles, slices

HASHES = 64
#: Shingles per block; windows consist of whole blocks.
BLOCK = 8
#: Items searched for at once; their index (about a kilobyte each) goes to every worker.
ITEMS_AT_ONCE = 50_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def _hash(values: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    h = values * multiplier
    return h ^ (h >> np.uint32(15))


class ItemIndex:
    """The distinct shingles of items, and by size class and hash function their minima."""

    def __init__(self, ids: list[int], column: pa.Array, k: int):
        self.k, self.ids, self.sets = k, [], []
        row = 0
        for first, last, data, at in slices(column):
            hashes, to = shingles(data, at, k)
            for i in range(last - first):
                if to[i + 1] > to[i]:
                    self.ids.append(ids[row])
                    self.sets.append(np.unique(hashes[to[i]:to[i + 1]]))
                row += 1
        classes = defaultdict(list)
        for item, own in enumerate(self.sets):
            classes[max(0, (len(own) - 1) // BLOCK).bit_length()].append(item)
        self.tables = {}
        for size, items in classes.items():
            for i, multiplier in enumerate(_MULTIPLIERS):
                least = np.array([_hash((self.sets[x] >> np.uint64(32)).astype(np.uint32), multiplier).min() for x in items])
                order = np.argsort(least, kind="stable")
                quick = np.zeros(1 << 16, bool)
                quick[least & 0xFFFF] = True
                self.tables[size, i] = least[order], np.array(items)[order], quick
        self.sizes = sorted(classes)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, end, item) of windows that may hold an item."""
        found: set[tuple[int, int, int]] = set()
        if not len(hashes) or not self.sizes:
            return found
        short = np.full(-(-len(hashes) // BLOCK) * BLOCK, (hashes[-1] >> np.uint64(32)), np.uint32)
        short[:len(hashes)] = hashes >> np.uint64(32)
        for i, multiplier in enumerate(_MULTIPLIERS):
            blocks = _hash(short, multiplier).reshape(-1, BLOCK).min(axis=1)
            for size in self.sizes:
                step = 1 << size
                window = np.minimum.reduceat(blocks, np.arange(0, len(blocks), step))
                window[:-1] = np.minimum(window[:-1], window[1:])
                least, items, quick = self.tables[size, i]
                for w in np.flatnonzero(quick[window & 0xFFFF]).tolist():
                    a, b = np.searchsorted(least, window[w]), np.searchsorted(least, window[w], side="right")
                    start = w * step * BLOCK
                    found.update((start, start + 2 * step * BLOCK, x) for x in items[a:b].tolist())
        return found

    def search(self, column: pa.Array, containment: float) -> Iterator[tuple[int, int, int, int]]:
        """(row, item id, shingles of the item, those found in the text) of every text."""
        for first, _, data, at in slices(column):
            hashes, to = shingles(data, at, self.k)
            pairs = set()
            for start, end, item in self.candidates(hashes):
                low, high = np.searchsorted(to, [start, min(end, len(hashes)) - 1], side="right") - 1
                pairs.update((row, item) for row in range(low, high + 1))
            own = None
            for row, item in sorted(pairs):
                if own is None or own[0] != row:
                    own = row, np.unique(hashes[to[row]:to[row + 1]])
                if len(own[1]):
                    at_item = np.minimum(np.searchsorted(own[1], self.sets[item]), len(own[1]) - 1)
                    shared = int((own[1][at_item] == self.sets[item]).sum())
                    if shared >= containment * len(self.sets[item]):
                        yield first + row, self.ids[item], len(self.sets[item]), shared


def _indexes(items: DataFrame, k: int) -> Iterator[ItemIndex]:
    """The items' index, block by block."""
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        if own.num_rows:
            yield ItemIndex(own.column("item_id").to_pylist(), own.column("text").combine_chunks(), k)


def find_items(docs: DataFrame, items: DataFrame, k: int = 5, containment: float = 0.8) -> DataFrame:
    """doc_id, item_id, item_shingles and shared_shingles of every document that holds an item.

    An item (item_id, text) is held if at least `containment` of its distinct `k`-word shingles
    (A to Z in lower case) are among the document's. An item of fewer words is one shingle and found
    only in documents of just those words. Texts that are null or have no words hold nothing and
    are held by nothing.
    """
    schema = "doc_id long, item_id long, item_shingles int, shared_shingles int"
    found = None
    for index in _indexes(items, k):
        table = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(table.value.search(batch.column(1), containment))
                row, *rest = zip(*rows, strict=True) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(rest[0], pa.int64()),
                     pa.array(rest[1], pa.int32()), pa.array(rest[2], pa.int32())],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles"])

        own = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        found = own if found is None else found.union(own)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_items(docs: DataFrame, items: DataFrame, k: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that hold no item, with all their columns and without a shuffle."""
    for index in _indexes(items, k):
        table, at = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index("text")

        def keep(batches: Iterator[pa.RecordBatch], table=table, at=at) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[list({row for row, *_ in table.value.search(batch.column(at), containment)})] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
