"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are split into one block more than bits may differ, so two close ones agree in a whole
block at least. They are joined on their blocks and compared there. Where too many different
fingerprints share a block, it is split again by the bits not yet compared, by the same rule, so a
block that is compared stays small whatever the number of documents or of copies, and no close
pair is lost.

What a block gives on are not its close pairs but one link from each fingerprint to the first one it
is connected with, so a large group of near copies costs as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paleoframe.llm.components import attach, components
from paleoframe.operators.common import IntermediateTables, materialize

#: Different fingerprints that are compared within one block. Blocks with no more than LAST_BITS bits to
#: compare cannot hold more of them.
BLOCK_ROWS, LAST_BITS = 4096, 12
#: Shingles whose bits are counted at once.
SHINGLES = 1 << 16


def fingerprint(text: str | None, k: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's `k`-word shingles, as a signed 64-bit number; 0 without words.

    A bit is set if it is in more than half of the shingles' XXH64 values, repeated ones included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*[words[i:] for i in range(k)], strict=False)) if len(words) >= k else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs, repeat(seed))), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + SHINGLES], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), SHINGLES))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(docs: DataFrame, k: int) -> DataFrame:
    def batch_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [fingerprint(text.as_py(), k) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batch_prints, "doc_id long, fingerprint long")


def _signed(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def split_blocks(known: list[list[int]], parts: int) -> list[tuple[list[int], list[int]]]:
    """Every set of compared bits with each of the `parts` sets that its other bits extend it to."""
    out = []
    for bits in known:
        rest = [b for b in range(64) if b not in bits]
        out += [(bits, bits + rest[len(rest) * i // parts:len(rest) * (i + 1) // parts]) for i in range(parts)]
    return out


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` (each row's first connected row) after linking the rows `a` with `b`."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if not (low < high).any():
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def connected_rows(block: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first one of its block that close fingerprints connect it with.

    Rows of a block stand together. Row by row of distance between them, all rows are compared with
    those that far below, unless they are connected already.
    """
    root, upper, apart = np.arange(len(prints)), np.arange(len(prints)), 1
    while True:
        upper = upper[upper < len(prints) - apart]
        upper = upper[block[upper] == block[upper + apart]]
        if not len(upper):
            return root
        open_pairs = upper[root[upper] != root[upper + apart]]
        near = open_pairs[np.bitwise_count(prints[open_pairs] ^ prints[open_pairs + apart]) <= distance]
        if len(near):
            root = _connect(root, near, near + apart)
        apart += 1


def _block_links(blocks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the fingerprints of each block (columns known, value)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[False], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            root = connected_rows(np.cumsum(new), rows[:, 2].view(np.uint64), distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(rows[linked, 2]), pa.array(rows[root[linked], 2])], ["a", "b"])

        held = np.zeros((0, 3), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])]) if batch.num_rows else held
            if len(held):  # the last block may go on in the next batch
                whole = int(np.flatnonzero((held[:, :2] == held[-1, :2]).all(axis=1))[0])
                if whole:
                    yield links(np.ascontiguousarray(held[:whole]))
                held = held[whole:]
        if len(held):
            yield links(np.ascontiguousarray(held))

    dealt = blocks.select("known", "value", "fingerprint").repartition("known", "value").sortWithinPartitions("known", "value")
    return dealt.mapInArrow(compare, "a long, b long")


def close_links(spark: SparkSession, prints: DataFrame, distance: int, tables: IntermediateTables,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all different fingerprints at most `distance` bits apart."""
    found, known, rows = [], [[]], None
    while True:
        steps = split_blocks(known, distance + 1)
        known = [bits for _, bits in steps]
        if rows is None:
            split = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(b)) for _, b in steps])).alias("more"))
        else:  # one row per set of bits, a few thousand at most
            masks = spark.createDataFrame([(_signed(a), _signed(b)) for a, b in steps], "known long, more long")
            split = rows.join(F.broadcast(masks), "known")
        blocks = split.select("fingerprint", F.col("more").alias("known"), F.col("fingerprint").bitwiseAND(F.col("more")).alias("value"))
        crowded = tables.keep(blocks.groupBy("known", "value").agg(F.count("*").alias("n")).where(F.col("n") > block_rows).select("known", "value"))
        last = crowded.isEmpty() or max(64 - len(bits) for bits in known) <= LAST_BITS
        found.append(tables.keep(_block_links(blocks if last else blocks.join(crowded, ["known", "value"], "left_anti"), distance)))
        if last:
            break
        rows = tables.keep(blocks.join(crowded, ["known", "value"], "left_semi").select("fingerprint", "known"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def similar_fingerprints(docs: DataFrame, k: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id of every document.

    Documents are linked if their fingerprints differ in at most `distance` bits, and component_id is
    the smallest doc_id that links lead to. Null, empty and blank texts have the fingerprint 0 and are
    linked like others. Rows with the same doc_id are separate documents; a null doc_id is never the
    smallest, and a component of such rows only has none.
    """
    tables = IntermediateTables()
    rows = tables.keep(_fingerprints(docs, k))
    prints = tables.keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    links = close_links(docs.sparkSession, prints, distance, tables)
    roots = components(links, tables.keep).withColumnRenamed("node", "fingerprint")
    placed = tables.keep(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = tables.keep(attach(placed.select("fingerprint", "root"), least, "root", "fingerprint").drop("root"))
    result = materialize(attach(rows, named, "fingerprint", "doc_id").select("doc_id", "fingerprint", "component_id"))
    tables.delete()
    return result
