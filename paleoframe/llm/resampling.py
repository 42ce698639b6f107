"""Draws the documents most like a target collection, by importance resampling of hashed features.

Features are all runs of one to three words, hashed into a fixed number of buckets. The buckets'
counts over all documents and over the target give each bucket a gain, and a document's weight is the
sum of its features' gains, read from one small array. Weights get a repeatable random share, which
turns "the highest scores" into a weighted draw without replacement.

The lowest score that is still drawn is found by bisection: jobs count the written scores on one side
of a threshold until it stands between the last row drawn and the next one. Only drawn rows are then
sorted, in ranges.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paleoframe.llm.text_arrays import lower_ascii, slices, stretches
from paleoframe.operators.common import dense_number, materialize

#: Halvings of the range of a threshold in one job.
HALVINGS = 4


def _byte_table() -> np.ndarray:
    """What CRC-32 (polynomial EDB88320, lowest bit first) makes of every byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_BYTES = _byte_table()


def _zeros_tables() -> np.ndarray:
    """What 0 to 63 zero bytes make of a checksum, for each of its four bytes; then the same for 64,
    4096 and so on times as many."""
    tables = np.empty((5, 64, 4, 256), np.uint32)
    tables[:, 0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for level in range(5):
        for n in range(1, 64):
            before = tables[level, n - 1]
            if level == 0:
                tables[level, n] = _BYTES[before & 255] ^ before >> 8
            else:
                tables[level, n] = _after_zeros(_after_zeros(before, tables[level - 1, 63]), tables[level - 1, 1])
    return tables


def _after_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zeros_tables()


def joined_crc32(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of joined byte strings, from both parts' checksums and the second part's length."""
    short, flat = length & 63, _ZEROS[0].reshape(-1)
    at = short << 10
    out = (flat[at + (first & 255)] ^ flat[at + 256 + (first >> 8 & 255)] ^ flat[at + 512 + (first >> 16 & 255)]
           ^ flat[at + 768 + (first >> 24)])
    for level in range(1, 5):
        longer = np.flatnonzero(length >> 6 * level)
        if not len(longer):
            break
        digit, crc = length[longer] >> 6 * level & 63, out[longer]
        table = _ZEROS[level]
        out[longer] = (table[digit, 0, crc & 255] ^ table[digit, 1, crc >> 8 & 255] ^ table[digit, 2, crc >> 16 & 255]
                       ^ table[digit, 3, crc >> 24])
    return out ^ second


def word_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of every word, all words' first bytes together, then all second bytes, and so on."""
    length = end - start
    order = np.argsort(-np.minimum(length, 64), kind="stable")
    begin, size = start[order], length[order]
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for i in range(min(64, int(size[0])) if len(size) else 0):
        n = int(np.searchsorted(-size, -i, side="left")) if size[-1] <= i else len(size)
        crc[:n] = _BYTES[(crc[:n] ^ data[begin[:n] + i]) & 255] ^ crc[:n] >> 8
    crc = ~crc
    for i in np.flatnonzero(size > 64):
        crc[i] = zlib.crc32(data[begin[i]:begin[i] + size[i]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def features(data: np.ndarray, at: np.ndarray, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the one-, two- and three-word runs that begin at each word, and the number of words
    before each text. Where the text ends too early for a run, its bucket is `buckets`."""
    data = lower_ascii(data)
    start, end, to = stretches((data >= 128) | (data - np.uint8(48) < 10) | (data - np.uint8(97) < 26), at)
    length = end - start
    crc = word_crc32(data, start, end)
    spaced = joined_crc32(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, length)
    out, run = [crc % np.uint32(buckets)], crc
    left = np.repeat(to[1:], np.diff(to)) - np.arange(len(crc))
    for more in (1, 2):
        run = joined_crc32(run[:-1], spaced[more:], length[more:] + 1) if len(run) > 1 else run[:0]
        bucket = np.full(len(crc), buckets, np.uint32)
        bucket[:len(run)] = run % np.uint32(buckets)
        bucket[left <= more] = buckets
        out.append(bucket)
    return out, to


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket, counted in an array per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for _, _, data, at in slices(batch.column(0)):
                for bucket in features(data, at, buckets)[0]:
                    total += np.bincount(bucket, minlength=buckets + 1)
        found = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target."""
    own, wanted = feature_counts(docs, buckets), feature_counts(target, buckets)
    total, all_wanted = float(own.sum() + buckets), float(wanted.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * total / ((s + 1.0) * all_wanted)))
                     for s, t in zip(own.tolist(), wanted.tolist(), strict=True)], np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(np.append(gains, 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, at in slices(batch.column(1)):
                runs, to = features(data, at, len(gains))
                sums = np.concatenate([[0], np.cumsum(sum(shared.value[bucket] for bucket in runs))])
                words.append(np.diff(to))
                weights.append(np.diff(sums[to]))
            n = np.concatenate(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)), pa.array(np.concatenate(weights))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The `n`-th smallest value (from 1) of a long column, and the number of rows with smaller ones.

    Every job counts rows up to a few thresholds and keeps the part of the range that holds the value.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        parts = 1 << HALVINGS
        points = sorted({low + (high - low) * i // parts for i in range(parts)})
        upto = rows.agg(*[F.count_if(F.col(column) <= p) for p in points]).first()
        enough = next((i for i, count in enumerate(upto) if count >= n), len(points))
        if enough < len(points):
            high = points[enough]
        if enough:
            low, below = points[enough - 1] + 1, upto[enough - 1]
    return low, below


def _first_rows(rows: DataFrame, order: list[str], n: int) -> Column:
    """True for the first `n` rows by the long columns `order`, which together tell all rows apart."""
    chosen, tied = F.lit(False), F.lit(True)
    for column in order:
        value, below = nth_smallest(rows.where(tied), column, n)
        n -= below
        chosen = chosen | tied & (F.col(column) < value)
        tied = tied & (F.col(column) == value)
    return chosen | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = 10_000) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document of `docs`.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn and ranked from
    1 by score, ties by doc_id; all others have no rank. Words are runs of letters, digits and
    characters beyond ASCII, A to Z in lower case. A null or empty text has no features and weight 0.
    A row without doc_id has no score and is not drawn. Rows with the same doc_id are separate
    documents. An empty target gives every bucket its gain all the same: rare features then weigh most.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    share = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = materialize(_weighted(docs, bucket_gains(docs, target, buckets)).withColumn("score", F.col("weight") + share)
                         .withColumns({"_down": -F.col("score"), "_row": F.monotonically_increasing_id()}))
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    n = scored.where(able).count() * percent // 100
    order = ["_down", "doc_id", "_row"]
    drawn = able & _first_rows(scored.where(able), order, n) if n else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns)
    return dense_number(scored.where(drawn), order, [], "rank").select(columns).union(rest) if n else rest
