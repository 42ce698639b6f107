"""A quality classifier from trusted good texts and unlabelled ones.

Only good texts are labelled; the unlabelled texts hold good and bad ones in an estimated share. A
logistic model is fitted by the non-negative unbiased risk: the loss of good texts counted as good,
plus the loss of unlabelled texts counted as bad less the part that their good share explains, which
may not fall below zero. The model sees how a text is written: the kinds of its characters and of
neighbouring characters, and how often its words and lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paleoframe.llm.text_arrays import lower_ascii, slices, word_hashes, words

#: Good and unlabelled texts used for fitting, on the driver, by about a hundred numbers each.
GOOD_TEXTS = 8_000
UNLABELLED_TEXTS = 12_000
STEPS = 1500

# Kinds of bytes: lower case, upper case, digit, space, line feed, sentence marks, other ASCII,
# bytes of longer characters.
_KINDS = np.full(256, 6, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[10], _KINDS[128:] = 0, 1, 2, 3, 4, 7
_KINDS[[33, 39, 44, 46, 58, 59, 63]] = 5


def style_features(column: pa.Array) -> np.ndarray:
    """One row of numbers for every text; an empty or null text is all zero but for the constant."""
    out = []
    for first, last, data, at in slices(column, 1 << 20):
        n, size = last - first, np.maximum(np.diff(at), 1)[:, None]
        row = np.repeat(np.arange(n), np.diff(at))
        kind = _KINDS[data]
        pair = (row * 64 + kind * 8)[:-1] + kind[1:]
        pairs = np.bincount(pair[row[1:] == row[:-1]], minlength=n * 64).reshape(n, 64) / size
        start, end, to = words(lower_ascii(data), at)
        count = np.maximum(np.diff(to), 1)
        owner, hashes = np.repeat(np.arange(n), np.diff(to)), word_hashes(lower_ascii(data), start, end)
        same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((hashes, owner))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        length = end - start
        per_text = [np.bincount(owner[1:][same], minlength=n) / count, np.bincount(owner[new], minlength=n) / np.sqrt(count),
                    np.bincount(owner, length, minlength=n) / count, np.bincount(owner, length == 1, minlength=n) / count,
                    np.log1p(np.diff(to)), np.log1p(np.diff(at))]
        kinds = np.stack([np.bincount(row, kind == k, minlength=n) for k in range(8)], axis=1) / size
        out.append(np.concatenate([np.sqrt(pairs), np.sqrt(kinds), np.stack(per_text, axis=1)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 78))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimises the non-negative unbiased risk by gradient steps over all rows."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    model = QualityModel(mean, scale, np.zeros(unlabelled.shape[1] + 1))

    def rows(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)])

    p, u = rows(good), rows(unlabelled)
    w, first, second = model.weights, np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        gp, gu = p @ w, u @ w
        sp, su = 1 / (1 + np.exp(-np.clip(gp, -30, 30))), 1 / (1 + np.exp(-np.clip(gu, -30, 30)))
        # Mean gradients of log(1 + exp(-g)) (counted as good) and log(1 + exp(g)) (as bad).
        as_good, good_as_bad, all_as_bad = (p.T @ (sp - 1)) / len(p), (p.T @ sp) / len(p), (u.T @ su) / len(u)
        bad_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        bad = all_as_bad - prior * good_as_bad
        gradient = (prior * as_good + bad if bad_risk >= 0 else -bad) + 1e-4 * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits the model on a bounded sample of `docs`; `labels` has doc_id and quality.

    Of the labels, quality 1 marks trusted good texts, and the share of 1 among all labels is the
    estimated share of good texts. Nothing else of them is used. None without any good text.
    """
    share = labels.where("quality is not null").agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = labels.where("quality = 1").select("doc_id").distinct()

    def features(rows: DataFrame) -> np.ndarray:
        def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = style_features(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.list_(pa.float64()))], ["x"])

        # One id may have any number of rows, hence the limit.
        got = rows.select("text").mapInArrow(numbers, "x array<double>").limit(UNLABELLED_TEXTS).toArrow().column(0).combine_chunks()
        return got.flatten().to_numpy().reshape(len(got), -1) if len(got) else np.zeros((0, 78))

    def some(ids: DataFrame, most: int) -> DataFrame:
        """The documents of at most `most` ids, chosen by their hashes."""
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))).limit(most)
        return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    trusted = features(some(good, GOOD_TEXTS))
    if not len(trusted):
        return None
    unlabelled = features(some(docs, UNLABELLED_TEXTS))
    return fit_unlabelled(trusted, unlabelled, min(max(share, 0.05), 0.98))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of `docs` with score: how likely the whole text is a good one, from 0 to 1.

    Empty and null texts get the score of a text without any character; without a model every score
    is 0.5. A column named score in `docs` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    table, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(table.value.score(style_features(batch.column(at)))))

    named = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{named}, score double")
