"""Language identification with string kernels.

Two texts are as similar as the letter n-grams of one to three bytes that both contain (a blended
spectrum presence kernel, normalised). A text is compared with a few hundred landmark texts, and
kernel ridge regression over those similarities (the Nyström approximation of the full kernel) gives
one score per language. Texts are scored in batches, as two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.llm.text_arrays import lower_ascii, slices
from paleoframe.llm.tokens import release_encoders

#: Labelled texts used for each language; the model is fitted on the driver from their n-grams.
TEXTS_PER_LANGUAGE = 600
#: Labelled texts used in all, whatever the number of languages.
MAX_TEXTS = 20_000
LANDMARKS = 256
NGRAMS = 4096
RIDGE = 1e-2
UNDETERMINED = "und"

# Letters have numbers of their own, other bytes below 128 share 0, and bytes of longer characters
# share the remaining numbers below 64.
_KINDS = np.zeros(256, np.uint32)
_KINDS[97:123] = np.arange(1, 27)
_KINDS[128:] = 27 + np.arange(128) % 37
_ALL = 64 + 64**2 + 64**3


def _ngrams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, a number for the n-gram that starts at every byte."""
    one = _KINDS[lower_ascii(data)]
    yield 1, one
    two = one[:-1] * 64 + one[1:]
    yield 2, two + 64
    yield 3, two[:-1] * 64 + one[2:] + (64 + 64**2)


def presence(column: pa.Array, columns: np.ndarray, width: int) -> np.ndarray:
    """Which n-grams each text contains; `columns` maps an n-gram's number to a column or `width`."""
    out = np.zeros((len(column), width + 1), np.uint8)
    for first, last, data, at in slices(column):
        for length, ngram in _ngrams(data):
            row = np.repeat(np.arange(first, last) * (width + 1), np.diff(at))
            inside = np.ones(len(data), bool)
            for back in range(1, length):  # n-grams that reach into the next text
                inside[at[1:][at[1:] >= back] - back] = False
            inside = inside[:len(ngram)]
            out.reshape(-1)[(row[:len(ngram)] + columns[ngram])[inside]] = 1
    return out[:, :width]


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def similarity(self, texts: np.ndarray) -> np.ndarray:
        """The normalised kernel of texts, given by their n-grams, with the landmarks."""
        texts = texts.astype(np.float32)
        return (texts @ self.landmarks.T) / np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the most likely language of each text, a score and the likeness, both from 0 to 1."""
        release_encoders()
        best, score, likeness = [], [], []
        for first in range(0, len(column), 256):
            similarity = self.similarity(presence(column[first:first + 256], self.columns, NGRAMS))
            margin = similarity @ self.weights
            likeness.append(np.clip(similarity.max(axis=1), 0, 1))
            best.append(margin.argmax(axis=1))
            score.append(np.clip((margin.max(axis=1) + 1) / 2, 0, 1))
        return np.concatenate(best), np.concatenate(score).astype(np.float64), np.concatenate(likeness).astype(np.float64)


def sampled(docs: DataFrame, key: str, per_group: int, most: int, group: str) -> DataFrame:
    """A repeatable sample of rows, at most `per_group` for each value of `group` and `most` in all.

    Rows are chosen by the smallest hashes of `key`, from two columns alone; whole rows are read only
    for those. Rows of a large group are first thinned out by a bound on the hash that leaves about
    twice as many as wanted, so that no task has to order a whole group. Of more than `most` groups
    the largest take part.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), 1)
    rows = docs.select(F.col(key).alias("_key"), F.col(group).alias("_group"), order.alias("_order")).where("_key is not null")
    bound = F.least(F.lit(1.0), F.lit(2.0 * per_group + 100) / F.col("count")) * float(1 << 63)
    bounds = rows.groupBy("_group").count().orderBy(F.desc("count"), "_group").limit(most).select("_group", bound.alias("_bound"))
    chosen = (rows.join(F.broadcast(bounds), "_group").where(F.col("_order") <= F.col("_bound")).distinct()
              .withColumn("_n", F.row_number().over(Window.partitionBy("_group").orderBy("_order", "_key"))).where(F.col("_n") <= per_group)
              .orderBy("_n", "_order").limit(most).select("_key").distinct())
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).drop("_key")


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fits the model on a bounded sample of rows with text and lang; None if there are none."""
    packed_schema = "lang string, ngrams binary"

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(_ALL)
        for batch in batches:
            for first in range(0, batch.num_rows, 32):
                own = batch[first:first + 32]
                bits = np.packbits(presence(own.column(1), every, _ALL), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array([pa.compress(b.tobytes(), codec="zstd", asbytes=True) for b in bits], pa.binary())],
                    ["lang", "ngrams"])

    rows = (sampled(labelled.where("lang is not null and text is not null"), "doc_id", TEXTS_PER_LANGUAGE, MAX_TEXTS, "lang")
            .select("lang", "text").mapInArrow(ngrams, packed_schema).limit(MAX_TEXTS).toArrow())  # one id may have any number of rows
    if not rows.num_rows:
        return None
    languages = sorted(set(rows.column("lang").to_pylist()))
    packed = [np.frombuffer(pa.decompress(b, -(-_ALL // 8), codec="zstd", asbytes=True), np.uint8)
              for b in rows.column("ngrams").to_pylist()]
    counts = np.zeros(_ALL, np.int64)
    for bits in packed:
        counts += np.unpackbits(bits, count=_ALL)
    # N-grams that about half of the texts have tell most; those in all or none tell nothing.
    telling = np.argsort(-(counts * (len(packed) - counts)), kind="stable")[:NGRAMS]
    columns = np.full(_ALL, NGRAMS, np.int64)
    columns[telling] = np.arange(len(telling))
    texts = np.stack([np.unpackbits(bits, count=_ALL)[telling] for bits in packed]).astype(np.float32)
    own = np.array([languages.index(lang) for lang in rows.column("lang").to_pylist()])
    order = np.random.default_rng(5).permutation(len(texts))
    rank = np.zeros(len(texts), np.int64)
    for c in range(len(languages)):  # landmarks take turns between the languages
        rank[order[own[order] == c]] = np.arange((own == c).sum())
    chosen = np.argsort(rank, kind="stable")[:LANDMARKS]
    landmarks = texts[chosen] / np.sqrt(np.maximum(texts[chosen].sum(axis=1, keepdims=True), 1))
    model = LanguageModel(languages, columns, landmarks, np.zeros((len(chosen), len(languages)), np.float32))
    similarity = model.similarity(texts).astype(np.float64)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = similarity @ root
    target = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = (1 / np.bincount(own, minlength=len(languages)))[own][:, None]  # languages count alike
    gram = features.T @ (features * weight) + RIDGE * np.eye(features.shape[1]) / len(languages)
    model.weights = (root @ np.linalg.solve(gram, features.T @ (target * weight))).astype(np.float32)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None, likeness: str | None = None) -> DataFrame:
    """All columns of `docs` with lang_pred and score (0 to 1), from the whole text alone.

    A column named by `likeness` tells how similar the text is to the closest landmark (0 to 1). Texts in
    several known languages have low scores, as no language stands out, but a high likeness.

    Null text and text without a letter are `und` with score 0, as is everything without a model.
    Columns of these names in `docs` are replaced.
    """
    extra = [likeness] if likeness else []
    docs = docs.drop("lang_pred", "score", *extra)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)} | {name: F.lit(0.0) for name in extra})
    table, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, score, alike = table.value.predict(batch.column(at))
                out = (batch.append_column("lang_pred", pa.array(np.array(table.value.languages, object)[best], pa.string()))
                       .append_column("score", pa.array(score)))
                yield out.append_column(likeness, pa.array(alike)) if likeness else out

    named = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    out = docs.mapInArrow(predict, f"{named}, lang_pred string, score double" + "".join(f", {name} double" for name in extra))
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({"lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNDETERMINED),
                            "score": F.when(letter, F.col("score")).otherwise(0.0)})


def fold(column: str, folds: int) -> Column:
    """The fold of a row, from the checksum of an id's decimal digits; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))
