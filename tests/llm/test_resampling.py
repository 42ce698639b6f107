"""The weighted draw against a plain computation, text by text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("paleoframe.llm")
from paleoframe.llm import resampling
from paleoframe.llm.text_arrays import slices

WORDS = "amber Basin cliff DELTA ember fjord9 gorge héath inlet".split()
ODD = [None, "", " .,! ", "one", "Two-words", " ", "x" * 5000 + " tail", "漢字 é; 12", "y" * 70 + "." + "z" * 64 + " " + "w" * 65]


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 100 for r in runs]


def expected(docs: list[tuple], target: list[str | None], percent: int) -> list[tuple]:
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    total, all_wanted = own.total() + 100, wanted.total() + 100
    rows = []
    for i, text in docs:
        n, runs = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((own[b] + 1) * all_wanted))) for b in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(runs), weight, score, n))
    able = sorted((-r[3], r[0], r[2]) for r in rows if r[4] >= 20 and r[3] is not None)
    ranks: dict = {}
    for rank, (_, i, _) in enumerate(able[:len(able) * percent // 100], 1):
        ranks.setdefault(i, []).append(rank)
    return [(*r[:4], ranks[r[0]].pop(0) if r[4] >= 20 and ranks.get(r[0]) else None) for r in rows]


@pytest.mark.parametrize("percent", [0, 7, 50, 100])
def test_draw_equals_plain_computation(spark, percent):
    random = np.random.default_rng(percent)
    texts = ODD + [" ".join(random.choice(WORDS, random.integers(1, 90))) for _ in range(150)]
    docs = [*enumerate(texts), (None, " ".join(WORDS * 3)), *[(500, " ".join(WORDS * 4))] * 6]
    table = spark.createDataFrame([(i, t, "old", "old") for i, t in docs], "doc_id long, text string, score string, rank string")
    target = ["amber basin cliff", None, "", "gorge héath gorge héath"]
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, buckets=100)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(docs, target, percent)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(" ".join(WORDS * 3)).alias("text"))
    assert resampling.resample(none, docs).count() == 0
    ranks = sorted(r["rank"] for r in resampling.resample(docs, none, percent=10).where("rank IS NOT NULL").collect())
    assert ranks == [1, 2, 3, 4]


def test_nth_smallest_counts_ties(spark):
    values = sorted(np.random.default_rng(1).integers(-2**40, 2**40, 300).tolist() + [7] * 50)
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 2, 170, 200, 350):
        assert resampling.nth_smallest(table, "v", n) == (values[n - 1], values.index(values[n - 1]))


def test_checksums_of_joined_strings():
    import pyarrow as pa

    random = np.random.default_rng(2)
    parts = [random.bytes(int(n)) for n in (0, 1, 63, 64, 65, 4096, 300_000)]
    for a in parts:
        for b in parts:
            crc = [np.array([zlib.crc32(x)], np.uint32) for x in (a, b)]
            assert resampling.joined_crc32(*crc, np.array([len(b)]))[0] == zlib.crc32(a + b)
    column = pa.array(["a bb", "", None, "a"])
    _, _, data, at = next(slices(column))
    runs, to = resampling.features(data, at, 1000)
    assert to.tolist() == [0, 2, 2, 2, 3] and runs[1].tolist() == [zlib.crc32(b"a bb") % 1000, 1000, 1000]
