"""Misspelled labels against comparing all pairs, reports load by load, and resampled rankings."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators.clean import clean_dataset, clean_occurrences
from paleoframe.operators.diversity import peak_biodiversity_certainty
from paleoframe.operators.incremental import record_load, report_history
from paleoframe.operators.labels import misspelled_labels
from paleoframe.plans import inputs

from .rows import raw_df


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspelled_labels_equal_comparing_all_pairs(spark):
    """Made-up labels of few letters, so that many are near each other."""
    random = np.random.default_rng(3)
    plain = ["".join(random.choice(list("abcß😀"), random.integers(1, 6))) for _ in range(1200)]
    table = spark.createDataFrame([(p, None if i % 2 else "") for i, p in enumerate(plain)], "genus string, state string")
    n = Counter(plain)
    want = set()
    for a in n:
        near = [b for b in n if n[b] > n[a] and one_apart(a, b)]
        if near:
            best = min(near, key=lambda b: (-n[b], b.encode()))
            want.add(("genus", a, n[a], best, n[best]))
    assert {tuple(r) for r in misspelled_labels(table, ["genus", "state"]).collect()} == want


def test_variants_count_as_one_label(spark):
    rows = [" Río Negro"] * 3 + ["rio  negro"] * 2 + ["Rio Negrro"] * 4 + ["Rio Negr"] + ["x", "y", None, " "]
    got = misspelled_labels(spark.createDataFrame([(r,) for r in rows], "state string"), ["state"])
    assert sorted(map(tuple, got.collect())) == [("state", "Rio Negr", 1, "Río Negro", 5), ("state", "Rio Negrro", 4, "Río Negro", 5)]


def test_history_grows_load_by_load(spark, small_dir, scratch_dir):
    clean = inputs.clean(spark, small_dir).withColumn("load", F.when(F.col("occurrence_no") % 3 > 0, 2000 + F.col("occurrence_no") % 3)).cache()
    for load in (None, 2001, 2002, 2001):  # one of them twice
        record_load(spark, scratch_dir, load, clean.where(F.col("load").eqNullSafe(F.lit(load))).drop("load"))
    history = {(r.load_year, r.dataset_type, r.period_group): r for r in report_history(spark, scratch_dir).collect()}
    assert len(history) == 18
    for load, upto in ((None, "load IS NULL"), (2001, "load IS NULL OR load = 2001"), (2002, "true")):
        exact = {(r.dataset_type, r.period_group): r for r in clean.where(upto).groupBy("dataset_type", "period_group").agg(
            F.count("*").alias("n"), F.count_distinct(F.when(F.col("genus") != "Unknown", F.col("genus"))).alias("g"),
            F.count_distinct("collection_no").alias("c"), F.count_distinct("cc").alias("cc")).collect()}
        for dataset in S.DATASET_TYPES:
            for period in S.PERIODS:
                r, e = history[load, dataset, period], exact.get((dataset, period))
                assert r.n_rows == (e.n if e else 0)
                for got, want in ((r.n_genera_est, e.g if e else 0), (r.n_collections_est, e.c if e else 0), (r.n_countries_est, e.cc if e else 0)):
                    assert abs(got - want) <= 0.05 * want


def test_certainty_agrees_with_drawing_rows(spark):
    random = np.random.default_rng(4)
    ages = {"Triassic": 210.0, "Jurassic": 150.0, "Cretaceous": 100.0}
    rows = [{"genus": f"G{int(random.pareto(1.0) * 20)}", "max_ma": age} for p, age in ages.items() for _ in range({"Jurassic": 500}.get(p, 400))]
    clean = clean_dataset(raw_df(spark, rows), S.PLANTS).cache()
    got = {r.period_group: r for r in peak_biodiversity_certainty(clean).collect()}
    data = [(r.period_group, r.genus) for r in clean.collect()]
    counts = []
    for _ in range(1000):
        drawn = {data[i] for i in random.integers(0, len(data), len(data))}
        counts.append([sum(p == q for q, _ in drawn) for p in ages])
    counts = np.array(counts)
    ranks = 1 + (counts[:, :, None] < counts[:, None, :]).sum(axis=2)
    for j, period in enumerate(ages):
        r = got[period]
        assert r.n_taxa == len({g for p, g in data if p == period})
        for value, q in ((r.low_taxa, 0.025), (r.high_taxa, 0.975)):
            assert abs(value - np.quantile(counts[:, j], q)) <= max(3, 0.03 * value)
        for k in (1, 2, 3):
            assert abs(r[f"rank{k}_share"] - (ranks[:, j] == k).mean()) < 0.1
    assert peak_biodiversity_certainty(clean.repartition(7)).exceptAll(peak_biodiversity_certainty(clean)).isEmpty()
    empty = peak_biodiversity_certainty(clean_occurrences(*[raw_df(spark, [{}]).limit(0)] * 2)).collect()
    assert [(r.n_taxa, r.high_taxa, r.rank1_share) for r in empty] == [(0, 0.0, 1.0)] * 3
