"""Pair counting, exact quantiles and sketches against brute force on rows built here."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators import profile as P
from paleoframe.operators import reports as R
from paleoframe.operators.common import dense_number, separated_pairs

from .rows import raw_df


def _brute_pairs(rows):
    out = {}
    dinos = [r for r in rows if r[0] == "Dinosauria"]
    plants = [r for r in rows if r[0] == "Plantae"]
    for a in dinos:
        for b in plants:
            if (a[1], a[2]) != (b[1], b[2]):
                continue
            if (a[3] < b[4] and b[3] < a[4]) or (a[3] == b[3] and a[4] == b[4]):
                out[(a[1], a[2])] = out.get((a[1], a[2]), 0) + 1
    return out


def test_age_overlap_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        lo = rng.choice([66.0, 70.0, 72.5, 80.0, 100.0, 100.0, 145.0])
        hi = lo + rng.choice([0.0, 0.0, 2.0, 5.0, 30.0, -3.0])  # includes flat and reversed intervals
        rows.append((rng.choice(["Dinosauria", "Plantae"]), rng.randint(0, 2), rng.randint(0, 1), lo, hi))
    rows += [("Dinosauria", 5, 5, 70.0, 80.0), ("Plantae", 5, 5, 80.0, 90.0)]  # touching only
    df = spark.createDataFrame(
        [(ds, float(la * 5 + 1), float(ln * 5 + 1), lo, hi, True) for ds, la, ln, lo, hi in rows],
        "dataset_type string, lat double, lng double, min_ma double, max_ma double, has_valid_coords boolean")
    got = {(r.cell_lat, r.cell_lng): r.n_pairs for r in R.copresence_age_overlap(df).collect()}
    assert got == _brute_pairs(rows)


def test_separated_pairs_count_touching_intervals_as_apart(spark):
    iv = spark.createDataFrame(
        [(1, 0, 0.0, 2.0, 3), (1, 0, 4.0, 5.0, 1), (1, 1, 2.0, 3.0, 2), (1, 1, 5.5, 7.0, 1), (1, 1, -2.0, 0.0, 4)],
        "k int, side int, lo double, hi double, w long")
    r = separated_pairs(iv, ["k"], 1.0).first()
    # a before b: (0-2, 2-3) 3*2, (0-2, 5.5-7) 3*1, (4-5, 5.5-7) 1*1; b before a: (-2-0, 0-2) 4*3, (-2-0, 4-5) 4*1, (2-3, 4-5) 2*1
    assert (r.a_first, r.b_first, r.wa, r.wb) == (6 + 3 + 1, 12 + 4 + 2, 4, 7)


def test_dense_number_orders_ties_within_a_position(spark):
    df = spark.createDataFrame([(g, i) for g in (0, 1) for i in range(25)], "g int, i int")
    out = dense_number(df, ["g"], [F.desc("i")], "k", 4)
    assert sorted((r.g, r.i, r.k) for r in out.collect()) == [(g, i, 25 * g + 25 - i) for g in (0, 1) for i in range(25)]
    assert dense_number(df.limit(0), ["g"], ["i"], "k").count() == 0


def test_exact_quartiles_interpolate_like_numpy(spark):
    raw = raw_df(spark, [{"max_ma": v} for v in [1.0, 2.0, 3.0, 10.0]])
    row = P.describe_numeric(raw.select(F.lit(S.DINOS).alias("dataset"), "*")).where(
        (F.col("dataset") == "dinos") & (F.col("column_name") == "max_ma")).first()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert abs(row.std - 4.0824829) < 1e-6


def test_exact_quantiles_on_repeated_values(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(100, 40, 3000), 1)
    vals = np.concatenate([vals, np.full(1500, 120.0)])  # one value holding a third of the rows
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, value double")
    got = P.exact_quantiles(df, ["g"], block_width=7.0).first()
    want = np.percentile(vals, [25, 50, 75])
    assert np.allclose([got.p25, got.p50, got.p75], want)


def test_approx_quartiles_are_values_near_the_right_rank(spark, odd_dir):
    from paleoframe.plans import inputs

    raw = inputs.raw(spark, odd_dir)
    approx = P.approx_describe_numeric(raw).collect()
    values = P.numeric_values(raw)
    for r in approx:
        if r.n == 0:
            continue
        col = sorted(v.value for v in values.where(
            (F.col("dataset") == r.dataset) & (F.col("column_name") == r.column_name)).collect())
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = int(np.ceil(q * r.n))
            ranks = [i + 1 for i, v in enumerate(col) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * r.n


def test_approx_genus_counts_within_five_percent(spark, odd_dir):
    from paleoframe.plans import inputs

    clean = inputs.clean(spark, odd_dir)
    keys = ["dataset_type", "period_group", "cell_lat", "cell_lng"]
    exact = R.diversity_by_cell_period(clean)
    approx = R.approx_genus_diversity_by_cell(clean)
    joined = exact.join(approx, keys).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        if r.n_genera == 0:
            assert r.n_genera_est == 0
        else:
            assert abs(r.n_genera_est - r.n_genera) / r.n_genera <= 0.05


def test_histogram_puts_maximum_in_last_bin_and_widens_constant(spark):
    raw = raw_df(spark, [{"max_ma": v} for v in [10.0, 20.0, 60.0]])
    stacked = raw.select(F.lit(S.DINOS).alias("dataset"), "*").unionByName(
        raw_df(spark, [{"max_ma": 5.0}, {"max_ma": 5.0}]).select(F.lit(S.PLANTS).alias("dataset"), "*"))
    h = {(r.dataset, r.bin): r.n for r in P.age_histogram(stacked).collect()}
    assert len(h) == 100 and h[("dinos", 49)] == 1 and h[("dinos", 0)] == 1
    assert h[("plants", 25)] == 2 and sum(v for (d, _), v in h.items() if d == "plants") == 2


def test_timeline_bins_are_right_closed(spark):
    df = spark.createDataFrame([("Plantae", v) for v in [66.0, 66.01, 71.0, 71.01, 251.0, 251.5]],
                               "dataset_type string, mid_ma double")
    got = sorted((r.bin_start, r.n) for r in R.occurrence_timeline(df).collect())
    assert got == [(66, 2), (71, 1), (246, 1)]


def test_overlap_by_period_sums_to_overall(spark, odd_dir):
    from paleoframe.plans import inputs

    clean = inputs.clean(spark, odd_dir)
    overall = {(r.cell_lat, r.cell_lng): r.n_pairs for r in R.copresence_age_overlap(clean).collect()}
    split = {}
    for r in R.copresence_age_overlap_by_period(clean).collect():
        split[(r.cell_lat, r.cell_lng)] = split.get((r.cell_lat, r.cell_lng), 0) + r.n_pairs
    assert split == overall
