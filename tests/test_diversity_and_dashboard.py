"""Diversity measures, dashboard figures and label variants on a few rows with answers worked out by hand."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest

from paleoframe.operators import dashboard, diversity, labels, reports
from paleoframe.operators.clean import clean_occurrences
from paleoframe.session import output_root

from .rows import raw_df


def _by_key(df, n):
    return {tuple(r)[:n]: tuple(r)[n:] for r in df.collect()}


def test_turnover_counts_each_way_of_meeting_a_bin(spark):
    dinos = raw_df(spark, [
        {"genus": "Through", "max_ma": 100.0, "min_ma": 70.0}, {"genus": "Ends", "max_ma": 100.0, "min_ma": 80.0},
        {"genus": "Begins", "max_ma": 81.0, "min_ma": 70.0}, {"genus": "Only", "max_ma": 79.0, "min_ma": 77.0},
        {"genus": "Unknown", "max_ma": 79.0, "min_ma": 77.0}, {"genus": "Edge", "max_ma": 81.0, "min_ma": 76.0}])
    got = _by_key(diversity.genus_turnover(clean_occurrences(dinos, raw_df(spark, []))), 2)
    assert len(got) == 74
    # Bin (76, 81]: an age of 76 lies before it, one of 81 in it.
    assert got["Dinosauria", 76] == (1, 1, 2, 1, pytest.approx(math.log(2) / 5), pytest.approx(math.log(3) / 5))
    assert got["Plantae", 76] == (0, 0, 0, 0, None, None)


def test_copies_of_plant_genera_are_not_broadcast(spark):
    rows = raw_df(spark, [{"genus": "Here", "lat": 1.0, "lng": 1.0}])
    shared = diversity.genus_cooccurrence(clean_occurrences(rows, rows))
    plan = shared._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [period_group" in plan
    assert [tuple(r) for r in shared.collect()] == [("Here", "Here", 1, 1, 1, 1.0)]


def test_species_of_one_cell_are_lost_with_it(spark):
    here, there = {"accepted_rank": "species", "lat": 1.0, "lng": 1.0}, {"accepted_rank": "species", "lat": -1.0, "lng": 1.0}
    dinos = raw_df(spark, [here | {"accepted_name": "a"}] * 2 + [here | {"accepted_name": "b"}, there | {"accepted_name": "b"},
                           there | {"accepted_name": "c", "lat": float("nan")}])
    got = _by_key(diversity.local_extinction_loss(clean_occurrences(dinos, raw_df(spark, []))), 4)
    assert got == {("Dinosauria", "Jurassic", 0, 0): (2, 1, 0.5), ("Dinosauria", "Jurassic", -1, 0): (1, 0, 0.0)}


def test_rarefied_genera_equal_the_binomial_formula(spark):
    sizes = [1, 2, 3, 50, 4000]
    dinos = raw_df(spark, [{"genus": f"g{i}", "max_ma": 150.0} for i, n in enumerate(sizes) for _ in range(n)]
                   + [{"genus": f"h{i}", "max_ma": 100.0} for i in range(7)])
    got = _by_key(diversity.rarefied_genus_diversity(clean_occurrences(dinos, raw_df(spark, []))), 2)
    total = sum(sizes)
    expected = sum(1 - math.comb(total - k, 7) / math.comb(total, 7) for k in sizes)
    assert got["Dinosauria", "Jurassic"] == (total, 7, 5, pytest.approx(expected, rel=1e-11))
    assert got["Dinosauria", "Cretaceous"] == (7, 7, 7, 7.0)


def test_every_slicer_setting_equals_the_restricted_report(spark):
    dinos = raw_df(spark, [{"cc": "US", "early_interval": "B", "lat": 1.0, "lng": 1.0}, {"cc": "CN", "early_interval": "A", "genus": "x"}])
    plants = raw_df(spark, [{"cc": "CN", "early_interval": "A", "genus": "x"}, {"cc": "CN ", "early_interval": "C", "max_ma": 70.0}])
    clean = clean_occurrences(dinos, plants)
    got = _by_key(dashboard.slicer_kpis(clean), 3)
    assert got[None, None, None] == (4, 3, 2, 0.25, "A", "CN")
    for chosen in (["Jurassic"], []):
        for r in reports.dashboard_kpis(dashboard.restrict(clean, periods=chosen)).collect():
            n, countries, _, share, interval, country = got[r.dataset_type, chosen[0] if chosen else None, None]
            assert (r.n_occurrences, r.n_countries, r.coords_share, r.top_interval, r.top_country) == (n, countries, share, interval, country)


def test_panels_count_repeated_occurrences_once(spark):
    rows = spark.createDataFrame(
        [(1, "Plantae", "Jurassic", "US", "x", -12.0, 61.0, True)] * 2 + [(2, "Plantae", None, None, "Unknown", float("nan"), 1.0, True),
                                                                         (3, "Plantae", "Jurassic", "US", None, None, None, None)],
        "occurrence_no long, dataset_type string, period_group string, cc string, genus string, lat double, lng double, has_valid_coords boolean")
    got = {k: v[0] for k, v in _by_key(dashboard.dashboard_panels(rows), 3).items()}
    assert got == {
        ("kpi", "Plantae", "occurrences"): 3, ("kpi", "Plantae", "countries"): 1, ("kpi", "Plantae", "coords_share"): pytest.approx(2 / 3),
        ("map", "Plantae", "-3,12"): 1, ("period", "Plantae", "Jurassic"): 2, ("period", "Plantae", "Unknown"): 1,
        ("country", "Plantae", "US"): 2, ("country", "Plantae", "Unknown"): 1,
        ("genera", "Plantae", "Jurassic"): 1, ("genera", "Plantae", "Unknown"): 0}
    assert {r.item for r in dashboard.dashboard_panels(dashboard.restrict(rows, countries=["CN"])).collect()} == set()


def test_variants_share_the_most_frequent_spelling(spark):
    raw = raw_df(spark, [{"state": s} for s in ["Łódź", "lodz ", "lodz ", "Lódz", "Other", " ", None]])
    got = _by_key(labels.label_variants(raw, ["state"]), 2)
    assert got == {("state", "Łódź"): (1, "lodz"), ("state", "lodz "): (2, "lodz"), ("state", "Lódz"): (1, "lodz")}


def test_a_cluster_must_name_its_shared_folder():
    settings = SimpleNamespace(get=lambda key, default=None: default)
    cluster = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="yarn", getConf=lambda: settings))
    with pytest.raises(ValueError, match="share"):
        output_root(cluster)
