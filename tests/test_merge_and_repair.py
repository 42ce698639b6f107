"""Keyed merges and repairs of a warehouse on hand-made rows, and again on their own results."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators import validate as V
from paleoframe.operators.repair import repair_star
from paleoframe.plans import inputs, loading
from paleoframe.sources import publish as PB
from paleoframe.sources.tables import read_raw_both

from .rows import raw_df


def _published(spark, root: str) -> dict:
    paths = PB.current_paths(spark, root)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _rows(tables: dict) -> dict:
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def _taxon(key: int, name: str, dataset: str) -> tuple:
    return (key, name, "genus", *["Unknown"] * 5, dataset)


def _warehouse(spark) -> dict:
    """A small loaded warehouse, made up for the test: one taxon has two keys."""
    rows = {
        "dim_taxon": [_taxon(7, "Taxon", "Dinosauria"), _taxon(4, "Taxon", "Dinosauria"), _taxon(9, "Other", "Plantae")],
        "dim_location": [(3, None, None, "US", "Unknown", False)],
        "dim_time": [(5, "Stage", "Unknown", "Jurassic")],
        "dim_collection": [(1, "Old", "Old")],
        "fact_occurrence": [(1, 1, 7, 3, 5, "Dinosauria", 150.0, 140.0, 145.0), (80, 1, 9, 3, 5, "Plantae", 1.0, 1.0, 1.0),
                            (80, 1, 9, 3, 5, "Plantae", 1.0, 1.0, 1.0)],
    }
    return {name: spark.createDataFrame(r, S.star_schema(name)) for name, r in rows.items()}


def test_merge_replaces_occurrences_and_reuses_keys(spark, scratch_dir):
    day = datetime.datetime(2024, 5, 1)
    dinos = raw_df(spark, [
        {"occurrence_no": 1, "modified": None, "accepted_name": "Old version"},
        {"occurrence_no": 1, "modified": day, "collection_no": 2, "formation": "New"},
        {"occurrence_no": 2, "accepted_name": "Zeta", "lat": 1.0, "lng": 2.0}, {"occurrence_no": 2, "accepted_name": "Zeta", "lat": 1.0, "lng": 2.0},
        {"occurrence_no": 3, "accepted_name": "Alpha", "max_ma": 210.0}])
    plants = raw_df(spark, [{"occurrence_no": 3, "accepted_name": "Plant"}, {"occurrence_no": 9, "accepted_name": "Plant"}])
    root = f"{scratch_dir}/merged"
    fact = loading.merge_download(spark, _warehouse(spark), dinos, plants, root)
    assert sorted((r.occurrence_no, r.collection_no, r.taxon_key, r.location_key, r.time_key) for r in fact.collect()) == [
        (1, 2, 4, 3, 5), (2, 1, 10, 4, 5), (3, 1, 11, 3, 6), (9, 1, 12, 3, 5), (80, 1, 9, 3, 5), (80, 1, 9, 3, 5)]
    merged = _published(spark, root)
    assert {r.collection_no: r.formation for r in merged["dim_collection"].collect()} == {1: "Old", 2: "New"}
    assert sorted(r.taxon_key for r in merged["dim_taxon"].collect()) == [4, 7, 9, 10, 11, 12]
    before = _rows(merged)
    loading.merge_download(spark, merged, dinos, plants, root)
    assert _rows(_published(spark, root)) == before


def test_merging_odd_tables_twice_changes_nothing(spark, odd_dir, scratch_dir):
    download = read_raw_both(spark, odd_dir)
    loading.merge_download(spark, inputs.warehouse(spark, odd_dir), *download, f"{scratch_dir}/m")
    first = _published(spark, f"{scratch_dir}/m")
    loading.merge_download(spark, first, *download, f"{scratch_dir}/m")
    assert _rows(_published(spark, f"{scratch_dir}/m")) == _rows(first)


def test_repair_merges_doubles_and_sets_bad_rows_aside(spark):
    tables = _warehouse(spark)
    more = {
        "dim_taxon": [(11, "Bad", "genus", *["Unknown"] * 5, "Plantae "), (12, None, "genus", *["Unknown"] * 5, "Plantae")],
        "dim_location": [(2, float("nan"), None, "US", "Unknown", False), (6, 1e6, 1.0, "US", "Unknown", True)],
        "dim_time": [(6, "Stage", "Unknown", "Permian")],
        "dim_collection": [(1, "Later", "Old"), (2, None, "Old")],
        "fact_occurrence": [(1, 1, 4, 2, 5, "Dinosauria", 149.0, 140.0, 145.0), (5, 1, 11, 3, 5, "Plantae", 1.0, 1.0, 1.0),
                            (6, 2, 9, 3, 5, "Plantae", 1.0, 1.0, float("nan")), (7, 99, 9, None, 5, "Plantae", 1.0, 1.0, 1.0)],
    }
    tables = {name: df.union(spark.createDataFrame(more[name], df.schema)) for name, df in tables.items()}
    good, bad = repair_star(tables)
    assert sorted(map(tuple, good["fact_occurrence"].collect())) == [
        (1, 1, 4, 2, 5, "Dinosauria", 149.0, 140.0, 145.0), (80, 1, 9, 2, 5, "Plantae", 1.0, 1.0, 1.0)]
    assert {r.formation for r in good["dim_collection"].collect()} == {"Later"}
    assert {r.occurrence_no: r.broken_rules for r in bad["fact_occurrence"].collect()} == {
        5: ["foreign_key"], 6: ["not_null", "foreign_key"], 7: ["not_null", "foreign_key"]}
    assert {r.taxon_key: r.broken_rules for r in bad["dim_taxon"].collect()} == {11: ["domain"], 12: ["not_null"]}
    assert [r.broken_rules for r in bad["dim_location"].collect()] == [["width"]]


def test_repaired_tables_pass_every_rule_and_stay_as_they_are(spark, odd_dir, scratch_dir):
    given = inputs.warehouse(spark, odd_dir)
    loading.warehouse_repair(spark, odd_dir, f"{scratch_dir}/r")
    stored = _published(spark, f"{scratch_dir}/r")
    good = {name: stored[name] for name in S.STAR_TABLES}
    assert V.validate(good).where("violations > 0").count() == 0
    again, rejected = repair_star(good)
    assert _rows(again) == _rows(good) and all(df.isEmpty() for df in rejected.values())
    for name, df in given.items():
        aside = stored[f"rejected_{name}"]
        assert aside.count() and aside.where(F.size("broken_rules") == 0).count() == 0
        assert aside.select(df.columns).exceptAll(df).count() == 0
