"""Cleaning rules and raw-row fixes on small rows built here (values are made up for the test)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators import clean as C

from .rows import raw_df


def test_dinosaur_age_range_is_inclusive_and_drops_missing_ages(spark):
    raw = raw_df(spark, [{"max_ma": v} for v in [65.9, 66.0, 252.0, 252.1, None, float("nan")]])
    kept = sorted(r.max_ma for r in C.clean_dataset(raw, S.DINOS).collect())
    assert kept == [66.0, 252.0]


def test_plant_ages_are_not_filtered_and_old_plants_are_triassic(spark):
    raw = raw_df(spark, [{"max_ma": 298.9}])
    row = C.clean_dataset(raw, S.PLANTS).collect()[0]
    assert row.period_group == "Triassic" and row.dataset_type == "Plantae"


def test_aves_dropped_but_null_class_kept_as_unknown(spark):
    raw = raw_df(spark, [{"class": "Aves"}, {"class": None}, {"class": "aves"}])
    classes = sorted(r["class"] for r in C.clean_dataset(raw, S.DINOS).collect())
    assert classes == ["Unknown", "aves"]


def test_period_thresholds_and_missing_age(spark):
    raw = raw_df(spark, [{"max_ma": v} for v in [201.3, 201.29, 145.0, 144.99, None, float("nan")]])
    got = [(r.max_ma, r.period_group) for r in C.clean_dataset(raw, S.PLANTS).orderBy("occurrence_no").collect()]
    assert [p for _, p in got] == ["Triassic", "Jurassic", "Jurassic", "Cretaceous", "Cretaceous", "Cretaceous"]
    assert got[-1][0] is None


def test_country_na_is_a_country_and_null_country_dropped(spark):
    raw = raw_df(spark, [{"cc": "NA"}, {"cc": None}, {"cc": ""}])
    assert sorted(r.cc for r in C.clean_dataset(raw, S.PLANTS).collect()) == ["", "NA"]


def test_fill_and_placeholders_survive_cleaning(spark):
    raw = raw_df(spark, [{"order": "NO_ORDER_SPECIFIED", "state": None, "genus": " Foo "}])
    row = C.clean_dataset(raw, S.PLANTS).collect()[0]
    assert row.taxon_order == "NO_ORDER_SPECIFIED" and row.state == "Unknown" and row.genus == " Foo "
    assert C.clean_dataset(raw, S.PLANTS, placeholders_to_null=True).collect()[0].taxon_order == "Unknown"


def test_midpoint_and_coordinate_flag_without_range_test(spark):
    raw = raw_df(spark, [{"max_ma": 70.25, "min_ma": 68.0, "lat": 999.0, "lng": 0.0},
                         {"max_ma": 70.0, "min_ma": None, "lat": None, "lng": 1.0}])
    rows = C.clean_dataset(raw, S.PLANTS).orderBy("occurrence_no").collect()
    assert rows[0].mid_ma == 69.125 and rows[0].has_valid_coords is True
    assert rows[1].mid_ma is None and rows[1].has_valid_coords is False


def test_clean_has_23_columns_in_order(spark):
    raw = raw_df(spark, [{}])
    assert C.clean_occurrences(raw, raw).columns == S.CLEAN_COLUMN_NAMES


def test_placeholder_to_null_per_dataset(spark):
    raw = raw_df(spark, [{"phylum": "NO_PHYLUM_SPECIFIED", "order": "NO_ORDER_SPECIFIED",
                          "genus": "NO_GENUS_SPECIFIED", "family": "no_family_specified"}])
    d = C.placeholder_to_null(raw, S.DINOS).collect()[0]
    p = C.placeholder_to_null(raw, S.PLANTS).collect()[0]
    assert d.phylum == "NO_PHYLUM_SPECIFIED" and d.taxon_order is None and d.genus == "NO_GENUS_SPECIFIED"
    assert p.phylum is None and p.family == "no_family_specified"


def test_drop_duplicates_treats_nulls_and_nan_as_equal(spark):
    row = {"occurrence_no": 7, "state": None, "lat": float("nan")}
    raw = spark.createDataFrame(raw_df(spark, [row, row, row, dict(row, state="x")]).collect(), S.RAW_SCHEMA)
    out = C.drop_duplicate_rows(raw).collect()
    assert len(out) == 2 and all(math.isnan(r.lat) for r in out)


def test_normalize_labels_trims_maps_once_and_prefers_smallest_id(spark):
    # Made-up curated map: duplicate raw label, a chain a->b->c, a padded and mis-cased column name.
    labels = spark.createDataFrame(
        [(1, "genus", "foo", "Foo"), (2, "genus", "foo", "Other"), (3, " Genus ", "Foo", "Bar"),
         (4, "state", "  X ", None), (5, "cc", "a", "b"), (6, "cc", "b", "c")],
        "map_id long, column_name string, raw_label string, canonical_label string")
    raw = raw_df(spark, [{"genus": " foo ", "state": "X", "cc": "a", "family": "NO_FAMILY_SPECIFIED",
                          "formation": "   "}])
    stacked = raw.select(F.lit(S.DINOS).alias("dataset"), "*")
    row = C.normalize_labels(stacked, labels).collect()[0]
    assert row.genus == "Foo" and row.state is None and row.cc == "b"
    assert row.family is None and row.formation is None
