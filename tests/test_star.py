"""Surrogate keys, lookups and the collection dimension on small rows (made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from paleoframe.operators import clean as C
from paleoframe.operators import star as ST
from paleoframe.plans import inputs

from .rows import raw_df


def _clean(spark, dinos, plants):
    return C.clean_occurrences(raw_df(spark, dinos), raw_df(spark, plants))


def test_null_coordinates_share_one_location_and_its_key(spark):
    rows = [{"occurrence_no": 10, "lat": None, "lng": 5.0}, {"occurrence_no": 11, "lat": None, "lng": 5.0}]
    clean = _clean(spark, [], rows)
    star = ST.build_star(clean)
    assert star["dim_location"].count() == 1
    keys = {r.location_key for r in star["fact_occurrence"].collect()}
    assert keys == {1}


def test_keys_follow_first_appearance_dinosaurs_first(spark):
    dinos = [{"occurrence_no": 50, "accepted_name": "B"}, {"occurrence_no": 60, "accepted_name": "A"}]
    plants = [{"occurrence_no": 1, "accepted_name": "C"}]
    taxon = {r.accepted_name: r.taxon_key for r in ST.dim_taxon(_clean(spark, dinos, plants)).collect()}
    assert taxon == {"B": 1, "A": 2, "C": 3}


def test_ties_on_first_row_are_numbered_by_values(spark):
    dinos = [{"occurrence_no": 5, "early_interval": "Z"}, {"occurrence_no": 5, "early_interval": "A"}]
    time = {r.early_interval: r.time_key for r in ST.dim_time(_clean(spark, dinos, [])).collect()}
    assert time == {"A": 1, "Z": 2}


def test_collection_keeps_first_rows_formation(spark):
    dinos = [{"occurrence_no": 9, "collection_no": 3, "formation": "DinoFm"}]
    plants = [{"occurrence_no": 1, "collection_no": 3, "formation": "PlantFm"}]
    clean = _clean(spark, dinos, plants)
    row = ST.dim_collection(clean).collect()[0]
    assert row.formation == "DinoFm" and row.geological_group == "Unknown"
    conflict = ST.collection_conflicts(clean).collect()[0]
    assert (conflict.n_rows, conflict.n_variants, conflict.kept_formation) == (2, 2, "DinoFm")
    diffs = ST.reconcile(clean).collect()
    assert [(d.occurrence_no, d.column_name, d.clean_value, d.star_value) for d in diffs] == [
        (1, "formation", "PlantFm", "DinoFm")]


def test_a_broken_fact_row_is_found(spark):
    clean = _clean(spark, [{"occurrence_no": 5, "cc": "US"}, {"occurrence_no": 6, "cc": "CA"}, {"occurrence_no": 6, "cc": "CA"}], [])
    star = ST.build_star(clean)
    assert ST.reconcile(clean, star).count() == 0
    fact = star["fact_occurrence"]
    first = F.col("occurrence_no") == 5
    broken = fact.withColumns({"max_ma": F.when(first, 1.0).otherwise(F.col("max_ma")), "location_key": F.lit(2)})
    found = ST.reconcile(clean, star | {"fact_occurrence": broken}).collect()
    assert {tuple(r) for r in found} == {(5, "max_ma", "150.0", "1.0"), (5, "cc", "US", "CA")}
    missing = ST.reconcile(clean, star | {"fact_occurrence": fact.where(first)}).where("column_name = 'cc'").collect()
    assert [tuple(r) for r in missing] == [(6, "cc", "CA", None)] * 2


def test_only_unequal_occurrences_are_compared_by_value(spark):
    plants = [{"occurrence_no": n, "collection_no": 3, "formation": f} for n, f in ((1, "A"), (2, "A"), (4, "B"), (None, None))]
    clean = _clean(spark, [], plants)
    star = ST.build_star(clean)
    kept = star["dim_collection"].first().formation
    unequal = {r.occurrence_no for r in clean.where(F.col("formation") != kept).collect()}
    assert {r.occurrence_no for r in ST.unequal_occurrences(clean, star).collect()} == unequal
    assert {(r.occurrence_no, r.column_name, r.star_value) for r in ST.reconcile(clean, star).collect()} == {(n, "formation", kept) for n in unequal}


def test_keys_are_dense_and_independent_of_blocking_and_partitions(spark, odd_dir):
    clean = inputs.clean(spark, odd_dir)
    one = ST.dim_location(clean)
    firsts = ST.first_positions(clean.repartition(7), ST.LOCATION_TUPLE)
    tiny_blocks = ST.number_tuples(firsts, ST.LOCATION_TUPLE, "location_key", blocks=31)
    n = one.count()
    assert one.agg(F.min("location_key"), F.max("location_key"), F.count_distinct("location_key")).first() == (1, n, n)
    assert sorted(one.collect()) == sorted(tiny_blocks.collect())
    together = ST.numbered_dimensions(clean, blocks=20)
    for name, (cols, key) in ST.NUMBERED_DIMENSIONS.items():
        alone = ST.number_tuples(ST.first_positions(clean, cols), cols, key)
        assert sorted(together[name].collect()) == sorted(alone.collect()), name


def test_fact_has_one_row_per_clean_row_and_no_null_key(spark, odd_dir):
    clean = inputs.clean(spark, odd_dir)
    fact = ST.build_star(clean)["fact_occurrence"]
    assert fact.count() == clean.count()
    nulls = fact.where(F.col("taxon_key").isNull() | F.col("location_key").isNull() | F.col("time_key").isNull())
    assert nulls.count() == 0


def test_typed_export_rounds_after_midpoint(spark):
    clean = _clean(spark, [], [{"max_ma": 70.25, "min_ma": 68.0}])
    row = ST.typed_fact(ST.build_star(clean)["fact_occurrence"]).collect()[0]
    assert str(row.mid_ma) == "69.13" and str(row.max_ma) == "70.25"


def test_blocks_are_even_where_ids_are_crowded(spark):
    from paleoframe.operators.common import dense_number, order_blocks

    # Made-up ids: most are small, a few are spread over a huge range.
    ids = [*range(1800), *(i * (1 << 40) + 7 for i in range(1, 201))]
    df = spark.createDataFrame([(i,) for i in ids], "o long").repartition(5)
    sizes = [r["count"] for r in order_blocks(df, ["o"], 20).groupBy("_blk").count().collect()]
    assert len(sizes) >= 18 and max(sizes) <= 200
    assert sorted((r.o, r.k) for r in dense_number(df, ["o"], [], "k", 20).collect()) == [(o, i + 1) for i, o in enumerate(ids)]


def test_each_dimension_is_planned_at_its_own_size(spark, odd_dir):
    dims = ST.numbered_dimensions(inputs.clean(spark, odd_dir))
    size = {name: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for name, df in dims.items()}
    assert size["dim_time"] < size["dim_location"]


def test_fact_rows_are_joined_without_their_tuples(spark, odd_dir, monkeypatch):
    clean = inputs.clean(spark, odd_dir)
    dims = ST.numbered_dimensions(clean).values()
    fact = ST.fact_occurrence(clean, *dims)
    joins = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("accepted_name" in line or "has_valid_coords" in line for line in joins)
    # A hash that all tuples share finds no key; the tuples themselves do.
    monkeypatch.setattr(ST, "tuple_hash", lambda columns: F.lit(1).cast("long"))
    assert sorted(map(str, ST.fact_occurrence(clean, *dims).collect())) == sorted(map(str, fact.collect()))
