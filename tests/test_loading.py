"""Writing jobs: full refresh, append load, report refresh, CSV round trip and the clean stream."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators import clean as C
from paleoframe.operators import star as ST
from paleoframe.plans import inputs, loading
from paleoframe.sources import publish as PB
from paleoframe.sources.csv import read_csv, write_csv
from paleoframe.sources.tables import read_raw_both
from paleoframe.streaming.clean_stream import read_clean_table, run_until_caught_up

from .rows import raw_df


def _unique_clean(spark, small_dir):
    dinos, plants = read_raw_both(spark, small_dir)
    return C.clean_occurrences(dinos.dropDuplicates(["occurrence_no"]), plants.dropDuplicates(["occurrence_no"]))


def test_refresh_writes_nothing_when_rules_fail(spark, odd_dir, scratch_dir):
    root = f"{scratch_dir}/wh"
    out = loading.star_full_refresh(spark, odd_dir, root).collect()
    assert {r.table_name for r in out} == set(S.STAR_LOAD_ORDER)
    assert all(r.written is False for r in out)
    assert next(r for r in out if r.table_name == "fact_occurrence").violations > 0
    assert not os.path.exists(root)


def test_refresh_publishes_all_tables_and_reruns_identically(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/wh"
    # Rows that satisfy every rule: ids unique across both downloads and all ages present.
    unique = _unique_clean(spark, small_dir)
    repeated = [r.occurrence_no for r in unique.groupBy("occurrence_no").count().where("count > 1").collect()]
    clean = unique.where(~F.col("occurrence_no").isin(repeated) & F.col("mid_ma").isNotNull())
    first = loading.refresh_star(spark, clean, root).collect()
    assert all(r.written for r in first) and all(r.violations == 0 for r in first)
    paths1 = PB.current_paths(spark, root)
    built = ST.build_star(clean)
    for name in S.STAR_LOAD_ORDER:
        stored = spark.read.parquet(paths1[name]).select(*S.star_columns(name))
        assert sorted(stored.collect()) == sorted(built[name].collect()), name
    assert os.path.isdir(f"{paths1['fact_occurrence']}/dataset_type=Dinosauria")
    second = loading.refresh_star(spark, clean, root).collect()
    paths2 = PB.current_paths(spark, root)
    assert paths1 != paths2 and sorted(first) == sorted(second)
    for name in S.STAR_LOAD_ORDER:
        a = spark.read.parquet(paths1[name]).select(*S.star_columns(name))
        b = spark.read.parquet(paths2[name]).select(*S.star_columns(name))
        assert sorted(a.collect()) == sorted(b.collect())


def test_append_creates_tables_then_adds_rows(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/append"
    star = ST.build_star(inputs.clean(spark, small_dir))
    first = {r.table_name: r for r in loading.append_star(spark, star, root).collect()}
    second = {r.table_name: r for r in loading.append_star(spark, star, root).collect()}
    for name in S.STAR_LOAD_ORDER:
        assert first[name].n_before == 0 and first[name].n_after == first[name].n_appended
        assert second[name].n_before == first[name].n_after
        assert second[name].n_after == 2 * first[name].n_appended
    files = glob.glob(f"{root}/fact_occurrence/*.parquet")
    groups = [pq.ParquetFile(f).metadata for f in files]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(sizes) == 2 * first["fact_occurrence"].n_appended and max(sizes) <= 1000
    assert len(files) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_fact_table_is_written_by_several_tasks(spark, scratch_dir):
    # Made-up facts, most of them of one dataset.
    fact = spark.range(4000).select(
        F.col("id").alias("occurrence_no"), (F.col("id") % 9).alias("time_key"),
        F.when(F.col("id") % 10 == 0, "Dinosauria").otherwise("Plantae").alias("dataset_type"))
    with_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        loading.fact_writer()(fact, f"{scratch_dir}/fact")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    assert len(glob.glob(f"{scratch_dir}/fact/dataset_type=Plantae/*.parquet")) > 1


def test_numbers_too_large_for_their_type_are_refused(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 1, "Plantae", 100000.0, 1.0, 2.0)], S.star_schema("fact_occurrence"))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        ST.typed_fact(fact).collect()


def test_append_rounds_and_fills_omitted_columns(spark, scratch_dir):
    root = f"{scratch_dir}/append"
    taxon = spark.createDataFrame([(1, "Name", "genus", "Dinosauria")],
                                  "taxon_key long, accepted_name string, accepted_rank string, dataset_type string")
    location = spark.createDataFrame([(1, 1.23456789, None, "US")], "location_key long, lat double, lng double, cc string")
    star = {"dim_taxon": taxon, "dim_location": location}
    for name in ("dim_collection", "dim_time", "fact_occurrence"):
        star[name] = spark.createDataFrame([], S.star_schema(name))
    loading.append_star(spark, star, root)
    t = spark.read.parquet(f"{root}/dim_taxon").first()
    loc = spark.read.parquet(f"{root}/dim_location").first()
    assert t.phylum == "Unknown" and t.genus == "Unknown"
    assert loc.lat == 1.234568 and loc.state == "Unknown" and loc.has_valid_coords is False


def test_csv_round_trip_keeps_text_and_applies_null_tokens(spark, scratch_dir):
    # Made-up awkward field values for the test.
    raw = raw_df(spark, [
        {"geogcomments": 'He said "here", then left,\nnext line', "state": "  padded  ", "cc": "NA"},
        {"geogcomments": "", "state": "n/a", "cc": "US", "max_ma": float("nan")},
    ])
    path = f"{scratch_dir}/csv"
    write_csv(raw.repartition(2), path)
    back = read_csv(spark, path).orderBy("occurrence_no").collect()
    assert back[0].geogcomments == 'He said "here", then left,\nnext line'
    assert back[0].state == "  padded  " and back[0].cc is None
    assert back[1].geogcomments is None and back[1].state is None and back[1].max_ma is None
    kept = read_csv(spark, path, exempt=["cc"]).orderBy("occurrence_no").first()
    assert kept.cc == "NA"
    assert back[0].modified == raw.orderBy("occurrence_no").first().modified


def test_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch_dir):
    dinos, plants = read_raw_both(spark, small_dir)
    land = {"d": f"{scratch_dir}/land/d", "p": f"{scratch_dir}/land/p"}
    d_parts, p_parts = dinos.randomSplit([1.0, 1.0, 1.0], seed=1), plants.randomSplit([1.0, 1.0, 1.0], seed=2)
    for i in range(3):
        d_parts[i].repartition(2).write.mode("append").parquet(land["d"])
        p_parts[i].repartition(2).write.mode("append").parquet(land["p"])
        run_until_caught_up(spark, land["d"], land["p"], f"{scratch_dir}/out", f"{scratch_dir}/ckpt",
                            max_files_per_trigger=1)
    # A further run with nothing new changes nothing.
    run_until_caught_up(spark, land["d"], land["p"], f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    streamed = read_clean_table(spark, f"{scratch_dir}/out")
    batch = inputs.clean(spark, small_dir)
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_report_refresh_publishes_every_report(spark, small_dir, scratch_dir):
    out = loading.report_refresh(spark, small_dir, f"{scratch_dir}/reports").collect()
    assert {r.report_name for r in out} == set(loading.REPORTS)
    by = {r.report_name: r for r in out}
    assert by["occurrences_by_period"].n_rows == 6
    stored = spark.read.parquet(by["genus_diversity"].path)
    assert stored.count() == 6


def test_clean_csv_round_trip(spark, small_dir, scratch_dir):
    from paleoframe.sources.csv import read_clean_csv

    paths = loading.write_clean_tables(spark, small_dir, f"{scratch_dir}/clean", csv=True)
    back = read_clean_csv(spark, paths["dinos_clean"], paths["plants_clean"])
    assert back.columns == S.CLEAN_COLUMN_NAMES
    assert sorted(back.collect()) == sorted(inputs.clean(spark, small_dir).collect())


def test_clean_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    from paleoframe.sources.csv import read_clean_csv

    # Made-up clean rows: an empty country code, the code 'NA' and a null coordinate.
    rows = C.clean_dataset(raw_df(spark, [{"cc": ""}, {"cc": "NA", "lat": None}]), S.PLANTS)
    write_csv(rows, f"{scratch_dir}/d")
    write_csv(rows.limit(0), f"{scratch_dir}/p")
    back = read_clean_csv(spark, f"{scratch_dir}/d", f"{scratch_dir}/p").orderBy("occurrence_no").collect()
    assert [r.cc for r in back] == ["", "NA"] and back[1].lat is None


def test_typed_star_fixes_precisions(spark):
    star = {"dim_location": spark.createDataFrame([(1, 12.3456785, -0.0000005, "US", "X", True)],
                                                   "location_key long, lat double, lng double, cc string, state string, has_valid_coords boolean")}
    row = ST.typed_star(star)["dim_location"].first()
    assert str(row.lat) == "12.345679" and str(row.lng) == "-0.000001" and row.cc == "US"


def test_readers_match_columns_by_name_and_ignore_extras(spark, scratch_dir):
    from paleoframe.sources.tables import read_raw

    raw = raw_df(spark, [{"cc": "US", "genus": "G"}, {"cc": "AR"}])
    shuffled = raw.select(F.lit("x").alias("extra_column"), *reversed(raw.columns))
    shuffled.write.parquet(f"{scratch_dir}/data/dino_occurrences.parquet")
    back = read_raw(spark, f"{scratch_dir}/data", S.DINOS)
    assert back.columns == S.RAW_COLUMN_NAMES
    assert sorted(back.collect()) == sorted(raw.collect())
    write_csv(shuffled, f"{scratch_dir}/csv")
    from_csv = read_csv(spark, f"{scratch_dir}/csv")
    assert from_csv.columns == S.RAW_COLUMN_NAMES
    assert sorted(r.cc for r in from_csv.collect()) == ["AR", "US"]
