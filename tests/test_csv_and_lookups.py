"""Column types found from text, star tables in file order, and the lookup layout of the fact table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators.clean import clean_dataset
from paleoframe.plans import loading
from paleoframe.sources import csv
from paleoframe.sources.csv import read_text, write_csv
from paleoframe.sources.csv_types import column_types, read_inferred
from paleoframe.sources.lookups import LOOKUP_KEYS, write_for_lookups

from .rows import raw_df

# Made-up columns of text fields, with the type and the counts of values and numbers expected.
COLUMNS = {
    "flag": (["true", "FALSE", "NA", ""], "boolean", 2, 0),
    "mixed flag": (["True", "1", None, "nan"], "string", 2, 1),
    "whole": ([" 12", "-7 ", "+0012", "9223372036854775807"], "bigint", 4, 4),
    "too.large": (["1", "9223372036854775808", "None", "2"], "double", 3, 3),
    "number": (["1.5", "-.5e-3", "Infinity", "-Infinity"], "double", 4, 4),
    "time": (["2024-02-29 10:11:12", "2024-01-01 00:00:00.25", "", "NULL"], "timestamp", 2, 0),
    "no time": (["2023-02-29 10:11:12", "2024-01-01", "", ""], "string", 2, 0),
    "empty": (["", "NaN", "n/a", None], "double", 0, 0),
    "text": (["1e", "a, \"b\"\nc", " NA", "."], "string", 4, 0),
}


def test_no_file_grows_with_the_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 100)
    write_csv(spark.range(1000).selectExpr("concat(id, '\\n') AS text").coalesce(1), f"{scratch_dir}/t")
    back = read_text(spark, f"{scratch_dir}/t")
    assert back.groupBy(F.input_file_name()).count().select("count").collect() == [(100,)] * 10
    assert {r.text for r in back.collect()} == {f"{i}\n" for i in range(1000)}


def test_types_are_found_from_all_values(spark, scratch_dir):
    rows = list(zip(*[values for values, *_ in COLUMNS.values()], strict=True))
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in COLUMNS))
    write_csv(table.repartition(2), f"{scratch_dir}/t")
    found = {r.column_name: (r.data_type, r.n_values, r.n_numbers) for r in column_types(read_text(spark, f"{scratch_dir}/t")).collect()}
    assert found == {c: tuple(want) for c, (_, *want) in COLUMNS.items()}
    back = read_inferred(spark, f"{scratch_dir}/t")
    assert dict(back.dtypes) == {c: want[1] for c, want in COLUMNS.items()}
    assert {r.whole for r in back.select("whole").collect()} == {12, -7, 2**63 - 1}
    assert "a, \"b\"\nc" in {r.text for r in back.select("text").collect()}
    exempt = column_types(read_text(spark, f"{scratch_dir}/t"), exempt=["flag"]).where("column_name = 'flag'").first()
    assert (exempt.data_type, exempt.n_values) == ("string", 4)


@pytest.mark.parametrize("files", [1, 3])
def test_keys_follow_the_order_of_the_files(spark, scratch_dir, files):
    """Rows stand in the files by falling occurrence_no, and one text has a line break."""
    dinos = [{"occurrence_no": n, "accepted_name": name, "formation": f"F{n}", "collection_no": 1, "state": "a,\n\"b\""}
             for n, name in ((90, "Zeta"), (50, "Alpha"), (50, "Alpha"), (10, "Zeta"), (9, "Beta"))]
    plants = [{"occurrence_no": n, "accepted_name": "Plant", "formation": f"F{n}", "collection_no": n} for n in (8, 7)]
    paths = []
    for name, rows, order in ((S.DINOS, dinos, "occurrence_no DESC"), (S.PLANTS, plants, "occurrence_no DESC")):
        clean = clean_dataset(raw_df(spark, rows), name)
        part = F.lit(0) if files == 1 else (-F.col("occurrence_no") / 30).cast("int")
        write_csv(clean.withColumn("p", part).repartitionByRange(files, "p").drop("p").sortWithinPartitions(F.expr(order.split()[0]).desc()),
                  f"{scratch_dir}/{name}")
        paths.append(f"{scratch_dir}/{name}")
    fact = loading.load_clean_csv(spark, *paths, f"{scratch_dir}/wh").collect()
    assert sorted((r.occurrence_no, r.taxon_key) for r in fact) == [(7, 4), (8, 4), (9, 3), (10, 1), (50, 2), (50, 2), (90, 1)]
    from paleoframe.sources import publish as PB
    kept = {r.collection_no: r.formation for r in PB.read_current(spark, f"{scratch_dir}/wh", "dim_collection").collect()}
    assert kept == {1: "F90", 8: "F8", 7: "F7"}
    assert {r.state for r in PB.read_current(spark, f"{scratch_dir}/wh", "dim_location").collect()} == {"a,\n\"b\"", "Unknown"}


def test_lookups_by_any_key_leave_most_rows_unread(spark, scratch_dir):
    # Made-up facts: a third in one collection, each collection in one place, other keys at random.
    h = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    fact = spark.range(120_000).select(
        F.col("id").alias("occurrence_no"), F.when(h % 3 == 0, 1).otherwise(h % 9000).cast("long").alias("collection_no"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000)).alias("taxon_key"), (F.when(h % 3 == 0, 1).otherwise(h % 9000) % 4000).cast("long").alias("location_key"),
        F.when(h % 50 > 0, F.pmod(F.xxhash64("id", F.lit(2)), F.lit(60))).alias("time_key"),
        F.when(h % 100 == 1, "Plantae ").when(h % 10 < 4, "Dinosauria").otherwise("Plantae").alias("dataset_type"),
        *[F.lit(1.5).alias(c) for c in ("max_ma", "min_ma", "mid_ma")])
    write_for_lookups(fact, f"{scratch_dir}/fact", group_rows=500)
    stored = spark.read.parquet(f"{scratch_dir}/fact")
    assert stored.columns == fact.columns and stored.exceptAll(fact).isEmpty() and stored.count() == 120_000
    for column, value in [("dataset_type", "Dinosauria"), *[(k, 17) for k in LOOKUP_KEYS]]:
        found = stored.where(F.col(column) == value)
        n = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
        assert n == fact.where(F.col(column) == value).count()
        assert read - n < (120_000 - n) / 2, (column, read, n)


def test_numbering_rows_in_file_order_does_not_shuffle_them(spark, scratch_dir):
    write_csv(spark.range(0, 1000, 1, 4).selectExpr("cast(id AS string) AS text"), f"{scratch_dir}/t", compression="gzip")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        rows = csv.in_file_order(read_text(spark, f"{scratch_dir}/t"), [F.col("text")], "n")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.n, r.text) for r in rows.collect()) == [(i + 1, str(i)) for i in range(1000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
