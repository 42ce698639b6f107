"""Jobs that write: the clean tables, the star-schema warehouse (full refresh or append) and
the report tables behind the charts and dashboard.

Shared intermediate results are written once as tables in the cluster's checkpoint folder
(`spark.checkpoint.dir`) and read back, which cuts their lineage; a lost executor then re-reads
those files instead of recomputing from the raw scan. Published tables never replace files
in place: each run writes a new folder and commits it with one manifest append (see
`paleoframe.sources.publish`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paleoframe import schemas as S
from paleoframe.operators import merge, repair
from paleoframe.operators import reports as R
from paleoframe.operators import star as ST
from paleoframe.operators import validate as V
from paleoframe.operators.clean import clean_dataset, clean_occurrences
from paleoframe.operators.common import materialize
from paleoframe.plans import inputs
from paleoframe.session import output_root
from paleoframe.sources import publish as PB
from paleoframe.sources.csv import read_clean_csv, write_csv
from paleoframe.sources.lookups import write_for_lookups
from paleoframe.sources.tables import read_raw_both

log = logging.getLogger("paleoframe")


# ---------------------------------------------------------------------------------------------
# Clean tables
# ---------------------------------------------------------------------------------------------


def write_clean_tables(spark: SparkSession, data_dir: str, root: str, csv: bool = False) -> dict[str, str]:
    """Cleans both downloads and publishes one clean table per dataset under `root`, replacing
    the previous pair for readers. With `csv`, headered CSV that keeps quotes, commas, line
    breaks and outer spaces intact is written instead of Parquet."""
    dinos, plants = read_raw_both(spark, data_dir)
    tables = {"dinos_clean": clean_dataset(dinos, S.DINOS), "plants_clean": clean_dataset(plants, S.PLANTS)}
    writers = {n: write_csv for n in tables} if csv else None
    counts = None
    if csv:
        counts = {n: df.count() for n, df in tables.items()}
    run_id = PB.publish(spark, root, tables, writers=writers, row_counts=counts)
    return {n: f"{root.rstrip('/')}/run={run_id}/{n}" for n in tables}


# ---------------------------------------------------------------------------------------------
# Star schema: full refresh
# ---------------------------------------------------------------------------------------------

REFRESH_SCHEMA = "table_name string, n_rows bigint, violations bigint, written boolean"


def fact_writer() -> PB.Writer:
    """The fact table is stored split by dataset_type and sorted by its time key inside each
    file, so dataset filters prune folders and time filters skip row groups."""
    def write(df: DataFrame, path: str) -> None:
        (df.repartitionByRange("dataset_type", "time_key", "occurrence_no").sortWithinPartitions("dataset_type", "time_key")
         .write.mode("errorifexists").partitionBy("dataset_type").parquet(path))
    return write


def refresh_star(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Builds the five star tables, validates all of them, and publishes them together only
    when no row breaks a rule. Returns (table_name, n_rows, violations, written)."""
    built = ST.build_star(clean)
    # The numbered dimensions already read a written table; the fact and the collection
    # dimension are written once here so that validation and publishing share them.
    star = {name: materialize(df) if name in ("fact_occurrence", "dim_collection") else df
            for name, df in built.items()}
    summary = {r["table_name"]: r for r in V.rows_breaking_rules(star).collect()}
    written = all(r["violations"] == 0 for r in summary.values())
    if written:
        PB.publish(spark, root, {n: star[n] for n in S.STAR_LOAD_ORDER},
                   writers={"fact_occurrence": fact_writer()},
                   row_counts={n: summary[n]["n_rows"] for n in summary})
        for n in S.STAR_LOAD_ORDER:
            log.info("%s: %d rows loaded", n, summary[n]["n_rows"])
    else:
        log.warning("star schema not written: %s",
                    {n: r["violations"] for n, r in summary.items() if r["violations"]})
    rows = [(n, summary[n]["n_rows"], summary[n]["violations"], written) for n in S.STAR_LOAD_ORDER]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def star_full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh of the warehouse under `root` (default: `<output dir>/warehouse`)."""
    root = root or f"{output_root(spark)}/warehouse"
    return refresh_star(spark, inputs.clean(spark, data_dir), root)


# ---------------------------------------------------------------------------------------------
# Star schema: append load
# ---------------------------------------------------------------------------------------------

APPEND_SCHEMA = "table_name string, n_before bigint, n_appended bigint, n_after bigint"
AGE_COLUMNS = ["max_ma", "min_ma", "mid_ma"]
COORD_COLUMNS = ["lat", "lng"]


def _read_or_create(spark: SparkSession, path: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        spark.createDataFrame([], S.star_schema(table)).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def conform_for_append(new: DataFrame, table: str, target: T.StructType) -> DataFrame:
    """Rows shaped for an existing table: columns matched by name and cast to its types, omitted
    columns given their defaults, ages rounded to 2 decimals and coordinates to 6 (half away
    from zero), as the relational targets store them."""
    defaults = S.COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in target.fields:
        name = field.name
        if name in new.columns:
            c = F.col(f"`{name}`")
            if name in AGE_COLUMNS:
                c = F.round(c, S.AGE_PRECISION[1])
            elif name in COORD_COLUMNS:
                c = F.round(c, S.COORD_PRECISION[1])
        else:
            c = F.lit(defaults.get(name))
        cols.append(c.cast(field.dataType).alias(name))
    return new.select(*cols)


def append_star(spark: SparkSession, star: dict[str, DataFrame], root: str, batch_rows: int = 1000) -> DataFrame:
    """Appends the new star tables to the warehouse tables under `root` (one Parquet folder per
    table), dimensions before the fact. Missing tables are created with their declared types;
    existing rows are never touched, and no key is compared, so keys may collide. Row
    groups hold at most `batch_rows` rows, the batch size of the database load. The appended rows are counted
    while they are written. Returns row counts."""
    root = root.rstrip("/")
    out = []
    for name in S.STAR_LOAD_ORDER:
        path = f"{root}/{name}"
        existing = _read_or_create(spark, path, name)
        before = existing.count()
        seen = Observation(f"appended_{name}")
        rows = conform_for_append(star[name], name, existing.schema).observe(seen, F.count(F.lit(1)).alias("n"))
        rows.write.mode("append").option("parquet.block.row.count.limit", batch_rows).parquet(path)
        appended = seen.get["n"]
        after = before + appended
        log.info("%s: %d rows appended, %d in table", name, appended, after)
        out.append((name, before, appended, after))
    order = {n: i for i, n in enumerate(S.STAR_REPORT_ORDER)}
    out.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(out, APPEND_SCHEMA)


def star_append_load(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Appends newly built star tables to an existing warehouse, dimensions first, in batches of 1,000 rows."""
    return append_star(spark, ST.build_star(inputs.clean(spark, data_dir)), root)


# ---------------------------------------------------------------------------------------------
# Star schema: keyed merge and repair
# ---------------------------------------------------------------------------------------------


def publish_star(spark: SparkSession, root: str, tables: dict[str, DataFrame], writers: dict[str, PB.Writer] | None = None) -> DataFrame:
    """Publishes star tables (and any others) together, logs their row counts and returns the stored
    fact table."""
    run_id = PB.publish(spark, root, tables, writers)
    stored = {r["table_name"]: r for r in PB.manifest(spark, root).where(F.col("run_id") == run_id).collect()}
    for name, r in stored.items():
        log.info("%s: %d rows stored", name, r["n_rows"])
    return spark.read.parquet(stored["fact_occurrence"]["path"]).select(*S.star_columns("fact_occurrence"))


def merge_download(spark: SparkSession, warehouse: dict[str, DataFrame], dinos: DataFrame, plants: DataFrame, root: str) -> DataFrame:
    """Merges a raw download into the tables of `warehouse` and publishes all five under `root`.

    The given tables are only read. Returns the merged fact table.
    """
    merged = merge.merge_star(warehouse, clean_occurrences(dinos, plants, keep=["modified"]))
    return publish_star(spark, root, {name: merged[name] for name in S.STAR_LOAD_ORDER})


def star_merge_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges the raw downloads into the loaded warehouse: known occurrences replaced, known keys reused."""
    return merge_download(spark, inputs.warehouse(spark, data_dir), *read_raw_both(spark, data_dir), root or f"{output_root(spark)}/merged")


def load_clean_csv(spark: SparkSession, dinos_path: str, plants_path: str, root: str) -> DataFrame:
    """Builds the five star tables from clean CSV files in any order and publishes them under `root`.

    File order decides, dinosaurs before plants: a collection's first row gives its formation and group,
    and keys follow each tuple's first appearance. Returns the fact table, repeated rows kept.
    """
    rows = read_clean_csv(spark, dinos_path, plants_path, position="_position")
    in_order = rows.drop("occurrence_no").withColumnRenamed("_position", "occurrence_no")
    dims = ST.numbered_dimensions(in_order)
    star = {"dim_collection": ST.dim_collection(in_order), **dims,
            "fact_occurrence": ST.fact_occurrence(rows, dims["dim_taxon"], dims["dim_location"], dims["dim_time"])}
    return publish_star(spark, root, {name: star[name] for name in S.STAR_LOAD_ORDER})


def fact_lookup_layout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores a loaded warehouse's fact table so that lookups by any one key read little of it."""
    return publish_star(spark, root or f"{output_root(spark)}/lookups", {"fact_occurrence": inputs.warehouse(spark, data_dir)["fact_occurrence"]},
                        {"fact_occurrence": write_for_lookups})


def warehouse_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repairs a loaded warehouse so that every rule holds, and publishes its five tables together with
    the rows set aside (`rejected_<table>`). Returns the repaired fact table."""
    good, bad = repair.repair_star(inputs.warehouse(spark, data_dir))
    tables = {name: good[name] for name in S.STAR_LOAD_ORDER} | {f"rejected_{name}": bad[name] for name in S.STAR_LOAD_ORDER}
    return publish_star(spark, root or f"{output_root(spark)}/repaired", tables)


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

REPORTS = {
    "occurrences_by_period": R.occurrences_by_period,
    "occurrence_timeline": R.occurrence_timeline,
    "genus_diversity": R.genus_diversity,
    "phylum_composition": R.phylum_composition,
    "top_countries_per_dataset": R.top_countries_per_dataset,
    "map_points": R.map_points,
    "dashboard_kpis": R.dashboard_kpis,
    "map_density": R.map_density,
    "compare_datasets": R.compare_datasets,
    "top_taxa": R.top_taxa,
    "missing_coords_breakdown": R.missing_coords_breakdown,
    "copresence_cells": R.copresence_cells,
    "copresence_age_overlap": R.copresence_age_overlap,
    "copresence_age_overlap_by_period": R.copresence_age_overlap_by_period,
    "copresence_by_country": R.copresence_by_country,
    "shared_sites": R.shared_sites,
    "diversity_trend": R.diversity_trend,
    "taxon_geographic_range": R.taxon_geographic_range,
    "peak_biodiversity": R.peak_biodiversity,
    "diversity_by_cell_period": R.diversity_by_cell_period,
    "genus_stratigraphic_range": R.genus_stratigraphic_range,
    "range_through_diversity": R.range_through_diversity,
}


def refresh_reports(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Computes every report from the clean rows and publishes them together. Each report
    reads only the raw columns it needs, with the cleaning filters pushed to the scan, which
    costs less than writing a full copy of the clean table first. Returns
    (report_name, n_rows, path)."""
    tables = {name: fn(clean) for name, fn in REPORTS.items()}
    run_id = PB.publish(spark, root, tables)
    m = PB.manifest(spark, root)
    return (m.where(F.col("run_id") == run_id)
            .select(F.col("table_name").alias("report_name"), "n_rows", "path"))


def report_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recomputes and publishes every table behind the charts and dashboard."""
    root = root or f"{output_root(spark)}/reports"
    return refresh_reports(spark, inputs.clean(spark, data_dir), root)


def _star_full_refresh_sql() -> str:
    built = {"fact_occurrence": ST.FACT_OCCURRENCE_SQL, "dim_taxon": ST.DIM_TAXON_SQL,
             "dim_location": ST.DIM_LOCATION_SQL, "dim_time": ST.DIM_TIME_SQL,
             "dim_collection": ST.DIM_COLLECTION_SQL}
    ctes = ",\n".join(f"b_{n} AS ({sql})" for n, sql in built.items())
    checks = V.rows_breaking_rules_sql({n: f"b_{n}" for n in built})
    return (f"WITH {ctes},\nr AS ({checks})\n"
            "SELECT table_name, n_rows, violations, (max(violations) OVER () = 0) AS written FROM r")


# Equivalent DuckDB SQL for the summary `star_full_refresh` returns, over the raw tables.
STAR_FULL_REFRESH_SQL = _star_full_refresh_sql()
