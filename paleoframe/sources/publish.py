"""Publishing a set of tables so that readers see the old set or the new set, never a mix.

Each run writes its tables under `<root>/run=<run_id>/<table>` and then appends one manifest
file listing them to `<root>/_manifest`. A table set becomes visible only when its manifest
rows exist, and those rows are written by a single task in one job, so they appear together.
The current set is the newest run in the manifest. Nothing is overwritten or deleted: earlier
runs stay in place until the owner of the folder retires them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paleoframe.session import new_run_id

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])

Writer = Callable[[DataFrame, str], None]


def parquet_writer(partition_by: list[str] | None = None, max_records_per_file: int | None = None) -> Writer:
    def write(df: DataFrame, path: str) -> None:
        w = df.write.mode("errorifexists")
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return write


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            writers: dict[str, Writer] | None = None, row_counts: dict[str, int] | None = None) -> str:
    """Writes every table of a new run, then commits the run with one manifest append.

    `row_counts` are recorded in the manifest when known; otherwise each table's rows are
    counted by an observation during its write, without a second pass. Returns the run id.
    """
    root = root.rstrip("/")
    run_id = new_run_id()
    writers = writers or {}
    rows = []
    for name, df in tables.items():
        path = f"{root}/run={run_id}/{name}"
        if row_counts and name in row_counts:
            writers.get(name, parquet_writer())(df, path)
            n = row_counts[name]
        else:
            seen = Observation(f"rows_{name}")
            writers.get(name, parquet_writer())(df.observe(seen, F.count(F.lit(1)).alias("n")), path)
            n = seen.get["n"]
        rows.append((run_id, name, path, int(n)))
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/{MANIFEST}"))
    return run_id


def manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST}")
    except AnalysisException:
        return None


def current_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> path of the newest committed run; empty when nothing was published."""
    m = manifest(spark, root)
    if m is None:
        return {}
    latest = m.agg(F.max("run_id").alias("run_id"))
    rows = m.join(latest, "run_id").select("table_name", "path").collect()
    return {r["table_name"]: r["path"] for r in rows}


def read_current(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    paths = current_paths(spark, root)
    if table_name not in paths:
        raise FileNotFoundError(f"no published table {table_name!r} under {root}")
    return spark.read.parquet(paths[table_name])
