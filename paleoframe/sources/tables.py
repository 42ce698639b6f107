"""Reading the occurrence downloads and a star-schema warehouse stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paleoframe import schemas as S

RAW_TABLES = {S.DINOS: "dino_occurrences", S.PLANTS: "plant_occurrences"}
WAREHOUSE_PREFIX = "wh_"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Selects the declared columns by name, cast to their declared types; extra columns are
    ignored and a missing column is an error."""
    missing = [n for n, _ in columns if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    current = dict(df.dtypes)
    return df.select(*[
        F.col(n) if current[n] == t.simpleString() else F.col(n).cast(t).alias(n) for n, t in columns
    ])


def read_raw(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """One raw download ('dinos' or 'plants') with the 38 declared columns."""
    return conform(spark.read.parquet(table_path(data_dir, RAW_TABLES[dataset])), S.RAW_COLUMNS)


def read_raw_both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, S.DINOS), read_raw(spark, data_dir, S.PLANTS)


def raw_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw downloads stacked, with a leading `dataset` column ('dinos', 'plants')."""
    dinos, plants = read_raw_both(spark, data_dir)
    return stack_raw(dinos, plants)


def stack_raw(dinos: DataFrame, plants: DataFrame) -> DataFrame:
    return (
        dinos.select(F.lit(S.DINOS).alias("dataset"), "*")
        .unionByName(plants.select(F.lit(S.PLANTS).alias("dataset"), "*"))
    )


def read_warehouse(spark: SparkSession, data_dir: str, prefix: str = WAREHOUSE_PREFIX) -> dict[str, DataFrame]:
    """The five loaded star tables, keyed by their names without the prefix."""
    return {
        name: conform(spark.read.parquet(table_path(data_dir, prefix + name)), cols)
        for name, cols in S.STAR_TABLES.items()
    }


def read_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(data_dir, "label_map")),
        [("map_id", T.LongType()), ("column_name", T.StringType()),
         ("raw_label", T.StringType()), ("canonical_label", T.StringType())],
    )
