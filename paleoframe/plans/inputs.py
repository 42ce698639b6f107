"""Loading the inputs every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paleoframe.operators.clean import clean_occurrences
from paleoframe.sources.tables import raw_labelled, read_raw_both, read_warehouse


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw downloads stacked, labelled 'dinos' and 'plants'."""
    return raw_labelled(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occurrences of both downloads. Lazy: each report prunes it to the columns it reads
    and the filters reach the Parquet scan."""
    dinos, plants = read_raw_both(spark, data_dir)
    return clean_occurrences(dinos, plants)


def warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_warehouse(spark, data_dir)
