"""Profiling jobs over the raw downloads in a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paleoframe import schemas as S
from paleoframe.operators import clean as C
from paleoframe.operators import profile as P
from paleoframe.plans import inputs
from paleoframe.sources.tables import read_label_map, read_raw, read_raw_both


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of both downloads, raw and after cleaning."""
    return P.table_shape(inputs.raw(spark, data_dir), inputs.clean(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column of each download: nulls and their share, placeholders counted as missing, distinct values and stored type."""
    return P.profile_columns(inputs.raw(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns holding nulls, with their unrounded null share, ranked highest first per download."""
    return P.null_report(inputs.raw(spark, data_dir))


def effective_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each taxonomy column before and after counting NO_..._SPECIFIED placeholders as missing."""
    return P.effective_missing(inputs.raw(spark, data_dir))


def missing_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most rows missing each place or rock-unit column, per download."""
    return P.missing_by_group(inputs.raw(spark, data_dir))


def missing_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, rows missing a place or rock-unit column against all its rows and all missing rows."""
    return P.missing_vs_baseline(inputs.raw(spark, data_dir))


def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of place, rock-unit and taxonomy columns: rows with the first null, and with both null."""
    return P.co_missingness(inputs.raw(spark, data_dir))


def coordinate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying both coordinates and their share, per download."""
    return P.coordinate_coverage(inputs.raw(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows per download (nulls and NaN compare equal)."""
    return P.duplicate_row_count(inputs.raw(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether occurrence_no identifies rows in each download and across both."""
    return P.key_uniqueness(inputs.raw(spark, data_dir))


def compare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column sets of the two downloads side by side, with each side's non-null count."""
    from paleoframe.sources.tables import RAW_TABLES, table_path

    dinos = spark.read.parquet(table_path(data_dir, RAW_TABLES[S.DINOS]))
    plants = spark.read.parquet(table_path(data_dir, RAW_TABLES[S.PLANTS]))
    return P.compare_columns(dinos, plants)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-null value of the main categorical columns, per download."""
    return P.value_counts(inputs.raw(spark, data_dir))


def value_counts_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each taxonomy column with null as a value, exposing placeholders."""
    return P.value_counts_with_nulls(inputs.raw(spark, data_dir))


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent countries, intervals, formations, classes and phyla per download."""
    return P.top_k_values(inputs.raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of ages and coordinates per download."""
    return P.describe_numeric(inputs.raw(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from a bounded-memory sketch, for very large inputs."""
    return P.approx_describe_numeric(inputs.raw(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of max_ma over each download's own age range, empty bins included."""
    return P.age_histogram(inputs.raw(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of raw dinosaur rows whose class is Aves."""
    return P.category_share(read_raw(spark, data_dir, S.DINOS))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering, leaving and removed by each cleaning filter, per download."""
    return P.cleaning_funnel(inputs.raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each download in occurrence order."""
    return P.preview_rows(inputs.raw(spark, data_dir))


def rows_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a country code (which cleaning drops), with name and coordinates."""
    return P.rows_missing_value(inputs.raw(spark, data_dir), "cc")


def rows_below_threshold(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Ten suspect plant rows whose youngest age is below the threshold (10 Ma by default)."""
    return P.rows_below_threshold(read_raw(spark, data_dir, S.PLANTS), threshold)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each download with exact duplicate rows removed."""
    return C.drop_duplicate_rows(inputs.raw(spark, data_dir))


def placeholder_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy columns of the raw rows with NO_..._SPECIFIED placeholders turned into nulls."""
    dinos, plants = read_raw_both(spark, data_dir)
    return C.placeholder_to_null(dinos, S.DINOS).unionByName(C.placeholder_to_null(plants, S.PLANTS))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, state, formation, genus and family labels trimmed and corrected with the curated label map."""
    return C.normalize_labels(inputs.raw(spark, data_dir), read_label_map(spark, data_dir))
