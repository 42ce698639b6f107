"""Star-schema jobs: building the five tables from clean occurrences, and checking a loaded
warehouse (the `wh_` tables of a data folder). Each takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paleoframe.operators import dashboard
from paleoframe.operators import star as ST
from paleoframe.operators import validate as V
from paleoframe.plans import inputs


def dim_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection dimension: formation and group of each collection's first clean row."""
    return ST.dim_collection(inputs.clean(spark, data_dir))


def dim_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon dimension: distinct taxonomy tuples with dense keys in order of first appearance."""
    return ST.dim_taxon(inputs.clean(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: distinct place tuples (null coordinates included) with dense keys."""
    return ST.dim_location(inputs.clean(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: distinct interval and period tuples with dense keys."""
    return ST.dim_time(inputs.clean(spark, data_dir))


def fact_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table: one row per clean occurrence with its collection and surrogate keys."""
    return ST.build_star(inputs.clean(spark, data_dir))["fact_occurrence"]


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with ages as decimal(7,2), as relational targets store them."""
    return ST.typed_fact(fact_occurrence(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that differ when the built star is joined back and compared with the clean rows."""
    return ST.reconcile(inputs.clean(spark, data_dir))


def collection_formation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections whose clean rows disagree on formation or group, with the kept values."""
    return ST.collection_conflicts(inputs.clean(spark, data_dir))


def star_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """A loaded warehouse's fact joined to its four dimensions into one wide table."""
    wh = inputs.warehouse(spark, data_dir)
    return ST.denormalize(wh["fact_occurrence"], wh["dim_taxon"], wh["dim_location"], wh["dim_time"],
                          wh["dim_collection"])


def warehouse_dashboard(spark: SparkSession, data_dir: str, periods: Sequence[str] = (), datasets: Sequence[str] = (),
                        countries: Sequence[str] = ()) -> DataFrame:
    """Every dashboard panel from a loaded warehouse, for the chosen periods, datasets and countries."""
    return dashboard.dashboard_panels(dashboard.restrict(star_denormalize(spark, data_dir), periods, datasets, countries))


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each key, reference, not-null, domain and width rule of a loaded warehouse."""
    return V.validate(inputs.warehouse(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of a loaded warehouse that are null or stored more than once."""
    return V.primary_key_violations(inputs.warehouse(spark, data_dir))


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of a loaded warehouse whose keys point to no dimension row."""
    return V.orphan_foreign_keys(inputs.warehouse(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns of a loaded warehouse."""
    return V.not_null_violations(inputs.warehouse(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of a loaded warehouse outside the dataset and period domains."""
    return V.domain_violations(inputs.warehouse(spark, data_dir))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of a loaded warehouse too long or too large for the declared widths."""
    return V.width_violations(inputs.warehouse(spark, data_dir))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each table of a loaded warehouse."""
    return V.row_counts(inputs.warehouse(spark, data_dir))
