"""Reports that grow load by load, without reading earlier loads again.

Each load leaves a few rows of mergeable state: row counts and distinct-count sketches per dataset and
period. The figures as they stood after any load are merged from the states up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import is_known
from paleoframe.sources import publish as PB

#: Sketches of 2 to this power counters: the standard error is below 1 %.
SKETCH_BITS = 14
GROUPS = ["dataset_type", "period_group"]
ESTIMATES = ["n_genera_est", "n_collections_est", "n_countries_est"]
#: Where a load without a year stands: before all others.
OLDEST = -1


def load_state(clean: DataFrame) -> DataFrame:
    """Row count and sketches of the clean rows of one load, per dataset and period."""
    counted = [F.when(is_known("genus"), F.col("genus")), F.col("collection_no"), F.col("cc")]
    return clean.groupBy(*GROUPS).agg(F.count("*").alias("n_rows"), *[
        F.hll_sketch_agg(c, SKETCH_BITS).alias(name) for name, c in zip(ESTIMATES, counted, strict=True)])


def record_load(spark: SparkSession, root: str, load_year: int | None, clean: DataFrame) -> None:
    """Stores the state of a load under `root`. Recording a load again replaces its earlier state."""
    at = OLDEST if load_year is None else load_year
    PB.publish(spark, root, {f"load={at}": load_state(clean).withColumn("at", F.lit(at).cast("long")).coalesce(1)})


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """The figures after every load that had rows: load_year, dataset and period, rows, and estimates of
    distinct known genera, collections and countries. All datasets and periods are present."""
    newest = PB.manifest(spark, root).groupBy("table_name").agg(F.max(F.struct("run_id", "path")).alias("_n")).select("_n.path").collect()
    states = spark.read.parquet(*[r.path for r in newest])
    loads = F.array(*[F.lit(r["at"]) for r in states.select("at").distinct().orderBy("at").collect()])
    # A load counts for itself and all later ones; there are only a few rows per load.
    upto = states.withColumn("upto", F.explode(F.filter(loads, lambda load: load >= F.col("at")))).groupBy("upto", *GROUPS).agg(
        F.sum("n_rows").alias("n_rows"), *[F.hll_union_agg(c).alias(c) for c in ESTIMATES])

    def each(values: list[str]) -> Column:
        return F.explode(F.array(*[F.lit(v) for v in values]))

    domain = spark.range(1).select(F.explode(loads).alias("upto")).withColumn(GROUPS[0], each(S.DATASET_TYPES)).withColumn(GROUPS[1], each(S.PERIODS))
    return domain.join(upto, ["upto", *GROUPS], "left").select(
        F.when(F.col("upto") != OLDEST, F.col("upto")).alias("load_year"), *GROUPS, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        *[F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in ESTIMATES])
