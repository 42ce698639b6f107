"""Connected components of a link table by joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paleoframe.operators.common import materialize


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The smallest node that links lead to, for every node of `links` (columns a and b, no nulls).

    Links are rewired in turns: every node hands its larger neighbours to its smallest one, then its
    smaller neighbours, until each component is a star around its smallest node. That takes a number
    of turns that grows with the logarithm of a component's size. Each turn's links are written by
    `keep`, so no turn repeats those before it. Returns node and root.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _digest(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = keep(links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("_"))
            .select("_.a", "_.b").where("a <> b").distinct())
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def attach(rows: DataFrame, values: DataFrame, key: str, dealt_by: str, parts: int = 64) -> DataFrame:
    """`rows` joined with `values`, which has one row for each of their keys (no nulls).

    The rows of a frequent key are dealt into `parts` by another column, and every part gets the key's
    values by itself, so they do not all meet in one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(dealt_by), F.lit(parts)))
    return dealt.join(dealt.select(key, "_part").distinct().join(values, key), [key, "_part"]).drop("_part")
