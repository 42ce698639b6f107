"""Building blocks shared by the operators: intermediate tables, dense numbering in a given
order, two-level running sums and top-k per group.

None of them sorts or windows a whole unaggregated table in one task: numbering and running sums
split the ordered domain into blocks, total each block with a partial aggregate, and offset the
blocks with a window over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paleoframe.session import new_run_id, shared_dir

ColumnLike = str | Column


class IntermediateTables:
    """Tables written by `keep` that their maker deletes once nothing reads them any more."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """`materialize`, remembered for `delete`."""
        path = _new_table_path(df)
        df.write.mode("errorifexists").parquet(path)
        self._made.append((df, path))
        return df.sparkSession.read.parquet(path)

    def delete(self) -> None:
        """Deletes the tables written so far. DataFrames that read them cannot be used afterwards."""
        while self._made:
            df, path = self._made.pop()
            spark = df.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _new_table_path(df: DataFrame) -> str:
    return f"{shared_dir(df.sparkSession).rstrip('/')}/tables/{new_run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` once as a Parquet table in the shared checkpoint folder and reads it back.

    Used for intermediate tables that several branches of a plan consume: Spark does not reuse a
    subtree whose branches were pruned or filtered differently, so each branch would otherwise
    recompute it from the scan. The written table also cuts the lineage, so a lost executor
    re-reads these files instead of recomputing the aggregate. (An eager `checkpoint()` would
    compute its input twice: once to count it and once to write it.)
    """
    spark = df.sparkSession
    path = _new_table_path(df)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1.

    Spark plans `row_number() <= k` with a group limit before the shuffle, so each partition
    sends at most k rows per group; callers apply it to aggregated counts.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= F.lit(k)))


def order_blocks(df: DataFrame, position: Sequence[str], blocks: int | None = None, ties: Sequence[ColumnLike] = ()) -> DataFrame:
    """Adds `_blk`: rows of a lower block come first in the order of the columns `position`, and rows
    with equal positions share a block. `_row` numbers the rows of a block from 0, by `position`, then `ties`.

    There are `blocks` of them, or as many as the session's shuffle partitions. Their limits follow
    a sample of the rows, so they hold about equally many rows however crowded the positions are.
    The result is written once, so that a row keeps its block wherever it is read.
    """
    dealt = df.repartitionByRange(blocks, *position) if blocks else df.repartitionByRange(*position)
    placed = materialize(dealt.sortWithinPartitions(*position, *ties).withColumn("_id", F.monotonically_increasing_id()))
    # The upper bits of the id are the number of the task that wrote the row, the lower 33 count its rows.
    return placed.withColumns({"_blk": F.shiftright("_id", 33), "_row": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")


def dense_number(df: DataFrame, position: Sequence[str], ties: Sequence[ColumnLike], key: str,
                 blocks: int | None = None) -> DataFrame:
    """Numbers the rows of `df` 1..N without gaps, ordered by the columns `position`, then `ties`.

    Rows are counted per block (see `order_blocks`), blocks are offset by a running total over the
    small block table, and rows are numbered inside their block only, so no single task sorts the
    whole table. Rows are shuffled once. The numbering does not depend on where the blocks end, so reruns repeat it.
    """
    blocked = order_blocks(df, position, blocks, ties)
    sizes = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_blk_rows"))
    # One row per block: an unpartitioned window is cheap here.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", F.coalesce(F.sum("_blk_rows").over(before), F.lit(0)).alias("_blk_offset"))
    return (blocked.join(F.broadcast(offsets), "_blk")
            .withColumn(key, (F.col("_blk_offset") + F.col("_row") + 1).cast("bigint"))
            .drop("_blk", "_row", "_blk_offset"))


def running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], block: Column,
                weights: dict[str, ColumnLike]) -> DataFrame:
    """Adds one column per entry of `weights` (output name -> weight): the sum of that weight over
    rows of the same `keys` up to and including the row, in the order `order_by`, whose first
    element `block` must coarsen (rows of a lower block come first).

    A group holding a large share of the rows is spread over its blocks: each block is summed
    with a partial aggregate, offsets come from a window over those sums, and the per-row window
    only spans one block.
    """
    keys = list(keys)
    blocked = df.withColumn("_rs_blk", block)
    totals = blocked.groupBy(*keys, "_rs_blk").agg(
        *[F.sum(_c(w)).alias(f"_rs_tot_{o}") for o, w in weights.items()])
    earlier = Window.partitionBy(*keys).orderBy("_rs_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_rs_blk", *[
        F.coalesce(F.sum(f"_rs_tot_{o}").over(earlier), F.lit(0)).alias(f"_rs_off_{o}") for o in weights])
    upto = (Window.partitionBy(*keys, "_rs_blk").orderBy(*[_c(c) for c in order_by])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = blocked.join(offsets, [*keys, "_rs_blk"])
    out = out.select("*", *[(F.col(f"_rs_off_{o}") + F.sum(_c(w)).over(upto)).alias(o) for o, w in weights.items()])
    return out.drop("_rs_blk", *[f"_rs_off_{o}" for o in weights])


def separated_pairs(intervals: DataFrame, keys: Sequence[str], block_width: float = 1.0) -> DataFrame:
    """Per `keys`, weighted counts of interval pairs (x from side 0, y from side 1) lying apart,
    without forming any pair: `a_first` = pairs with x.hi <= y.lo, `b_first` = pairs with
    y.hi <= x.lo, and the side totals `wa`, `wb`.

    `intervals` holds (keys, side, lo, hi, w); a row with w = 0 takes no part. Interval ends
    and starts become events in one ordered list per key, ends before starts at equal values;
    the running weight of side-0 ends at each side-1 start counts its partners, and
    symmetrically. Both sides come from the same input, so it is computed once.
    """
    keys = list(keys)
    w = F.col("w").cast("bigint")
    zero = F.lit(0).cast("bigint")
    a, b = F.col("side") == 0, F.col("side") == 1
    on_a, on_b = F.when(a, w).otherwise(zero), F.when(b, w).otherwise(zero)
    event = F.explode(F.array(
        F.struct(F.col("hi").alias("_v"), F.lit(0).alias("_kind"), on_a.alias("_a_end"), on_b.alias("_b_end"),
                 zero.alias("_a_start"), zero.alias("_b_start")),
        F.struct(F.col("lo").alias("_v"), F.lit(1).alias("_kind"), zero.alias("_a_end"), zero.alias("_b_end"),
                 on_a.alias("_a_start"), on_b.alias("_b_start"))))
    events = intervals.select(*keys, event.alias("_e")).select(*keys, "_e.*")
    blk = F.floor(F.col("_v") / F.lit(block_width)).cast("bigint")
    summed = running_sum(events, keys, [blk, "_v", "_kind"], blk, {"_cum_a_end": "_a_end", "_cum_b_end": "_b_end"})
    return summed.groupBy(*keys).agg(
        F.sum(F.col("_b_start") * F.col("_cum_a_end")).alias("a_first"),
        F.sum(F.col("_a_start") * F.col("_cum_b_end")).alias("b_first"),
        F.sum("_a_start").alias("wa"), F.sum("_b_start").alias("wb"))


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str,
            cast: str | None = None) -> DataFrame:
    """Long form of `values`: one row per input row and value column (an Expand, no shuffle)."""
    cols = [F.col(f"`{v}`").cast(cast).alias(v) if cast else F.col(f"`{v}`") for v in values]
    wide = df.select(*ids, *cols)
    return wide.unpivot(list(ids), list(values), name_col, value_col)
