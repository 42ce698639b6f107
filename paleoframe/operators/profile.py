"""Profiling the raw downloads: shapes, missing values, duplicates, frequencies and statistics.

Inputs are the raw rows of both downloads stacked with a `dataset` column ('dinos', 'plants'),
so each profile is one job over both. Column-wise profiles compute every column in a single
aggregate and then turn the one wide row per dataset into long rows; they never rescan the data
per column. In double columns NaN counts as missing throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paleoframe import schemas as S
from paleoframe.functions import is_placeholder, nan_to_null, round_half_even, safe_share
from paleoframe.operators.clean import CLEAN_OCCURRENCES_SQL, cleaning_steps
from paleoframe.operators.common import materialize, running_sum, top_k, unpivot

DATASETS = [S.DINOS, S.PLANTS]


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if _is_double(df, name) else c.isNull()


def _present(df: DataFrame, name: str) -> Column:
    return ~_missing(df, name)


def dataset_domain(df: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """The dataset labels as a one-column table, so that empty datasets still get rows."""
    return df.sparkSession.createDataFrame([(d,) for d in datasets], "dataset string")


def _column_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return dataset_domain(df).select("dataset", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def _wide_to_long(wide: DataFrame, ids: Sequence[str], columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turns per-column aggregates named `<column>__<field>` into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{f}`").cast(t).alias(f) for f, t in fields.items()])
        for c in columns
    ]
    return wide.select(*ids, F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------------------------
# Shapes
# ---------------------------------------------------------------------------------------------


def table_shape(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows and columns of each download, raw and clean."""
    raw_cols = len(raw.columns) - 1
    clean_cols = len(clean.columns)
    to_dataset = F.when(F.col("dataset_type") == F.lit(S.DINOSAURIA), F.lit(S.DINOS)).otherwise(F.lit(S.PLANTS))
    raw_n = raw.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("layer", F.lit("raw"))
    clean_n = (clean.groupBy(to_dataset.alias("dataset")).agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("layer", F.lit("clean")))
    counts = raw_n.unionByName(clean_n)
    domain = dataset_domain(raw).select("dataset", F.explode(F.array(F.lit("raw"), F.lit("clean"))).alias("layer"))
    return (domain.join(counts, ["dataset", "layer"], "left")
            .select("dataset", "layer", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.when(F.col("layer") == "raw", F.lit(raw_cols)).otherwise(F.lit(clean_cols))
                    .cast("bigint").alias("n_columns")))


# ---------------------------------------------------------------------------------------------
# Missing values
# ---------------------------------------------------------------------------------------------


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per dataset and raw column: rows, nulls, placeholders counted as missing, distinct values
    and the stored type.

    Every column is turned into (dataset, column_name, value text) rows and reduced twice:
    first to distinct values with their counts (a partial aggregate, so common values cost one
    row per task), then to one row per column. Doubles are written as text after adding 0.0, so
    -0.0 and 0.0 count as one value; NaN counts as missing.
    """
    columns = [c for c in raw.columns if c != "dataset"]
    types = dict(raw.dtypes)

    def as_text(c: str) -> Column:
        col = F.col(f"`{c}`")
        if _is_double(raw, c):
            col = F.when(~F.isnan(col), col + F.lit(0.0))
        elif types[c] == "timestamp":  # local time is the same for two instants when clocks go back
            col = F.unix_micros(col)
        return col.cast("string")

    long = raw.select("dataset", *[as_text(c).alias(c) for c in columns]).unpivot(
        ["dataset"], columns, "column_name", "value")
    per_value = long.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin([c for c in columns if types[c] == "string"])
    missing = F.col("value").isNull()
    effective = missing | (is_text & is_placeholder("value"))
    per_column = per_value.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(effective, F.col("n"))), F.lit(0)).alias("effective_missing"),
        F.count("value").alias("distinct_values"))
    per_column = _column_domain(raw, columns).join(per_column, ["dataset", "column_name"], "left").na.fill(0)
    type_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return per_column.select(
        "dataset", "column_name", F.col("n_rows").cast("bigint").alias("n_rows"), F.col("nulls").cast("bigint").alias("nulls"),
        round_half_even(safe_share(F.col("nulls") * 100, "n_rows")).alias("null_pct"),
        F.col("effective_missing").cast("bigint").alias("effective_missing"),
        round_half_even(safe_share(F.col("effective_missing") * 100, "n_rows")).alias("effective_pct"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        type_of[F.col("column_name")].alias("data_type"),
    )


def null_counts(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(dataset, column_name, n_rows, nulls) for the given raw columns, in one aggregate."""
    columns = list(columns or [c for c in raw.columns if c != "dataset"])
    wide = raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_missing(raw, c)).alias(f"{c}__nulls") for c in columns])
    return _wide_to_long(wide, ["dataset", "n_rows"], columns, {"nulls": "bigint"})


def null_report(raw: DataFrame) -> DataFrame:
    """Columns holding nulls, with their unrounded null share, ranked highest first per dataset."""
    counts = null_counts(raw).where(F.col("nulls") > 0)
    pct = counts.select("dataset", "column_name", safe_share(F.col("nulls") * 100, "n_rows").alias("null_pct"))
    order = Window.partitionBy("dataset").orderBy(F.desc("null_pct"), F.asc("column_name"))
    return pct.withColumn("rank", F.row_number().over(order).cast("bigint"))


def effective_missing(raw: DataFrame, columns: Sequence[str] = S.TAXONOMY_COLUMNS) -> DataFrame:
    """Null share and null-or-placeholder share of the taxonomy columns, unrounded."""
    wide = raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulls") for c in columns],
        *[F.count_if(F.col(f"`{c}`").isNull() | is_placeholder(F.col(f"`{c}`"))).alias(f"{c}__eff") for c in columns])
    wide = dataset_domain(raw).join(wide, "dataset", "left")
    long = _wide_to_long(wide, ["dataset", "n_rows"], columns, {"nulls": "bigint", "eff": "bigint"})
    return long.select("dataset", "column_name",
                       safe_share(F.col("nulls") * 100, "n_rows").alias("null_pct"),
                       safe_share(F.col("eff") * 100, "n_rows").alias("effective_pct"))


PLACE_COLUMNS = ["state", "county", "formation", "geological_group", "member"]


def missing_per_country(raw: DataFrame, columns: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """(dataset, column_name, cc, n_rows, n_missing) over rows with a country code."""
    wide = (raw.where(F.col("cc").isNotNull()).groupBy("dataset", "cc")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__n_missing") for c in columns]))
    return _wide_to_long(wide, ["dataset", "cc", "n_rows"], columns, {"n_missing": "bigint"})


def missing_by_group(raw: DataFrame, k: int = 10, columns: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """The k countries with most rows missing each column, per dataset."""
    counts = missing_per_country(raw, columns).where(F.col("n_missing") > 0)
    ranked = top_k(counts, ["dataset", "column_name"], [F.desc("n_missing"), F.asc("cc")], k)
    return ranked.select("dataset", "column_name", "rank", "cc", "n_missing")


def missing_vs_baseline(raw: DataFrame, columns: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """Each country's rows missing a column against all its rows and all missing rows."""
    from pyspark.sql import Window

    counts = missing_per_country(raw, columns)
    total_missing = F.sum("n_missing").over(Window.partitionBy("dataset", "column_name"))
    return counts.select(
        "dataset", "column_name", "cc", F.col("n_rows").cast("bigint").alias("n_rows"), "n_missing",
        safe_share("n_missing", "n_rows").alias("missing_share"),
        safe_share("n_missing", total_missing).alias("share_of_missing"))


CO_MISSING_COLUMNS = ["state", "county", "formation", "geological_group", "member", "order", "family", "genus"]


def co_missingness(raw: DataFrame, columns: Sequence[str] = CO_MISSING_COLUMNS) -> DataFrame:
    """For every ordered pair of columns: rows with the first null, and with both null."""
    null = {c: F.col(f"`{c}`").isNull() for c in columns}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    wide = raw.groupBy("dataset").agg(
        *[F.count_if(null[c]).alias(f"n__{c}") for c in columns],
        *[F.count_if(null[a] & null[b]).alias(f"b__{a}__{b}") for a, b in pairs])
    wide = dataset_domain(raw).join(wide, "dataset", "left").na.fill(0)
    entries = []
    for a, b in pairs:
        both = F.col(f"`b__{a}__{b}`")
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.col(f"`n__{a}`").alias("n_a_null"), both.alias("n_both_null")))
        entries.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"),
                                F.col(f"`n__{b}`").alias("n_a_null"), both.alias("n_both_null")))
    return wide.select("dataset", F.inline(F.array(*entries)))


def coordinate_coverage(raw: DataFrame) -> DataFrame:
    """Rows carrying both coordinates, with no range test."""
    both = _present(raw, "lat") & _present(raw, "lng")
    counts = raw.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(both).alias("n_with_coords"))
    return (dataset_domain(raw).join(counts, "dataset", "left")
            .select("dataset", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_with_coords", F.lit(0)).cast("bigint").alias("n_with_coords"),
                    safe_share("n_with_coords", "n_rows").alias("share")))


def rows_missing_value(raw: DataFrame, column: str = "cc",
                       keep: Sequence[str] = ("dataset", "occurrence_no", "accepted_name", "lat", "lng")) -> DataFrame:
    return raw.where(F.col(f"`{column}`").isNull()).select(*keep)


# ---------------------------------------------------------------------------------------------
# Duplicates and keys
# ---------------------------------------------------------------------------------------------


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Surplus copies of whole rows; nulls equal nulls and NaN equals NaN. Copies are merged by
    a partial aggregate before the shuffle, so a heavily copied row stays cheap."""
    groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per = groups.groupBy("dataset").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (dataset_domain(raw).join(per, "dataset", "left")
            .select("dataset", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
            .withColumn("duplicates", F.col("n_rows") - F.col("n_distinct")))


def key_uniqueness(raw: DataFrame, key: str = "occurrence_no") -> DataFrame:
    """Whether `key` identifies rows in each download and across both, from one aggregate per key
    value (so the stacked 'both' count needs no second pass)."""
    per_key = raw.groupBy(key).agg(
        F.count_if(F.col("dataset") == S.DINOS).alias("_d"), F.count_if(F.col("dataset") == S.PLANTS).alias("_p"))
    ids = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_d") > 0)).alias("d_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("_p") > 0)).alias("p_ids"),
        F.count_if(F.col(key).isNotNull()).alias("b_ids"),
        F.sum(F.when(F.col(key).isNull(), F.col("_d"))).alias("d_null"),
        F.sum(F.when(F.col(key).isNull(), F.col("_p"))).alias("p_null"),
        F.sum("_d").alias("d_rows"), F.sum("_p").alias("p_rows"))
    entries = [
        F.struct(F.lit(S.DINOS).alias("dataset"), F.col("d_rows").alias("n_rows"),
                 F.col("d_ids").alias("n_distinct_ids"), F.col("d_null").alias("n_null_ids")),
        F.struct(F.lit(S.PLANTS).alias("dataset"), F.col("p_rows").alias("n_rows"),
                 F.col("p_ids").alias("n_distinct_ids"), F.col("p_null").alias("n_null_ids")),
        F.struct(F.lit("both").alias("dataset"), (F.col("d_rows") + F.col("p_rows")).alias("n_rows"),
                 F.col("b_ids").alias("n_distinct_ids"), (F.col("d_null") + F.col("p_null")).alias("n_null_ids")),
    ]
    out = ids.select(F.inline(F.array(*entries)))
    return out.select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_distinct_ids", "n_null_ids"]],
    ).withColumn("is_unique", F.col("n_distinct_ids") == F.col("n_rows"))


def compare_columns(dinos: DataFrame, plants: DataFrame) -> DataFrame:
    """Columns of both downloads side by side with each side's non-null count."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        cols = df.columns
        wide = df.agg(*[F.count_if(_present(df, c)).alias(c) for c in cols])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(f"{tag}_non_null"))
                   for c in cols]
        return wide.select(F.inline(F.array(*entries))).withColumn(f"in_{tag}", F.lit(True))

    joined = side(dinos, S.DINOS).join(side(plants, S.PLANTS), "column_name", "full_outer")
    return joined.select(
        "column_name",
        F.coalesce("in_dinos", F.lit(False)).alias("in_dinos"),
        F.coalesce("in_plants", F.lit(False)).alias("in_plants"),
        "dinos_non_null", "plants_non_null")


# ---------------------------------------------------------------------------------------------
# Frequencies
# ---------------------------------------------------------------------------------------------

VALUE_COUNT_COLUMNS = ["cc", "state", "early_interval", "accepted_rank", "phylum", "class", "order",
                       "family", "genus", "formation"]
TOP_K_COLUMNS = ["cc", "early_interval", "formation", "class", "phylum"]


def value_frequencies(raw: DataFrame, columns: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """(dataset, column_name, value, n) for the given text columns, one aggregate for all."""
    long = unpivot(raw, ["dataset"], columns, "column_name", "value", cast="string")
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_counts(raw: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    return value_frequencies(raw, columns)


def top_k_values(raw: DataFrame, k: int = 10, columns: Sequence[str] = TOP_K_COLUMNS) -> DataFrame:
    ranked = top_k(value_frequencies(raw, columns), ["dataset", "column_name"], [F.desc("n"), F.asc("value")], k)
    return ranked.select("dataset", "column_name", "rank", "value", "n")


def value_counts_with_nulls(raw: DataFrame, k: int = 10, columns: Sequence[str] = S.TAXONOMY_COLUMNS) -> DataFrame:
    """Top k values per column with null as one more value, ranked after equal counts."""
    freq = value_frequencies(raw, columns, keep_nulls=True)
    ranked = top_k(freq, ["dataset", "column_name"], [F.desc("n"), F.asc_nulls_last("value")], k)
    return ranked.select("dataset", "column_name", "rank", "value", "n")


def category_share(raw: DataFrame, column: str = "class", value: str = S.EXCLUDED_DINO_CLASS) -> DataFrame:
    agg = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(f"`{column}`") == F.lit(value)).alias("n_match"))
    return agg.select(F.col("n_rows").cast("bigint"), F.col("n_match").cast("bigint"),
                      safe_share("n_match", "n_rows").alias("share"))


# ---------------------------------------------------------------------------------------------
# Numeric summaries
# ---------------------------------------------------------------------------------------------

NUMERIC_COLUMNS = ["max_ma", "min_ma", "lat", "lng"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def numeric_values(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(dataset, column_name, value) over non-null, non-NaN values."""
    long = unpivot(raw.select("dataset", *[nan_to_null(c).alias(c) for c in columns]),
                   ["dataset"], columns, "column_name", "value")
    return long.where(F.col("value").isNotNull())


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def exact_quantiles(values: DataFrame, keys: Sequence[str], quantiles: dict[str, float] = QUARTILES,
                    block_width: float = 1.0) -> DataFrame:
    """Linearly interpolated quantiles (position q * (n - 1) from 0) per group, computed exactly
    without gathering a group's values in one task.

    Values are reduced to distinct values with counts, each value's cumulative count comes from
    a blocked running sum, and the two order statistics around each position are found by a
    join against the handful of wanted ranks per group.
    """
    keys = list(keys)
    distinct = materialize(values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_cnt")))
    blk = F.floor(F.col("value") / F.lit(block_width)).cast("bigint")
    ranked = running_sum(distinct, keys, [blk, "value"], blk, {"_cum": "_cnt"})
    sizes = distinct.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    wanted = sizes.select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.lit(q).alias("p")) for name, q in quantiles.items()])).alias("_t"))
    wanted = wanted.select(*keys, "_t.q", (F.col("_t.p") * (F.col("_n") - 1)).alias("pos"), "_n")
    wanted = wanted.select(*keys, "q", "pos", F.floor("pos").cast("bigint").alias("k_lo"),
                           F.least(F.floor("pos").cast("bigint") + 1, F.col("_n") - 1).alias("k_hi"))
    targets = wanted.select(*keys, "q", "pos", "k_lo", F.explode(F.array("k_lo", "k_hi")).alias("k"))
    hits = ranked.join(targets, keys).where(
        (F.col("k") >= F.col("_cum") - F.col("_cnt")) & (F.col("k") < F.col("_cum")))
    picked = hits.groupBy(*keys, "q", "pos", "k_lo").agg(
        F.max(F.when(F.col("k") == F.col("k_lo"), F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("k") != F.col("k_lo"), F.col("value"))).alias("v_hi_only"),
    )
    v_hi = F.coalesce("v_hi_only", "v_lo")
    interp = picked.select(*keys, "q", (F.col("v_lo") + (v_hi - F.col("v_lo")) * (F.col("pos") - F.col("k_lo"))).alias("v"))
    return interp.groupBy(*keys).pivot("q", list(quantiles)).agg(F.first("v"))


def describe_numeric(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per dataset and column."""
    values = numeric_values(raw, columns)
    quart = exact_quantiles(values, ["dataset", "column_name"])
    return _describe(raw, columns, values, quart)


def approx_describe_numeric(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """As `describe_numeric`, with quartiles from a bounded-memory sketch: each is a value of the
    column whose rank is within n / accuracy of the exact one."""
    values = numeric_values(raw, columns)
    qs = list(QUARTILES.values())
    quart = values.groupBy("dataset", "column_name").agg(
        F.percentile_approx("value", qs, accuracy).alias("_q"))
    quart = quart.select("dataset", "column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILES)])
    return _describe(raw, columns, values, quart)


def _describe(raw: DataFrame, columns: Sequence[str], values: DataFrame, quart: DataFrame) -> DataFrame:
    stats = _moments(values).join(quart, ["dataset", "column_name"], "left")
    return (_column_domain(raw, columns).join(stats, ["dataset", "column_name"], "left")
            .select("dataset", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", "std", "min", *list(QUARTILES), "max"))


def age_histogram(raw: DataFrame, column: str = "max_ma", bins: int = 50) -> DataFrame:
    """Equal-width bins over each dataset's own range; left-closed, the last includes the maximum;
    empty bins kept. A constant column is widened by 0.5 on each side."""
    values = raw.select("dataset", nan_to_null(column).alias("v")).where(F.col("v").isNotNull())
    rng = values.groupBy("dataset").agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select("dataset",
                     F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = values.join(rng, "dataset").select(
        "dataset", F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")), F.lit(bins - 1)).cast("bigint").alias("bin"))
    counts = binned.groupBy("dataset", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (rng.select("dataset", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .withColumn("bin", F.col("bin").cast("bigint")))
    return (grid.join(counts, ["dataset", "bin"], "left")
            .select("dataset", "bin",
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# ---------------------------------------------------------------------------------------------
# Cleaning funnel and row listings
# ---------------------------------------------------------------------------------------------


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each cleaning filter, in order, from one aggregate."""
    parts = []
    for ds in DATASETS:
        steps = cleaning_steps(ds)
        cond = F.lit(True)
        aggs = [F.count(F.lit(1)).alias("_s0")]
        for i, (_, c) in enumerate(steps, start=1):
            cond = cond & c
            aggs.append(F.count_if(cond).alias(f"_s{i}"))
        wide = raw.where(F.col("dataset") == ds).agg(*aggs)
        entries = [F.struct(F.lit(i).cast("bigint").alias("step_no"), F.lit(name).alias("step"),
                            F.col(f"_s{i - 1}").alias("n_before"), F.col(f"_s{i}").alias("n_after"))
                   for i, (name, _) in enumerate(steps, start=1)]
        parts.append(wide.select(F.lit(ds).alias("dataset"), F.inline(F.array(*entries))))
    out = parts[0].unionByName(parts[1])
    return out.select("dataset", "step_no", "step", F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"),
                      (F.col("n_before") - F.col("n_after")).cast("bigint").alias("n_removed"))


PREVIEW_COLUMNS = ["occurrence_no", "collection_no", "accepted_name", "accepted_rank", "early_interval",
                   "max_ma", "min_ma", "cc"]


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """First n rows of each dataset by occurrence_no, ties by the shown columns (nulls first)."""
    ranked = top_k(raw.select("dataset", *PREVIEW_COLUMNS), ["dataset"],
                   [F.asc_nulls_first(c) for c in PREVIEW_COLUMNS], n, rank_col="position")
    return ranked.select("dataset", "position", *PREVIEW_COLUMNS)


def rows_below_threshold(plants: DataFrame, threshold: float = 10.0, n: int = 10) -> DataFrame:
    """The first n rows whose youngest age is below `threshold`, by occurrence_no then ages."""
    from pyspark.sql import Window

    cols = ["occurrence_no", "accepted_name", "early_interval", "max_ma", "min_ma"]
    rows = plants.where((F.col("min_ma") < F.lit(threshold)) & ~F.isnan("min_ma")).select(*cols)
    order = [F.asc_nulls_first(c) for c in ["occurrence_no", "min_ma", "max_ma", "accepted_name", "early_interval"]]
    first = rows.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *cols)


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the profiles above; tables are registered under their own names.
# ---------------------------------------------------------------------------------------------

_RAW_CTE = """raw AS (SELECT 'dinos' AS dataset, * FROM dino_occurrences
                UNION ALL BY NAME SELECT 'plants' AS dataset, * FROM plant_occurrences)"""
_DATASETS_CTE = "ds AS (SELECT * FROM (VALUES ('dinos'), ('plants')) v(dataset))"


def _miss_sql(name: str, dtype) -> str:
    q = f'"{name}"'
    return f"({q} IS NULL OR isnan({q}))" if isinstance(dtype, T.DoubleType) else f"{q} IS NULL"


def _profile_columns_sql() -> str:
    parts = []
    for name, dtype in S.RAW_COLUMNS:
        q = f'"{name}"'
        miss = _miss_sql(name, dtype)
        eff = f"({miss} OR regexp_full_match({q}, 'NO_.*_SPECIFIED'))" if isinstance(dtype, T.StringType) else miss
        parts.append(
            f"SELECT dataset, '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {miss}) AS nulls, "
            f"count(*) FILTER (WHERE {eff}) AS effective_missing, "
            f"count(DISTINCT CASE WHEN NOT {miss} THEN {q} END) AS distinct_values, "
            f"'{dtype.simpleString()}' AS data_type FROM raw GROUP BY dataset")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH {_RAW_CTE}, p AS ({body})
SELECT dataset, column_name, n_rows::BIGINT AS n_rows, nulls::BIGINT AS nulls,
       round_even(100.0::DOUBLE * nulls / n_rows * 100, 0) / 100 AS null_pct,
       effective_missing::BIGINT AS effective_missing,
       round_even(100.0::DOUBLE * effective_missing / n_rows * 100, 0) / 100 AS effective_pct,
       distinct_values::BIGINT AS distinct_values, data_type
FROM p"""


PROFILE_COLUMNS_SQL = _profile_columns_sql()


def _null_share_sql() -> str:
    parts = [f"SELECT dataset, '{n}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {_miss_sql(n, t)}) AS nulls "
             f"FROM raw GROUP BY dataset" for n, t in S.RAW_COLUMNS]
    return "\nUNION ALL ".join(parts)


NULL_REPORT_SQL = f"""WITH {_RAW_CTE}, p AS ({_null_share_sql()}),
s AS (SELECT dataset, column_name, 100.0::DOUBLE * nulls / n_rows AS null_pct FROM p WHERE nulls > 0)
SELECT dataset, column_name, null_pct,
       row_number() OVER (PARTITION BY dataset ORDER BY null_pct DESC, column_name)::BIGINT AS rank
FROM s"""

EFFECTIVE_MISSING_SQL = f"""WITH {_RAW_CTE}
""" + "\nUNION ALL ".join(
    f"""SELECT dataset, '{c}' AS column_name, 100.0::DOUBLE * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS null_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE "{c}" IS NULL OR regexp_full_match("{c}", 'NO_.*_SPECIFIED')) / count(*) AS effective_pct
FROM raw GROUP BY dataset""" for c in S.TAXONOMY_COLUMNS)

_PER_COUNTRY = "\nUNION ALL ".join(
    f"""SELECT dataset, '{c}' AS column_name, cc, count(*) AS n_rows, count(*) FILTER (WHERE "{c}" IS NULL) AS n_missing
FROM raw WHERE cc IS NOT NULL GROUP BY dataset, cc""" for c in PLACE_COLUMNS)

MISSING_BY_GROUP_SQL = f"""WITH {_RAW_CTE}, p AS ({_PER_COUNTRY}),
r AS (SELECT dataset, column_name, cc, n_missing,
             row_number() OVER (PARTITION BY dataset, column_name ORDER BY n_missing DESC, cc) AS rank
      FROM p WHERE n_missing > 0)
SELECT dataset, column_name, rank::BIGINT AS rank, cc, n_missing::BIGINT AS n_missing FROM r WHERE rank <= 10"""

MISSING_VS_BASELINE_SQL = f"""WITH {_RAW_CTE}, p AS ({_PER_COUNTRY})
SELECT dataset, column_name, cc, n_rows::BIGINT AS n_rows, n_missing::BIGINT AS n_missing,
       n_missing::DOUBLE / n_rows AS missing_share,
       n_missing::DOUBLE / nullif(sum(n_missing) OVER (PARTITION BY dataset, column_name), 0) AS share_of_missing
FROM p"""

CO_MISSINGNESS_SQL = f"""WITH {_RAW_CTE}
""" + "\nUNION ALL ".join(
    f"""SELECT dataset, '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE "{a}" IS NULL)::BIGINT AS n_a_null,
       count(*) FILTER (WHERE "{a}" IS NULL AND "{b}" IS NULL)::BIGINT AS n_both_null FROM raw GROUP BY dataset"""
    for a in CO_MISSING_COLUMNS for b in CO_MISSING_COLUMNS if a != b)

COORDINATE_COVERAGE_SQL = f"""WITH {_RAW_CTE}, {_DATASETS_CTE},
c AS (SELECT dataset, count(*) AS n_rows,
             count(*) FILTER (WHERE lat IS NOT NULL AND NOT isnan(lat) AND lng IS NOT NULL AND NOT isnan(lng)) AS n_with_coords
      FROM raw GROUP BY dataset)
SELECT ds.dataset, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_with_coords, 0)::BIGINT AS n_with_coords,
       n_with_coords::DOUBLE / nullif(n_rows, 0) AS share
FROM ds LEFT JOIN c USING (dataset)"""

DUPLICATE_ROW_COUNT_SQL = f"""WITH {_RAW_CTE}, {_DATASETS_CTE},
c AS (SELECT dataset, count(*) AS n_rows FROM raw GROUP BY dataset),
d AS (SELECT dataset, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw) GROUP BY dataset)
SELECT ds.dataset, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_distinct, 0)::BIGINT AS n_distinct,
       (coalesce(n_rows, 0) - coalesce(n_distinct, 0))::BIGINT AS duplicates
FROM ds LEFT JOIN c USING (dataset) LEFT JOIN d USING (dataset)"""

KEY_UNIQUENESS_SQL = f"""WITH {_RAW_CTE},
s AS (SELECT dataset, count(*) AS n_rows, count(DISTINCT occurrence_no) AS n_distinct_ids,
             count(*) FILTER (WHERE occurrence_no IS NULL) AS n_null_ids FROM raw GROUP BY dataset
      UNION ALL
      SELECT 'both', count(*), count(DISTINCT occurrence_no), count(*) FILTER (WHERE occurrence_no IS NULL) FROM raw)
SELECT dataset, n_rows::BIGINT AS n_rows, n_distinct_ids::BIGINT AS n_distinct_ids, n_null_ids::BIGINT AS n_null_ids,
       n_distinct_ids = n_rows AS is_unique FROM s"""

COMPARE_COLUMNS_SQL = "WITH d AS (" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE NOT {_miss_sql(n, t)}) AS nn FROM dino_occurrences"
    for n, t in S.RAW_COLUMNS) + "),\np AS (" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE NOT {_miss_sql(n, t)}) AS nn FROM plant_occurrences"
    for n, t in S.RAW_COLUMNS) + """)
SELECT column_name, d.column_name IS NOT NULL AS in_dinos, p.column_name IS NOT NULL AS in_plants,
       d.nn::BIGINT AS dinos_non_null, p.nn::BIGINT AS plants_non_null
FROM d FULL OUTER JOIN p USING (column_name)"""


def _freq_sql(columns: Sequence[str], keep_nulls: bool) -> str:
    where = "" if keep_nulls else " WHERE value IS NOT NULL"
    return "\nUNION ALL ".join(
        f"""SELECT dataset, '{c}' AS column_name, value, count(*) AS n FROM (SELECT dataset, "{c}" AS value FROM raw){where}
GROUP BY dataset, value""" for c in columns)


VALUE_COUNTS_SQL = f"""WITH {_RAW_CTE}, f AS ({_freq_sql(VALUE_COUNT_COLUMNS, False)})
SELECT dataset, column_name, value, n::BIGINT AS n FROM f"""

TOP_K_VALUES_SQL = f"""WITH {_RAW_CTE}, f AS ({_freq_sql(TOP_K_COLUMNS, False)}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, value) AS rank FROM f)
SELECT dataset, column_name, rank::BIGINT AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 10"""

VALUE_COUNTS_WITH_NULLS_SQL = f"""WITH {_RAW_CTE}, f AS ({_freq_sql(S.TAXONOMY_COLUMNS, True)}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM f)
SELECT dataset, column_name, rank::BIGINT AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 10"""

CATEGORY_SHARE_SQL = """SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE class = 'Aves')::BIGINT AS n_match,
       (count(*) FILTER (WHERE class = 'Aves'))::DOUBLE / nullif(count(*), 0) AS share FROM dino_occurrences"""

_NUMERIC_VALUES = "\nUNION ALL ".join(
    f"SELECT dataset, '{c}' AS column_name, {c} AS value FROM raw WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for c in NUMERIC_COLUMNS)

DESCRIBE_NUMERIC_SQL = f"""WITH {_RAW_CTE}, {_DATASETS_CTE}, v AS ({_NUMERIC_VALUES}),
dom AS (SELECT dataset, column_name FROM ds, (VALUES ('max_ma'), ('min_ma'), ('lat'), ('lng')) c(column_name)),
s AS (SELECT dataset, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
             quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
             max(value) AS max
      FROM v GROUP BY dataset, column_name)
SELECT dom.dataset, dom.column_name, coalesce(n, 0)::BIGINT AS n, mean, std, min, p25, p50, p75, max
FROM dom LEFT JOIN s USING (dataset, column_name)"""

AGE_HISTOGRAM_SQL = f"""WITH {_RAW_CTE},
v AS (SELECT dataset, max_ma AS v FROM raw WHERE max_ma IS NOT NULL AND NOT isnan(max_ma)),
r0 AS (SELECT dataset, min(v) AS lo0, max(v) AS hi0 FROM v GROUP BY dataset),
r AS (SELECT dataset, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT dataset, lo, (hi - lo) / 50 AS width FROM r),
c AS (SELECT v.dataset, least(floor((v.v - w.lo) / w.width), 49)::BIGINT AS bin, count(*) AS n
      FROM v JOIN w USING (dataset) GROUP BY 1, 2)
SELECT w.dataset, b.bin::BIGINT AS bin, w.lo + b.bin * w.width AS lower, w.lo + (b.bin + 1) * w.width AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM w CROSS JOIN range(0, 50) b(bin) LEFT JOIN c ON c.dataset = w.dataset AND c.bin = b.bin"""

CLEANING_FUNNEL_SQL = """WITH d AS (
  SELECT count(*) AS s0,
         count(*) FILTER (WHERE max_ma BETWEEN 66 AND 252 AND NOT isnan(max_ma)) AS s1,
         count(*) FILTER (WHERE max_ma BETWEEN 66 AND 252 AND NOT isnan(max_ma) AND class IS DISTINCT FROM 'Aves') AS s2,
         count(*) FILTER (WHERE max_ma BETWEEN 66 AND 252 AND NOT isnan(max_ma) AND class IS DISTINCT FROM 'Aves'
                          AND cc IS NOT NULL) AS s3
  FROM dino_occurrences),
p AS (SELECT count(*) AS s0, count(*) FILTER (WHERE cc IS NOT NULL) AS s1 FROM plant_occurrences)
SELECT 'dinos' AS dataset, 1::BIGINT AS step_no, 'age_range' AS step, s0::BIGINT AS n_before, s1::BIGINT AS n_after,
       (s0 - s1)::BIGINT AS n_removed FROM d
UNION ALL SELECT 'dinos', 2, 'not_aves', s1, s2, s1 - s2 FROM d
UNION ALL SELECT 'dinos', 3, 'country_present', s2, s3, s2 - s3 FROM d
UNION ALL SELECT 'plants', 1, 'country_present', s0, s1, s0 - s1 FROM p"""

PREVIEW_ROWS_SQL = f"""WITH {_RAW_CTE},
r AS (SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY occurrence_no ASC NULLS FIRST,
        collection_no ASC NULLS FIRST, accepted_name ASC NULLS FIRST, accepted_rank ASC NULLS FIRST,
        early_interval ASC NULLS FIRST, max_ma ASC NULLS FIRST, min_ma ASC NULLS FIRST, cc ASC NULLS FIRST) AS position,
        occurrence_no, collection_no, accepted_name, accepted_rank, early_interval, max_ma, min_ma, cc FROM raw)
SELECT dataset, position::BIGINT AS position, occurrence_no, collection_no, accepted_name, accepted_rank,
       early_interval, max_ma, min_ma, cc FROM r WHERE position <= 5"""

ROWS_MISSING_COUNTRY_SQL = f"""WITH {_RAW_CTE}
SELECT dataset, occurrence_no, accepted_name, lat, lng FROM raw WHERE cc IS NULL"""

ROWS_BELOW_THRESHOLD_SQL = """SELECT row_number() OVER (ORDER BY occurrence_no, min_ma, max_ma, accepted_name, early_interval)::BIGINT
         AS position, occurrence_no, accepted_name, early_interval, max_ma, min_ma
FROM plant_occurrences WHERE min_ma < 10 AND NOT isnan(min_ma)
ORDER BY occurrence_no, min_ma, max_ma, accepted_name, early_interval LIMIT 10"""

TABLE_SHAPE_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}), {_DATASETS_CTE},
n AS (SELECT 'dinos' AS dataset, 'raw' AS layer, count(*) AS n_rows FROM dino_occurrences
      UNION ALL SELECT 'plants', 'raw', count(*) FROM plant_occurrences
      UNION ALL SELECT CASE WHEN dataset_type = 'Dinosauria' THEN 'dinos' ELSE 'plants' END, 'clean', count(*) FROM c GROUP BY 1)
SELECT ds.dataset, l.layer, coalesce(n.n_rows, 0)::BIGINT AS n_rows,
       (CASE WHEN l.layer = 'raw' THEN 38 ELSE 23 END)::BIGINT AS n_columns
FROM ds CROSS JOIN (VALUES ('raw'), ('clean')) l(layer) LEFT JOIN n ON n.dataset = ds.dataset AND n.layer = l.layer"""
