"""Cleaning the raw downloads into the 23-column occurrence table, and related row-level fixes.

Every operator here is narrow (filter and project per row) except `drop_duplicate_rows`, which
is one hash aggregate, and `normalize_labels`, which joins a small curated map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import is_placeholder, nan_to_null, period_group, trim_whitespace

DS_RANK = "_ds_rank"

# ---------------------------------------------------------------------------------------------
# Filters of the cleaning recipe, one function per rule so that the funnel can count them.
# ---------------------------------------------------------------------------------------------


def age_in_range(lo: float = S.DINO_AGE_RANGE[0], hi: float = S.DINO_AGE_RANGE[1]) -> Column:
    """Inclusive range on max_ma; null and NaN fail. Written on the raw column so Parquet can
    skip row groups."""
    m = F.col("max_ma")
    return m.between(F.lit(lo), F.lit(hi)) & ~F.isnan(m)


def class_not(value: str = S.EXCLUDED_DINO_CLASS) -> Column:
    """Class differs from `value`; a null class passes (it is filled later)."""
    return ~F.col("class").eqNullSafe(F.lit(value))


def country_present() -> Column:
    return F.col("cc").isNotNull()


# Filters applied to each download, in order, as (step name, condition).
def cleaning_steps(dataset: str) -> list[tuple[str, Column]]:
    if dataset == S.DINOS:
        return [("age_range", age_in_range()), ("not_aves", class_not()), ("country_present", country_present())]
    return [("country_present", country_present())]


def clean_dataset(raw: DataFrame, dataset: str, fill_label: str = S.UNKNOWN,
                  placeholders_to_null: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cleans one raw download ('dinos' or 'plants') into the 23 clean columns.

    Dinosaur rows keep 66 <= max_ma <= 252 and a class other than 'Aves'; rows of both
    downloads need a country code. Nulls in the place, rock-unit, late interval and taxonomy
    columns become `fill_label`; NaN ages become null; `order` is renamed `taxon_order`. Adds
    mid_ma, period_group (from max_ma), has_valid_coords (both coordinates present, no range
    test) and dataset_type. With `placeholders_to_null`, source placeholders are treated as
    missing before filling. Raw columns named in `keep` follow the clean ones as they are. Each row is
    cleaned on its own, so this serves batch and stream.
    """
    df = raw
    for _, cond in cleaning_steps(dataset):
        df = df.where(cond)
    max_ma, min_ma = nan_to_null("max_ma"), nan_to_null("min_ma")

    def filled(name: str) -> Column:
        c = F.col(f"`{name}`")
        if placeholders_to_null:
            c = F.when(~is_placeholder(c), c)
        return F.coalesce(c, F.lit(fill_label))

    return df.select(
        "occurrence_no", "collection_no", "accepted_name", "accepted_rank", "early_interval",
        filled("late_interval").alias("late_interval"),
        max_ma.alias("max_ma"), min_ma.alias("min_ma"),
        "lat", "lng", "cc",
        filled("state").alias("state"),
        filled("formation").alias("formation"),
        filled("geological_group").alias("geological_group"),
        filled("phylum").alias("phylum"),
        filled("class").alias("class"),
        filled("order").alias("taxon_order"),
        filled("family").alias("family"),
        filled("genus").alias("genus"),
        ((max_ma + min_ma) / F.lit(2.0)).alias("mid_ma"),
        period_group(max_ma).alias("period_group"),
        (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("has_valid_coords"),
        F.lit(S.DATASET_TYPE_OF[dataset]).alias("dataset_type"),
        *keep,
    )


def clean_occurrences(dinos: DataFrame, plants: DataFrame, **options) -> DataFrame:
    """Both downloads cleaned and stacked by column name, dinosaurs first; repeated rows kept."""
    return clean_dataset(dinos, S.DINOS, **options).unionByName(clean_dataset(plants, S.PLANTS, **options))


def with_row_order(clean: DataFrame) -> DataFrame:
    """Adds the dataset rank that, with occurrence_no, defines row order: dinosaurs first."""
    return clean.withColumn(DS_RANK, F.when(F.col("dataset_type") == F.lit(S.DINOSAURIA), 0).otherwise(1))


# ---------------------------------------------------------------------------------------------
# Row-level fixes of the raw downloads
# ---------------------------------------------------------------------------------------------

# Taxonomy columns whose placeholders are nulled, per download.
PLACEHOLDER_COLUMNS = {S.DINOS: ["order", "family"], S.PLANTS: ["phylum", "class", "order", "family"]}


def placeholder_to_null(raw: DataFrame, dataset: str) -> DataFrame:
    """Taxonomy columns of one download with whole-value placeholders turned into nulls."""
    targets = PLACEHOLDER_COLUMNS[dataset]

    def fixed(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.when(~is_placeholder(c), c) if name in targets else c

    return raw.select(
        F.lit(dataset).alias("dataset"), "occurrence_no",
        fixed("phylum").alias("phylum"), fixed("class").alias("class"),
        fixed("order").alias("taxon_order"), fixed("family").alias("family"), fixed("genus").alias("genus"),
    )


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """One copy of each distinct row. Nulls match nulls and NaN matches NaN; case and spaces
    matter. A hash aggregate with map-side combine, so a row copied many times costs little."""
    return raw.distinct()


NORMALIZED_COLUMNS = ["cc", "state", "formation", "genus", "family"]


def label_lookup(label_map: DataFrame) -> DataFrame:
    """The curated map reduced to one entry per (column, raw label): names trimmed and
    lower-cased, labels trimmed, the smallest map_id winning among duplicates."""
    return (
        label_map.select(
            F.lower(trim_whitespace("column_name")).alias("column_key"),
            trim_whitespace("raw_label").alias("raw_key"),
            F.struct("map_id", "canonical_label").alias("entry"),
        )
        .groupBy("column_key", "raw_key")
        .agg(F.min("entry").alias("entry"))
        .select("column_key", "raw_key", F.col("entry.canonical_label").alias("canonical_label"))
    )


def normalize_labels(raw: DataFrame, label_map: DataFrame, columns: list[str] = NORMALIZED_COLUMNS) -> DataFrame:
    """Trims labels, nulls empty values and placeholders, then replaces each remaining value
    by its curated correction (once, never chained). Unmatched values stay trimmed.

    `raw` holds the stacked downloads with their `dataset` label. The planner
    broadcasts the curated map as long as it is small.
    """
    lookup = label_lookup(label_map)
    df = raw.select("dataset", "occurrence_no", *columns)
    for name in columns:
        t = trim_whitespace(name)
        df = df.withColumn(name, F.when((t != F.lit("")) & ~is_placeholder(t), t))
        side = lookup.where(F.col("column_key") == F.lit(name.lower())).select(
            F.col("raw_key").alias(f"_raw_{name}"), F.col("canonical_label").alias(f"_canon_{name}"),
            F.lit(True).alias(f"_hit_{name}"))
        df = (df.join(side, df[name] == side[f"_raw_{name}"], "left")
              .withColumn(name, F.when(F.col(f"_hit_{name}"), F.col(f"_canon_{name}")).otherwise(F.col(name)))
              .drop(f"_raw_{name}", f"_canon_{name}", f"_hit_{name}"))
    return df


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the operators above; tables are registered under their own names.
# ---------------------------------------------------------------------------------------------

CLEAN_OCCURRENCES_SQL = """
SELECT occurrence_no, collection_no, accepted_name, accepted_rank, early_interval,
       coalesce(late_interval, 'Unknown') AS late_interval, mx AS max_ma, mn AS min_ma, lat, lng, cc,
       coalesce(state, 'Unknown') AS state, coalesce(formation, 'Unknown') AS formation,
       coalesce(geological_group, 'Unknown') AS geological_group, coalesce(phylum, 'Unknown') AS phylum,
       coalesce(class, 'Unknown') AS class, coalesce("order", 'Unknown') AS taxon_order,
       coalesce(family, 'Unknown') AS family, coalesce(genus, 'Unknown') AS genus,
       (mx + mn) / 2 AS mid_ma,
       CASE WHEN mx >= 201.3 THEN 'Triassic' WHEN mx >= 145.0 THEN 'Jurassic' ELSE 'Cretaceous' END AS period_group,
       lat IS NOT NULL AND lng IS NOT NULL AS has_valid_coords, dataset_type
FROM (
  SELECT *, CASE WHEN isnan(max_ma) THEN NULL ELSE max_ma END AS mx,
            CASE WHEN isnan(min_ma) THEN NULL ELSE min_ma END AS mn, 'Dinosauria' AS dataset_type
  FROM dino_occurrences
  WHERE max_ma BETWEEN 66 AND 252 AND NOT isnan(max_ma) AND class IS DISTINCT FROM 'Aves' AND cc IS NOT NULL
  UNION ALL
  SELECT *, CASE WHEN isnan(max_ma) THEN NULL ELSE max_ma END AS mx,
            CASE WHEN isnan(min_ma) THEN NULL ELSE min_ma END AS mn, 'Plantae' AS dataset_type
  FROM plant_occurrences
  WHERE cc IS NOT NULL
) r
"""

# The same with each row's `modified`, for jobs that choose between versions of an occurrence.
CLEAN_VERSIONS_SQL = CLEAN_OCCURRENCES_SQL.replace("has_valid_coords, dataset_type", "has_valid_coords, dataset_type, modified")

PLACEHOLDER_TO_NULL_SQL = """
SELECT 'dinos' AS dataset, occurrence_no, phylum, class,
       CASE WHEN regexp_full_match("order", 'NO_.*_SPECIFIED') THEN NULL ELSE "order" END AS taxon_order,
       CASE WHEN regexp_full_match(family, 'NO_.*_SPECIFIED') THEN NULL ELSE family END AS family, genus
FROM dino_occurrences
UNION ALL
SELECT 'plants', occurrence_no,
       CASE WHEN regexp_full_match(phylum, 'NO_.*_SPECIFIED') THEN NULL ELSE phylum END,
       CASE WHEN regexp_full_match(class, 'NO_.*_SPECIFIED') THEN NULL ELSE class END,
       CASE WHEN regexp_full_match("order", 'NO_.*_SPECIFIED') THEN NULL ELSE "order" END,
       CASE WHEN regexp_full_match(family, 'NO_.*_SPECIFIED') THEN NULL ELSE family END, genus
FROM plant_occurrences
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT DISTINCT 'dinos' AS dataset, * FROM dino_occurrences
UNION ALL
SELECT DISTINCT 'plants' AS dataset, * FROM plant_occurrences
"""


def _normalize_sql() -> str:
    lookup = """
    lk AS (
      SELECT lower(trim(column_name)) AS column_key, trim(raw_label) AS raw_key,
             arg_min_null(canonical_label, map_id) AS canonical_label, count(*) AS n
      FROM label_map GROUP BY 1, 2)"""
    parts = []
    for ds, table in (("dinos", "dino_occurrences"), ("plants", "plant_occurrences")):
        cols, joins = [], []
        for i, c in enumerate(NORMALIZED_COLUMNS):
            t = f"trim(r.{c})"
            v = f"CASE WHEN {t} = '' OR regexp_full_match({t}, 'NO_.*_SPECIFIED') THEN NULL ELSE {t} END"
            joins.append(f"LEFT JOIN lk l{i} ON l{i}.column_key = '{c}' AND l{i}.raw_key = {v}")
            cols.append(f"CASE WHEN l{i}.n IS NOT NULL THEN l{i}.canonical_label ELSE {v} END AS {c}")
        parts.append(f"SELECT '{ds}' AS dataset, r.occurrence_no, {', '.join(cols)} FROM {table} r "
                     + " ".join(joins))
    return "WITH" + lookup + "\n" + "\nUNION ALL\n".join(parts)


NORMALIZE_LABELS_SQL = _normalize_sql()
