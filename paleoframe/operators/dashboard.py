"""What an interactive dashboard reads: rows restricted by its slicers, figures for every slicer
setting at once, and all panels computed from a loaded warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.functions import cell_lat, cell_lng, is_known, nan_to_null, safe_share
from paleoframe.operators.clean import CLEAN_OCCURRENCES_SQL
from paleoframe.operators.star import STAR_DENORMALIZE_SQL

SLICERS = ["dataset_type", "period_group", "cc"]


def restrict(rows: DataFrame, periods: Sequence[str] = (), datasets: Sequence[str] = (), countries: Sequence[str] = ()) -> DataFrame:
    """Rows, with all their columns, whose period, dataset and country are in the given lists.

    An empty list keeps all. Any report can run on the result.
    """
    for column, values in (("period_group", periods), ("dataset_type", datasets), ("cc", countries)):
        if values:
            rows = rows.where(F.col(column).isin(list(values)))
    return rows


def slicer_kpis(clean: DataFrame) -> DataFrame:
    """Headline figures for every choice of dataset, period and country; null means left open.

    Rows are first counted per choice and value, so the eight copies for open slicers are made of
    those counts, not of the occurrences.
    """
    def value(kind: str, text: str, dataset: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(text).alias("text"), dataset.alias("of"))

    no_dataset = F.lit(None).cast("string")
    kinds = F.array(value("country", "cc", no_dataset), value("interval", "early_interval", no_dataset),
                    value("genus", "genus", F.col("dataset_type")))
    counts = (clean.select(*SLICERS, "has_valid_coords", F.explode(kinds).alias("v")).groupBy(*SLICERS, "v")
              .agg(F.count("*").alias("n"), F.count_if("has_valid_coords").alias("valid")))
    choices = F.array(*[F.struct(*[(F.col(c) if chosen >> i & 1 else F.lit(None).cast("string")).alias(c)
                                   for i, c in enumerate(SLICERS)]) for chosen in range(1 << len(SLICERS))])
    per = (counts.select(F.explode(choices).alias("choice"), "v", "n", "valid").groupBy("choice", "v")
           .agg(F.sum("n").alias("n"), F.sum("valid").alias("valid")))

    def most(kind: str) -> Column:
        return F.min(F.when(F.col("v.kind") == kind, F.struct(-F.col("n"), F.col("v.text").alias("text"))))["text"]

    country = F.col("v.kind") == "country"
    return per.groupBy("choice").agg(
        F.sum(F.when(country, F.col("n"))).alias("n_occurrences"), F.count_if(country).alias("n_countries"),
        F.count_if((F.col("v.kind") == "genus") & is_known("v.text")).alias("n_genera"),
        safe_share(F.sum(F.when(country, F.col("valid"))), F.sum(F.when(country, F.col("n")))).alias("coords_share"),
        most("interval").alias("top_interval"), most("country").alias("top_country"),
    ).select("choice.*", "n_occurrences", "n_countries", "n_genera", "coords_share", "top_interval", "top_country")


def dashboard_panels(rows: DataFrame) -> DataFrame:
    """All panels as (panel, dataset_type, item, value) from a denormalised warehouse.

    Occurrences are counted once however often a warehouse repeats them. Missing datasets, periods
    and countries show as 'Unknown'.
    """
    def shown(column: str) -> Column:
        return F.coalesce(column, F.lit(S.UNKNOWN))

    def entry(panel: str, item: Column, counted: Column, when: Column | None = None) -> Column:
        made = F.struct(F.lit(panel).alias("panel"), item.alias("item"), counted.alias("counted"))
        return made if when is None else F.when(when, made)

    occurrence, valid = F.col("occurrence_no").cast("string"), F.coalesce("has_valid_coords", F.lit(False))
    lat, lng = nan_to_null("lat"), nan_to_null("lng")
    entries = F.array(
        entry("kpi", F.lit("occurrences"), occurrence), entry("kpi", F.lit("countries"), F.col("cc")),
        entry("kpi", F.lit("coords_share"), occurrence),
        entry("map", F.concat_ws(",", cell_lat(lat), cell_lng(lng)), occurrence, valid & lat.isNotNull() & lng.isNotNull()),
        entry("period", shown("period_group"), occurrence), entry("country", shown("cc"), occurrence),
        entry("genera", shown("period_group"), F.when(is_known("genus"), F.col("genus"))))
    once = (rows.select(shown("dataset_type").alias("dataset_type"), valid.alias("valid"), F.explode(entries).alias("e"))
            .where("e is not null").groupBy("e.panel", "dataset_type", "e.item", "e.counted").agg(F.max("valid").alias("valid")))
    n = F.count("counted")
    return once.groupBy("panel", "dataset_type", "item").agg(
        F.when(F.col("item") == "coords_share", safe_share(F.count_if("valid"), n)).otherwise(n.cast("double")).alias("value"))


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the reports above; tables are registered under their own names.
# ---------------------------------------------------------------------------------------------

SLICER_KPIS_SQL = f"""WITH c AS ({CLEAN_OCCURRENCES_SQL}),
h AS (SELECT dataset_type, period_group, cc, count(*) AS n_occurrences, count(DISTINCT cc) AS n_countries,
             count(DISTINCT dataset_type || '/' || genus) FILTER (genus <> 'Unknown') AS n_genera,
             count(*) FILTER (has_valid_coords) / count(*) AS coords_share
      FROM (SELECT *, cc AS country FROM c) GROUP BY CUBE (dataset_type, period_group, cc)),
i AS (SELECT dataset_type, period_group, cc, early_interval AS v, count(*) AS n FROM c
      GROUP BY GROUPING SETS (CUBE (dataset_type, period_group, cc)), early_interval),
ti AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY dataset_type, period_group, cc ORDER BY n DESC, v) = 1),
k AS (SELECT dataset_type, period_group, cc, country AS v, count(*) AS n FROM (SELECT *, cc AS country FROM c)
      GROUP BY GROUPING SETS (CUBE (dataset_type, period_group, cc)), country),
tk AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY dataset_type, period_group, cc ORDER BY n DESC, v) = 1)
SELECT h.*, ti.v AS top_interval, tk.v AS top_country FROM h
JOIN ti ON (h.dataset_type, h.period_group, h.cc) IS NOT DISTINCT FROM (ti.dataset_type, ti.period_group, ti.cc)
JOIN tk ON (h.dataset_type, h.period_group, h.cc) IS NOT DISTINCT FROM (tk.dataset_type, tk.period_group, tk.cc)"""

WAREHOUSE_DASHBOARD_SQL = f"""WITH r AS (
  SELECT * REPLACE (coalesce(dataset_type, 'Unknown') AS dataset_type), coalesce(period_group, 'Unknown') AS p FROM ({STAR_DENORMALIZE_SQL}))
SELECT 'kpi' AS panel, dataset_type, 'occurrences' AS item, count(DISTINCT occurrence_no)::DOUBLE AS value FROM r GROUP BY 2
UNION ALL SELECT 'kpi', dataset_type, 'countries', count(DISTINCT cc) FROM r GROUP BY 2
UNION ALL SELECT 'kpi', dataset_type, 'coords_share',
                 count(DISTINCT occurrence_no) FILTER (has_valid_coords) / count(DISTINCT occurrence_no) FROM r GROUP BY 2
UNION ALL SELECT 'map', dataset_type, floor(lat / 5)::BIGINT || ',' || floor(lng / 5)::BIGINT, count(DISTINCT occurrence_no)
          FROM r WHERE has_valid_coords AND lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) GROUP BY 2, 3
UNION ALL SELECT 'period', dataset_type, p, count(DISTINCT occurrence_no) FROM r GROUP BY 2, 3
UNION ALL SELECT 'country', dataset_type, coalesce(cc, 'Unknown'), count(DISTINCT occurrence_no) FROM r GROUP BY 2, 3
UNION ALL SELECT 'genera', dataset_type, p, count(DISTINCT genus) FILTER (genus <> 'Unknown') FROM r GROUP BY 2, 3"""
