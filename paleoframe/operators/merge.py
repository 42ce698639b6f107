"""Merging a new download into a loaded warehouse by key instead of appending or rebuilding it.

Known occurrences are replaced, new ones added. A dimension row that the warehouse has already keeps
its key, and only tuples it lacks are numbered on from its largest key, so facts loaded earlier stay
valid and merging the same download again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paleoframe import schemas as S
from paleoframe.operators import star as ST
from paleoframe.operators.clean import CLEAN_VERSIONS_SQL
from paleoframe.operators.common import materialize


def latest_versions(clean: DataFrame) -> DataFrame:
    """The distinct clean rows, with `latest` true for one of each occurrence_no.

    `clean` has the clean columns and `modified`. The version modified last is chosen (a null is the
    oldest), then a dinosaur row, then the smallest by its values. Exact copies are merged before rows
    of one occurrence meet, so a row copied very often costs little.
    """
    order = [F.desc_nulls_last("modified"), F.col("dataset_type") != S.DINOSAURIA, *[F.asc_nulls_first(c) for c in S.CLEAN_COLUMN_NAMES]]
    number = F.row_number().over(Window.partitionBy("occurrence_no").orderBy(*order))
    return clean.distinct().withColumn("latest", number == 1)


def merge_dimension(existing: DataFrame, versions: DataFrame, columns: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """The keys of all tuples of the latest rows, and the dimension rows to add for new tuples.

    A known tuple (null equal to null) takes its smallest key. New ones follow the dimension's largest
    key in the order of their first row in `versions`: dinosaurs before plants, then occurrence_no.
    """
    known = existing.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.min(key).alias(key))
    tuples = materialize(ST.lookup_key(ST.first_positions(versions, columns, F.col("latest")), known, columns, key))
    largest = existing.agg(F.max(key)).first()[0] or 0
    numbered = ST.number_tuples(tuples.where(F.col(key).isNull()).drop(key), columns, key)
    added = materialize(numbered.withColumn(key, F.col(key) + largest))
    return tuples.where(F.col(key).isNotNull()).select(key, *columns).unionByName(added), added


def merge_star(warehouse: dict[str, DataFrame], clean: DataFrame) -> dict[str, DataFrame]:
    """The five tables of `warehouse` after merging in a download's clean rows (with `modified`).

    Existing dimension rows and facts of other occurrences stay as they are, copies included. Each
    occurrence of the download gives one fact with unrounded ages.
    """
    versions = materialize(latest_versions(clean))
    out, keys = {}, {}
    for name, (columns, key) in ST.NUMBERED_DIMENSIONS.items():
        keys[name], added = merge_dimension(warehouse[name], versions, columns, key)
        out[name] = warehouse[name].unionByName(added)
    stored = warehouse["dim_collection"]
    out["dim_collection"] = stored.unionByName(ST.dim_collection(versions).join(
        stored.select("collection_no").distinct(), "collection_no", "left_anti"))
    latest = versions.where("latest")
    new = latest.select(F.col("occurrence_no").alias("_new"))
    kept = warehouse["fact_occurrence"].join(new, F.col("occurrence_no").eqNullSafe(F.col("_new")), "left_anti")
    out["fact_occurrence"] = kept.unionByName(ST.fact_occurrence(latest, keys["dim_taxon"], keys["dim_location"], keys["dim_time"]))
    return out


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the merged fact table, over the raw tables and the wh_ tables.
# ---------------------------------------------------------------------------------------------


def _merged_fact_sql() -> str:
    def quoted(columns: list[str], prefix: str = "") -> str:
        return ", ".join(f'{prefix}"{c}"' for c in columns)

    def same(a: str, b: str, columns: list[str]) -> str:
        return " AND ".join(f'{a}."{c}" IS NOT DISTINCT FROM {b}."{c}"' for c in columns)

    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in S.CLEAN_COLUMN_NAMES)
    ctes = [f"c AS ({CLEAN_VERSIONS_SQL})", f"""v AS (SELECT *, CASE dataset_type WHEN 'Dinosauria' THEN 0 ELSE 1 END AS r, row_number() OVER (
    PARTITION BY occurrence_no ORDER BY modified DESC NULLS LAST, dataset_type = 'Plantae', {order}) = 1 AS latest FROM c)"""]
    joins = []
    for name, (columns, key) in ST.NUMBERED_DIMENSIONS.items():
        ties = ", ".join(f't."{c}" ASC NULLS FIRST' for c in columns)
        ctes.append(f"""k_{name} AS (
  SELECT {quoted(columns, 't.')}, coalesce(w.k, (SELECT max({key}) FROM wh_{name})
         + row_number() OVER (PARTITION BY w.k IS NULL ORDER BY t.first, {ties})) AS {key}
  FROM (SELECT {quoted(columns)}, min(struct_pack(r := r, o := occurrence_no)) AS first FROM v GROUP BY {quoted(columns)} HAVING bool_or(latest)) t
  LEFT JOIN (SELECT {quoted(columns)}, min({key}) AS k FROM wh_{name} GROUP BY {quoted(columns)}) w ON {same('t', 'w', columns)})""")
        joins.append(f"JOIN k_{name} ON {same('v', f'k_{name}', columns)}")
    return "WITH " + ",\n".join(ctes) + f"""
SELECT f.* FROM wh_fact_occurrence f WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.occurrence_no IS NOT DISTINCT FROM f.occurrence_no)
UNION ALL
SELECT occurrence_no, collection_no, taxon_key, location_key, time_key, v.dataset_type, max_ma, min_ma, mid_ma
FROM v {' '.join(joins)} WHERE latest"""


MERGED_FACT_SQL = _merged_fact_sql()
