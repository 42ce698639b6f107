"""Repairing a loaded warehouse so that every rule holds.

Rows that break a rule by themselves are set aside with the rules they break. What remains is made
unique: equal dimension rows under several keys become one, facts are pointed to it, and one row
stays per key. Repairing the result again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paleoframe import schemas as S
from paleoframe.functions import nan_to_null
from paleoframe.operators import star as ST
from paleoframe.operators import validate as V
from paleoframe.operators.common import materialize

Tables = dict[str, DataFrame]


def broken_rules(table: str, rows: DataFrame, more: dict[str, Column] | None = None) -> Column:
    """Names of the rules that a row breaks by itself, as `validate` names them."""
    rules = {"not_null": V.not_null_condition(table, rows), "domain": V.domain_condition(table, rows),
             "width": V.width_condition(table), **(more or {})}
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))


def smallest_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per `key`: the smallest by its values, column by column, nulls first."""
    return rows.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*rows.columns)).alias("_row")).select("_row.*")


def merge_equal_rows(dimension: DataFrame, key: str) -> DataFrame:
    """`dimension` with `_kept`: the smallest key among the rows that equal a row in all other columns.

    A null equals a null, and NaN counts as one.
    """
    others = {f"_o{i}": nan_to_null(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
              for i, f in enumerate(dimension.schema) if f.name != key}
    rows = dimension.withColumns(others)
    return ST.lookup_key(rows, rows.groupBy(*others).agg(F.min(key).alias("_kept")), list(others), "_kept").drop(*others)


def repair_star(warehouse: Tables) -> tuple[Tables, Tables]:
    """The repaired tables, and the rows set aside: as they were, with `table_name` and `broken_rules`.

    A fact row is also set aside if one of its keys has no dimension row left. Repeated keys are not
    rows set aside: the smallest row stays, after facts were pointed to the merged dimension rows.
    """
    good: Tables = {}
    bad: Tables = {}

    def set_aside(name: str, flagged: DataFrame) -> None:
        bad[name] = flagged.where(F.size("broken_rules") > 0).select(F.lit(name).alias("table_name"), *S.star_columns(name), "broken_rules")

    fact = warehouse["fact_occurrence"]
    unmatched = F.lit(False)
    for fk, (name, key) in S.FOREIGN_KEYS.items():
        flagged = materialize(warehouse[name].withColumn("broken_rules", broken_rules(name, warehouse[name])))
        set_aside(name, flagged)
        rows = smallest_row_per_key(flagged.where(F.size("broken_rules") == 0).drop("broken_rules"), key)
        rows = materialize(rows.withColumn("_kept", F.col(key)) if name == "dim_collection" else merge_equal_rows(rows, key))
        good[name] = rows.where(F.col(key) == F.col("_kept")).drop("_kept")
        fact = fact.join(rows.select(F.col(key).alias(fk), F.col("_kept").alias(f"_new_{fk}")), fk, "left")
        unmatched = unmatched | (F.col(fk).isNotNull() & F.col(f"_new_{fk}").isNull())

    name = "fact_occurrence"
    fact = materialize(fact.withColumn("broken_rules", broken_rules(name, warehouse[name], {"foreign_key": unmatched})))
    set_aside(name, fact)
    pointed = fact.where(F.size("broken_rules") == 0).select(
        *[F.col(f"_new_{c}").alias(c) if c in S.FOREIGN_KEYS else F.col(c) for c in S.star_columns(name)])
    good[name] = smallest_row_per_key(pointed, "occurrence_no")
    return good, bad


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL for the repaired fact table, over the wh_ tables.
# ---------------------------------------------------------------------------------------------


def _repaired_fact_sql() -> str:
    ctes, joins, columns = [], [], []
    for fk, (name, key) in S.FOREIGN_KEYS.items():
        others = [f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END' if isinstance(t, T.DoubleType) else f'"{c}"'
                  for c, t in S.STAR_TABLES[name] if c != key]
        kept = key if name == "dim_collection" else f"min({key}) OVER (PARTITION BY {', '.join(others)})"
        ctes.append(f"{name} AS (SELECT DISTINCT {key}, {kept} AS kept FROM wh_{name} WHERE NOT ({V.row_rules_sql(name)}))")
        joins.append(f"JOIN {name} ON {name}.{key} = f.{fk}")
        columns.append(f"{name}.kept AS {fk}")
    order = ", ".join(f'"{c}"' for c in S.star_columns("fact_occurrence"))
    return f"""WITH {', '.join(ctes)},
p AS (SELECT f.* REPLACE ({', '.join(columns)}) FROM (SELECT * FROM wh_fact_occurrence WHERE NOT ({V.row_rules_sql('fact_occurrence')})) f {' '.join(joins)})
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY occurrence_no ORDER BY {order}) = 1"""


REPAIRED_FACT_SQL = _repaired_fact_sql()
