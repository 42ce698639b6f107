"""Integrity rules of a star-schema warehouse, checked as jobs instead of insert-time constraints.

Parquet tables cannot enforce keys, references, NOT NULL, enumerations or column widths, so each
rule is an aggregate that counts or lists the rows breaking it. Key checks group by key (partial
aggregation absorbs a key stored many times); reference checks first reduce the fact table to
distinct key tuples with counts, then join them with the distinct keys of each dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paleoframe import schemas as S
from paleoframe.functions import round_half_away

Tables = dict[str, DataFrame]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _null(df: DataFrame, name: str) -> Column:
    c = _q(name)
    return (c.isNull() | F.isnan(c)) if _is_double(df, name) else c.isNull()


def required_columns(table: str, df: DataFrame) -> list[str]:
    optional = S.NULLABLE_COLUMNS.get(table, set())
    return [c for c in df.columns if c not in optional]


# ---------------------------------------------------------------------------------------------
# Row conditions, one per rule
# ---------------------------------------------------------------------------------------------


def not_null_condition(table: str, df: DataFrame) -> Column:
    cond = F.lit(False)
    for c in required_columns(table, df):
        cond = cond | _null(df, c)
    return cond


def domain_condition(table: str, df: DataFrame) -> Column:
    cond = F.lit(False)
    for c, allowed in S.DOMAINS.get(table, {}).items():
        cond = cond | (_q(c).isNotNull() & ~_q(c).isin(allowed))
    return cond


def _too_large(c: Column, precision: tuple[int, int]) -> Column:
    p, s = precision
    limit = float(10 ** (p - s))
    return ~F.isnan(c) & (F.abs(round_half_away(c, s)) >= F.lit(limit))


def width_checks(table: str) -> list[tuple[str, str, object]]:
    """(column, kind, limit) pairs: kind 'text' with a character limit or 'number' with a
    (precision, scale)."""
    out = [(c, "text", n) for c, n in S.TEXT_WIDTHS.get(table, {}).items()]
    out += [(c, "number", p) for c, p in S.NUMERIC_WIDTHS.get(table, {}).items()]
    return out


def width_violation(column: str, kind: str, limit) -> Column:
    c = _q(column)
    return (F.char_length(c) > F.lit(limit)) if kind == "text" else _too_large(c, limit)


def width_condition(table: str) -> Column:
    cond = F.lit(False)
    for column, kind, limit in width_checks(table):
        cond = cond | F.coalesce(width_violation(column, kind, limit), F.lit(False))
    return cond


# ---------------------------------------------------------------------------------------------
# Listings
# ---------------------------------------------------------------------------------------------


def _per_table(tables: Tables, build) -> DataFrame:
    parts = [build(name, tables[name]) for name in S.STAR_REPORT_ORDER if name in tables]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(tables: Tables) -> DataFrame:
    """Key values that are null or stored more than once, with their row counts."""
    def build(name: str, df: DataFrame) -> DataFrame:
        key = S.PRIMARY_KEYS[name]
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        return (counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
                .select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"),
                        F.col("n_rows").cast("bigint")))
    return _per_table(tables, build)


def _dimension_keys(tables: Tables, fk: str) -> DataFrame:
    dim, key = S.FOREIGN_KEYS[fk]
    return tables[dim].select(F.col(key).alias(f"_dk_{fk}")).where(F.col(f"_dk_{fk}").isNotNull()).distinct()


def _with_reference_flags(fact: DataFrame, tables: Tables) -> DataFrame:
    """`fact` with one boolean per foreign key: true when the key is set and unmatched."""
    for fk in S.FOREIGN_KEYS:
        keys = _dimension_keys(tables, fk)
        fact = (fact.join(keys, fact[fk] == keys[f"_dk_{fk}"], "left")
                .withColumn(f"_orphan_{fk}", F.col(fk).isNotNull() & F.col(f"_dk_{fk}").isNull())
                .drop(f"_dk_{fk}"))
    return fact


def orphan_foreign_keys(tables: Tables) -> DataFrame:
    """One row per fact row and foreign key whose non-null value no dimension row holds.

    Fact rows are matched as they are, so a repeated row is reported as often as it occurs.
    """
    fact = tables["fact_occurrence"]
    parts = []
    for fk in S.FOREIGN_KEYS:
        keys = _dimension_keys(tables, fk)
        rows = fact.where(F.col(fk).isNotNull())
        parts.append(rows.join(keys, rows[fk] == keys[f"_dk_{fk}"], "left_anti").select(
            "occurrence_no", F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(tables: Tables) -> DataFrame:
    """Nulls (NaN included) per required column, only columns holding some."""
    def build(name: str, df: DataFrame) -> DataFrame:
        cols = required_columns(name, df)
        wide = df.agg(*[F.count_if(_null(df, c)).alias(c) for c in cols])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("n_nulls")) for c in cols]
        return (wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))
                .where(F.col("n_nulls") > 0))
    return _per_table(tables, build)


def domain_violations(tables: Tables) -> DataFrame:
    """Distinct non-null values outside the allowed domains, with their row counts."""
    def build(name: str, df: DataFrame) -> DataFrame | None:
        domains = S.DOMAINS.get(name)
        if not domains:
            return None
        parts = []
        for c, allowed in domains.items():
            bad = df.where(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
            parts.append(bad.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "value",
                                 F.col("n_rows").cast("bigint")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return _per_table(tables, build)


def width_violations(tables: Tables) -> DataFrame:
    """Per column: values too long or too large for the declared width, and the longest text."""
    def build(name: str, df: DataFrame) -> DataFrame | None:
        checks = width_checks(name)
        if not checks:
            return None
        aggs = []
        for column, kind, limit in checks:
            aggs.append(F.count_if(width_violation(column, kind, limit)).alias(f"{column}__n"))
            longest = F.max(F.char_length(_q(column))) if kind == "text" else F.lit(None)
            aggs.append(longest.cast("bigint").alias(f"{column}__len"))
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__n`").cast("bigint").alias("n_rows"),
                            F.col(f"`{c}__len`").alias("max_length")) for c, _, _ in checks]
        return (wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))
                .where(F.col("n_rows") > 0))
    return _per_table(tables, build)


def row_counts(tables: Tables) -> DataFrame:
    def build(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
    return _per_table(tables, build)


def validate(tables: Tables) -> DataFrame:
    """(table_name, rule, violations) for every applicable rule, zero counts included; each rule
    counts rows breaking it at least once."""
    parts = []
    for name in S.STAR_REPORT_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        key = S.PRIMARY_KEYS[name]
        dup_keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col(key).isNull() | (F.col("_n") > 1)))
        pk = dup_keys.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.col("v").cast("bigint").alias("violations"))
        parts.append(pk)
        if name == "fact_occurrence":
            # Distinct key tuples with their row counts: copies and hot keys merge before the joins.
            fks = list(S.FOREIGN_KEYS)
            tuples = df.groupBy(*fks).agg(F.count(F.lit(1)).alias("_n"))
            flagged = _with_reference_flags(tuples, tables)
            orphan = F.lit(False)
            for fk in fks:
                orphan = orphan | F.col(f"_orphan_{fk}")
            parts.append(flagged.agg(F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint")
                                     .alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"))
        rules = [("not_null", not_null_condition(name, df))]
        if name in S.DOMAINS:
            rules.append(("domain", domain_condition(name, df)))
        rules.append(("width", width_condition(name)))
        wide = df.agg(*[F.count_if(cond).cast("bigint").alias(rule) for rule, cond in rules])
        entries = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in rules]
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Equivalent DuckDB SQL over the loaded tables, registered as wh_<table>.
# ---------------------------------------------------------------------------------------------


def _sql_null(table: str, column: str) -> str:
    dtype = dict(S.STAR_TABLES[table])[column]
    q = f'"{column}"'
    return f"({q} IS NULL OR isnan({q}))" if isinstance(dtype, T.DoubleType) else f"{q} IS NULL"


def _sql_required(table: str) -> list[str]:
    return [c for c in S.star_columns(table) if c not in S.NULLABLE_COLUMNS.get(table, set())]


def _sql_width(table: str, column: str, kind: str, limit) -> str:
    if kind == "text":
        return f'length("{column}") > {limit}'
    p, s = limit
    return f'(NOT isnan("{column}") AND abs(round("{column}", {s})) >= {10 ** (p - s)})'


WAREHOUSE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows FROM wh_{t}" for t in S.STAR_REPORT_ORDER)

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k}::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM wh_{t}
GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1""" for t, k in S.PRIMARY_KEYS.items())

ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT f.occurrence_no, '{fk}' AS fk_column, f.{fk}::BIGINT AS fk_value FROM wh_fact_occurrence f
WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_{dim} d WHERE d.{key} = f.{fk})"""
    for fk, (dim, key) in S.FOREIGN_KEYS.items())

NOT_NULL_VIOLATIONS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_sql_null(t, c)})::BIGINT AS n_nulls FROM wh_{t}"
    for t in S.STAR_REPORT_ORDER for c in _sql_required(t)) + ") WHERE n_nulls > 0"

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, "{c}" AS value, count(*)::BIGINT AS n_rows FROM wh_{t}
WHERE "{c}" IS NOT NULL AND "{c}" NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY "{c}\""""
    for t, doms in S.DOMAINS.items() for c, allowed in doms.items())

WIDTH_VIOLATIONS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_sql_width(t, c, kind, limit)})::BIGINT AS n_rows,
       {f'max(length("{c}"))' if kind == 'text' else 'NULL'}::BIGINT AS max_length FROM wh_{t}"""
    for t in S.STAR_REPORT_ORDER for c, kind, limit in width_checks(t)) + ") WHERE n_rows > 0"


def row_rules_sql(table: str) -> str:
    """SQL condition for a row that breaks a required-value, domain or width rule of its table."""
    bad = [_sql_null(table, c) for c in _sql_required(table)]
    bad += [f"\"{c}\" NOT IN ({', '.join(repr(v) for v in allowed)})" for c, allowed in S.DOMAINS.get(table, {}).items()]
    bad += [_sql_width(table, c, kind, limit) for c, kind, limit in width_checks(table)]
    return " OR ".join(f"coalesce({b}, false)" for b in bad)


def _validate_sql() -> str:
    parts = []
    for t in S.STAR_REPORT_ORDER:
        k = S.PRIMARY_KEYS[t]
        parts.append(f"""SELECT '{t}' AS table_name, 'primary_key' AS rule, coalesce(sum(n), 0)::BIGINT AS violations
FROM (SELECT {k}, count(*) AS n FROM wh_{t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1)""")
        if t == "fact_occurrence":
            orphan = " OR ".join(
                f"(f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_{dim} d WHERE d.{key} = f.{fk}))"
                for fk, (dim, key) in S.FOREIGN_KEYS.items())
            parts.append(f"SELECT '{t}', 'foreign_key', count(*) FILTER (WHERE {orphan}) FROM wh_fact_occurrence f")
        nn = " OR ".join(_sql_null(t, c) for c in _sql_required(t))
        parts.append(f"SELECT '{t}', 'not_null', count(*) FILTER (WHERE {nn}) FROM wh_{t}")
        if t in S.DOMAINS:
            dom = " OR ".join(f"(\"{c}\" IS NOT NULL AND \"{c}\" NOT IN ({', '.join(repr(v) for v in a)}))"
                              for c, a in S.DOMAINS[t].items())
            parts.append(f"SELECT '{t}', 'domain', count(*) FILTER (WHERE {dom}) FROM wh_{t}")
        wid = " OR ".join(f"coalesce({_sql_width(t, c, kind, limit)}, false)" for c, kind, limit in width_checks(t))
        parts.append(f"SELECT '{t}', 'width', count(*) FILTER (WHERE {wid}) FROM wh_{t}")
    return "\nUNION ALL ".join(parts)


VALIDATE_WAREHOUSE_SQL = _validate_sql()


def rows_breaking_rules(tables: Tables) -> DataFrame:
    """(table_name, n_rows, violations): rows per table and rows breaking at least one rule.

    Each table is first reduced to its distinct rows with their counts (copies merge map-side);
    rules are evaluated once per distinct row and weighted by its count.
    """
    parts = []
    for name in S.STAR_REPORT_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        key = S.PRIMARY_KEYS[name]
        rows = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        if name == "fact_occurrence":
            rows = _with_reference_flags(rows, tables)
        repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
                    .where(F.col("_k") > 1).select(F.col(key).alias("_rk"), F.lit(True).alias("_repeated")))
        flagged = rows.join(repeated, rows[key] == repeated["_rk"], "left")
        bad = F.col(key).isNull() | F.coalesce(F.col("_repeated"), F.lit(False))
        bad = bad | not_null_condition(name, df) | domain_condition(name, df) | width_condition(name)
        if name == "fact_occurrence":
            for fk in S.FOREIGN_KEYS:
                bad = bad | F.col(f"_orphan_{fk}")
        parts.append(flagged.agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                 F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_breaking_rules_sql(sources: dict[str, str]) -> str:
    """SQL selecting (table_name, n_rows, violations) for star tables given as relation names
    (table -> name of a view or CTE), with the same rules as `rows_breaking_rules`."""
    parts = []
    for t in S.STAR_REPORT_ORDER:
        src, k = sources[t], S.PRIMARY_KEYS[t]
        bad = [f"x.{k} IS NULL", f"x.{k} IN (SELECT {k} FROM {src} GROUP BY {k} HAVING count(*) > 1)"]
        bad += [_sql_null(t, c).replace(f'"{c}"', f'x."{c}"') for c in _sql_required(t)]
        for c, allowed in S.DOMAINS.get(t, {}).items():
            bad.append(f"(x.\"{c}\" IS NOT NULL AND x.\"{c}\" NOT IN ({', '.join(repr(v) for v in allowed)}))")
        for c, kind, limit in width_checks(t):
            bad.append("coalesce(" + _sql_width(t, c, kind, limit).replace(f'"{c}"', f'x."{c}"') + ", false)")
        if t == "fact_occurrence":
            for fk, (dim, key) in S.FOREIGN_KEYS.items():
                bad.append(f"(x.{fk} IS NOT NULL AND x.{fk} NOT IN (SELECT {key} FROM {sources[dim]} WHERE {key} IS NOT NULL))")
        parts.append(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
                     f"count(*) FILTER (WHERE {' OR '.join(bad)})::BIGINT AS violations FROM {src} x")
    return "\nUNION ALL ".join(parts)
