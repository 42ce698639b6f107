"""Column types of headered CSV files of unknown layout, found from all their values in one pass."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paleoframe.sources.csv import NULL_TOKENS, read_text

BOOLEANS = ["true", "True", "TRUE", "false", "False", "FALSE"]
INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(field: Column) -> Column:
    """The narrowest type that one field fits; null for a null. Spaces around a number are ignored."""
    number = F.trim(field)
    return (F.when(field.isNull(), F.lit(None))
            .when(field.isin(BOOLEANS), "boolean")
            .when(number.rlike(INTEGER) & number.try_cast("bigint").isNotNull(), "bigint")
            .when(number.rlike(NUMBER), "double")
            .when(field.rlike(TIMESTAMP) & field.try_cast("timestamp").isNotNull(), "timestamp")
            .otherwise("string"))


def _with_nulls(text: DataFrame, exempt: Iterable[str], null_tokens: Iterable[str]) -> DataFrame:
    tokens, exempt = list(null_tokens), set(exempt)
    return text.select(*[_q(c) if c in exempt or not tokens else F.when(~_q(c).isin(tokens), _q(c)).alias(c) for c in text.columns])


def column_types(text: DataFrame, exempt: Iterable[str] = (), null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """column_name, data_type, n_values and n_numbers of every column of a table of text fields.

    data_type is the first of boolean, bigint, double, timestamp and string that every non-null field
    fits; a column without any is double. Fields equal to a null token are null, except in `exempt`
    columns. Tasks count their fields by column and type, and only these counts are shuffled.
    """
    fields = text.unpivot([], [_q(c) for c in text.columns], "column_name", "field")
    value = F.when(F.col("column_name").isin(list(exempt)) | ~F.col("field").isin(list(null_tokens)), F.col("field"))
    counts = (fields.withColumn("field", value).select("column_name", field_type(F.col("field")).alias("kind"))
              .groupBy("column_name", "kind").agg(F.count("*").alias("n")))
    # Every column has a row, in an empty table too.
    named = text.sparkSession.createDataFrame([(c, None, 0) for c in text.columns], "column_name string, kind string, n long")
    n = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)) for kind in ("boolean", "bigint", "double", "timestamp", "string")}
    totals = counts.union(named).groupBy("column_name").agg(*[c.alias(kind) for kind, c in n.items()])
    values, numbers = F.expr("boolean + bigint + double + timestamp + string"), F.expr("bigint + double")
    kind = (F.when(values == 0, "double").when(F.col("boolean") == values, "boolean").when(F.col("bigint") == values, "bigint")
            .when(numbers == values, "double").when(F.col("timestamp") == values, "timestamp").otherwise("string"))
    return totals.select("column_name", kind.alias("data_type"), values.alias("n_values"), numbers.alias("n_numbers"))


def read_inferred(spark: SparkSession, path: str, exempt: Iterable[str] = (), null_tokens: Iterable[str] = NULL_TOKENS,
                  multi_line: bool = True) -> DataFrame:
    """Headered CSV with the types that `column_types` finds in it; the files are read twice."""
    exempt, null_tokens = list(exempt), list(null_tokens)
    text = read_text(spark, path, multi_line)
    types = {r["column_name"]: r["data_type"] for r in column_types(text, exempt, null_tokens).collect()}
    rows = _with_nulls(text, exempt, null_tokens)
    return rows.select(*[(F.trim(_q(c)) if types[c] in ("bigint", "double") else _q(c)).cast(types[c]).alias(c) for c in text.columns])
