"""Headered CSV in and out, with the null tokens of common dataframe tools.

Writing keeps quotes (doubled), commas, line breaks and outer spaces intact. Reading takes every
field as text, turns the null tokens into nulls, then casts to the declared types, so a token in
a numeric column cannot change its type and `NA` can be kept as a country code when exempted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paleoframe import schemas as S
from paleoframe.operators.common import materialize

# Field values read as missing, as the usual dataframe CSV readers treat them by default.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Written with the offset from UTC, without which an hour is ambiguous when clocks go back; read with
# or without one.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"

#: A file that may hold line breaks in fields is read by one task, so no file grows with the table.
ROWS_PER_FILE = 50_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is null and a quoted "" is the empty string; the null marker is
    # moved off "" so that the two stay apart.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Writes headered CSV to a new folder, in files of at most `ROWS_PER_FILE` rows; fails rather than
    replace an existing one. The readers here also read files with `compression`, such as "gzip"."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).options(**_WRITE_OPTIONS).csv(path, compression=compression)


def read_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headered CSV with every field as text, exactly as written."""
    return spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]] = S.RAW_COLUMNS,
             exempt: Iterable[str] = (), null_tokens: Iterable[str] = NULL_TOKENS, multi_line: bool = True,
             position: str | None = None) -> DataFrame:
    """Reads headered CSV by column name into the declared columns and types.

    Extra columns in the file are ignored. Fields equal to a null token become null, except in
    `exempt` columns; NaN in a double column becomes null, unless there are no null tokens. Line breaks inside quoted fields are
    read (multi-line parsing reads each file in one task, so write many files for parallelism);
    with `multi_line=False` large files are split across tasks, for input known to hold no line
    breaks inside fields. With `position`, a column of that name numbers the rows in file order.
    """
    text = read_text(spark, path, multi_line)
    exempt = set(exempt)
    tokens = list(null_tokens)
    out = []
    for name, dtype in columns:
        c = F.col(f"`{name}`")
        if name not in exempt:
            c = F.when(~c.isin(tokens), c)
        if isinstance(dtype, T.TimestampType):
            c = F.to_timestamp(c, READ_TIMESTAMP_FORMAT)
        elif not isinstance(dtype, T.StringType):
            c = c.cast(dtype)
        if isinstance(dtype, T.DoubleType) and tokens:
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    return in_file_order(text, out, position) if position else text.select(*out)


def in_file_order(scan: DataFrame, columns: list[Column], position: str) -> DataFrame:
    """`columns` of a file scan, and the number of each row (from 1): files by path, rows from top to bottom.

    Rows are counted per part of a file that one task reads, and parts are offset by a running total over
    the small table of parts, so the numbers do not depend on how the files are split up. The rows are
    written once, since both steps read them.
    """
    rows = materialize(scan.select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_from"),
                                   F.monotonically_increasing_id().alias("_id")))
    parts = rows.groupBy("_file", "_from").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_file", "_from").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return rows.join(F.broadcast(parts), ["_file", "_from"]).withColumn(position, F.col("_before") + F.col("_id") - F.col("_first") + 1).drop(
        "_file", "_from", "_id", "_first", "_before")


def read_clean_csv(spark: SparkSession, dinos_path: str, plants_path: str, position: str | None = None) -> DataFrame:
    """Both clean tables written as CSV, stacked by column name (dinosaurs first) with the clean
    columns' declared types. No null tokens apply: the writer marks a null as an empty field
    and an empty string as "", so clean text such as the country code 'NA' or '' is kept. `position` names a column for each row's number in its dataset's files."""
    def one(path: str) -> DataFrame:
        return read_csv(spark, path, S.CLEAN_COLUMNS, null_tokens=(), position=position)
    return one(dinos_path).unionByName(one(plants_path))
