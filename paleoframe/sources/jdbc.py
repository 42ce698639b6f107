"""Relational databases over JDBC: batched appends and partitioned reads.

The caller supplies the URL, credentials and driver class (for PostgreSQL enum columns, add
`stringtype=unspecified` to the URL). Reads split on a numeric key so that executors fetch
ranges in parallel instead of one connection pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, max_connections: int = 8) -> None:
    """Appends rows in multi-row batches; `max_connections` caps concurrent writers."""
    (df.repartition(max_connections).write.mode("append")
     .option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
               partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
