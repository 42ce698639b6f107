"""Cleaning raw occurrence files as they land, appending to the clean table exactly once.

Both landing folders are read as file streams with the declared raw schema; each row is cleaned
on its own (the same `clean_dataset` as the batch job), so the result does not depend on how rows
are grouped into files or micro-batches. The Parquet file sink records committed files in its
own log and the checkpoint records which input files were consumed, so a stopped job restarts
where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paleoframe import schemas as S
from paleoframe.operators.clean import clean_dataset


def clean_stream(spark: SparkSession, dinos_dir: str, plants_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming clean rows of both landing folders (unstarted)."""
    def source(path: str) -> DataFrame:
        reader = spark.readStream.schema(S.RAW_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    return (clean_dataset(source(dinos_dir), S.DINOS)
            .unionByName(clean_dataset(source(plants_dir), S.PLANTS)))


def start_clean_stream(spark: SparkSession, dinos_dir: str, plants_dir: str, output_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts appending clean rows to `output_dir`. With `available_now`, the query processes
    every file present at start and stops; otherwise it polls every `processing_time`."""
    writer = (clean_stream(spark, dinos_dir, plants_dir, max_files_per_trigger).writeStream
              .format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_dir)


def run_until_caught_up(spark: SparkSession, dinos_dir: str, plants_dir: str, output_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Processes every file that has landed so far, then returns."""
    query = start_clean_stream(spark, dinos_dir, plants_dir, output_dir, checkpoint_dir,
                               available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_clean_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed rows of the streamed clean table (the sink's log hides partial writes)."""
    return spark.read.schema(S.CLEAN_SCHEMA).parquet(output_dir)
