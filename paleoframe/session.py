"""Session settings and the shared working folder used for checkpoints and published tables."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_ROOT_CONF = "spark.paleoframe.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "paleoframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, skew splitting, UTC, no web UI.

    On a cluster, size `spark.sql.shuffle.partitions` to the data (about 128-256 MB per
    partition) and let adaptive execution coalesce small ones.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _default_dir(spark: SparkSession, wanted: str) -> str:
    """The SQL warehouse folder, for sessions that do not set `wanted`.

    Unset, that folder lies on the machine of the driver, where executors of a cluster cannot write.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) and not spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None):
        raise ValueError(f"set {wanted} to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from `spark.checkpoint.dir`.

    When the session names none (a local run), a folder under the SQL warehouse directory is
    set as the checkpoint directory, so that `DataFrame.checkpoint` works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = _conf(spark, CHECKPOINT_CONF)
    if not base:
        base = _default_dir(spark, CHECKPOINT_CONF) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables when the caller names no path: `spark.paleoframe.output.dir`,
    else a folder under the SQL warehouse directory."""
    root = _conf(spark, OUTPUT_ROOT_CONF)
    if not root:
        root = _default_dir(spark, OUTPUT_ROOT_CONF) + "/paleoframe"
    return root.rstrip("/")


def new_run_id() -> str:
    """A run identifier that sorts in time order and is unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
