"""Run parameters and the locations a job writes to."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Run date of the packaged queries: the Friday of the newest weekly snapshot in the book's
# feed calendar. Jobs started from the command line default to today instead.
DEFAULT_AS_OF = _dt.date(2024, 6, 28)

# Session settings a deployment may use to steer where jobs write.
OUTPUT_ROOT_CONF = "spark.tidemark.outputRoot"


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by the reports; defaults are the reporting jobs' standard values."""

    as_of: _dt.date = DEFAULT_AS_OF
    max_age_days: int = 100
    lookback_days: int = 7
    price_threshold: str = "0.03"
    listing_window_days: int = 30


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Resolve a run date; ``None`` means today (one value for the whole run)."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local session without one (tests, a laptop) a fresh folder is created and set as the
    checkpoint directory. On a cluster a missing setting is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder under which jobs write dated reports, history tables and stream state."""
    if explicit:
        return explicit
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured
    base = shared_dir(spark)
    return os.path.join(os.path.dirname(base.rstrip("/")) or base, "tidemark-output")


def stable_name(*parts: str) -> str:
    """Short stable folder name for state tied to an input location."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions are sized so a partition holds about ``target_partition_bytes`` of the
    input (adaptive execution coalesces them when stages shrink after the per-bond
    reductions), never fewer than twice the cores; scan splits stay at a size that fits an
    executor's memory. Skew-join splitting and partition coalescing stay on.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }
