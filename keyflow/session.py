"""Session helpers: a tuned builder and the shared working folder.

Jobs that write intermediate tables (sinks read back, staged stream input,
stream checkpoints) put them under the folder named by ``spark.checkpoint.dir``
so that every executor and a restarted driver see the same files.  The setting
is read from the running session; ``ensure_checkpoint_dir`` sets one only when
none is configured (local runs and tests).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keyflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    Times are handled in UTC and adaptive execution is on: it coalesces small
    shuffle partitions, splits skewed join partitions, and turns joins
    against small materialized aggregates into broadcasts.  On a large
    cluster set ``shuffle_partitions`` so a shuffle partition holds roughly
    100-200 MB (for example input bytes / 150 MB) and leave
    ``spark.sql.files.maxPartitionBytes`` at about 128-256 MB; pass other
    settings through ``extra``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Raises when the cluster names none: a machine-local fallback would break
    as soon as an executor or the driver is replaced.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder "
                           "(or call ensure_checkpoint_dir in local runs)")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, local_dir: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``local_dir`` only when it is unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    os.makedirs(local_dir, exist_ok=True)
    spark.sparkContext.setCheckpointDir(local_dir)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/keyflow/{purpose}-{uuid.uuid4().hex[:12]}"
