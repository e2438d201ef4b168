"""Restore topics from their dump to an empty cluster, where offsets start at 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.running import range_buckets, ranks, running_aggregate
from keyflow.plans.monitoring import consumer_group_positions
from keyflow.session import scratch_path
from keyflow.sources.logs import topic_scan

PLACE = ["topic", "partition"]
RECORDS = "new_offset long, old_offset long, ts timestamp, key string, value string, topic string, partition int"


def write_restored_log(spark: SparkSession, tables: str, out: str) -> None:
    """Write the purchase topics with offsets from 0 to ``out/records``, and where each group goes on to ``out/positions``.

    Both folders must be new.  A group has as many unread records as before.
    """
    log = topic_scan(spark, tables, "purchase_log", columns=["ts", "key", "value"])
    numbered = running_aggregate(range_buckets(log, PLACE, "offset"), PLACE, ["offset"], "_chunk",
                                 {"new_offset": ("sum", F.lit(1).cast("long"))}, inclusive=False)
    (numbered.select(*PLACE, "new_offset", F.col("offset").alias("old_offset"), "ts", "key", "value")
     .write.partitionBy(*PLACE).parquet(f"{out}/records"))

    groups = consumer_group_positions(spark, tables).select("group_id", *PLACE, F.col("position").alias("offset"))
    below = ranks(topic_scan(spark, tables, "purchase_log", columns=[]), groups, PLACE, "offset")
    (groups.join(below, [*PLACE, "offset"]).select("group_id", *PLACE, F.col("offset").alias("old_position"), F.col("rank").alias("position"))
     .write.parquet(f"{out}/positions"))


def log_restore(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Restore the purchase topics and read their records back; ``out`` defaults to a fresh folder."""
    out = out or scratch_path(spark, "restored")
    write_restored_log(spark, tables, out)
    return spark.read.schema(RECORDS).parquet(f"{out}/records").select(*PLACE, "new_offset", "old_offset", "ts", "key", "value")


LOG_RESTORE_SQL = """
SELECT topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS new_offset,
       "offset" AS old_offset, ts, key, value
FROM (SELECT DISTINCT * FROM purchase_log)
"""
