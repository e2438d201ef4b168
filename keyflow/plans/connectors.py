"""Connector jobs: incremental database pulls and REST produce payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import scratch_path
from keyflow.sinks.topics import DEFAULT_PARTITIONS, key_partition, read_topic, with_landing, write_topic
from keyflow.sources.database import poll_time_of
from keyflow.sources.logs import read_table
from keyflow.sources.rest import explode_records, parse_requests
from keyflow.streaming.io import start_append_files

JDBC_TOPIC = "postgres-purchases"
FIRST_POLL = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LAST_POLL = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
PURCHASE_COLUMNS = ["purchase_id", "product", "quantity", "created_ts", "update_ts"]


def jdbc_incremental_pull(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the purchases table as daily timestamp-mode polls pull them.

    ``source_purchases`` stands for the database table.  Each row is pulled
    once, by the first midnight poll at or after its update (one pass over
    the table; ``start_database_pull`` polls a live one).
    """
    src = read_table(spark, tables, "source_purchases")
    poll = poll_time_of(F.col("update_ts"), FIRST_POLL, LAST_POLL)
    return (src.withColumn("poll_ts", poll).filter(F.col("poll_ts").isNotNull())
            .select(F.lit(JDBC_TOPIC).alias("topic"), *PURCHASE_COLUMNS, "poll_ts"))


def start_database_pull(rows: DataFrame, checkpoint: str, out: str, topic: str = JDBC_TOPIC,
                        key: str = "purchase_id", available_now: bool = True) -> StreamingQuery:
    """Publish the rows of a polled table (see ``database_stream``) to a topic, each update once."""
    landed = rows.withColumns({"topic": F.lit(topic), "partition": key_partition(F.col(key), DEFAULT_PARTITIONS)})
    return start_append_files(landed, checkpoint, out, available_now, ["topic", "partition"])


def rest_produce_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Records unpacked from accepted REST produce requests."""
    parsed = parse_requests(read_table(spark, tables, "proxy_requests"))
    return explode_records(parsed, ["request_id", "topic"]).select(
        "request_id", "pos", "topic", "key_json", "value_json")


def rest_produce_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected requests with their reason."""
    return _rejected(parse_requests(read_table(spark, tables, "proxy_requests")))


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", F.col("reject_reason").alias("reason"))


def produce(requests: DataFrame, topics_out: str, rejects_out: str) -> None:
    """Write the records of produce requests to their topics, and rejected requests to a folder of their own."""
    parsed = parse_requests(requests)
    records = explode_records(parsed, ["request_id", "topic"])
    write_topic(with_landing(records, F.col("topic"), key="key_json", spread=F.xxhash64("request_id", "pos")), topics_out)
    _rejected(parsed).write.mode("append").parquet(rejects_out)


def rest_produce_delivery(spark: SparkSession, tables: str, topics_out: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Write the records of REST produce requests to their topics and report where each record landed.

    Reads the topics back, so a record that is missing there is missing here.
    The outputs default to fresh folders under the session's checkpoint folder.
    """
    topics_out = topics_out or scratch_path(spark, "produced")
    produce(read_table(spark, tables, "proxy_requests"), topics_out, rejects_out or scratch_path(spark, "produce-rejects"))
    return read_topic(spark, topics_out).select(
        "request_id", "pos", "topic", "key_json", "value_json",
        F.col("partition").cast("int").alias("landed_partition"), F.col("offset").alias("landed_offset"))


JDBC_INCREMENTAL_PULL_SQL = """
WITH p AS (SELECT *, CASE WHEN update_ts = date_trunc('day', update_ts) THEN date_trunc('day', update_ts)
                          ELSE date_trunc('day', update_ts) + INTERVAL 1 DAY END AS nxt FROM source_purchases
           WHERE update_ts IS NOT NULL),
q AS (SELECT *, greatest(nxt, TIMESTAMPTZ '2026-03-02 00:00:00+00') AS poll_ts FROM p)
SELECT 'postgres-purchases' AS topic, purchase_id, product, quantity, created_ts, update_ts, poll_ts
FROM q WHERE poll_ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""
