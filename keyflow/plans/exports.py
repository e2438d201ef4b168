"""Copies and exports of topic records: record logs, value files, JSON
exports, topic copies and multi-topic feeds.

Every job reads only the columns it needs from the topics it names (the topic
filter is pushed into the Parquet scan) and keeps each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import format_record
from keyflow.sinks.files import write_json_lines, write_lines
from keyflow.sinks.topics import with_landing, write_topic
from keyflow.sources.logs import multi_topic_scan as scan_topics
from keyflow.sources.logs import topic_scan

# Line layout of a consumed record, as a console consumer prints it.
RECORD_LINE = "key=%s, value=%s, topic=%s, partition=%s, offset=%s"


def purchase_record_log(spark: SparkSession, tables: str,
                        topic: str = "inventory-purchases") -> DataFrame:
    """One text line per record of the hyphenated purchase topic."""
    recs = topic_scan(spark, tables, "purchase_log", topic, ["key", "value"])
    return recs.select("partition", "offset",
                       format_record(RECORD_LINE, "key", "value", "topic", "partition", "offset").alias("line"))


def write_purchase_record_log(spark: SparkSession, tables: str, out: str) -> None:
    """Append the record lines to a text output."""
    write_lines(purchase_record_log(spark, tables), "line", out)


def purchase_file_sink(spark: SparkSession, tables: str,
                       topic: str = "inventory_purchases") -> DataFrame:
    """Values of the purchase topic as text lines ('null' for a null value)."""
    recs = topic_scan(spark, tables, "purchase_log", topic, ["value"])
    return recs.select("partition", "offset", F.coalesce("value", F.lit("null")).alias("line"))


def purchase_json_export(spark: SparkSession, tables: str,
                         topic: str = "inventory_purchases") -> DataFrame:
    """Records of ``topic`` as JSON objects (topic, key, value, partition, offset)."""
    recs = topic_scan(spark, tables, "purchase_log", topic, ["key", "value"])
    doc = F.to_json(F.struct("topic", "key", "value", "partition", "offset"),
                    {"ignoreNullFields": "false"})
    return recs.select("partition", "offset", doc.alias("json"))


def write_purchase_json_export(spark: SparkSession, tables: str, out: str,
                               topic: str = "inventory_purchases") -> None:
    recs = topic_scan(spark, tables, "purchase_log", topic, ["key", "value"])
    write_json_lines(recs.select("topic", "key", "value", "partition", "offset"), out)


def topic_copy(spark: SparkSession, tables: str, topic: str = "streams-input-topic") -> DataFrame:
    """Records of the streams input topic, copied with key, value and time unchanged."""
    recs = topic_scan(spark, tables, "text_log", topic, ["ts", "key", "value"])
    return recs.select(F.col("partition").alias("src_partition"),
                       F.col("offset").alias("src_offset"), "key", "value", "ts")


def write_topic_copy(spark: SparkSession, tables: str, out: str,
                     target: str = "streams-output-topic") -> None:
    """Write the copy to ``target``; equal keys land in one partition."""
    copy = topic_copy(spark, tables)
    write_topic(with_landing(copy, target, spread=F.col("src_offset")), out)


JOIN_TOPICS = ("joins-input-topic-left", "joins-input-topic-right")


def multi_topic_scan(spark: SparkSession, tables: str, topics=JOIN_TOPICS) -> DataFrame:
    """The listed topics of ``text_log`` as one feed of records."""
    return scan_topics(spark, tables, "text_log", topics).select(
        "topic", "partition", "offset", "ts", "key", "value")


PURCHASE_RECORD_LOG_SQL = """
SELECT "partition", "offset",
       'key=' || COALESCE(key, 'null') || ', value=' || COALESCE(value, 'null') || ', topic=' || topic
       || ', partition=' || CAST("partition" AS VARCHAR) || ', offset=' || CAST("offset" AS VARCHAR) AS line
FROM (SELECT DISTINCT * FROM purchase_log WHERE topic = 'inventory-purchases')
"""

PURCHASE_FILE_SINK_SQL = """
SELECT "partition", "offset", COALESCE(value, 'null') AS line
FROM (SELECT DISTINCT * FROM purchase_log WHERE topic = 'inventory_purchases')
"""

TOPIC_COPY_SQL = """
SELECT "partition" AS src_partition, "offset" AS src_offset, key, value, ts
FROM (SELECT DISTINCT * FROM text_log WHERE topic = 'streams-input-topic')
"""

MULTI_TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM text_log
WHERE topic IN ('joins-input-topic-left', 'joins-input-topic-right')
"""
