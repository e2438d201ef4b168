"""Publish the updates of the aggregate tables to their output topics.

Subscribers read typed binary records: text as UTF-8, totals as big-endian
integers of the width that each topic is known for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import int_to_bytes, utf8_bytes
from keyflow.plans.inventory import inventory_totals_changelog
from keyflow.plans.text_topics import encode_windowed, key_stats_changelog, last_key_stats, windowed_text
from keyflow.sinks.topics import with_landing, write_topic

TOTALS_TOPIC = "total_purchases"
CHARACTERS_TOPIC = "aggregations-output-character-count-topic"
COUNT_TOPIC = "aggregations-output-count-topic"
REDUCE_TOPIC = "aggregations-output-reduce-topic"
WINDOWING_TOPIC = "windowing-output-topic"


def _update(topic: str, key: Column, value: Column) -> Column:
    return F.struct(F.lit(topic).alias("out_topic"), key.alias("key_bytes"), value.alias("value_bytes"))


def aggregate_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """One record per update of each aggregate, with the input record that caused it.

    Product totals and character counts have 4 bytes (the low ones, if a total
    does not fit), record counts 8.  Keys of windows end in the window's start.
    A joined text is published once, for its key's last record, as text that
    grows with every record would take quadratic space.
    """
    place = [F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")]
    totals = inventory_totals_changelog(spark, tables).select(
        *place, _update(TOTALS_TOPIC, utf8_bytes("product"), int_to_bytes("total_quantity", 4)).alias("u"))
    counts = key_stats_changelog(spark, tables).select(*place, F.explode(F.array(
        _update(CHARACTERS_TOPIC, utf8_bytes("key"), int_to_bytes("characters", 4)),
        _update(COUNT_TOPIC, utf8_bytes("key"), int_to_bytes("record_count", 8)))).alias("u"))
    texts = last_key_stats(spark, tables).select(*place, _update(REDUCE_TOPIC, utf8_bytes("key"), utf8_bytes("concatenation")).alias("u"))
    windows = encode_windowed(windowed_text(spark, tables), "partition", "offset").select(
        *place, _update(WINDOWING_TOPIC, F.col("key_bytes"), F.col("value_bytes")).alias("u"))
    rows = reduce(DataFrame.unionByName, [totals, counts, texts, windows])
    return rows.select("u.out_topic", "src_partition", "src_offset", "u.key_bytes", "u.value_bytes")


def write_aggregate_topics(spark: SparkSession, tables: str, out: str) -> None:
    """Append every update to its own output topic, equal keys in one partition."""
    rows = aggregate_topic_export(spark, tables)
    write_topic(with_landing(rows, F.col("out_topic"), key="key_bytes", spread=F.col("src_offset")), out)


AGGREGATE_TOPIC_EXPORT_SQL = """
WITH a AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM purchase_log WHERE topic = 'inventory_purchases' AND key IS NOT NULL),
p AS (SELECT *, sum(coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 0))
                OVER (PARTITION BY key ORDER BY ts, "partition", "offset")::BIGINT AS total FROM a),
t AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM text_log WHERE key IS NOT NULL AND value IS NOT NULL),
k AS (SELECT *, count(*) OVER upto AS n, string_agg(value, ' ') OVER upto AS joined,
             row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS back,
             sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) OVER upto AS characters
      FROM t WHERE topic = 'aggregations-input-topic' WINDOW upto AS (PARTITION BY key ORDER BY ts, "partition", "offset")),
s AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
             epoch_us(ts) // 10000000 * 10000000 AS start_us FROM t WHERE topic = 'windowing-input-topic'),
w AS (SELECT *, string_agg(value, ' ') OVER (PARTITION BY key, start_us ORDER BY ts, "partition", "offset") AS joined
      FROM s WHERE stream_time IS NULL OR epoch_us(stream_time) < start_us + 86400000000)
SELECT 'total_purchases' AS out_topic, "partition" AS src_partition, "offset" AS src_offset, encode(key) AS key_bytes,
       unhex(right(printf('%016x', total), 8)) AS value_bytes FROM p
UNION ALL SELECT 'aggregations-output-character-count-topic', "partition", "offset", encode(key), unhex(right(printf('%016x', characters::BIGINT), 8)) FROM k
UNION ALL SELECT 'aggregations-output-count-topic', "partition", "offset", encode(key), unhex(printf('%016x', n)) FROM k
UNION ALL SELECT 'aggregations-output-reduce-topic', "partition", "offset", encode(key), encode(joined) FROM k WHERE back = 1
UNION ALL SELECT 'windowing-output-topic', "partition", "offset", encode(key) || unhex(printf('%016x', start_us // 1000)), encode(joined) FROM w
"""
