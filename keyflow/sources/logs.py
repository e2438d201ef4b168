"""Reading topic logs.

A log table holds records ``topic, partition, offset, ts`` plus a key and a
value.  A record is identified by ``(topic, partition, offset)``; dumps may
hold exact copies of a record, which every job counts once.

Filters on ``topic`` are applied before anything else so that they reach the
Parquet scan as pushed filters (and prune directories when the log is stored
partitioned by topic).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("topic", "partition", "offset")
# Arrival order of a key's records when they span partitions: time first, then
# the position in the log.
ARRIVAL_ORDER = ("ts", "partition", "offset")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base, name))


def distinct_records(df: DataFrame, id_cols: Iterable[str] = RECORD_ID,
                     exact_copies: bool = True) -> DataFrame:
    """Keep one row per record id.

    Copies of a record in a dump are identical rows, so by default they are
    removed with ``distinct`` over the (already projected) columns, which
    plans a hash aggregate.  ``dropDuplicates`` on the id columns would plan
    a sort aggregate (its ``first`` of string columns has no fixed-width
    buffer); use ``exact_copies=False`` when copies may differ outside the id.
    """
    if exact_copies:
        return df.distinct()
    return df.dropDuplicates(list(id_cols))


def topic_scan(spark: SparkSession, base: str, table: str, topic: str | None = None,
               columns: Iterable[str] | None = None, distinct: bool = True) -> DataFrame:
    """Records of one topic (or all topics), each record once.

    With ``distinct`` false, copies stay: a latest-value table does not need
    the shuffle that removes them.
    """
    df = read_table(spark, base, table)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    if columns is not None:
        cols = list(dict.fromkeys([*RECORD_ID, *columns]))
        df = df.select(*cols)
    return distinct_records(df) if distinct else df


def multi_topic_scan(spark: SparkSession, base: str, table: str,
                     topics: Iterable[str]) -> DataFrame:
    """Several topics read as one feed, keeping each record's topic."""
    df = read_table(spark, base, table).filter(F.col("topic").isin(list(topics)))
    return distinct_records(df)


def kafka_scan(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
               starting_offsets: str = "earliest", streaming: bool = False,
               options: dict | None = None) -> DataFrame:
    """The same envelope read from a Kafka cluster (needs the Kafka connector).

    Keys and values arrive as bytes; decode them with ``keyflow.functions``.
    ``arrival_ts`` is the broker's record timestamp (log-append time when the
    topic is configured so), used by streaming jobs to bound dedupe state.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                     "key", "value", F.col("timestamp").alias("arrival_ts"))


def sequence_records(spark: SparkSession, count: int, key: str = "count", topic: str = "count-topic",
                     partitions: int = 2) -> DataFrame:
    """``count`` records with values "0", "1", … under one key (a load generator)."""
    return spark.range(count).select(
        F.lit(topic).alias("topic"), (F.col("id") % partitions).cast("int").alias("partition"),
        F.col("id").alias("offset"), F.current_timestamp().alias("ts"),
        F.lit(key).alias("key"), F.col("id").cast("string").alias("value"))
