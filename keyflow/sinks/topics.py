"""Topic sinks: records written as a folder partitioned by topic and partition.

Equal keys land in the same partition (``pmod(hash(key), partitions)``); a
record without a key is spread by its offset.  The sink gives each written
record the next free offset of its (topic, partition) and stores it with the
record, so a read-back sees where every record landed.  Writes go through
Spark's commit protocol: a failed or retried task leaves no partial output, and
a failed job raises its error to the caller.

The next free offset of each partition stands in a small table beside the
records (``_positions``, which readers of the folder skip).  An append takes its
offsets there before it writes: after a crash some stay unused, but none is
ever used twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.streaming.state import VersionedTables

DEFAULT_PARTITIONS = 3


def key_partition(key: Column, partitions: int, fallback: Column | None = None) -> Column:
    """Partition of a record: hash of the key, or of ``fallback`` for null keys."""
    by_key = F.pmod(F.hash(key), F.lit(partitions))
    if fallback is None:
        return by_key
    return F.when(key.isNotNull(), by_key).otherwise(F.pmod(F.hash(fallback), F.lit(partitions)))


def with_landing(df: DataFrame, topic: Column | str, partitions: int = DEFAULT_PARTITIONS,
                 key: str = "key", partition: Column | None = None,
                 spread: Column | None = None) -> DataFrame:
    """Attach the topic, partition and offset a record is written at.

    ``partition`` overrides the key hash (a routing rule).  ``offset`` is only
    the record's place in this write; ``write_topic`` turns it into a position.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    part = partition if partition is not None else key_partition(F.col(key), partitions, spread)
    out = df.withColumn("topic", topic_col).withColumn("partition", part.cast("int"))
    return out.withColumn("offset", F.monotonically_increasing_id())


def write_topic(df: DataFrame, out: str) -> None:
    """Append landed records (with ``topic`` and ``partition``) to a topic folder.

    Offsets continue where the partition ends and have no gaps.  Each task's
    records are counted per partition; a running sum over the tasks says where
    the task begins, so that a partition with most of the records is still
    numbered and written by many tasks.  One writer at a time.
    """
    spark = df.sparkSession
    partition = ["topic", "partition"]
    # Stored first: records and counts must agree even if the input differs when it is read again.
    staged = df.withColumn("_task", F.spark_partition_id()).checkpoint()
    counts = staged.groupBy(*partition, "_task").agg(F.count(F.lit(1)).alias("_records"))

    positions = VersionedTables(f"{out.rstrip('/')}/_positions")
    version = positions.newest(spark, "next") + 1
    taken = positions.read(spark, "next", version, NEXT_POSITIONS) if version else _stored_ends(spark, out)
    added = counts.groupBy(*partition).agg(F.sum("_records").alias("_added"))
    positions.write("next", version, taken.join(added, partition, "full").select(
        *partition, (F.coalesce("next_offset", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("next_offset")))

    before = Window.partitionBy(*partition).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = (counts.join(taken, partition, "left").select(
        *partition, "_task", (F.coalesce("next_offset", F.lit(0)) + F.coalesce(F.sum("_records").over(before), F.lit(0))).alias("_begin")))
    place = F.row_number().over(Window.partitionBy(*partition, "_task").orderBy("offset"))
    landed = staged.withColumn("_place", place).join(begins, [*partition, "_task"]).withColumn("offset", F.col("_begin") + F.col("_place") - 1)
    landed.select(df.columns).write.mode("append").partitionBy(*partition).parquet(out)


NEXT_POSITIONS = "topic string, partition int, next_offset long"


def _stored_ends(spark: SparkSession, out: str) -> DataFrame:
    """The ends of the partitions of a folder without a table of positions, from its records."""
    try:
        stored = spark.read.parquet(out)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], NEXT_POSITIONS)
    return stored.groupBy(F.col("topic").cast("string").alias("topic"), F.col("partition").cast("int").alias("partition")).agg(
        (F.max("offset") + 1).alias("next_offset"))


def read_topic(spark: SparkSession, out: str, topic: str | None = None) -> DataFrame:
    """Read a topic folder back (partition pruning on ``topic``)."""
    df = spark.read.parquet(out)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None,
                options: dict | None = None) -> None:
    """Produce records to Kafka (needs the Kafka connector).

    ``key`` and ``value`` must be string or binary; a ``topic`` column picks
    the topic per row unless ``topic`` is given, and a ``partition`` column
    routes explicitly.  Equal keys land in one partition by the producer's
    partitioner.
    """
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
