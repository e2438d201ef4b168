"""Streaming sources and idempotent sinks.

``UpsertSink`` is a ``foreachBatch`` writer for keyed result tables (totals
per product, latest row per key): every micro-batch writes the rows it changed
into its own ``_batch=<id>`` folder, replacing that folder if the batch is
replayed after a failure.  ``read_upserts`` reads the current table: the row
from the newest batch per key, with deleted keys removed.  From time to time the
sink merges its batches into a snapshot, so that readers need only that and the
batches since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.streaming.state import VersionedTables

DELETED = "_deleted"


def log_stream(spark: SparkSession, folder: str, schema: StructType,
               max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Records arriving as Parquet files in ``folder`` (oldest files first).

    Adds ``arrival_ts``, the landing time of the record's file, which the
    jobs use to bound how long they remember record ids for deduplication.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder).withColumn("arrival_ts", F.col("_metadata.file_modification_time"))


class UpsertSink:
    """``foreachBatch`` target keeping the changed rows of each micro-batch.

    With ``keys``, the table is written as a snapshot after every
    ``snapshot_every`` batches.  Readers use it once it is complete, so one cut
    short changes nothing.  The batches that it holds are not read again; they
    stay until the storage expires them.
    """

    def __init__(self, path: str, keys: Sequence[str] = (), snapshot_every: int = 100):
        self.path, self.keys, self.snapshot_every = path.rstrip("/"), keys, snapshot_every
        self.snapshots = _snapshots(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}"))
        if self.keys and (batch_id + 1) % self.snapshot_every == 0:
            # A batch that is run again must not read the snapshot that it writes.
            self.snapshots.write("table", batch_id, read_upserts(batch.sparkSession, self.path, self.keys, before=batch_id))


def _snapshots(path: str) -> VersionedTables:
    return VersionedTables(f"{path.rstrip('/')}/_snapshots")


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current keyed table: newest row per key over the last snapshot and the batches since.

    Only snapshots of batches before ``before`` are used, if it is given.
    """
    snapshot = _snapshots(path).newest(spark, "table", before)
    rows = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/_batch=*").filter(F.col("_batch") > snapshot)
    if snapshot >= 0:
        merged = spark.read.parquet(f"{path.rstrip('/')}/_snapshots/table/v={snapshot}")
        rows = rows.unionByName(merged.withColumn("_batch", F.lit(snapshot)), allowMissingColumns=True)
    cols = [c for c in rows.columns if c not in (*keys, "_batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    out = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    if DELETED in cols:
        out = out.filter(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
    return out


def start_upserts(df: DataFrame, keys: Sequence[str], checkpoint: str, out: str, available_now: bool = True):
    """Run an update-mode query into an ``UpsertSink``."""
    writer = (df.writeStream.outputMode("update").foreachBatch(UpsertSink(out, keys))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_append_files(df: DataFrame, checkpoint: str, out: str, available_now: bool = True,
                       partition_by: Sequence[str] = ()):
    """Run an append-mode query into the exactly-once Parquet file sink."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
