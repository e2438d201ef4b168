"""Aggregates per key that a late record corrects cheaply.

Totals and ordered texts are kept per key and hour of record time.  A record
that arrives late changes its own hour only: that hour is computed anew from its
records, and readers add up the hours.  The work of a batch therefore follows
the hours that its records fall into, not the history of their keys.

A copy of a record has its time, so it meets the first one in its hour however
much later it lands; no list of record ids is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.running import time_bucket
from keyflow.sources.logs import ARRIVAL_ORDER, RECORD_ID
from keyflow.streaming.io import UpsertSink, read_upserts
from keyflow.streaming.state import VersionedTables

HOUR = 3600
CHUNK = ["key", "chunk"]
JOIN_TEXT = "listagg({}, ' ') WITHIN GROUP (ORDER BY {})"


class KeyedChunksStep:
    """A ``foreachBatch`` step that upserts, per key and hour, sums and the joined text of the records.

    ``prepare`` turns a batch into distinct records with ``topic``,
    ``partition``, ``offset``, ``ts``, ``key`` and the columns ``sums`` and
    ``text``.  Each sum and the text has an output table of its own under
    ``out``.  With ``updates``, another table has a row per record with the
    sums of its hour up to it, see ``read_changelog``.
    """

    def __init__(self, state_dir: str, out: str, prepare: Callable[[DataFrame], DataFrame], sums: Sequence[str],
                 text: str | None = None, updates: bool = False):
        self.tables, self.out = VersionedTables(state_dir), out.rstrip("/")
        self.prepare, self.sums, self.text, self.updates = prepare, list(sums), text, updates

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = time_bucket("ts", 24 * HOUR)
        new = self.prepare(batch).withColumn("chunk", time_bucket("ts", HOUR)).withColumn("day", day)
        earlier, known = self.tables.read_earlier("records", batch_id, batch.withColumn("day", day), new.schema)
        fresh = self.tables.append("records", batch_id, new.join(known.select(*RECORD_ID), list(RECORD_ID), "left_anti"), "day")
        hours = earlier.join(fresh.select(*CHUNK).distinct(), CHUNK, "left_semi").unionByName(fresh)
        if self.text or not self.updates:  # else only the updates are made from them
            hours = self.tables.write("hours", batch_id, hours)
        summed = hours
        if self.updates:
            upto = Window.partitionBy(*CHUNK).orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            rows = hours.select(*RECORD_ID, *CHUNK, *self.sums, *[F.sum(c).over(upto).cast("long").alias(f"{c}_in_chunk") for c in self.sums])
            UpsertSink(f"{self.out}/updates")(rows, batch_id)
            summed = batch.sparkSession.read.schema(rows.schema).parquet(f"{self.out}/updates/_batch={batch_id}")
        for name in self.sums:
            UpsertSink(f"{self.out}/{name}")(summed.groupBy(*CHUNK).agg(F.sum(name).cast("long").alias(name)), batch_id)
        if self.text:
            joined = F.expr(JOIN_TEXT.format(self.text, ", ".join(ARRIVAL_ORDER)))
            UpsertSink(f"{self.out}/{self.text}")(hours.groupBy(*CHUNK).agg(joined.alias(self.text)), batch_id)


def read_sum(spark: SparkSession, out: str, name: str) -> DataFrame:
    """``key`` and its current total of ``name``."""
    return read_upserts(spark, f"{out}/{name}", CHUNK).groupBy("key").agg(F.sum(name).cast("long").alias(name))


def read_text(spark: SparkSession, out: str, name: str) -> DataFrame:
    """``key`` and its current text: all its values in order, joined by spaces."""
    return read_upserts(spark, f"{out}/{name}", CHUNK).groupBy("key").agg(F.expr(JOIN_TEXT.format(name, "chunk")).alias(name))


def read_changelog(spark: SparkSession, out: str, sums: Sequence[str]) -> DataFrame:
    """Each record with its key, its own values and the key's running totals (``total_…``) up to it."""
    # A batch writes all records of the hours that it touches, so an hour's last batch has its current rows.
    here, batches = [*CHUNK, "_batch"], lambda name: spark.read.option("basePath", f"{out}/{name}").parquet(f"{out}/{name}/_batch=*")
    rows = batches("updates")
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    for name in sums:
        hours = batches(name).groupBy(*CHUNK).agg(F.max_by(name, "_batch").alias(name), F.max("_batch").alias("_batch"))
        rows = rows.join(hours.select(*here, F.coalesce(F.sum(name).over(before), F.lit(0)).alias("_carried")), here)
        rows = rows.withColumn(f"total_{name}", F.col(f"{name}_in_chunk") + F.col("_carried")).drop("_carried", f"{name}_in_chunk")
    return rows.drop("chunk", "_batch")
