"""Decode framed records while new schemas are still being registered."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.avro import decode_frames, frame_magic_ok, frame_schema_id
from keyflow.plans.avro_records import Registry
from keyflow.sources.logs import RECORD_ID
from keyflow.streaming.io import UpsertSink
from keyflow.streaming.state import VersionedTables


class WaitingFramesStep:
    """A ``foreachBatch`` step that keeps frames ahead of their schema until it is registered.

    ``registry`` is called for each batch and gives the schemas known by then.
    ``out/decoded`` gets each readable frame as ``record_json``, with the fields
    of its own schema; ``out/rejects`` gets the others with a ``reason``.  A
    frame waits until the log is ``patience`` past it and is then rejected, too.
    Null values give no row.  Both tables are read with ``read_upserts``, so a
    copy of a record adds nothing.
    """

    FRAMES = "topic string, partition int, offset long, ts timestamp, value binary"

    def __init__(self, state_dir: str, out: str, registry: Callable[[DataFrame], Registry], patience: dt.timedelta):
        self.tables, self.out = VersionedTables(state_dir), out.rstrip("/")
        self.registry, self.patience = registry, patience

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, registry = batch.sparkSession, self.registry(batch)
        names = [c.split()[0] for c in self.FRAMES.split(", ")]
        waiting = self.tables.read(spark, "waiting", batch_id, self.FRAMES)
        frames = waiting.unionByName(batch.filter("value is not null").select(*names)).distinct()
        frames = self.tables.write("frames", batch_id, frames.withColumn(
            "schema_id", F.when(frame_magic_ok(F.col("value")), frame_schema_id(F.col("value")).cast("int"))))

        decoded = [self._decode(frames, schema_id, subject, fields) for schema_id, (subject, _, fields) in registry.entries.items()]
        known = F.col("schema_id").isin(list(registry.entries))
        newest = frames.agg(F.max("ts")).first()[0]
        given_up = F.lit(False) if newest is None else F.col("ts") < F.lit(newest - self.patience)
        others = frames.withColumn("reason", F.when(F.col("schema_id").isNull(), "bad_magic").when(~known & given_up, "unknown_schema"))
        failed = [d.filter("reason is not null").select(*RECORD_ID, "reason") for d in decoded]
        rejects = reduce(DataFrame.unionByName, failed, others.filter("reason is not null").select(*RECORD_ID, "reason"))
        UpsertSink(f"{self.out}/rejects")(rejects, batch_id)
        none = spark.createDataFrame([], "topic string, partition int, offset long, ts timestamp, schema_id int, record_json string")
        good = [d.filter("reason is null").select(*none.columns) for d in decoded]
        UpsertSink(f"{self.out}/decoded")(reduce(DataFrame.unionByName, good, none), batch_id)
        self.tables.write("waiting", batch_id, others.filter(~known & F.col("reason").isNull()).select(*names))

    def _decode(self, frames: DataFrame, schema_id: int, subject: str, fields: list) -> DataFrame:
        """The frames of one schema: ``record_json``, or the ``reason`` why there is none."""
        rows = decode_frames(frames.filter(F.col("schema_id") == schema_id), "value", "schema_id", {schema_id: fields}, fields, prefix="_f_")
        record = F.to_json(F.struct(*[F.col(f"_f_{f.name}").alias(f.name) for f in fields]), {"ignoreNullFields": "false"})
        reason = F.when(F.concat("topic", F.lit("-value")) != subject, "unknown_schema").when(~F.col("_avro_ok"), "bad_body")
        return rows.withColumn("record_json", record).withColumn("reason", reason)
