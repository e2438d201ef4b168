"""Streaming jobs over log records.

Native jobs (vacation totals, mailing names, copies of topics, the 365-day join) are ordinary streaming DataFrame plans: Spark keeps their state
in the checkpoint.  Copies of a record are dropped with streaming
deduplication on the record id, however much later a copy arrives: the ids
stay in the state store (use the RocksDB provider, which keeps them on disk).
A caller whose source bounds how late copies arrive can pass that delay as
``dedupe_within``; with a stream that carries ``arrival_ts`` (the landing time
of a file, or a Kafka record's log-append time) ids are then forgotten after
it, and later copies count again.

Product totals, group consumption and order-sensitive jobs (eager joins, windowed text with
per-partition lateness, running totals and joined texts) run as ``foreachBatch`` steps over
state tables; see ``keyflow.streaming.state`` and ``keyflow.streaming.chunks``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.text import format_record, int_or_zero, utf16_length
from keyflow.operators.aggregates import keyed
from keyflow.operators.joins import SIDE_COLUMNS, interval_pairs, unmatched_records
from keyflow.operators.running import time_bucket
from keyflow.operators.windows import DEFAULT_GRACE_SECONDS, window_start
from keyflow.plans.avro_records import PERSON_TOPIC, PURCHASE_TOPIC, Registry, archive_lines, decode_records
from keyflow.plans.delimited import CONTACTS, SIGNUPS, SIGNUPS_WITH_FLAG, VACATIONS, sum_by_employee, typed_topic
from keyflow.plans.signups import first_names, record_lines, reverse_values
from keyflow.plans.text_topics import (AGGREGATIONS_TOPIC, INNER_TOPIC, JOIN_WITHIN_SECONDS, LEFT_OUT_TOPIC, LEFT_TOPIC, OUTER_TOPIC,
                                       RIGHT_TOPIC, STATELESS_TOPIC, branch_and_case)
from keyflow.sinks.files import start_line_stream
from keyflow.sinks.topics import DEFAULT_PARTITIONS, key_partition
from keyflow.sources.logs import ARRIVAL_ORDER, RECORD_ID
from keyflow.streaming.chunks import KeyedChunksStep
from keyflow.streaming.io import DELETED, UpsertSink, start_append_files, start_upserts
from keyflow.streaming.rollout import WaitingFramesStep
from keyflow.streaming.state import VersionedTables


def _distinct(records: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    if dedupe_within and "arrival_ts" in records.columns:
        return (records.withWatermark("arrival_ts", dedupe_within)
                .dropDuplicatesWithinWatermark(list(RECORD_ID)))
    return records.dropDuplicates(list(RECORD_ID))


# ------------------------------------------------------------ native jobs

def start_inventory_totals(records: DataFrame, checkpoint: str, out: str,
                           topic: str = "inventory_purchases", dedupe_within: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Product totals, upserted per micro-batch for the products that changed.

    The records counted so far are kept by day under the checkpoint, see
    ``_append_new``.  With ``dedupe_within``, Spark's state store keeps their ids
    for that long instead.
    """
    purchases = records.filter((F.col("topic") == topic) & F.col("key").isNotNull())
    if dedupe_within:
        totals = (_distinct(purchases, dedupe_within).groupBy(F.col("key").alias("product"))
                  .agg(F.sum(int_or_zero("value")).cast("long").alias("total_quantity")))
        return start_upserts(totals, ["product"], checkpoint, out, available_now)
    tables, sink = VersionedTables(f"{checkpoint}/totals"), UpsertSink(out, ["product"])

    def count(batch: DataFrame, batch_id: int) -> None:
        quantities = batch.select("partition", "offset", F.col("key").alias("product"), int_or_zero("value").alias("quantity"),
                                  time_bucket("ts", 86_400).alias("day"))
        new = _append_new(tables, "records", batch_id, quantities)
        added = new.groupBy("product").agg(F.sum("quantity").cast("long").alias("total_quantity"))
        before = tables.read(batch.sparkSession, "products", batch_id, "product string, total_quantity long")
        totals = (before.withColumn("changed", F.lit(False)).unionByName(added.withColumn("changed", F.lit(True)))
                  .groupBy("product").agg(F.sum("total_quantity").alias("total_quantity"), F.max("changed").alias("changed")))
        totals = tables.write("products", batch_id, totals)
        sink(totals.filter("changed").drop("changed"), batch_id)

    return _start_batches(purchases, count, checkpoint, available_now)


def _append_new(tables: VersionedTables, name: str, batch_id: int, records: DataFrame) -> DataFrame:
    """Append the records of a batch that no earlier batch brought, by ``day`` of record time, and return them.

    A copy has the time and the offset of its record, so it is looked for only where
    its batch touches those, however much later it lands; no record ids are held in memory.
    """
    place = ["partition", "offset"]
    _, earlier = tables.read_earlier(name, batch_id, records, records.schema)
    # Tasks merged by shuffled size would each hold a large part of the batch.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fresh = records.repartition(tasks, *place).distinct().join(earlier.select(*place), place, "left_anti")
    return tables.append(name, batch_id, fresh, "day")


def start_vacation_totals(records: DataFrame, checkpoint: str, out: str,
                          dedupe_within: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Vacation days per employee id, upserted as records arrive."""
    topic, ddl = VACATIONS
    recs = _distinct(records.filter(F.col("topic") == topic), dedupe_within)
    return start_upserts(sum_by_employee(typed_topic(recs, ddl)), ["employee_id"], checkpoint, out, available_now)


def start_signup_first_names(records: DataFrame, checkpoint: str, out: str,
                             dedupe_within: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Mailing first names, appended exactly once to a Parquet folder."""
    names = first_names(_distinct(records, dedupe_within))
    return start_append_files(names.select("partition", "offset", "member_id", "first_name"),
                              checkpoint, out, available_now)


def start_group_consumer(records: DataFrame, group_id: str, checkpoint: str, out: str,
                         topic: str = "inventory_purchases", available_now: bool = True) -> StreamingQuery:
    """Consume ``topic`` as ``group_id``: the group's own checkpoint is its position.

    A batch's records go to a folder of their own, which a batch that is run
    again replaces, without copies, see ``_append_new``.
    """
    consumed = VersionedTables(out)

    def consume(batch: DataFrame, batch_id: int) -> None:
        _append_new(consumed, f"group_id={group_id}", batch_id, batch.filter(F.col("topic") == topic).select(
            "partition", "offset", "key", "value", time_bucket("ts", 86_400).alias("day")))

    return _start_batches(records, consume, checkpoint, available_now)


def _start_topic(rows: DataFrame, topic: str, checkpoint: str, out: str, spread: str, key: str = "key",
                 available_now: bool = True) -> StreamingQuery:
    """Append rows to a topic folder, equal keys in one partition, each exactly once."""
    landed = rows.withColumn("topic", F.lit(topic)).withColumn(
        "partition", key_partition(F.col(key), DEFAULT_PARTITIONS, F.col(spread)))
    return start_append_files(landed, checkpoint, out, available_now, ["topic", "partition"])


def start_topic_copy(records: DataFrame, checkpoint: str, out: str, topic: str = "streams-input-topic",
                     out_topic: str = "streams-output-topic", available_now: bool = True) -> StreamingQuery:
    """Copy a topic as records arrive, with the position that each came from."""
    rows = _distinct(records.filter(F.col("topic") == topic)).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "value", "ts")
    return _start_topic(rows, out_topic, checkpoint, out, "src_offset", available_now=available_now)


def start_stateless_chain(records: DataFrame, checkpoint: str, out: str,
                          out_topic: str = "stateless-transformations-output-topic",
                          available_now: bool = True) -> StreamingQuery:
    """Branch, filter and change case as records arrive.

    The number of merged records of each batch is in the query's progress
    (``observedMetrics``, under ``merged``).
    """
    merged = branch_and_case(_distinct(records.filter(F.col("topic") == STATELESS_TOPIC)))
    merged = merged.observe("merged", F.count(F.lit(1)).alias("records"))
    return _start_topic(merged, out_topic, checkpoint, out, "src_offset", available_now=available_now)


def start_reverse_values(records: DataFrame, checkpoint: str, out: str, out_topic: str = "test-output-topic",
                         available_now: bool = True) -> StreamingQuery:
    """Reverse the text values of binary records (``key_bytes``, ``value_bytes``) as they arrive."""
    rows = reverse_values(_distinct(records)).withColumnsRenamed(
        {"partition": "src_partition", "offset": "src_offset"})
    return _start_topic(rows, out_topic, checkpoint, out, "src_offset", "key_bytes", available_now)


def start_signup_record_log(records: DataFrame, checkpoint: str, out: str,
                            available_now: bool = True) -> StreamingQuery:
    """One text line per signup record; progress is saved after a batch's lines are stored.

    A batch that is run again after a crash adds no line: the sink's own log
    says that the batch is there already.
    """
    return start_line_stream(record_lines(_distinct(records)), "line", out, checkpoint, available_now)


def start_purchase_archive(records: DataFrame, registry: Registry, checkpoint: str, out: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append decoded purchases to a text archive; ``read_purchase_archive`` reads it.

    Progress is saved after a batch's lines are stored, and lines are never
    rewritten.  Frames that cannot be decoded are left out and end nothing.
    """
    rows = decode_records(_distinct(records.filter(F.col("topic") == PURCHASE_TOPIC)), PURCHASE_TOPIC, registry)
    lines = archive_lines(rows.filter(F.col("status") == "ok"))
    placed = lines.select(F.concat_ws("\t", "partition", "offset", "line").alias("line"))
    return start_line_stream(placed, "line", out, checkpoint, available_now)


def read_purchase_archive(spark: SparkSession, out: str) -> DataFrame:
    """The lines of the archive, after the ``partition`` and ``offset`` that each starts with."""
    place = r"^(\d+)\t(\d+)\t(.*)$"
    return spark.read.text(out).select(F.regexp_extract("value", place, 1).cast("int").alias("partition"),
                                       F.regexp_extract("value", place, 2).cast("long").alias("offset"),
                                       F.regexp_extract("value", place, 3).alias("line"))


def start_person_ingest(records: DataFrame, registry: Registry, checkpoint: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    """Decode framed Person records as they arrive, each exactly once.

    The output is partitioned by ``status``: ``ok`` holds the typed records,
    the other folders the rejected frames by reason (with null fields).
    """
    rows = decode_records(_distinct(records.filter(F.col("topic") == PERSON_TOPIC)), PERSON_TOPIC, registry)
    rows = rows.filter(F.col("status") != "delete").select(
        "partition", "offset", "key", "schema_id", "id", "first_name", "last_name", "email", "twitter", "status")
    return start_append_files(rows, checkpoint, out, available_now, ["status"])


def start_latest_by_key(records: DataFrame, key: str, value: str, checkpoint: str, out: str,
                        topic: str | None = None, available_now: bool = True) -> StreamingQuery:
    """A topic read as a table: the last record per key wins, a null value deletes."""
    recs = records if topic is None else records.filter(F.col("topic") == topic)
    return _start_latest(recs, key, [value], ARRIVAL_ORDER, F.col(value).isNull(), checkpoint, out, available_now)


def start_vacation_latest(records: DataFrame, checkpoint: str, out: str,
                          available_now: bool = True) -> StreamingQuery:
    """The vacation topic's latest row per row key; malformed values neither set nor delete."""
    topic, ddl = VACATIONS
    rows = typed_topic(records.filter(F.col("topic") == topic), ddl, keep_deletes=True)
    return _start_latest(rows, "rowkey", ["employee_id", "name", "vacation_days"], ("rowtime", "partition", "offset"),
                         F.col("is_delete"), checkpoint, out, available_now)


def _start_latest(rows: DataFrame, key: str, columns: list[str], order: tuple[str, ...], deletes: Column,
                  checkpoint: str, out: str, available_now: bool) -> StreamingQuery:
    """Upsert the last row per key, marking deleted keys, so that ``read_upserts`` gives the live table.

    A native update-mode aggregate keeps one candidate row per key.  Copies of
    a record cannot change which row is last, so no record ids are remembered.
    """
    row = F.struct(*columns, *order, deletes.alias(DELETED))
    last = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    return start_upserts(last.select(key, "_last.*"), [key], checkpoint, out, available_now)


def late_records(query: StreamingQuery) -> int:
    """How many records a native query has dropped, in its recent batches, because they came later than allowed."""
    return sum(op.numRowsDroppedByWatermark for progress in query.recentProgress for op in progress.stateOperators)


def start_member_email_list(records: DataFrame, checkpoint: str, out: str, lateness: str,
                            available_now: bool = True) -> StreamingQuery:
    """Signups joined to contacts within 365 days, as a native stream-stream join.

    Both sides are watermarked on their record time; Spark keeps each side's
    rows until the other side's watermark passes them by the join bound, so
    state holds 365 days plus ``lateness`` of records.  ``lateness`` must
    cover how far back records arrive (backfilled contacts); ``late_records``
    counts those that it does not cover.
    """
    def side(spec):
        topic, ddl = spec
        recs = (records.filter(F.col("topic") == topic)
                .withWatermark("ts", lateness)
                .dropDuplicates([*RECORD_ID, "ts"]))
        return typed_topic(recs, ddl)
    s, c = side(SIGNUPS), side(CONTACTS)
    s = s.filter(F.col("rowkey").isNotNull()).select(
        F.col("rowkey").alias("s_rowkey"), F.col("partition").alias("s_partition"),
        F.col("offset").alias("s_offset"), F.col("rowtime").alias("s_time"), "firstname", "lastname")
    c = c.filter(F.col("rowkey").isNotNull()).select(
        F.col("rowkey").alias("c_rowkey"), F.col("partition").alias("c_partition"),
        F.col("offset").alias("c_offset"), F.col("rowtime").alias("c_time"), "email")
    cond = ((F.col("s_rowkey") == F.col("c_rowkey"))
            & (F.col("c_time") >= F.col("s_time") - F.expr("INTERVAL 365 DAYS"))
            & (F.col("c_time") <= F.col("s_time") + F.expr("INTERVAL 365 DAYS")))
    joined = s.join(c, cond, "inner").select(
        F.col("s_rowkey").alias("rowkey"), "s_partition", "s_offset", "c_partition", "c_offset",
        "firstname", "lastname", "email", F.greatest("s_time", "c_time").alias("rowtime"))
    return start_append_files(joined, checkpoint, out, available_now)


# ------------------------------------------------------- foreachBatch jobs

def _start_batches(records: DataFrame, step, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``step`` for each micro-batch, with adaptive plans, which Spark turns off in the sessions of streams."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        step(batch, batch_id)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _max_ts(df: DataFrame):
    return df.agg(F.max("ts")).first()[0]


class EagerJoinStep:
    """Inner, left and outer joins within ``within_seconds``, emitting on arrival.

    Records arrive in (ts, left before right, partition, offset) order, up to
    ``lateness_seconds`` late.  Each batch joins its new records to the recent
    records of both sides (kept for the join window plus the lateness), emits
    every new pair, and emits a new record with a null partner when no partner
    arrived before it.

    A record that is later than that may have lost its partners.  It is joined
    to nothing and goes to the table ``late`` instead, and so do copies that
    late.  The joined rows are in ``joined``.
    """

    RECENT = ("side string, key string, partition int, offset long, ts timestamp, value string")

    def __init__(self, state_dir: str, out: str, left_topic: str, right_topic: str,
                 lateness_seconds: int, within_seconds: int = JOIN_WITHIN_SECONDS):
        self.tables, self.out = VersionedTables(state_dir), out.rstrip("/")
        self.left_topic, self.right_topic = left_topic, right_topic
        self.within, self.lateness = within_seconds, lateness_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = self.tables
        recent = tables.read(spark, "recent", batch_id, self.RECENT)
        side = F.when(F.col("topic") == self.left_topic, "l").when(F.col("topic") == self.right_topic, "r")
        new = (keyed(batch.withColumn("side", side).filter(F.col("side").isNotNull()))
               .select("side", "key", "partition", "offset", "ts", "value").distinct()
               .join(recent.select("side", "partition", "offset"), ["side", "partition", "offset"], "left_anti"))
        seen = _max_ts(recent)
        if seen is not None:
            oldest = F.lit(seen) - F.expr(f"INTERVAL {self.lateness} SECONDS")
            new.filter(F.col("ts") < oldest).write.mode("overwrite").parquet(f"{self.out}/late/_batch={batch_id}")
            new = new.filter(F.col("ts") >= oldest)
        pool = (recent.withColumn("is_new", F.lit(False))
                .unionByName(new.withColumn("is_new", F.lit(True))))
        pool = tables.write("pool", batch_id, pool)
        cols = (*SIDE_COLUMNS, "is_new")
        left, right = pool.filter(F.col("side") == "l"), pool.filter(F.col("side") == "r")
        pairs = interval_pairs(left, right, self.within, columns=cols)
        new_pairs = pairs.filter(F.col("l_is_new") | F.col("r_is_new")).drop("l_is_new", "r_is_new")
        plain = pairs.drop("l_is_new", "r_is_new")
        left_alone = unmatched_records(left.filter("is_new"), plain, "l", "r", "eager")
        right_alone = unmatched_records(right.filter("is_new"), plain, "r", "l", "eager")
        tagged = (new_pairs.withColumn("_t", F.array(F.lit(INNER_TOPIC), F.lit(LEFT_OUT_TOPIC), F.lit(OUTER_TOPIC)))
                  .unionByName(left_alone.withColumn("_t", F.array(F.lit(LEFT_OUT_TOPIC), F.lit(OUTER_TOPIC))))
                  .unionByName(right_alone.withColumn("_t", F.array(F.lit(OUTER_TOPIC)))))
        rows = tagged.select(F.explode("_t").alias("out_topic"), "key", "l_partition", "l_offset",
                             "r_partition", "r_offset",
                             format_record("left=%s, right=%s", "l_value", "r_value").alias("value"),
                             F.greatest("l_ts", "r_ts").alias("ts"))
        rows.write.mode("overwrite").parquet(f"{self.out}/joined/_batch={batch_id}")
        latest = _max_ts(pool)
        keep = pool.drop("is_new")
        if latest is not None:
            keep = keep.filter(F.col("ts") >= F.lit(latest) - F.expr(f"INTERVAL {self.within + self.lateness} SECONDS"))
        tables.write("recent", batch_id, keep)


def start_stream_joins(records: DataFrame, checkpoint: str, state_dir: str, out: str, lateness_seconds: int,
                       left_topic: str = LEFT_TOPIC, right_topic: str = RIGHT_TOPIC, available_now: bool = True) -> StreamingQuery:
    """The three joins of both topics, under ``out/joined``; records over ``lateness_seconds`` late go to ``out/late``."""
    step = EagerJoinStep(state_dir, out, left_topic, right_topic, lateness_seconds)
    return _start_batches(records, step, checkpoint, available_now)


class WindowedTextStep:
    """10-second windowed concatenation per key with per-partition lateness.

    Records of each partition arrive in offset order.  State: per partition
    the highest offset and record time seen (a small versioned table), and
    the kept records, appended by window day.  A batch reads back only the
    kept records of the days its windows fall on, recomputes the windows it
    touched and upserts them.  Records for windows whose partition stream
    time passed start plus grace are dropped as late, so closed windows'
    state is never read again.
    """

    PARTS = "topic string, partition int, max_offset long, max_ts timestamp"
    KEPT = "key string, window_start timestamp, ts timestamp, partition int, offset long, value string"

    def __init__(self, state_dir: str, out: str, topic: str = "windowing-input-topic",
                 window_seconds: int = 10, grace_seconds: int = DEFAULT_GRACE_SECONDS):
        self.tables, self.out, self.topic = VersionedTables(state_dir), out.rstrip("/"), topic
        self.size, self.grace = window_seconds, grace_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = self.tables
        parts = tables.read(spark, "parts", batch_id, self.PARTS)
        recs = (keyed(batch.filter(F.col("topic") == self.topic))
                .select("topic", "partition", "offset", "ts", "key", "value").distinct())
        recs = (recs.join(parts, ["topic", "partition"], "left")
                .filter(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset"))))
        before = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        stream_time = F.greatest(F.col("max_ts"), F.max("ts").over(before))
        grace = F.expr(f"INTERVAL {self.grace} SECONDS")
        flagged = (recs.withColumn("stream_time", stream_time)
                   .withColumn("window_start", window_start("ts", self.size)))
        flagged = tables.write("batch", batch_id, flagged)
        kept = (flagged.filter(F.col("stream_time").isNull()
                               | (F.col("stream_time") < F.col("window_start") + grace))
                .select(*[c.split()[0] for c in self.KEPT.split(", ")]))
        kept = kept.withColumn("ws_day", time_bucket("window_start", 86_400))
        days = [r.ws_day for r in kept.select("ws_day").distinct().collect()]
        earlier = tables.read_appended(spark, "kept", batch_id, kept.schema, "ws_day", days)
        touched = kept.select("key", "window_start").distinct()
        size = F.expr(f"INTERVAL {self.size} SECONDS")
        changed = (earlier.join(touched, ["key", "window_start"], "left_semi").unionByName(kept)
                   .groupBy("key", "window_start")
                   .agg(F.expr("listagg(value, ' ') WITHIN GROUP (ORDER BY ts, partition, offset)").alias("concatenation"),
                        F.count(F.lit(1)).alias("record_count"))
                   .select("key", "window_start", (F.col("window_start") + size).alias("window_end"),
                           "concatenation", "record_count"))
        changed.withColumn("_batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{self.out}/_batch={batch_id}")
        tables.append("kept", batch_id, kept, "ws_day")
        seen = flagged.groupBy("topic", "partition").agg(F.max("offset").alias("b_off"), F.max("ts").alias("b_ts"))
        tables.write("parts", batch_id, parts.join(seen, ["topic", "partition"], "full").select(
            "topic", "partition", F.greatest("max_offset", "b_off").alias("max_offset"),
            F.greatest("max_ts", "b_ts").alias("max_ts")))


def start_windowed_text(records: DataFrame, checkpoint: str, state_dir: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    return _start_batches(records, WindowedTextStep(state_dir, out), checkpoint, available_now)


def start_inventory_changelog(records: DataFrame, checkpoint: str, state_dir: str, out: str,
                              topic: str = "inventory_purchases", available_now: bool = True) -> StreamingQuery:
    """Running totals per product, one update for every purchase record; read them with ``chunks.read_changelog``."""
    def quantities(batch: DataFrame) -> DataFrame:
        recs = batch.filter((F.col("topic") == topic) & F.col("key").isNotNull())
        return recs.select(*RECORD_ID, "ts", "key", int_or_zero("value").alias("quantity")).distinct()

    return _start_batches(records, KeyedChunksStep(state_dir, out, quantities, ["quantity"], updates=True), checkpoint, available_now)


def start_key_stats(records: DataFrame, checkpoint: str, state_dir: str, out: str, topic: str = AGGREGATIONS_TOPIC,
                    updates: bool = False, available_now: bool = True) -> StreamingQuery:
    """Characters, number and joined values of each key's records, in three output tables.

    Read them with ``chunks.read_sum`` (``characters``, ``record_count``) and
    ``chunks.read_text`` (``value``).  With ``updates``, the totals are also kept
    for every record, for ``chunks.read_changelog``.
    """
    def measures(batch: DataFrame) -> DataFrame:
        recs = keyed(batch.filter(F.col("topic") == topic))
        return recs.select(*RECORD_ID, "ts", "key", "value", utf16_length("value").cast("long").alias("characters"),
                           F.lit(1).cast("long").alias("record_count")).distinct()

    step = KeyedChunksStep(state_dir, out, measures, ["characters", "record_count"], "value", updates)
    return _start_batches(records, step, checkpoint, available_now)


def start_schema_rollout(records: DataFrame, registry: Callable[[DataFrame], Registry], checkpoint: str, state_dir: str, out: str,
                         patience: dt.timedelta, available_now: bool = True) -> StreamingQuery:
    """Decode framed records of all topics; frames ahead of their schema wait, see ``rollout.WaitingFramesStep``."""
    return _start_batches(records, WaitingFramesStep(state_dir, out, registry, patience), checkpoint, available_now)


# ------------------------------------------------------ continuous SQL

def start_continuous_select(records: DataFrame, checkpoint: str, out: str, view: str = "vacations",
                            available_now: bool = True) -> StreamingQuery:
    """``SELECT *`` with row time and row key over the typed vacation stream.

    The typed stream is registered as a streaming temporary view and queried
    with ``spark.sql``; rows are pushed to the output as records arrive.
    """
    topic, ddl = VACATIONS
    typed = typed_topic(_distinct(records.filter(F.col("topic") == topic)), ddl)
    typed.createOrReplaceTempView(view)
    rows = records.sparkSession.sql(
        f"SELECT partition, offset, unix_millis(rowtime) AS rowtime, rowkey, employee_id, name, vacation_days "
        f"FROM {view}")
    return start_append_files(rows, checkpoint, out, available_now)


def start_email_signups(records: DataFrame, checkpoint: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    """Persist the derived stream of signups that opted into email notifications."""
    topic, ddl = SIGNUPS_WITH_FLAG
    typed = typed_topic(_distinct(records.filter(F.col("topic") == topic)), ddl)
    rows = typed.filter(F.col("email_notifications")).select(
        "partition", "offset", "rowtime", "rowkey", "firstname", "lastname", "email_notifications")
    return start_append_files(rows, checkpoint, out, available_now)
