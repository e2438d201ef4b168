"""Consumer positions and lag, scans from committed offsets, traffic rates,
retention and late-data audits over the logs.

Commit histories are small next to the logs, but a log partition can hold a
large part of all records.  Positions are therefore compared with records along
their common order, in chunks, and never in one task per partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.running import range_buckets, ranks, running_aggregate
from keyflow.operators.windows import DEFAULT_GRACE_SECONDS, flag_late, window_start
from keyflow.sources.logs import RECORD_ID, distinct_records, read_table

DEFAULT_RETENTION_MS = 168 * 3600 * 1000
#: An offset after every record.
PAST_ALL = 2**63 - 1
RETENTION_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def group_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Committed position per (group, topic, partition) with any commit row.

    ``position`` is the offset of the latest valid commit (ties go to the
    larger offset) and null when every commit is unknown (-1).
    """
    commits = read_table(spark, tables, "group_offsets").dropDuplicates()
    valid = F.col("committed_offset") != -1
    latest = F.struct("commit_ts", "committed_offset")
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max_by(F.when(valid, F.col("committed_offset")), F.when(valid, latest)).alias("position"),
                 F.max(F.when(valid, F.col("commit_ts"))).alias("commit_ts"),
                 F.count(F.when(valid, F.lit(1))).alias("commits")))


def consumer_group_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Current committed position of every group on every topic partition."""
    return (group_pairs(spark, tables).filter(F.col("commits") > 0)
            .select("group_id", "topic", "partition", "position", "commit_ts", "commits"))


def _purchase_records(spark: SparkSession, tables: str, columns) -> DataFrame:
    log = read_table(spark, tables, "purchase_log").select("topic", "partition", "offset", *columns)
    return distinct_records(log)


def scan_from_offset(spark: SparkSession, tables: str, reset: str = "earliest") -> DataFrame:
    """Per group, the purchase records at or after its committed position.

    ``reset`` says where a (group, topic, partition) without a valid commit
    starts: at the ``earliest`` record, after the ``latest`` one (so it reads
    nothing yet), or ``none``, which raises an error.  Only pairs a group has
    commit rows for are read.
    """
    pairs = group_pairs(spark, tables).select("group_id", "topic", "partition", "position")
    if reset == "latest":
        pairs = pairs.filter(F.col("position").isNotNull())
    elif reset == "none":
        missing = pairs.filter(F.col("position").isNull()).first()
        if missing:
            raise ValueError(f"group {missing.group_id} has no position in {missing.topic}-{missing.partition}")
    elif reset != "earliest":
        raise ValueError(f"unknown reset policy {reset!r}")
    # The pairs are repeated for each chunk of their partition, so that many tasks share its records.
    place = ["topic", "partition", "_chunk"]
    recs = range_buckets(_purchase_records(spark, tables, ["ts", "key", "value"]), ["topic", "partition"], "offset")
    chunks = recs.groupBy(*place).agg(F.max("offset").alias("_last"))
    readers = pairs.join(chunks, ["topic", "partition"]).filter(F.col("position").isNull() | (F.col("_last") >= F.col("position")))
    return (recs.join(readers, place).filter(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
            .select("group_id", "topic", "partition", "offset", "ts", "key", "value"))


def unread_records(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Each distinct ``start`` of a topic partition with ``unread``, the records at or after it.

    ``records`` may hold copies.  The end of each partition is ranked with the
    starts: its rank is the number of all records.
    """
    place = ["topic", "partition"]
    ends = records.groupBy(*place).agg((F.max("offset") + 1).alias("offset"))
    marks = starts.select(*place, F.col("start").alias("offset")).filter(F.col("offset").isNotNull())
    ranked = ranks(records, marks.unionByName(ends), place, "offset", once=True)
    total = F.max("rank").over(Window.partitionBy(*place))
    return ranked.select(*place, F.col("offset").alias("start"), (total - F.col("rank")).alias("unread"))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Records each group still has to read per topic partition, and its maximum."""
    pairs = group_pairs(spark, tables).select("group_id", "topic", "partition", "position")
    pairs = pairs.withColumn("start", F.coalesce("position", F.lit(-1)))
    recs = read_table(spark, tables, "purchase_log").select(*RECORD_ID)
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = (pairs.join(ends, ["topic", "partition"], "left")
           .join(unread_records(recs, pairs), ["topic", "partition", "start"], "left")
           .withColumn("lag", F.coalesce("unread", F.lit(0)).cast("long")))
    out = out.withColumn("group_max_lag", F.max("lag").over(Window.partitionBy("group_id")))
    return out.select("group_id", "topic", "partition", "position", "end_offset", "lag", "group_max_lag")


NEW_GROUP = "new-group"


def reset_policy_start(spark: SparkSession, tables: str) -> DataFrame:
    """Where every group, and one without commits, starts reading under each reset policy.

    A committed position holds under every policy.  Without one, ``earliest``
    starts at the first record, ``latest`` after the last, and ``none`` fails.
    """
    place = ["topic", "partition"]
    recs = read_table(spark, tables, "purchase_log").select(*RECORD_ID)
    ends = recs.groupBy(*place).agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
    committed = group_pairs(spark, tables).select("group_id", *place, "position")
    groups = committed.agg(F.collect_set("group_id").alias("_groups"))  # one row
    readers = ends.crossJoin(F.broadcast(groups)).select(*ends.columns, F.explode(F.array_append("_groups", F.lit(NEW_GROUP))).alias("group_id"))
    policies = F.explode(F.array(F.lit("earliest"), F.lit("latest"), F.lit("none"))).alias("policy")
    rows = readers.join(committed, ["group_id", *place], "left").select("*", policies)
    known, policy = F.col("position").isNotNull(), F.col("policy")
    status = F.when(known, "committed").when(policy == "none", "failed").otherwise("reset")
    start = F.when(known, F.col("position")).when(policy == "earliest", F.col("first")).when(policy == "latest", F.col("end"))
    rows = rows.select("policy", "group_id", *place, status.alias("status"), start.alias("start"))
    return (rows.join(unread_records(recs, rows), [*place, "start"], "left")
            .select("policy", "group_id", *place, "status", F.col("start").alias("start_offset"), "unread"))


def consumer_lag_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's largest lag per topic and hour, over the commits it made then.

    At the time of a commit the partition ended before the first record that is
    later than the commit: read backwards in time, the smallest offset so far.
    That end and the committed offset are then ranked among the records, and the
    lag is the difference of their ranks.
    """
    place = ["topic", "partition"]
    commits = (read_table(spark, tables, "group_offsets").filter("committed_offset <> -1")
               .select("group_id", *place, "committed_offset", "commit_ts").distinct())
    recs = _purchase_records(spark, tables, ["ts"])
    commits = commits.withColumn("_back", -F.unix_micros("commit_ts"))
    backwards = recs.select(*place, (-F.unix_micros("ts")).alias("_back"), "offset")
    rows = backwards.unionByName(commits.select(*place, "_back").distinct(), allowMissingColumns=True)
    # Commits have no offset, so they come before the records of their time, which are not later.
    later = running_aggregate(range_buckets(rows, place, "_back", spread=backwards), place, ["_back", "offset"], "_chunk",
                              {"_end": ("min", F.col("offset"))})
    ends = later.filter(F.col("offset").isNull()).select(*place, "_back", F.coalesce("_end", F.lit(PAST_ALL)).alias("_end"))
    bound = lambda offset, sign: F.struct(F.col(offset).alias("offset"), F.lit(sign).alias("_sign"))
    bounds = (commits.join(ends, [*place, "_back"])
              .select(*commits.columns, F.inline(F.array(bound("committed_offset", -1), bound("_end", 1)))))
    lags = (bounds.join(ranks(recs, bounds, place, "offset"), [*place, "offset"])
            .groupBy("group_id", *place, "committed_offset", "commit_ts").agg(F.sum(F.col("rank") * F.col("_sign")).alias("_lag")))
    return (lags.groupBy("group_id", "topic", window_start("commit_ts", 3600).alias("hour_start"))
            .agg(F.max(F.greatest("_lag", F.lit(0))).alias("records_lag_max"), F.count(F.lit(1)).alias("commits")))


def traffic_rates(spark: SparkSession, tables: str, window_seconds: int = 3600) -> DataFrame:
    """Records and bytes per second by topic over epoch-aligned windows."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    logs = [distinct_records(read_table(spark, tables, t).select(*RECORD_ID, "ts", size.alias("size")))
            for t in ("purchase_log", "text_log")]
    recs = logs[0].unionByName(logs[1])
    out = (recs.groupBy("topic", window_start("ts", window_seconds).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("records"), F.sum("size").cast("long").alias("bytes")))
    return (out.withColumn("records_per_sec", F.col("records") / F.lit(float(window_seconds)))
            .withColumn("bytes_per_sec", F.col("bytes") / F.lit(float(window_seconds))))


def retention_filter(spark: SparkSession, tables: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Purchase records still within their topic's retention at ``as_of``."""
    configs = read_table(spark, tables, "topic_configs").select("topic", "retention_ms")
    recs = read_table(spark, tables, "purchase_log")
    as_of_us = int(as_of.timestamp() * 1_000_000)
    retention_us = F.coalesce(F.col("retention_ms"), F.lit(DEFAULT_RETENTION_MS)) * 1000
    kept = (recs.join(configs, "topic", "left")
            .filter(F.unix_micros("ts") >= F.lit(as_of_us) - retention_us))
    return distinct_records(kept.select("topic", "partition", "offset", "ts", "key", "value"))


def write_retained_log(spark: SparkSession, tables: str, out: str,
                       as_of: dt.datetime = RETENTION_AS_OF) -> None:
    """Rewrite the stored log without expired records (a new folder, by topic)."""
    retention_filter(spark, tables, as_of).write.mode("overwrite").partitionBy("topic").parquet(out)


def late_data_audit(spark: SparkSession, tables: str, window_seconds: int = 10,
                    grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Purchase records that arrive after their window closed (per partition)."""
    recs = read_table(spark, tables, "purchase_log").select("topic", "partition", "offset", "ts")
    flagged = flag_late(recs, window_seconds, grace_seconds, distinct=True)
    return flagged.filter("late").select("topic", "partition", "offset", "ts", "window_start", "stream_time")


CONSUMER_GROUP_POSITIONS_SQL = """
WITH g AS (SELECT DISTINCT * FROM group_offsets WHERE committed_offset <> -1),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) AS rn,
             COUNT(*) OVER (PARTITION BY group_id, topic, "partition") AS commits FROM g)
SELECT group_id, topic, "partition", committed_offset AS position, commit_ts, commits FROM r WHERE rn = 1
"""

_POS_CTE = """
WITH g AS (SELECT DISTINCT * FROM group_offsets),
v AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) AS rn
      FROM g WHERE committed_offset <> -1),
pairs AS (SELECT DISTINCT group_id, topic, "partition" FROM g),
pos AS (SELECT p.group_id, p.topic, p."partition", v.committed_offset AS position
        FROM pairs p LEFT JOIN v ON p.group_id = v.group_id AND p.topic = v.topic AND p."partition" = v."partition" AND v.rn = 1),
rec AS (SELECT DISTINCT * FROM purchase_log)
"""

SCAN_FROM_OFFSET_SQL = _POS_CTE + """
SELECT pos.group_id, rec.topic, rec."partition", rec."offset", rec.ts, rec.key, rec.value
FROM rec JOIN pos ON rec.topic = pos.topic AND rec."partition" = pos."partition"
 AND (pos.position IS NULL OR rec."offset" >= pos.position)
"""

CONSUMER_LAG_SQL = _POS_CTE + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM rec GROUP BY topic, "partition"),
lagged AS (
  SELECT pos.group_id, pos.topic, pos."partition", pos.position, ends.end_offset,
         (SELECT count(*) FROM rec WHERE rec.topic = pos.topic AND rec."partition" = pos."partition"
            AND (pos.position IS NULL OR rec."offset" >= pos.position)) AS lag
  FROM pos LEFT JOIN ends ON pos.topic = ends.topic AND pos."partition" = ends."partition")
SELECT group_id, topic, "partition", position, end_offset, CAST(lag AS BIGINT) AS lag,
       CAST(max(lag) OVER (PARTITION BY group_id) AS BIGINT) AS group_max_lag FROM lagged
"""

CONSUMER_LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_ts FROM group_offsets WHERE committed_offset <> -1),
rec AS (SELECT DISTINCT topic, "partition", "offset", ts FROM purchase_log),
seen AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS stream_time,
                row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS n FROM rec),
there AS (SELECT DISTINCT topic, "partition", stream_time, max(n) OVER (PARTITION BY topic, "partition", stream_time) AS n FROM seen),
lags AS (SELECT c.*, coalesce(there.n, 0) - coalesce(below.n, 0) AS lag
         FROM c ASOF LEFT JOIN there ON c.topic = there.topic AND c."partition" = there."partition" AND c.commit_ts >= there.stream_time
         ASOF LEFT JOIN seen below ON c.topic = below.topic AND c."partition" = below."partition" AND c.committed_offset > below."offset")
SELECT group_id, topic, make_timestamptz((epoch_us(commit_ts) // 3600000000) * 3600000000) AS hour_start,
       greatest(max(lag), 0)::BIGINT AS records_lag_max, count(*) AS commits
FROM lags GROUP BY ALL
"""

RESET_POLICY_START_SQL = _POS_CTE + """
, ends AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM rec GROUP BY topic, "partition"),
readers AS (SELECT DISTINCT group_id FROM group_offsets UNION SELECT 'new-group'),
starts AS (
  SELECT policy, r.group_id, e.topic, e."partition",
         CASE WHEN position IS NOT NULL THEN 'committed' WHEN policy = 'none' THEN 'failed' ELSE 'reset' END AS status,
         CASE WHEN position IS NOT NULL THEN position WHEN policy = 'earliest' THEN lo WHEN policy = 'latest' THEN hi END AS start_offset
  FROM ends e, readers r, (VALUES ('earliest'), ('latest'), ('none')) p(policy)
  LEFT JOIN pos ON pos.group_id = r.group_id AND pos.topic = e.topic AND pos."partition" = e."partition")
SELECT s.*, CASE WHEN start_offset IS NOT NULL THEN
         (SELECT count(*) FROM rec WHERE rec.topic = s.topic AND rec."partition" = s."partition" AND rec."offset" >= s.start_offset) END AS unread
FROM starts s
"""

TRAFFIC_RATES_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM purchase_log
             UNION ALL SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM text_log),
w AS (SELECT topic, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start,
             COALESCE(octet_length(encode(key)), 0) + COALESCE(octet_length(encode(value)), 0) AS size FROM rec)
SELECT topic, window_start, count(*) AS records, CAST(sum(size) AS BIGINT) AS bytes,
       count(*) / 3600.0 AS records_per_sec, sum(size) / 3600.0 AS bytes_per_sec
FROM w GROUP BY topic, window_start
"""

RETENTION_FILTER_SQL = """
WITH rec AS (SELECT DISTINCT * FROM purchase_log)
SELECT rec.topic, rec."partition", rec."offset", rec.ts, rec.key, rec.value
FROM rec LEFT JOIN topic_configs c ON rec.topic = c.topic
WHERE epoch_us(rec.ts) >= epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - COALESCE(c.retention_ms, 604800000) * 1000
"""

LATE_DATA_AUDIT_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", ts FROM purchase_log),
s AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
             make_timestamp(floor(epoch_us(ts) / 10000000)::BIGINT * 10000000) AS ws FROM rec)
SELECT topic, "partition", "offset", ts, ws AS window_start, stream_time FROM s
WHERE stream_time >= ws + INTERVAL 24 HOUR
"""


LOG_TABLES = ("purchase_log", "text_log", "signup_log", "delimited_log", "avro_log")


def _all_logs(spark: SparkSession, tables: str, key_column: bool = False) -> DataFrame:
    """Distinct records of every log table, as (topic, partition, offset, ts[, key])."""
    keys = {"signup_log": F.col("member_id").cast("string"), "delimited_log": F.col("rowkey")}
    out = None
    for t in LOG_TABLES:
        df = read_table(spark, tables, t)
        cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("ts")]
        if key_column:
            cols.append(keys.get(t, F.col("key")).alias("key"))
        part = distinct_records(df.select(*cols))
        out = part if out is None else out.unionByName(part)
    return out


def topic_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: records, offset range and record-time range."""
    return (_all_logs(spark, tables).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def start_offset_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """From which offset a job must read to miss no record of an hour or later.

    ``records`` are those it then reads, and ``older`` those of them from before
    the hour.  Hours are reduced to one row first; only their start offsets are
    searched among the records.
    """
    place = ["log", "topic", "partition"]
    logs = [distinct_records(read_table(spark, tables, t).select(F.lit(t).alias("log"), *RECORD_ID, "ts")) for t in LOG_TABLES]
    recs = reduce(DataFrame.unionByName, logs)
    hours = recs.groupBy(*place, window_start("ts", 3600).alias("hour_start")).agg(F.min("offset").alias("_first"), F.count(F.lit(1)).alias("_n"))
    onwards = Window.partitionBy(*place).orderBy(F.desc("hour_start"))
    hours = hours.select(*place, "hour_start", F.min("_first").over(onwards).alias("offset"), F.sum("_n").over(onwards).alias("_later"),
                         F.sum("_n").over(Window.partitionBy(*place)).alias("_all"))
    records = F.col("_all") - F.col("rank")
    return hours.join(ranks(recs, hours, place, "offset"), [*place, "offset"]).select(
        *place, "hour_start", F.col("offset").alias("start_offset"), records.alias("records"), (records - F.col("_later")).alias("older"))


START_OFFSET_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT 'purchase_log' AS log, topic, "partition", "offset", ts FROM purchase_log
           UNION ALL SELECT DISTINCT 'text_log', topic, "partition", "offset", ts FROM text_log
           UNION ALL SELECT DISTINCT 'signup_log', topic, "partition", "offset", ts FROM signup_log
           UNION ALL SELECT DISTINCT 'delimited_log', topic, "partition", "offset", ts FROM delimited_log
           UNION ALL SELECT DISTINCT 'avro_log', topic, "partition", "offset", ts FROM avro_log),
h AS (SELECT log, topic, "partition", epoch_us(ts) // 3600000000 AS hour, min("offset") AS lo FROM r GROUP BY ALL),
s AS (SELECT *, min(lo) OVER (PARTITION BY log, topic, "partition" ORDER BY hour DESC) AS start_offset FROM h)
SELECT s.log, s.topic, s."partition", make_timestamptz(hour * 3600000000) AS hour_start, start_offset, count(*) AS records,
       count(*) FILTER (epoch_us(ts) < hour * 3600000000) AS older
FROM s JOIN r ON r.log = s.log AND r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= start_offset GROUP BY ALL
"""


def hot_keys(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` keys by record count per topic, with their share of the topic.

    A skew report: a key holding a large share of a topic is the one that
    limits per-key parallelism.  Counting is a partial aggregate; the ranking
    runs over one row per (topic, key).
    """
    counts = (_all_logs(spark, tables, key_column=True).filter(F.col("key").isNotNull())
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    order = Window.partitionBy("topic").orderBy(F.desc("records"), "key")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)  # each task keeps its own top keys only
    return ranked.join(totals, "topic").select("topic", "rank", "key", "records", (F.col("records") / F.col("_total")).alias("share"))


_LOGS_SQL = """
WITH logs AS (
  SELECT DISTINCT topic, "partition", "offset", ts, key FROM purchase_log
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts, key FROM text_log
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts, CAST(member_id AS VARCHAR) FROM signup_log
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts, rowkey FROM delimited_log
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts, key FROM avro_log)
"""

TOPIC_PARTITION_STATS_SQL = _LOGS_SQL + """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM logs GROUP BY topic, "partition"
"""

HOT_KEYS_SQL = _LOGS_SQL + """
, c AS (SELECT topic, key, count(*) AS records FROM logs WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, records / sum(records) OVER (PARTITION BY topic) AS share,
             row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records, share FROM r WHERE rank <= 10
"""
