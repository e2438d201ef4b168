"""Tumbling event-time windows and lateness.

Windows are ``[start, start + size)`` aligned to the epoch.  A stream
processor closes a window once its partition's stream time (the largest record
time seen so far in that partition) passes the window start plus a grace
period; records for a closed window are dropped as late.  Spark's streaming
watermark is global rather than per partition, so batch jobs reproduce the
per-partition rule exactly with a running maximum in offset order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.running import DEFAULT_CHUNK_ROWS, range_buckets, running_aggregate

DEFAULT_GRACE_SECONDS = 24 * 3600


def window_start(ts, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = size_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def with_stream_time(df: DataFrame, by: Sequence[str] = ("topic", "partition"),
                     order: str = "offset", ts: str = "ts", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     distinct: bool = False) -> DataFrame:
    """Add ``stream_time``: the largest ``ts`` among earlier records of the partition.

    Null for a partition's first record.  Computed as a chunked running max
    over offset ranges of about ``chunk_rows`` records, so one log partition
    is scanned by many tasks.  With ``distinct``, copies of a record (equal
    ``by`` and ``order`` values) are removed inside the chunked partitioning
    instead of by a separate shuffle.
    """
    chunked = range_buckets(df, by, order, target_rows=chunk_rows)
    out = running_aggregate(chunked, by, [order], "_chunk",
                            {"stream_time": ("max", F.col(ts))}, inclusive=False,
                            distinct_on=[order] if distinct else None)
    return out.drop("_chunk")


def flag_late(df: DataFrame, size_seconds: int, grace_seconds: int = DEFAULT_GRACE_SECONDS,
              by: Sequence[str] = ("topic", "partition"), order: str = "offset",
              ts: str = "ts", distinct: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``window_start``, ``stream_time`` and ``late`` to each record."""
    grace = F.expr(f"INTERVAL {int(grace_seconds)} SECONDS")
    out = with_stream_time(df, by, order, ts, chunk_rows=chunk_rows, distinct=distinct).withColumn(
        "window_start", window_start(ts, size_seconds))
    late = F.coalesce(F.col("stream_time") >= F.col("window_start") + grace, F.lit(False))
    return out.withColumn("late", late)
