"""Running (prefix) aggregates that stay parallel on hot keys.

A per-record changelog is a running aggregate over a key's records in arrival
order.  Written as one window ``partitionBy(key).orderBy(order)``, a key that
holds a third of the log lands in a single task.  ``running_aggregate`` splits
every key into chunks by a column that grows with the order (a time bucket or
an offset range), and computes the scan in two levels:

1. per (key, chunk) totals, a small table;
2. per chunk, the total of all earlier chunks (a window over the small table);
3. per record, a window over its own (key, chunk) plus that carried-in total.

The big input is shuffled once, on (key, chunk); the chunk totals are joined
back on the same columns, so the final window reuses that partitioning.  The
shuffle has as many tasks as ``spark.sql.shuffle.partitions`` says: these rows
are many times larger in memory than in a compressed shuffle, so tasks merged by
shuffled size would each sort a large part of the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(ts, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp (monotone in time)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def quantile_buckets(df: DataFrame, by: Iterable[str], order_col: str,
                     buckets: int = 64, accuracy: int = 10_000) -> DataFrame:
    """Add ``_chunk``: the order column's approximate quantile bucket within ``by``.

    Bounds come from ``percentile_approx`` (a partial aggregate), one small row
    per group, joined back; the bucket is monotone in ``order_col``.
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(order_col, probs, accuracy).alias("_bounds"))
    joined = df.join(bounds, by, "left")
    chunk = F.size(F.filter("_bounds", lambda b: b <= F.col(order_col)))
    return joined.withColumn("_chunk", chunk.cast("long")).drop("_bounds")


DEFAULT_CHUNK_ROWS = 100_000


def range_buckets(df: DataFrame, by: Iterable[str], value: Column | str,
                  target_rows: int = DEFAULT_CHUNK_ROWS, name: str = "_chunk", spread: DataFrame | None = None) -> DataFrame:
    """Add ``name``: an equal-width range bucket of ``value`` within each group.

    A group gets ``ceil(rows / target_rows)`` buckets spanning its value
    range, so the number of chunks grows with the data and a chunk holds
    about ``target_rows`` rows when values are spread evenly (times and log
    offsets are).  The bucket never decreases as ``value`` grows.  Only groups
    of more than ``target_rows`` rows need their range.  There is at most one of
    them per ``target_rows`` rows of the input, so they are broadcast and the
    input is not shuffled.  ``spread`` gives the rows whose ranges are used, if
    not those of ``df``.
    """
    by = list(by)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    ranges = _ranges((df if spread is None else spread).withColumn("_rb_v", v), by, target_rows)
    return (df.withColumn("_rb_v", v).join(F.broadcast(ranges), by, "left").withColumn(name, _bucket())
            .drop("_rb_v", "_rb_lo", "_rb_width"))


def _ranges(df: DataFrame, by: list[str], target_rows: int) -> DataFrame:
    """Lowest ``_rb_v`` and width of a bucket, for the groups that have more than one."""
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rb_n"), F.min("_rb_v").alias("_rb_lo"), F.max("_rb_v").alias("_rb_hi"))
    width = (F.col("_rb_hi") - F.col("_rb_lo") + 1.0) / F.ceil(F.col("_rb_n") / F.lit(float(target_rows)))
    return stats.filter(F.col("_rb_n") > target_rows).select(*by, "_rb_lo", width.alias("_rb_width"))


def _bucket() -> Column:
    return F.coalesce(F.floor((F.col("_rb_v") - F.col("_rb_lo")) / F.col("_rb_width")).cast("long"), F.lit(0).cast("long"))


def running_aggregate(df: DataFrame, by: Iterable[str], order: Iterable[str],
                      chunk: Column | str, measures: Mapping[str, tuple[str, Column]],
                      inclusive: bool = True, distinct_on: Iterable[str] | None = None) -> DataFrame:
    """Add running aggregates over ``order`` within ``by``.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``max`` or ``min``.  ``chunk`` must not decrease along ``order`` within a
    group.  With ``inclusive=False`` a row sees only strictly earlier rows (a
    ``max`` is then null for a group's first row; a ``sum`` is 0).
    ``by`` columns must not be null.

    ``distinct_on`` names the record id; identical copies of a record are
    removed inside the (group, chunk) partitioning, which is valid because
    copies share their group and chunk (copies of a record share key and
    time).  It saves a separate shuffle on the record id, and ``distinct``
    plans a hash aggregate.
    """
    by = list(by)
    order = list(order)
    chunk_col = F.col(chunk) if isinstance(chunk, str) else chunk
    chunked = df.withColumn("_rk_chunk", chunk_col)
    keys = [*by, "_rk_chunk"]
    d = chunked.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    if distinct_on is not None:
        d = d.distinct()
    inputs = {f"_rk_in_{name}": expr for name, (_, expr) in measures.items()}
    # Totals are added up before the shuffle, unless copies must be removed first.
    source = chunked if distinct_on is None else d
    d = d.withColumns(inputs)

    chunk_totals = source.withColumns(inputs).groupBy(*keys).agg(
        *[_AGG[kind](f"_rk_in_{name}").alias(f"_rk_tot_{name}")
          for name, (kind, _) in measures.items()])
    earlier = Window.partitionBy(*by).orderBy("_rk_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = chunk_totals.select(*keys, *[
        _AGG[kind](f"_rk_tot_{name}").over(earlier).alias(f"_rk_carry_{name}")
        for name, (kind, _) in measures.items()])

    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    # Every row has its chunk in ``carry``; a left join (same result as inner)
    # adds no inferred filters to this branch, so both branches keep an
    # identical input plan and Spark reuses its shuffle.
    out = d.join(carry, keys, "left")
    for name, (kind, _) in measures.items():
        local = _AGG[kind](f"_rk_in_{name}").over(within)
        carried = F.col(f"_rk_carry_{name}")
        if kind == "sum":
            value = F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif kind == "max":
            value = F.greatest(carried, local)
        else:
            value = F.least(carried, local)
        out = out.withColumn(name, value)
    drop = ["_rk_chunk", *[c for c in out.columns if c.startswith("_rk_")]]
    return out.drop(*dict.fromkeys(drop))


def ranks(records: DataFrame, marks: DataFrame, by: Iterable[str], value: str, inclusive: bool = False, once: bool = False) -> DataFrame:
    """The distinct ``marks`` with ``rank``, the number of records of the group whose ``value`` is smaller.

    With ``inclusive``, records with an equal value count too; with ``once``,
    records with equal values are copies and count as one.  ``marks`` has the
    columns ``by`` and ``value``.  Records and marks are put in one order and
    counted along it, in chunks of the records' range, so that no mark is
    compared with each record and no task gets a whole group.
    """
    by = list(by)
    one = F.lit(1).cast("long")
    rows = (records.select(*by, value, one.alias("_record"))
            .unionByName(marks.select(*by, value).distinct().withColumn("_record", F.lit(0).cast("long"))))
    rows = range_buckets(rows, by, value, spread=records.select(*by, value))
    rows = rows.withColumn("_tie", F.col("_record") * (-1 if inclusive else 1))
    counted = running_aggregate(rows, by, [value, "_tie"], "_chunk", {"rank": ("sum", F.col("_record"))},
                                distinct_on=[value] if once else None)
    return counted.filter("_record = 0").select(*by, value, "rank")
