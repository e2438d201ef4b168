"""Time-bounded stream-to-stream joins on a key.

Two records match when their keys are equal and their times are at most
``within`` apart (bounds included).  Results follow the record-at-a-time
semantics of a stream processor: a record that finds no partner among the
records that arrived *before* it is emitted at once with a null partner
(``emit="eager"``), even if a partner arrives later; ``emit="final"`` gives
SQL outer-join semantics instead.

Arrival order across the two inputs is (ts, left before right, partition,
offset), so a right record arrived before a left one exactly when its time is
strictly earlier, and a left record before a right one when its time is not
later.

Scale: the join key is (key, time bucket of width ``within``) and each right
record is replicated into its own and both neighbouring buckets.  A hot key is
thereby spread over all its time buckets instead of one task, and each task
compares only records at most two bucket widths apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.running import time_bucket

SIDE_COLUMNS = ("partition", "offset", "ts", "value")


def _side(df: DataFrame, prefix: str, key: str, columns=SIDE_COLUMNS) -> DataFrame:
    return df.select(F.col(key).alias("key"),
                     *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def interval_pairs(left: DataFrame, right: DataFrame, within_seconds: int,
                   key: str = "key", columns=SIDE_COLUMNS) -> DataFrame:
    """Every matching (left, right) pair: key, l_*, r_* columns.

    ``columns`` are the per-side columns carried along (``ts`` included).
    """
    lt = _side(left, "l", key, columns).withColumn("_b", time_bucket("l_ts", within_seconds))
    rt = (_side(right, "r", key, columns)
          .withColumn("_rb", time_bucket("r_ts", within_seconds))
          .withColumn("_b", F.explode(F.array(F.col("_rb") - 1, F.col("_rb"), F.col("_rb") + 1)))
          .drop("_rb"))
    w = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    pairs = lt.join(rt, ["key", "_b"], "inner").filter(
        (F.col("r_ts") >= F.col("l_ts") - w) & (F.col("r_ts") <= F.col("l_ts") + w))
    return pairs.drop("_b")


def interval_join(left: DataFrame, right: DataFrame, within_seconds: int,
                  how: str = "inner", emit: str = "eager", key: str = "key") -> DataFrame:
    """Join two keyed record sets within a time bound.

    ``how`` is ``inner``, ``left`` or ``outer``.  Rows carry ``key``, the
    ``l_`` and ``r_`` partition, offset, ts and value (null for a missing
    side) and ``ts``, the later of the two times.
    """
    if how not in ("inner", "left", "outer"):
        raise ValueError(f"unknown join type {how!r}")
    if how == "inner":
        return interval_pairs(left, right, within_seconds, key).withColumn("ts", F.greatest("l_ts", "r_ts"))
    rows = join_rows(left, right, within_seconds, emit=emit, key=key, right_alone=(how == "outer"))
    keep = {"inner": ["pair"], "left": ["pair", "left"], "outer": ["pair", "left", "right"]}[how]
    return rows.filter(F.col("_kind").isin(keep)).drop("_kind").withColumn("ts", F.greatest("l_ts", "r_ts"))


def unmatched_records(side: DataFrame, pairs: DataFrame, me: str, other: str, emit: str,
                      key: str = "key") -> DataFrame:
    """Records of ``side`` (``me`` is ``l`` or ``r``) not matched by ``pairs``.

    For callers holding a subset of one side (new records of a micro-batch)
    and the pairs computed over all candidates.
    """
    if emit == "eager":
        # A partner counts only if it arrived first: for a left record, a right
        # record with a strictly earlier time; for a right record, a left one
        # with a time not later.
        if me == "l":
            earlier = F.col("r_ts") < F.col("l_ts")
        else:
            earlier = F.col("l_ts") <= F.col("r_ts")
        matched = pairs.filter(earlier)
    elif emit == "final":
        matched = pairs
    else:
        raise ValueError(f"unknown emit mode {emit!r}")
    ids = matched.select(F.col(f"{me}_partition").alias("partition"),
                         F.col(f"{me}_offset").alias("offset")).distinct()
    alone = side.join(ids, ["partition", "offset"], "left_anti")
    cols = [F.col(key).alias("key"), *[F.col(c).alias(f"{me}_{c}") for c in SIDE_COLUMNS]]
    empty = [F.lit(None).cast(t).alias(f"{other}_{c}") for c, t in
             zip(SIDE_COLUMNS, ("int", "long", "timestamp", "string"))]
    return alone.select(*cols, *empty)


def _probe(me_df: DataFrame, other_df: DataFrame, me: str, other: str, within_seconds: int,
           key: str, columns=SIDE_COLUMNS) -> DataFrame:
    """Each ``me`` record left-outer-joined to its partners on the other side.

    ``me`` stays in its own time bucket and the other side is replicated to
    the neighbouring buckets, so every record of ``me`` is in exactly one
    (key, bucket) task together with all its possible partners.
    """
    # Both probes see each input through the same filter, so the inputs' plans
    # match across probes (no differing inferred filters) and their shuffles
    # are reused.
    me_df = me_df.filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
    other_df = other_df.filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
    mt = _side(me_df, me, key, columns).withColumn("_b", time_bucket(f"{me}_ts", within_seconds))
    ot = (_side(other_df, other, key, columns).withColumnRenamed("key", "_okey")
          .withColumn("_ob", time_bucket(f"{other}_ts", within_seconds))
          .withColumn("_b2", F.explode(F.array(F.col("_ob") - 1, F.col("_ob"), F.col("_ob") + 1)))
          .drop("_ob"))
    w = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((mt["key"] == ot["_okey"]) & (mt["_b"] == ot["_b2"])
            & (ot[f"{other}_ts"] >= mt[f"{me}_ts"] - w) & (ot[f"{other}_ts"] <= mt[f"{me}_ts"] + w))
    return mt.join(ot, cond, "left_outer").drop("_okey", "_b2")


_EMPTY_TYPES = ("int", "long", "timestamp", "string")


def _probe_rows(probe: DataFrame, me: str, other: str, emit: str, with_pairs: bool) -> DataFrame:
    """Pair rows and/or null-partner rows of ``me`` from one probe pass.

    Per record of ``me`` a window (over its own probe rows, inside the join's
    (key, bucket) partitioning) finds whether a partner arrived before it
    (``eager``) or exists at all (``final``); a record without one emits one
    row with a null partner.  ``_kind`` is ``pair``, ``left`` or ``right``.
    """
    if emit == "final":
        earlier = F.col(f"{other}_partition").isNotNull()
    elif me == "l":
        earlier = F.col("r_ts") < F.col("l_ts")
    else:
        earlier = F.col("l_ts") <= F.col("r_ts")
    record = ["key", "_b", f"{me}_partition", f"{me}_offset"]
    per_record = Window.partitionBy(*record)
    first = Window.partitionBy(*record).orderBy(F.col(f"{other}_ts").asc_nulls_first(),
                                                F.col(f"{other}_partition"), F.col(f"{other}_offset"))
    flagged = (probe.withColumn("_seen", F.max(F.coalesce(earlier, F.lit(False))).over(per_record))
               .withColumn("_first", F.row_number().over(first) == 1))
    mine = [F.col(f"{me}_{c}").alias(f"{me}_{c}") for c in SIDE_COLUMNS]
    theirs = [F.col(f"{other}_{c}").alias(f"{other}_{c}") for c in SIDE_COLUMNS]
    empty = [F.lit(None).cast(t).alias(f"{other}_{c}") for c, t in zip(SIDE_COLUMNS, _EMPTY_TYPES)]
    alone_kind = "left" if me == "l" else "right"
    items = [F.when(F.col("_first") & ~F.col("_seen"), F.struct(F.lit(alone_kind).alias("_kind"), *mine, *empty))]
    if with_pairs:
        items.append(F.when(F.col(f"{other}_partition").isNotNull(),
                            F.struct(F.lit("pair").alias("_kind"), *mine, *theirs)))
    out = flagged.select("key", F.explode(F.array(*items)).alias("_row")).filter(F.col("_row").isNotNull())
    cols = [f"{side}_{c}" for side in ("l", "r") for c in SIDE_COLUMNS]
    return out.select("key", *[F.col(f"_row.{c}").alias(c) for c in cols], F.col("_row._kind").alias("_kind"))


def join_rows(left: DataFrame, right: DataFrame, within_seconds: int, emit: str = "eager",
              key: str = "key", right_alone: bool = True) -> DataFrame:
    """All rows of an interval join, tagged by ``_kind``.

    ``pair`` rows are the matching pairs, ``left`` / ``right`` rows the
    records emitted with a null partner (on arrival for ``eager``, never
    matched for ``final``).  Inner, left and outer joins are filters on
    ``_kind``.  The pairs and the left records come from one left probe; the
    right records from one right probe.
    """
    if emit not in ("eager", "final"):
        raise ValueError(f"unknown emit mode {emit!r}")
    rows = _probe_rows(_probe(left, right, "l", "r", within_seconds, key), "l", "r", emit, True)
    if right_alone:
        rows = rows.unionByName(
            _probe_rows(_probe(right, left, "r", "l", within_seconds, key), "r", "l", emit, False))
    return rows


def eager_join_parts(left: DataFrame, right: DataFrame, within_seconds: int,
                     key: str = "key") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs, left records unmatched on arrival, right records unmatched on arrival).

    Convenience split of ``join_rows``; use ``join_rows`` directly to compute
    all three in one pass.
    """
    rows = join_rows(left, right, within_seconds, key=key)
    return tuple(rows.filter(F.col("_kind") == k).drop("_kind") for k in ("pair", "left", "right"))
