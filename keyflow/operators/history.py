"""What was known when: the last event at each row's time, and periods of one state.

Both are running maxima over ``(time, position, state)`` along a key's events,
so they are computed in chunks (see ``running``) and a key with most of the
events is shared by many tasks.  A state is a struct; a null one means that
there is nothing (a deleted row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.running import DEFAULT_CHUNK_ROWS, range_buckets, running_aggregate


def with_last_event(rows: DataFrame, events: DataFrame, key: str, at: str, order: Sequence[str], state: str,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each row with ``state``, that of its key's last event at or before the row's time.

    Events of one time are told apart by ``order``.  ``state`` is null for rows
    before the first event, after a null state, and without a key.
    """
    event = F.struct(at, *order, state)
    keyed = rows.filter(F.col(key).isNotNull()).withColumn("_after", F.lit(True))
    both = keyed.unionByName(events.filter(F.col(key).isNotNull()).select(key, at, F.lit(False).alias("_after"), event.alias("_event")),
                             allowMissingColumns=True)
    chunked = range_buckets(both, [key], F.unix_micros(at), chunk_rows)
    # At one time, events come before the rows that see them.
    seen = running_aggregate(chunked, [key], [at, "_after"], "_chunk", {"_last": ("max", F.col("_event"))})
    found = seen.filter("_after").select(*rows.columns, F.col(f"_last.{state}").alias(state))
    nothing = F.lit(None).cast(events.schema[state].dataType)
    return found.unionByName(rows.filter(F.col(key).isNull()).withColumn(state, nothing))


def state_periods(events: DataFrame, key: str, at: str, order: Sequence[str], state: str,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and ``state`` for each unbroken period of one state of a key.

    A period holds from its first event until the next one with another state;
    ``valid_to`` is null for the current state.  Of a key's events of one time
    only the last by ``order`` counts.  Null states end a period and have none.
    """
    last = events.filter(F.col(key).isNotNull()).groupBy(key, at).agg(F.max(F.struct(*order, state)).alias("_e")).select(key, at, f"_e.{state}")
    chunked = range_buckets(last, [key], F.unix_micros(at), chunk_rows, name="_part")
    seen = running_aggregate(chunked, [key], [at], "_part", {"_before": ("max", F.struct(at, state))}, inclusive=False)
    changes = seen.filter(~F.col(f"_before.{state}").eqNullSafe(F.col(state))).withColumn("_back", -F.unix_micros(at))
    # Read backwards, the earliest change so far is the next one.
    ended = running_aggregate(changes, [key], ["_back"], -F.col("_part"), {"valid_to": ("min", F.col(at))}, inclusive=False)
    return ended.filter(F.col(state).isNotNull()).select(key, F.col(at).alias("valid_from"), "valid_to", state)
