"""Per-key aggregates over a log: totals, counts, ordered concatenation and
latest-value tables.

Totals use Spark's two-phase (partial, then final) aggregation, so a hot key
is combined on the map side before the shuffle.  Order-dependent results
(concatenations, the latest row) never rely on the order rows happen to arrive
in after a shuffle: they sort on explicit order columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed(df: DataFrame, key: str = "key", value: str | None = "value") -> DataFrame:
    """Records that a grouped-stream aggregate sees: null keys (and values) skipped."""
    cond = F.col(key).isNotNull()
    if value is not None:
        cond = cond & F.col(value).isNotNull()
    return df.filter(cond)


def latest_by_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  tombstone: str | None = None) -> DataFrame:
    """The last record per key in ``order``; a null ``tombstone`` column deletes.

    One ``max_by`` per key, a partial aggregate: only one candidate row per key
    and map task crosses the shuffle, however hot the key.  Deletes are applied
    after picking the last record, so an earlier delete followed by a new value
    leaves the value.
    """
    cols = list(dict.fromkeys([*columns, *order] + ([tombstone] if tombstone else [])))
    picked = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                            F.struct(*[F.col(c) for c in order])).alias("_last")))
    out = picked.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols if c != key])
    if tombstone:
        out = out.filter(F.col(tombstone).isNotNull())
    return out


def ordered_concat(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                   chunk: Column | None = None, sep: str = " ",
                   name: str = "concatenation") -> DataFrame:
    """Values of each group joined by ``sep`` in ``order``.

    With ``chunk`` (a column that grows with the order, such as a time bucket),
    values are first joined per (group, chunk) and the partial strings are then
    joined by chunk, so sorting work is spread over tasks.
    """
    by = list(by)
    if chunk is None:
        return df.groupBy(*by).agg(_listagg_sorted(value, order, sep).alias(name))
    parts = (df.withColumn("_chunk", chunk)
             .groupBy(*by, "_chunk")
             .agg(_listagg_sorted(value, order, sep).alias("_part")))
    return parts.groupBy(*by).agg(_listagg_sorted("_part", ["_chunk"], sep).alias(name))


def _listagg_sorted(value: str, order: Iterable[str], sep: str) -> Column:
    """``listagg(value, sep) WITHIN GROUP (ORDER BY order...)`` as a Column."""
    order_sql = ", ".join(f"`{c}`" for c in order)
    sep_sql = sep.replace("'", "\\'")
    return F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")
