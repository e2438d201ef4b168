"""Record-at-a-time transforms expressed as column operations.

Predicates and mappers are ``Column`` expressions (a user's ``pandas_udf`` is a
Column too), so chains of these operators fuse into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def filter_records(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep records for which every predicate is true (null counts as false)."""
    for p in predicates:
        df = df.filter(F.coalesce(p, F.lit(False)))
    return df


def branch_first_match(df: DataFrame, predicates: Sequence[Column]) -> list[DataFrame]:
    """Split into one DataFrame per predicate; a record goes to the first match.

    Records matching none are dropped; a null predicate counts as no match.
    """
    tag = F.lit(None).cast("int")
    for i in reversed(range(len(predicates))):
        tag = F.when(F.coalesce(predicates[i], F.lit(False)), F.lit(i)).otherwise(tag)
    tagged = df.withColumn("_branch", tag)
    return [tagged.filter(F.col("_branch") == i).drop("_branch") for i in range(len(predicates))]


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Rewrite the value column, keeping the key."""
    return df.withColumn(name, value)


def map_records(df: DataFrame, key: Column, value: Column,
                key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Rewrite key and value together; both expressions see the old record."""
    others = [c for c in df.columns if c not in (key_name, value_name)]
    return df.select(*others, key.alias(key_name), value.alias(value_name))


def flat_map_records(df: DataFrame, outputs: Sequence[tuple[Column, ...]],
                     seq: str = "seq", key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Emit 0..n records per input, one per ``(key, value[, condition])`` output.

    An output is emitted when its condition (default true) holds; ``seq`` is
    its position in ``outputs``.  One ``posexplode``: no re-scan or union.
    """
    items = []
    for out in outputs:
        k, v = out[0], out[1]
        item = F.struct(k.alias("k"), v.alias("v"))
        if len(out) > 2:
            item = F.when(F.coalesce(out[2], F.lit(False)), item)
        items.append(item)
    others = [c for c in df.columns if c not in (key_name, value_name)]
    exploded = df.select(*others, F.posexplode(F.array(*items)).alias(seq, "_kv"))
    return exploded.filter(F.col("_kv").isNotNull()).select(
        *others, F.col(seq).cast("int").alias(seq),
        F.col("_kv.k").alias(key_name), F.col("_kv.v").alias(value_name))


def peek_records(df: DataFrame, name: str = "peek") -> tuple[DataFrame, Observation]:
    """Observe records as they pass (count and null keys), without changing them.

    Read the metrics from the returned ``Observation`` after an action.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("records"),
                          F.sum(F.col("key").isNull().cast("long")).alias("null_keys"))
    return observed, obs


def merge_streams(*dfs: DataFrame) -> DataFrame:
    """Union of record sets by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
