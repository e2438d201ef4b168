"""Ordered folds with a user's step function.

``ordered_fold`` applies ``step(acc, value) -> acc`` to each group's values in
order, from ``seed`` or (without a seed) from the group's first value.  The
step may be non-commutative and non-associative, so a group's values must be
visited in sequence: rows are hash-partitioned by the group columns and
sorted within partitions by Spark (an external sort that spills), then each
partition is streamed through the step in Arrow batches.  Memory holds one
batch and one accumulator, never a whole group, however hot the key.

Where two partial results can be combined, ``chunked_fold`` shares a hot group
among many tasks: its chunks are folded apart, and their results in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NO_SEED = object()


def ordered_fold(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                 step: Callable, result_type: str, seed=_NO_SEED,
                 result: str = "result") -> DataFrame:
    """One row per group: the group columns, ``records`` and the folded ``result``."""
    return _fold(df.withColumn("_n", F.lit(1).cast("long")), by, order, value, step, result_type, seed, result)


def chunked_fold(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: str, value: str,
                 step: Callable, combine: Callable, result_type: str, seed=_NO_SEED,
                 result: str = "result") -> DataFrame:
    """As ``ordered_fold``, for steps whose results over neighbouring chunks can be combined.

    ``chunk`` must not fall along ``order`` within a group.  Each chunk is
    folded by ``step`` from ``seed``, which must stand for "no values", or from
    its first value; ``combine(earlier, later)`` then joins the chunks' results.
    """
    parts = _fold(df.withColumn("_n", F.lit(1).cast("long")), [*by, chunk], order, value, step, result_type, seed, "_part")
    return _fold(parts.withColumnRenamed("records", "_n"), by, [chunk], "_part", combine, result_type, _NO_SEED, result)


def _fold(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, step: Callable,
          result_type: str, seed, result: str) -> DataFrame:
    """The fold itself; ``_n`` says how many records a row stands for."""
    by, order = list(by), list(order)
    has_seed = seed is not _NO_SEED
    rows = df.select(*dict.fromkeys([*by, *order, value, "_n"])).repartition(*by).sortWithinPartitions(*by, *order)
    key_types = ", ".join(f"`{c}` {t}" for c, t in rows.select(*by).dtypes)
    schema = f"{key_types}, records long, `{result}` {result_type}"

    def fold_partition(batches):
        current, acc, n = None, None, 0
        out = []
        for pdf in batches:
            keys = list(zip(*[pdf[c] for c in by]))
            for k, v, records in zip(keys, pdf[value], pdf["_n"]):
                if k != current:
                    if current is not None:
                        out.append((*current, n, acc))
                    current, n = k, 0
                    acc = seed if has_seed else None
                if n == 0 and not has_seed:
                    acc = v
                else:
                    acc = step(acc, v)
                n += records
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[*by, "records", result])
                out = []
        if current is not None:
            out.append((*current, n, acc))
        if out:
            yield pd.DataFrame(out, columns=[*by, "records", result])

    return rows.mapInPandas(fold_partition, schema)
