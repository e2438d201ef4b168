"""Find passages of a benchmark in documents, also when a few of their words were changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keyflow.llm.edit_lsh import PassageIndex, term_hashes

#: Items looked for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 20_000


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """The benchmark items that occur in each document, with their closest place.

    Words are lower-cased letters and digits; all else separates them.  An item
    of n words is found where at most (1 - ``similarity``) n insertions,
    deletions or changes of a word turn it into a stretch of the document.
    Returns ``doc_id``, ``item_id``, ``edits``, ``similarity``, ``first_word``
    and ``last_word`` (exclusive), one row for each item and row of ``docs``.

    Candidates come from locality-sensitive keys of item-sized windows, which
    find over 95 % of the passages with the most edits allowed and all exact
    ones; each is then checked by its edit distance.  Documents are read in
    place and never shuffled.  Null and empty texts hold nothing, and items
    without words are nowhere.
    """
    parts = 1 + benchmark.count() // ITEMS_AT_ONCE
    kinds = {name: table.schema[column].dataType.simpleString() for name, table, column in (("doc_id", docs, doc_id), ("item_id", benchmark, item_id))}
    id_type = to_arrow_type(benchmark.schema[item_id].dataType)
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, edits int, similarity double, first_word long, last_word long"

    def one_pass(part: int) -> DataFrame:
        items = benchmark.where(F.pmod(F.xxhash64(item_id, text), F.lit(parts)) == part).select(item_id, text).collect()
        ids = [r[0] for r in items]
        index = PassageIndex(*term_hashes(pa.array([r[1] for r in items], pa.string())), similarity)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.search(*term_hashes(batch.column(1)))
                rows, which, edits, first, last = zip(*found) if found else [()] * 5
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "item_id": pa.array([ids[i] for i in which], id_type),
                    "edits": pa.array(edits, pa.int32()), "similarity": pa.array([1 - e / len(index.items[i]) for e, i in zip(edits, which)], pa.float64()),
                    "first_word": pa.array(first, pa.int64()), "last_word": pa.array(last, pa.int64())})

        return docs.select(doc_id, text).mapInArrow(search, schema)

    return reduce(DataFrame.union, map(one_pass, range(parts)))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold a benchmark item, with the items."""
    return find_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
