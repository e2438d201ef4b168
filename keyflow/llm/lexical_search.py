"""Rank all documents of a corpus for each of a set of queries, by the terms they share.

A score sums, over a query's distinct terms, the term's weight (rare terms
weigh more) times its saturated frequency in the document (long documents
count less), all in integers.  That is the inner product of two sparse vectors,
so each task builds ball trees over the documents it reads and searches them
for every query.  A task returns the best documents of each query only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.ball_tree import BallTree
from keyflow.llm.texts import LOWER, TERM_BYTES, portions, span_hashes, text_bytes, word_spans

#: Terms of all queries that are searched in one pass over the documents.
PASS_TERMS = 20_000
PASS_QUERIES = 1000
#: Cells of a tree's matrix of documents and query terms.
TREE_CELLS = 1 << 23
LEAST_ROWS = 64


def terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a column of texts, and the number of terms of each text.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased.
    """
    data, offsets = text_bytes(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in portions(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = LOWER[data[offsets[first] : offsets[last]]]
        starts, ends = word_spans(part, at, TERM_BYTES)
        hashes.append(span_hashes(part, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, at)))
    return np.concatenate(hashes), np.concatenate(counts)


def frequencies(texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has the terms of a sorted ``vocabulary``: text, term and times; and the terms of each text."""
    hashes, counts = terms(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[term] == hashes
    cell, times = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
    return *np.divmod(cell, len(vocabulary)), times, counts


class Best:
    """The rows of a query with the highest scores so far; equal scores go to the smaller id, null ids last."""

    def __init__(self, size: int):
        self.size, self.least, self.rows, self.ids = size, 1, [], None

    def offer(self, scores: np.ndarray, members: np.ndarray) -> None:
        found = [(-score, self.ids[i] is None, self.ids[i] if self.ids[i] is not None else 0) for score, i in zip(scores.tolist(), members.tolist())]
        self.rows = sorted(self.rows + found)[: self.size]
        if len(self.rows) == self.size:
            self.least = -self.rows[-1][0]


def _statistics(docs: DataFrame, vocabulary: np.ndarray, text: str) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            _, term, _, counts = frequencies(batch.column(0), vocabulary)
            holding += np.bincount(term, minlength=len(vocabulary))
            filled, total = filled + int((counts > 0).sum()), total + int(counts.sum())
        yield pa.record_batch({"term": np.arange(-2, len(vocabulary)), "times": np.concatenate([[filled, total], holding])})

    sums = docs.select(text).mapInArrow(count, "term long, times long").groupBy("term").agg(F.sum("times")).collect()
    times = dict(map(tuple, sums))
    return times.pop(-2, 0), times.pop(-1, 0), times


def _search(docs: DataFrame, queries: list[tuple], item_type: str, top: int, text: str, doc_id: str) -> DataFrame:
    """The candidates of one pass: each task's best documents for each of ``queries`` (id and term hashes)."""
    vocabulary = np.unique(np.concatenate([hashes for _, hashes in queries]))
    filled, total, holding = _statistics(docs, vocabulary, text)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    asked = [(item, np.searchsorted(vocabulary, hashes)) for item, hashes in queries]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, at_once = [Best(top) for _ in asked], max(LEAST_ROWS, TREE_CELLS // len(vocabulary))
        full = np.zeros((len(asked), len(vocabulary)))
        for row, (_, columns) in zip(full, asked):
            row[columns] = weight[columns]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for first in range(0, len(batch), at_once):
                part = batch.slice(first, at_once)
                row, term, times, counts = frequencies(part.column(1), vocabulary)
                if not len(row):
                    continue
                length = np.array([50 + 50 * n * filled // total for n in counts.tolist()], np.int64)
                values = 1_000_000_000 * times // (1000 * times + 20 * length[row])
                tree = BallTree(row, term, values, len(part), len(vocabulary))
                bounds, ids = tree.bounds(full), part.column(0).to_pylist()
                for i, (_, columns) in enumerate(asked):
                    best[i].ids = ids
                    tree.search(bounds[:, i], columns, weight[columns], best[i])
        rows = [(i, None if missing else key, -score) for i, b in enumerate(best) for score, missing, key in b.rows]
        if rows:
            item, key, score = zip(*rows)
            yield pa.record_batch({"query": pa.array(item, pa.int32()), "doc_id": pa.array(key, id_type), "score": pa.array(score, pa.int64())})

    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    found = docs.select(doc_id, text).mapInArrow(find, f"query int, doc_id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"query int, item_id {item_type}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score").checkpoint()


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, text: str = "text", doc_id: str = "doc_id",
                   query_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``top`` documents of each query with a score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores are ranked by ascending id.  Null and empty texts have no
    terms: such documents are never found and such queries find none.  Rows of
    ``queries`` with one id are one query with the terms of all of them.
    Repeated rows of ``docs`` are ranked each on their own.  Other columns are
    not looked at.

    The documents are read twice for every ``PASS_TERMS`` terms or
    ``PASS_QUERIES`` queries, so that what is sent to the tasks is bounded however many queries there are.
    """
    kind = queries.schema[item_id].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = terms(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["item_id", "terms"])

    asked = queries.select(item_id, query_text).mapInArrow(split, f"item_id {kind}, terms array<long>")
    asked = asked.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0).checkpoint()
    number, total = asked.agg(F.count("*"), F.sum(F.size("terms"))).first()
    passes = 1 + max(number // PASS_QUERIES, (total or 0) // PASS_TERMS)
    found = []
    for turn in range(passes):
        share = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        if share:
            found.append(_search(docs, [(r.item_id, np.array(r.terms, np.int64).view(np.uint64)) for r in share], kind, top, text, doc_id))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema[doc_id].dataType.simpleString()}, score long")
    return reduce(DataFrame.union, found)


def ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 best documents for each item of the benchmark."""
    return rank_documents(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")))
