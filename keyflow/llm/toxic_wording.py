"""Learn which words give toxic documents away.

From a sample of labelled documents, words that occur far more often in toxic
ones are picked; a logistic regression on their presence then weighs them, so
that a word that only comes along with stronger ones counts little.  The model
has a weight for each such word of the sample, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the weights are learned from; those with the smallest hashed ids.
MAX_LEARNED = 20_000
#: A picked word is in this many toxic documents, and so many standard deviations more than by chance.
MIN_TOXIC, MIN_DEVIATIONS = 3, 4.0
PENALTY = 0.1


def plain_words(words: Iterable[bytes]) -> set[bytes]:
    """Words without the punctuation around them, A-Z lower-cased."""
    return {w.strip(b".,;:!?()[]\"'|-*").lower() for w in words} - {b""}


def _solve(curvature: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """The step whose product with the curvature is the slope, by conjugate gradients."""
    step, rest = np.zeros(len(slope)), slope.copy()
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    least = size * 1e-20
    for _ in range(10 * len(slope)):
        if size <= least:
            break
        bent = curvature(way)
        length = size / (way @ bent)
        step, rest = step + length * way, rest - length * bent
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return step


def _weigh(documents: np.ndarray, words: np.ndarray, n_words: int, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant.

    ``documents`` and ``words`` say which word is in which document.  No matrix
    is made of them, so that memory grows with their number alone.
    """
    by_document = lambda w: np.bincount(documents, w[words], len(toxic)) + w[-1]
    by_word = lambda d: np.append(np.bincount(words, d[documents], n_words), d.sum())
    penalty = np.full(n_words + 1, PENALTY)
    penalty[-1] = 1e-6
    weights = np.zeros(n_words + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-by_document(weights).clip(-30, 30)))
        spread = chance * (1 - chance)
        change = _solve(lambda w: by_word(spread * by_document(w)) + penalty * w, by_word(spread) + penalty, by_word(chance - toxic) + penalty * weights)
        weights -= change
        if np.abs(change).max() < 1e-9:
            break
    return weights


def learn_wording(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> tuple[dict[bytes, float], float]:
    """Weight of each telling word, and the constant, in log-odds of a toxic document.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); of several labels of a
    document the highest counts, null ones do not.  Where no word tells toxic
    documents from others, there are no weights and the constant is minus
    infinity: nothing is toxic then.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(plain_words((t.as_py() or "").encode().split())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.binary()))], ["toxic", "words"])

    known = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("__labelled"))
             .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("__labelled"), "__labelled").limit(MAX_LEARNED))
    sample = (docs.select(F.col(doc_id).alias("__id"), "text").join(F.broadcast(known), F.col("__id") == F.col("__labelled"))
              .select("toxic", "text").mapInArrow(compute, "toxic int, words array<binary>").checkpoint())
    n, share = sample.agg(F.count("*"), F.avg("toxic")).first()
    if not n or share in (0.0, 1.0):
        return {}, -np.inf
    deviations = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    picked = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
              .where((F.col("toxic") >= MIN_TOXIC) & (deviations > MIN_DEVIATIONS)).orderBy(deviations.desc(), "word"))
    words = [bytes(r.word) for r in picked.collect()]
    if not words:
        return {}, -np.inf
    column = {w: i for i, w in enumerate(words)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            telling = [[column[w] for w in document if w in column] for document in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(telling, pa.list_(pa.int32()))], ["toxic", "telling"])

    found = sample.mapInArrow(find, "toxic int, telling array<int>").collect()
    documents = np.repeat(np.arange(len(found)), [len(r.telling) for r in found])
    weights = _weigh(documents, np.array([w for r in found for w in r.telling], int), len(words), np.array([r.toxic for r in found], float))
    return dict(zip(words, weights[:-1].tolist())), float(weights[-1])
