"""Score the quality of documents by co-training two classifiers.

One classifier sees the text alone, the other the page's metadata alone
(source, language, recorded length).  Both learn from the labelled documents.
In each round, each then labels the documents it is sure about for the other
to learn from.  Learning is counting how often each code occurs per label
(naive Bayes), so every round is one aggregation over all documents, whose
result is as small as the number of codes.  A quarter of the labelled
documents is held out to turn each classifier's scores into probabilities;
the two calibrated views are then combined.

Toxic documents can be well written, so their wording is judged separately; see
``keyflow.llm.toxic_wording``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.quality_features import LANGUAGES, META_CODES, RANGES, SOURCES, TEXT_CODES, text_codes
from keyflow.llm.toxic_wording import learn_wording, plain_words

ROUNDS = 2
#: Log-odds beyond which a classifier labels a document for the other one (about 98 %).
SURE = 4.0
STEPS, STEP = 81, 0.5
VIEWS = {"text_codes": TEXT_CODES, "meta_codes": META_CODES}


def features(docs: DataFrame, wording: tuple[dict[bytes, float], float], doc_id: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` with the codes of both views and the log-odds that the wording is toxic.

    Missing columns and nulls are a value of their own.  Columns named in
    ``also`` come along.
    """
    weights, constant = wording

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, toxic = [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode()
                counts = Counter(data.split())
                codes.append(text_codes(data, counts))
                toxic.append(constant + sum(weights[w] for w in plain_words(counts) & weights.keys()) if weights else constant)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.list_(pa.int32())), batch.column("meta_codes"), pa.array(toxic, pa.float64()), *map(batch.column, also)],
                                             ["doc_id", "text_codes", "meta_codes", "toxic_odds", *also])

    column = lambda name: F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
    bucket = lambda name, n: F.pmod(F.xxhash64(column(name)), F.lit(n)).cast("int")
    chars = F.greatest(column("n_chars").try_cast("double"), F.lit(0.0))
    length = F.least(F.log2(chars + 1) * 2, F.lit(4.0 * RANGES - 1)).cast("int")
    meta = F.array(bucket("source", SOURCES), SOURCES + bucket("lang", LANGUAGES), SOURCES + LANGUAGES + length)
    kind = lambda name: docs.schema[name].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind(doc_id)}, text_codes array<int>, meta_codes array<int>, toxic_odds double", *[f"`{c}` {kind(c)}" for c in also]])
    return docs.select(F.col(doc_id).alias("doc_id"), "text", meta.alias("meta_codes"), *also).mapInArrow(compute, schema)


def _score(view: str, weights: np.ndarray) -> Column:
    """Sum of the weights of a document's codes."""
    table = F.lit(weights.round(6).tolist())
    return F.aggregate(view, F.lit(0.0), lambda total, code: total + F.element_at(table, code + 1))


def _step(score: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), F.floor(score / STEP + STEPS / 2))).cast("int")


def _learn(rows: DataFrame, labels: dict[str, Column]) -> dict[str, np.ndarray]:
    """Log-odds that each code of each view gives for a good document."""
    def seen(view: str) -> Column:
        return F.transform(view, lambda code: F.struct(F.lit(view).alias("view"), code.alias("code"), labels[view].alias("good")))

    counts = {v: np.ones((n, 2)) for v, n in VIEWS.items()}
    for view, code, good, n in rows.select(F.explode(F.concat(*map(seen, VIEWS))).alias("s")).select("s.*").where("good is not null").groupBy("view", "code", "good").count().collect():
        counts[view][code, int(good)] += n
    return {v: np.log(c[:, 1] / c[:, 1].sum()) - np.log(c[:, 0] / c[:, 0].sum()) for v, c in counts.items()}


def _calibrate(rows: DataFrame, scores: dict[str, Column]) -> tuple[dict[str, np.ndarray], float]:
    """Log-odds of a good document by step of each score, never falling, and those of all held-out documents."""
    held = rows.where("held_out").select("quality", *[_step(s).alias(v) for v, s in scores.items()])
    counts = {v: np.zeros((STEPS, 2)) for v in scores}
    for view in scores:
        for step, quality, n in held.groupBy(view, "quality").count().collect():
            counts[view][step, int(quality)] += n
    total = next(iter(counts.values())).sum(axis=0) + 1
    prior = total[1] / total.sum()
    out = {}
    for view, c in counts.items():
        blocks: list[list[float]] = []  # good, all, steps: neighbours merge until their shares rise
        for bad, good in c:
            blocks.append([good + prior / STEPS, good + bad + 1 / STEPS, 1])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        share = np.repeat([b[0] / b[1] for b in blocks], [int(b[2]) for b in blocks]).clip(1e-3, 1 - 1e-3)
        out[view] = np.log(share / (1 - share))
    return out, float(np.log(prior / (1 - prior)))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, doc_id: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text_score``, ``meta_score`` and ``quality_score`` (probabilities that it is good) of each row.

    ``toxic_score`` is the probability that the document is toxic; it is 0 where
    ``labels`` has no column ``toxic`` or no such documents to learn from.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of several labels
    of a document the lowest counts, null ones do not.  All documents are scored,
    labelled or not.  Without any labels every quality score is 0.5.  Null and empty
    texts, and missing metadata, are scored as such.  Columns of ``docs`` named
    in ``also`` come along.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("__labelled")).agg(F.min("quality").alias("quality"))
    wording = learn_wording(docs, labels, doc_id) if "toxic" in labels.columns else ({}, -np.inf)
    marked = features(docs, wording, doc_id, also)
    rows = marked.join(known, F.col("doc_id") == F.col("__labelled"), "left").select(
        *marked.columns, "quality", (F.col("quality").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)).alias("held_out")).checkpoint()
    taught = F.when(~F.col("held_out"), F.col("quality").cast("int"))
    weights = _learn(rows, dict.fromkeys(VIEWS, taught))
    for turn in range(rounds + 1):
        scores = {v: _score(v, w) for v, w in weights.items()}
        tables, prior = _calibrate(rows, scores)
        odds = {v: F.element_at(F.lit(tables[v].round(6).tolist()), _step(scores[v]) + 1) for v in VIEWS}
        if turn < rounds:
            sure = {v: F.when(F.col("quality").isNull() & (F.abs(odds[v]) >= SURE), (odds[v] > 0).cast("int")) for v in VIEWS}
            weights = _learn(rows, {"text_codes": F.coalesce(taught, sure["meta_codes"]), "meta_codes": F.coalesce(taught, sure["text_codes"])})
    chance = lambda x: 1 / (1 + F.exp(-x))
    return rows.select("doc_id", chance(odds["text_codes"]).alias("text_score"), chance(odds["meta_codes"]).alias("meta_score"),
                       chance(odds["text_codes"] + odds["meta_codes"] - prior).alias("quality_score"), chance(F.col("toxic_odds")).alias("toxic_score"), *also)


def held_out_accuracy(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """How well each view and both together judge documents whose labels they never saw, by number of rounds.

    A fifth of the labelled documents is kept from learning and calibration.
    For each number of rounds from none: ``documents``, and the shares of the
    good and of the bad ones that ``text_score``, ``meta_score`` and
    ``quality_score`` judge rightly.
    """
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(5)) == 0
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    reports = []
    for turn in range(rounds + 1):
        judged = score_quality(docs, known.where(~unseen), turn).join(known.where(unseen), "doc_id")
        shares = [F.avg(F.when(F.col("quality") == label, ((F.col(f"{view}_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).alias(f"{view}_{name}")
                  for view in ("text", "meta", "quality") for label, name in ((1, "good"), (0, "bad"))]
        reports.append(judged.agg(F.lit(turn).alias("rounds"), F.count("*").alias("documents"), *shares))
    return reduce(DataFrame.unionByName, reports)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents; ``keep`` is false where a bad or a toxic one is likelier."""
    scored = score_quality(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.withColumn("keep", (F.col("quality_score") >= 0.5) & (F.col("toxic_score") < 0.5))
