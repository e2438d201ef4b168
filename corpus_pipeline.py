"""Prepare the documents table for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, documents, tables_folder) and returns the documents it
keeps; ``run`` writes every stage's result to the shared checkpoint folder and
hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import find_passages
from keyflow.llm.line_dedup import drop_common_lines
from keyflow.llm.quality_classifier import score_quality
from keyflow.llm.simhash_dedup import near_duplicates
from keyflow.llm.tokenization import encode_and_check
from keyflow.session import scratch_path


def _marked(docs: DataFrame) -> DataFrame:
    """The documents with ``__row``: their id and a hash of all else, so that rows that share an id, or have none, are told apart.

    Only rows that are equal throughout have the same.  It sorts by id, rows without one last.
    """
    others = [F.col(c) for c in docs.columns if c != "doc_id"]
    row = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*others, *[c.isNull() for c in others]))
    return docs.withColumn("__row", row.cast(f"struct<no_id: boolean, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, content: long>"))


def _without(marked: DataFrame, rejected: DataFrame, row: str = "doc_id") -> DataFrame:
    """The marked documents that are not among the rejected, whose column ``row`` has their marks."""
    return marked.join(rejected.select(F.col(row).alias("__row")).distinct(), "__row", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier takes neither for bad nor for toxic ones."""
    marked = _marked(docs)
    scored = score_quality(marked, spark.read.parquet(f"{tables}/labels.parquet"), also=("__row",))
    return _without(marked, scored.where("quality_score < 0.5 or toxic_score >= 0.5"), "__row").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return drop_common_lines(docs).withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one row of it, if it is repeated."""
    marked = _marked(docs)
    first = _without(marked, near_duplicates(marked, doc_id="__row").where("doc_id != component_id"))
    return first.dropDuplicates(["__row"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    marked = _marked(docs)
    return _without(marked, find_passages(marked, spark.read.parquet(f"{tables}/benchmark.parquet"), doc_id="__row")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of each document."""
    return encode_and_check(docs)


STAGES = [("quality_classifier", keep_good), ("line_dedup", drop_lines), ("simhash_near_dedup", keep_one_of_copies), ("benchmark_decontamination", drop_leaks), ("sentencepiece_encoding", encode)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
