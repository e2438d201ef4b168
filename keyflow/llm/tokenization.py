"""Encode texts into pieces with seeded merge-dropout, and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.merge_dropout import Encoder, Pieces
from keyflow.llm.texts import portions

PORTION_BYTES = 300_000


def default_model() -> str:
    """The 32k-piece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _schema(docs: DataFrame, added: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [added])


def encode_texts(docs: DataFrame, pieces: Pieces, dropout: float = 0.1, seed: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` with ``ids``, the pieces of its text, and ``lossless``, whether they decode to it.

    Each candidate merge is skipped with probability ``dropout``, decided by a
    hash of the seed, the document id, the place in the text and the merged
    piece: a document is encoded alike in every run with one seed, and another
    way with the next.  With ``dropout`` 0 the pieces are SentencePiece's own.
    Decoding gives every text back; characters without a piece are spelled
    in bytes.  Null and empty texts have no pieces.  Rows without an id share
    one key.  Columns with the names of the added ones are replaced.
    """
    docs = docs.drop("ids", "lossless", "__key")
    keyed = docs.withColumn("__key", F.xxhash64(doc_id))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, dropout, seed)
        for batch in batches:
            column = batch.schema.get_field_index(text)
            sizes = np.cumsum([0, *pa.compute.binary_length(batch.column(column).fill_null("")).to_pylist()])
            for first, last in portions(sizes, PORTION_BYTES):  # each goes back on its own, so that memory stays small
                part = batch.slice(first, last - first)
                texts = part.column(column).fill_null("").to_pylist()
                ids, bounds = encoder.encode(texts, part.column(part.num_columns - 1).to_numpy().view(np.uint64))
                lossless = [a == b for a, b in zip(_texts(pieces, ids, bounds), texts)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(lossless, pa.bool_())], [*part.schema.names[:-1], "ids", "lossless"])

    return keyed.mapInArrow(encode, _schema(docs, "ids array<int>, lossless boolean"))


def _texts(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The texts that the pieces spell, without the space that the encoder puts before each."""
    data, at = pieces.decode(ids).tobytes(), np.concatenate([[0], np.cumsum(pieces.lengths[ids])])[bounds].tolist()
    return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Each row of ``encoded`` with ``decoded``, the text that its ``ids`` spell; null ids give an empty text."""
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            texts = _texts(pieces, lists.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, _schema(encoded, "decoded string"))


def encode_and_check(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and whether decoding them gives the text back (``lossless``)."""
    encoded = encode_texts(docs.select("doc_id", "text"), Pieces(model_file or default_model()))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "lossless")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces, with a tenth of the merges skipped."""
    return encode_and_check(spark.read.parquet(f"{tables}/documents.parquet"))
