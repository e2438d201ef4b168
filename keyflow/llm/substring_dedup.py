"""Remove passages that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  The
corpus is dealt into blocks of whole documents.  A block sends each of its
distinct hashes once, packed and sorted, to the bucket that owns that range of
hashes; the bucket counts them over the corpus and answers each block with one
bit a hash.  A passage that fills a third of the corpus is therefore one hash
per block, never a group of rows.  The block then merges its repeated windows
into maximal intervals and drops the words inside.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.texts import block_of, portions, span_hashes, text_bytes, total_bytes, window_hashes, word_spans

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 24 << 20
LEAST_BUCKETS = 64


def _windows(texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of a block; the number of windows and of words in each text."""
    data, offsets = text_bytes(texts)
    hashes, n_windows, n_words = [], [], []
    for first, last in portions(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        starts, ends = word_spans(part, at)
        words = np.diff(np.searchsorted(starts, at))
        found = window_hashes(span_hashes(part, starts, ends), width)
        text = np.repeat(np.arange(len(words)), words)
        hashes.append(found[text[: len(found)] == text[width - 1 :][: len(found)]])
        n_words.append(words)
        n_windows.append(np.maximum(words - width + 1, 0))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(n_windows), np.concatenate(n_words)


def _bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of sorted hashes begins, and the end."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte, the highest bytes of all first: those repeat and compress well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def remove_repeated_passages(docs: DataFrame, width: int = 35, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` with the passages gone that occur anywhere else.

    Words are runs of anything but ASCII white space.  A word goes when a
    window of ``width`` words that covers it starts at another place of the
    corpus too, in the same text or another.  Windows are judged on the input:
    the first occurrence goes as well.  Adds ``kept_text`` (the other words,
    joined by one space), ``n_words``, ``n_removed`` and ``removed`` (maximal
    intervals of word positions, end exclusive).

    Null and empty texts have no words and keep an empty text; texts shorter
    than ``width`` words stay whole.  A row that is given twice has all its
    windows repeated.  Null ids are kept as they are.  Columns of the input
    that have the name of an added one are replaced.
    """
    added = "kept_text string, n_words long, n_removed long, removed array<struct<first: long, last: long>>"
    docs = docs.drop("kept_text", "n_words", "n_removed", "removed", "__block")
    size = total_bytes(docs, text)
    blocks, buckets = 1 + size // BLOCK_BYTES, LEAST_BUCKETS + size // BUCKET_BYTES
    dealt = docs.withColumn("__block", block_of(blocks, doc_id, text))

    def send(key, block):
        hashes, times = np.unique(_windows(block.column(text), width)[0], return_counts=True)
        bounds = _bounds(hashes, buckets)
        full = [i for i in range(buckets) if bounds[i] < bounds[i + 1]]
        cut = [slice(bounds[i], bounds[i + 1]) for i in full]
        return pa.table({
            "bucket": pa.array(full, pa.int32()), "block": pa.array([key[0].as_py()] * len(full), pa.int32()),
            "hashes": pa.array([_pack(hashes[s]) for s in cut], pa.binary()),
            "repeated": pa.array([np.packbits(times[s] > 1).tobytes() for s in cut], pa.binary())})

    def count(key, bucket):
        parts = [_unpack(x.as_py()) for x in bucket.column("hashes")]
        ends = np.cumsum([0, *map(len, parts)])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        # What a block holds more than once is repeated even if no other block has it.
        bits = [np.packbits(repeated[a:b] | np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=b - a).astype(bool)).tobytes()
                for a, b, x in zip(ends[:-1], ends[1:], bucket.column("repeated"))]
        return pa.table({"__block": bucket.column("block"), "bucket": bucket.column("bucket"), "repeated": pa.array(bits, pa.binary())})

    def remove(block, answers):
        texts = block.column(text)
        found, n_windows, n_words = _windows(texts, width)
        hashes, where = np.unique(found, return_inverse=True)
        bounds = _bounds(hashes, buckets)
        repeated = np.zeros(len(hashes), bool)
        for i, bits in zip(answers.column("bucket").to_pylist(), answers.column("repeated").to_pylist()):
            repeated[bounds[i] : bounds[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=bounds[i + 1] - bounds[i])
        hit, at, rows = repeated[where], np.cumsum([0, *n_windows]), []
        for i, value in enumerate(texts):
            words = (value.as_py() or "").encode().split()
            starts = np.flatnonzero(hit[at[i] : at[i + 1]])
            gap = np.flatnonzero(np.diff(starts) > width)
            first = starts[np.concatenate([[0], gap + 1])] if len(starts) else starts
            last = starts[np.concatenate([gap, [-1]])] + width if len(starts) else starts
            kept = [w for a, b in zip([0, *last.tolist()], [*first.tolist(), len(words)]) for w in words[a:b]] if len(starts) else words
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept), [{"first": int(a), "last": int(b)} for a, b in zip(first, last)]))
        names = ("kept_text", "n_words", "n_removed", "removed")
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        out = block.drop_columns(["__block"])
        for name, kind, values in zip(names, kinds, zip(*rows)):
            out = out.append_column(name, pa.array(values, kind))
        return out

    # Both passes over the documents read one shuffle: they take the same columns.
    sent = dealt.groupBy("__block").applyInArrow(send, "bucket int, block int, hashes binary, repeated binary")
    answers = sent.groupBy("bucket").applyInArrow(count, "__block int, bucket int, repeated binary")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [added])
    return dealt.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(remove, schema)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words removed as repeated passages of 35 words, and the hash of what is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
