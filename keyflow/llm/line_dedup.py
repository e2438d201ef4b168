"""Drop lines that many documents share, all but those of one document.

The distinct lines of the corpus are indexed in shards.  A shard is one row: a
minimal perfect hash and, in its order, arrays with a fingerprint, the number
of documents and the largest document id of each line.  Documents are dealt
into blocks; a block sends each distinct line hash once, packed by shard, and
probes the shard's arrays with it.  No line becomes a row, so a line that every
document holds costs as much as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.perfect_hash import PerfectHash
from keyflow.llm.texts import SPACES, mix, total_bytes

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 64 << 20
LEAST_SHARDS = 64
NO_ID = -(1 << 63)

SHARD_ROW = "shard int, levels array<binary>, marks binary, n_docs binary, last_doc binary"


def line_hash(line: bytes, least_chars: int) -> int:
    """Hash of a line's key (white space stripped at both ends, A-Z lower-cased); 0 if the key is too short to count."""
    key = line.strip(SPACES).lower()
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode()) < least_chars:
        return 0
    return xxhash.xxh3_64_intdigest(key) or 1


def _mark(hashes: np.ndarray) -> np.ndarray:
    """A compact check that an index found for a hash is its own."""
    return (mix(hashes, 99) >> np.uint64(32)).astype(np.uint32)


def _numbers(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _line_sets(dealt: DataFrame, shards: int, least_chars: int, text: str, doc_id: str) -> DataFrame:
    """For each block and shard: the distinct line hashes, in how many documents they are, and the largest id."""
    def collect(key, block):
        pairs = {(h, row if i is None else None, NO_ID if i is None else i)
                 for row, (i, t) in enumerate(zip(block.column(doc_id).to_pylist(), block.column(text).to_pylist()))
                 for h in {line_hash(x, least_chars) for x in (t or "").encode().split(b"\n")} if h}
        lines: dict[int, tuple[int, int]] = {}
        for h, _, i in pairs:
            n, last = lines.get(h, (0, NO_ID))
            lines[h] = n + 1, max(last, i)
        hashes = np.fromiter(lines, np.uint64, len(lines))
        order = np.argsort(hashes)
        hashes, facts = hashes[order], np.array(list(lines.values()), np.int64).reshape(-1, 2)[order]
        shard = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        found, starts = np.unique(shard, return_index=True)
        cut = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(hashes)])]
        return pa.table({"shard": pa.array(found, pa.int32()), "block": pa.array([key[0].as_py()] * len(found), pa.int32()),
                         "hashes": pa.array([hashes[s].tobytes() for s in cut], pa.binary()),
                         "n_docs": pa.array([facts[s, 0].astype(np.uint32).tobytes() for s in cut], pa.binary()),
                         "last_doc": pa.array([facts[s, 1].tobytes() for s in cut], pa.binary())})

    return dealt.groupBy("__block").applyInArrow(collect, "shard int, block int, hashes binary, n_docs binary, last_doc binary")


def line_index(line_sets: DataFrame) -> DataFrame:
    """The index: one row a shard, with counts and largest ids over all blocks."""
    def build(key, shard):
        hashes, where = np.unique(_numbers(shard, "hashes", np.uint64), return_inverse=True)
        index = PerfectHash.build(hashes)
        at = index.find(hashes)
        marks, n_docs, last = np.zeros(len(hashes), np.uint32), np.zeros(len(hashes), np.int64), np.full(len(hashes), NO_ID)
        marks[at] = _mark(hashes)
        np.add.at(n_docs, at[where], _numbers(shard, "n_docs", np.uint32))
        np.maximum.at(last, at[where], _numbers(shard, "last_doc", np.int64))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([index.levels], pa.list_(pa.binary())),
                         "marks": [marks.tobytes()], "n_docs": [n_docs.tobytes()], "last_doc": [last.tobytes()]})

    return line_sets.groupBy("shard").applyInArrow(build, SHARD_ROW)


def _probe(line_sets: DataFrame, index: DataFrame, least_docs: int) -> DataFrame:
    """For each block: the hashes that are in enough documents, and the one document that keeps each."""
    def probe(asked, shard):
        if not shard.num_rows or not asked.num_rows:
            return pa.table({"__block": pa.array([], pa.int32()), "hashes": pa.array([], pa.binary()), "keeper": pa.array([], pa.binary())})
        row = shard.to_pylist()[0]
        find = PerfectHash(row["levels"]).find
        marks, n_docs, last = (np.frombuffer(row[c], k) for c, k in (("marks", np.uint32), ("n_docs", np.int64), ("last_doc", np.int64)))
        hashes, keepers = [], []
        for packed in asked.column("hashes").to_pylist():
            asks = np.frombuffer(packed, np.uint64)
            at = find(asks)
            common = (at >= 0) & (marks[at] == _mark(asks)) & (n_docs[at] >= least_docs)
            hashes.append(asks[common].tobytes())
            keepers.append(last[at[common]].tobytes())
        return pa.table({"__block": asked.column("block"), "hashes": pa.array(hashes, pa.binary()), "keeper": pa.array(keepers, pa.binary())})

    asked = line_sets.select("shard", "block", "hashes")
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(probe, "__block int, hashes binary, keeper binary")


def drop_common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` without the lines that at least ``least_docs`` documents hold.

    Lines are equal if they are so after stripping ASCII white space and
    lower-casing A-Z; only those of ``least_chars`` code points or more count.
    The document with the largest id keeps its lines, repeats included.  Adds
    ``kept_text`` (the other lines, unchanged, joined by newlines), ``n_lines``
    and ``n_dropped``.

    A null or empty text is one empty line.  Rows that share an id are one
    document.  Each row without an id counts as a document of its own; such rows
    keep a common line only if no document with an id holds it.  Columns of the input
    that have the name of an added one are replaced.
    """
    docs = docs.drop("kept_text", "n_lines", "n_dropped", "__block")
    size = total_bytes(docs, text)
    blocks, shards = 1 + size // BLOCK_BYTES, LEAST_SHARDS + size // SHARD_BYTES
    owner = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    dealt = docs.withColumn("__block", F.pmod(owner, F.lit(blocks)).cast("int"))
    line_sets = _line_sets(dealt, shards, least_chars, text, doc_id).checkpoint()
    answers = _probe(line_sets, line_index(line_sets), least_docs)

    def drop(block, answers):
        keeper = dict(zip(_numbers(answers, "hashes", np.uint64).tolist(), _numbers(answers, "keeper", np.int64).tolist()))
        kept, n_lines, n_dropped = [], [], []
        for i, t in zip(block.column(doc_id).to_pylist(), block.column(text).to_pylist()):
            own = NO_ID if i is None else i
            lines = (t or "").encode().split(b"\n")
            stay = [x for x in lines if keeper.get(line_hash(x, least_chars), own) == own] if keeper else lines
            kept.append(b"\n".join(stay).decode())
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        return (block.drop_columns(["__block"]).append_column("kept_text", pa.array(kept, pa.string()))
                .append_column("n_lines", pa.array(n_lines, pa.int64())).append_column("n_dropped", pa.array(n_dropped, pa.int64())))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["kept_text string, n_lines long, n_dropped long"])
    return dealt.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(drop, schema)


def common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines, lines dropped because at least 5 documents hold them, and the hash of what is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
