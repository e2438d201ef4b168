"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

Texts become 64-bit fingerprints where Spark reads them; nothing but ids and
fingerprints is shuffled.  Two fingerprints that differ in at most ``radius``
bits agree in at least one of ``radius + 1`` equal blocks of bits, so each
distinct fingerprint joins one BK-tree per block, shared with those that have
the same bits there.  Trees are dealt over shards.  A shard returns a spanning
forest of the links it finds, not the links, so that a large group of near
copies stays linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.bk_tree import Forest, smallest_linked
from keyflow.llm.components import connected_components

SEED = 42
SHARD_ROWS = 100_000
LEAST_SHARDS = 64
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are lower-cased (A-Z) runs of anything but ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in zip(starts, starts[min(shingle, len(words)) :])], ">u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long that holds the 64 bits) of each row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(bits.view(np.int64))})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all of the ``fingerprint`` values within ``radius`` bits of each other."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", a), 64 - b + a).alias("bits"))
                       for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    shards = LEAST_SHARDS + distinct.count() * (radius + 1) // SHARD_ROWS
    entries = distinct.select("fingerprint", F.explode(blocks).alias("at")).select("fingerprint", F.xxhash64("at.block", "at.bits").alias("tree"))

    def link(shard):
        tree, bits = (shard.column(c).to_numpy() for c in ("tree", "fingerprint"))
        _, member, sizes = np.unique(tree, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(sizes[member] > 1)
        tree, bits = tree[shared], bits[shared]
        forest, labels = Forest(tree, bits.view(np.uint64)), np.arange(len(bits))
        seen = np.cumsum(sizes[member][shared])
        at = 0
        while at < len(bits):  # as many queries as cannot meet more than so many members
            until = max(at + 1, int(np.searchsorted(seen, (seen[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            labels = smallest_linked(labels, *forest.near(np.arange(at, until), radius))
            at = until
        linked = labels != np.arange(len(bits))
        return pa.table({"a": bits[linked], "b": bits[labels[linked]]})

    return entries.withColumn("shard", F.pmod("tree", F.lit(shards))).groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    The component is the smallest id reachable over fingerprints that differ in
    at most ``radius`` bits.  Null, empty and blank texts share fingerprint 0,
    which links like any other.  Repeated rows and ids each get a row.  A null
    id never names a component unless all of its members have none.
    """
    marked = fingerprints(docs, shingle, text, doc_id).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    groups = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint of 3-word shingles and its group of near copies, up to 2 bits apart."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
