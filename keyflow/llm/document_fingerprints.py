"""SimHash fingerprints of whole documents, and the search for close ones.

Every word votes on the 64 bits of a document's fingerprint with its hash,
weighted by its length.  Votes on two bits share one sum, so 32 sums a
document are all that leaves the aggregation.  The search puts fingerprints
into tables by the bits of some of five blocks: fingerprints within the radius
agree on enough whole blocks to meet in one of the tables.

All of it is DataFrame operations on the JVM.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANES = 0x0000000100000001
LOW_LANE = 0xFFFFFFFF
BLOCKS = 5
#: Stands for a null id, so that all joins by id read one shuffle of the texts.
NO_ID = -(1 << 63)


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (a long) for each distinct combination of the keys in ``texts``.

    Words are separated by ASCII white space and compared in lower case.  A
    word weighs as much as the square of its length (up to 12), so that short
    function words hardly count.  Null texts and those without words get 0.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")).alias("word"))
    length = F.least(F.length("word"), F.lit(12)).cast("long")
    votes = words.select(*keys, F.xxhash64("word").alias("hash"), (length * length).alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"v{i}") for i in range(32)]
    voted = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *sums)
    lane = lambda i: F.col(f"v{i}").bitwiseAND(F.lit(LOW_LANE)) if i < 32 else F.shiftrightunsigned(f"v{i - 32}", 32)
    bit = lambda i: F.when(2 * lane(i) > F.col("all"), F.lit((1 << i) - (1 << 64) * (i == 63))).otherwise(F.lit(0))
    return voted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(64))).cast("long").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of the weighted words behind two fingerprints, from 0 to 1."""
    return F.greatest(F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)), F.lit(0.0))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``query``, ``fingerprint`` that differ in at most ``radius`` (0 to 4) bits.

    Both inputs have a column ``fingerprint``; each distinct value counts once.
    """
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    met = tables(queries, "query").join(tables(fingerprints, "fingerprint"), "key")
    return met.where(F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius).select("query", "fingerprint").distinct()


def next_ids(ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller id; after the smallest comes the largest.  NO_ID has no next.

    Sorted in ranges; only the largest id of each range is compared across them.
    """
    ranged = ids.select("doc_id").where(F.col("doc_id") != NO_ID).distinct().repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()).checkpoint()
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("head"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(Window.orderBy("part")), F.max("head").over(Window.partitionBy(F.lit(0)))).alias("next_head"))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranged.withColumn("within", within).join(heads, "part").select("doc_id", F.coalesce("within", "next_head").alias("next_id"))


def with_half_of_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_id`` and ``edited``: the text with its second half replaced by the start of the next document.

    The next document is that with the next smaller id.  If an id repeats, its
    smallest text is the one that others continue with; a row without an id
    (here NO_ID) has no next document and just loses its second half.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    wanted = docs.groupBy("doc_id").agg(F.max(half).alias("half")).join(next_ids(docs), "doc_id").select(F.col("doc_id").alias("to"), "half", F.col("next_id").alias("doc_id"))
    starts = docs.join(wanted, "doc_id").select(F.col("to").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("substring(text, 1, half)").alias("start"))
    starts = starts.groupBy("doc_id", "next_id").agg(F.min("start").alias("start"))
    edited = F.concat(F.expr("substring(text, 1, length(text) - floor(length(text) / 2))"), F.coalesce(F.expr("substring(start, 1, floor(length(text) / 2))"), F.lit("")))
    return docs.join(starts, "doc_id", "left").select("doc_id", "next_id", "text", edited.alias("edited"))


def fingerprint_report(docs: DataFrame, radius: int = 3, every: int = 50) -> DataFrame:
    """Fingerprints of documents and of edited copies, how alike they are, and how many documents are close.

    Per row: ``n_chars``, ``edited_sha256``, both fingerprints (16 hex digits),
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the
    next document; null without one), and for ids divisible by ``every`` the
    number ``n_near`` of documents within ``radius`` bits, itself included.
    Equal rows give one row.
    """
    keys = ["doc_id", "next_id", "text_hash", "n_chars", "edited_sha256"]
    both = with_half_of_next(docs).select("doc_id", "next_id", F.xxhash64("text").alias("text_hash"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                                          F.explode(F.array(F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("t"))
    marked = simhash(both.select(*keys, "t.changed", "t.text"), [*keys, "changed"])
    pick = lambda changed: F.max(F.when(F.col("changed") == changed, F.col("fingerprint")))
    marked = marked.groupBy(*keys).agg(pick(False).alias("fingerprint"), pick(True).alias("edited_fingerprint")).checkpoint()
    after = marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    close = near_fingerprints(marked.where(F.col("doc_id") % every == 0), marked, radius)
    n_near = close.join(marked.groupBy("fingerprint").agg(F.count("*").alias("n")), "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near"))
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return marked.join(after, "next_id", "left").join(n_near, "fingerprint", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", digits("fingerprint"), digits("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("n_near")).alias("n_near"))


def fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The report over all documents."""
    return fingerprint_report(spark.read.parquet(f"{tables}/documents.parquet"))
