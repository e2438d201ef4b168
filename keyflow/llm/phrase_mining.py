"""Find phrases whose words occur together far more often than chance.

Prefix-free parsing cuts every text into chunks that overlap by one word less
than the longest phrase.  Cuts depend on the words around them only, so that a
passage that many documents share gives the same chunks everywhere.  Phrases
are then counted in the distinct chunks, weighted by how often each occurs; a
phrase belongs to the chunk in which it starts before the overlap, so that
overlaps count once.

Counting goes by length: a phrase can only be frequent if the shorter phrases
inside it are.  Blocks of chunks ask for the totals of their phrases' hashes
and learn which are frequent.  One of the blocks that hold a frequent phrase
spells it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import LOWER, byte_set, mix, portions, span_hashes, text_bytes, total_bytes, window_hashes, word_spans

LONGEST = 5
OVERLAP = LONGEST - 1
#: One in so many places of a long passage starts a new chunk.
CHUNK_WORDS = 16
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
WORD = ~(BREAKS | byte_set(b" \t"))
#: Lengths of phrases that are counted together, once those one word shorter than the first are known.
#: The phrase without words occurs at each word, so that its total is their number.
ROUNDS = ((0, 1), (2, 2), (3, LONGEST))

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 24 << 20
PORTION_BYTES = 4 << 20
LEAST_BUCKETS = 64

#: Distinct chunks of one block: each ends in a line feed, owns so many phrase starts and occurs so many times.
CHUNKS = "lang string, block int, chunks string, owned array<long>, times array<long>"


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans of ``data`` end to end, and where each begins (and the end)."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owned: np.ndarray, times: np.ndarray, *group: np.ndarray):
    """Equal chunks of a group as one: the first of each, the sum of its times, and its hash."""
    hashes = mix(span_hashes(data, starts, ends) + owned.astype(np.uint64))
    order = np.lexsort((hashes, *group))
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in (hashes, *group)], axis=0))[: len(order)]
    first = order[new]
    return first, np.add.reduceat(times[order], np.flatnonzero(new)) if len(first) else times, hashes[first]


def _deal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owned: np.ndarray, lang: np.ndarray, langs: pa.Array, blocks: int) -> pa.Table:
    """Chunks packed by language and block, for the shuffle.  ``lang`` points into ``langs``."""
    first, times, hashes = _distinct(data, starts, ends, owned, np.ones(len(owned), np.int64), lang)
    block = (hashes % np.uint64(blocks)).astype(np.int64)
    order = np.lexsort((block, lang[first]))
    first, times, block = first[order], times[order], block[order]
    group = np.flatnonzero(np.append(True, (np.diff(block) != 0) | (np.diff(lang[first]) != 0))[: len(first)])
    text, at = _cut(data, starts[first], ends[first] + 1)
    text[at[1:] - 1] = 10
    bounds = pa.array(np.append(group, len(first)), pa.int32())
    return pa.table({"lang": langs.take(pa.array(lang[first][group])), "block": pa.array(block[group], pa.int32()),
                     "chunks": _strings(text, at[np.append(group, len(first))]),
                     "owned": pa.ListArray.from_arrays(bounds, pa.array(owned[first], pa.int64())),
                     "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))})


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of some texts: their words spaced evenly, where each chunk starts and ends there, the phrase starts it owns, and its text."""
    data = LOWER[np.append(data, np.uint8(32))]
    starts, ends = word_spans(data[:-1], offsets, WORD)
    if not len(starts):
        return data, starts, starts, starts, starts
    text = np.searchsorted(offsets, starts, "right")
    piece = np.cumsum(BREAKS[data])[starts] + text  # grows with every break and every text
    hashes = window_hashes(span_hashes(data, starts, ends), OVERLAP)
    whole = piece[: len(hashes)] == piece[OVERLAP - 1 :][: len(hashes)]
    opens = np.append(True, piece[1:] != piece[:-1])
    first_words = np.flatnonzero(opens)
    opens[: len(hashes)] |= whole & (hashes % np.uint64(CHUNK_WORDS) == 0)
    first = np.flatnonzero(opens)
    until = np.append(first[1:], len(starts))
    piece_end = np.append(first_words[1:], len(starts))[np.searchsorted(first_words, first, "right") - 1]
    spaced, at = _cut(data, starts, ends + 1)
    spaced[at[1:] - 1] = 32  # one space after each word, whatever stood there
    return spaced, at[first], at[np.minimum(until + OVERLAP, piece_end)] - 1, until - first, text[first] - 1


class _Block:
    """The words of the distinct chunks of a block."""

    def __init__(self, table: pa.Table):
        data = text_bytes(table.column("chunks"))[0]
        ends = np.flatnonzero(data == 10)
        begins = np.append(0, ends + 1)[:-1]
        owned, times = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("owned", "times"))
        first, times, _ = _distinct(data, begins, ends, owned, times)
        self.data, at = _cut(data, begins[first], ends[first] + 1)
        self.starts, self.ends = word_spans(self.data, at, WORD)
        self.words = span_hashes(self.data, self.starts, self.ends)
        self.chunk = np.searchsorted(at, self.starts, "right") - 1
        place = np.arange(len(self.starts)) - np.searchsorted(self.starts, at[:-1])[self.chunk]
        self.owned = (owned[first][self.chunk] - place).clip(0)  # phrase starts from here on that are not overlap
        self.times = np.where(self.owned > 0, times[self.chunk], 0)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the phrase that starts at each word, and whether its chunk holds all of it."""
        if not length:
            return np.zeros(len(self.words), np.uint64), np.ones(len(self.words), bool)
        hashes = window_hashes(self.words, length)
        return hashes, self.chunk[: len(hashes)] == self.chunk[length - 1 :][: len(hashes)]


def _known(answers: pa.Table, column: str) -> np.ndarray:
    return answers.column(column).combine_chunks().flatten().to_numpy()


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the sorted ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _frequent(dealt: DataFrame, shorter: DataFrame | None, shortest: int, longest: int, least: int, buckets: int) -> DataFrame:
    """For each block, the hashes of its phrases of some lengths that occur ``least`` times in the corpus.

    Rows with ``spell`` hold, with their totals, those that this block is to
    spell out; the other rows hold all of them.  ``shorter`` is the result for
    phrases one word shorter than the first length.
    """
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def ask(key, table, before=None):
        block, found, weights = _Block(table), [], []
        if before is not None:
            part = _find(np.sort(_known(before, "hashes").view(np.uint64)), block.phrases(shortest - 1)[0])[1]
        for length in range(shortest, longest + 1):
            hashes, whole = block.phrases(length)
            for i in range(length - shortest + 2 if before is not None else 0):
                whole = whole & part[i : i + len(hashes)]
            found.append(hashes[whole])
            weights.append(block.times[: len(hashes)][whole])
        hashes, where = np.unique(np.concatenate(found), return_inverse=True)
        times = np.bincount(where, np.concatenate(weights), len(hashes)).astype(np.int64)
        bounds = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
        full = np.flatnonzero(np.diff(bounds))
        at = pa.array(np.append(bounds[full], len(hashes)), pa.int32())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(full), pa.string()), "bucket": pa.array(full, pa.int32()),
                         "block": pa.array([key[1].as_py()] * len(full), pa.int32()),
                         "hashes": pa.ListArray.from_arrays(at, pa.array(hashes.view(np.int64))), "times": pa.ListArray.from_arrays(at, pa.array(times))})

    def total(table):
        times = _known(table, "times")
        hashes, first, where = np.unique(_known(table, "hashes"), return_index=True, return_inverse=True)
        totals = np.bincount(where, times, len(hashes)).astype(np.int64)
        ends = np.cumsum([0, *table.column("hashes").combine_chunks().value_lengths().to_pylist()])
        parts = []
        for spell in (False, True):
            wanted = (totals >= least)[where]
            if spell:
                wanted[np.delete(np.arange(len(where)), first)] = False
            at = pa.array(np.append(0, np.cumsum(wanted))[ends], pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values[where[wanted]])) for values in (hashes, totals)]
            parts.append(pa.table([table.column("lang"), table.column("block"), pa.array([spell] * len(table)), *lists], ["lang", "block", "spell", "hashes", "totals"]))
        return pa.concat_tables(parts)

    blocks = dealt.groupBy("lang", "block")
    if shorter is not None:
        blocks = blocks.cogroup(shorter.where("not spell").groupBy("lang", "block"))
    asked = blocks.applyInArrow(ask if shorter is not None else lambda key, table: ask(key, table),
                                "lang string, bucket int, block int, hashes array<long>, times array<long>")
    return asked.groupBy("lang", "bucket").applyInArrow(
        total, "lang string, block int, spell boolean, hashes array<long>, totals array<long>").where(F.size("hashes") > 0)


def deal_chunks(docs: DataFrame, blocks: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The chunks of all texts, packed for ``blocks`` blocks of each language (see ``CHUNKS``)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            langs = batch.column(0).dictionary_encode()
            for first, last in portions(offsets, PORTION_BYTES):
                spaced, starts, ends, owned, row = _chunks(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                lang_of = langs.indices.to_numpy().astype(np.int64)[row + first]
                yield from _deal(spaced, starts, ends, owned, lang_of, langs.dictionary, blocks).to_batches()

    return docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text).mapInArrow(parse, CHUNKS)


def phrase_counts(dealt: DataFrame, least: int, buckets: int = LEAST_BUCKETS) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``times`` of all phrases of up to five words that occur ``least`` times.

    ``dealt`` holds packed chunks.  All passes over them read one shuffle: they
    take the same columns.
    """
    def spell(key, table, answers):
        block, parts = _Block(table), []
        hashes = _known(answers, "hashes").view(np.uint64)
        order = np.argsort(hashes)
        known, totals = hashes[order], _known(answers, "totals")[order]
        for length in range(LONGEST + 1):
            hashes, whole = block.phrases(length)
            where, found = _find(known, hashes)
            where, at = np.unique(where[found & whole], return_index=True)
            first = np.flatnonzero(found & whole)[at]
            phrases = _cut(block.data, block.starts[first], block.ends[first + length - 1] if length else block.starts[first])
            parts.append(pa.table({"lang": pa.array([key[0].as_py()] * len(first), pa.string()), "phrase": _strings(*phrases),
                                   "size": pa.array([length] * len(first), pa.int32()), "times": totals[where]}))
        return pa.concat_tables(parts)

    answers = [None]
    for shortest, longest in ROUNDS:
        answers.append(_frequent(dealt, answers[-1], shortest, longest, least, buckets))
    spelled = reduce(DataFrame.union, [a.where("spell") for a in answers[1:]])
    return dealt.groupBy("lang", "block").cogroup(spelled.groupBy("lang", "block")).applyInArrow(
        spell, "lang string, phrase string, size int, times long")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The strongest collocations of each language.

    A phrase has 2 to 5 words of one piece of text; breaks are ``.,;:!?`` and
    line ends, words are separated by spaces and tabs, and A-Z are lower-cased.
    It must occur ``least`` times.  Cut in two, it scores 1000 times its
    frequency ``a`` over that expected if its parts, with frequencies ``l`` and
    ``r`` among the language's ``n`` words, were independent.  Its weakest cut
    counts.  A phrase that never occurs outside one longer phrase is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score`` of the ``top`` phrases of each language; equal scores are ranked
    by frequency, then by the phrase.  Null and empty texts hold no phrase, and
    texts without a language are put together under ``und``.  Repeated rows
    count each.  Other columns are not looked at.  Fewer phrases, or none in an
    empty table, give fewer rows.
    """
    size = total_bytes(docs, text)
    dealt = deal_chunks(docs, 1 + size // BLOCK_BYTES, text, lang)
    return rank_phrases(phrase_counts(dealt, least, LEAST_BUCKETS + size // BUCKET_BYTES).checkpoint(), top)


def rank_phrases(counts: DataFrame, top: int) -> DataFrame:
    """The strongest phrases, given how often they, all their parts and the phrase without words occur."""
    words = counts.where(F.col("size") == 0).select("lang", F.col("times").alias("n"))
    longer = counts.where(F.col("size") > 2)
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    alone = counts.where(F.col("size") > 1).join(longer.select("lang", F.explode(ends).alias("phrase"), "times"), ["lang", "phrase", "times"], "left_anti")

    cuts = alone.select("lang", "phrase", F.col("times").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "lrn"}
    score = F.expr(f"cast(1000 * a as decimal(19, 0)) * {exact['n']} div ({exact['l']} * {exact['r']})")
    weakest = cuts.join(words, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "at.l", "at.r", "n", "at.score")


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur at least 100 times in the documents."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
