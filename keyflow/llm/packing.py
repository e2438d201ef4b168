"""Pack tokenized documents into training sequences of one length.

A document longer than a sequence fills whole ones by itself; what is left of
it, and every shorter document, waits as a remaining length.  For each window
the minimum-bin-slack rule picks the multiset of waiting lengths that comes
closest to the window's size: a bitset holds the sums that can be reached, and
backtracking through it gives how many pieces of each length to take.  A window
that no multiset fills exactly is completed by cutting one waiting piece.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.texts import portions

#: Split pattern of the byte-level vocabulary, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space that the fast tokenizer's pattern cannot take.
LONG_SPACE = re.compile(r"(?<!\s)\s{5000}")

PORTION_BYTES = 1 << 20
WAITING = 8192
ROWS_AT_ONCE = 2000


def token_encoder(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without special tokens.

    ``folder`` holds the vocabulary as ``<name>.json`` and as ranks in
    ``<name>.tiktoken``.  Both libraries give the same ids.  The second is about
    three times as fast, but fails on very long runs of white space; texts with
    such runs go through the first.
    """
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        if not LONG_SPACE.search(text):
            return np.array(fast.encode_ordinary(text), "<u4")
        if not whole:
            whole.append(Tokenizer.from_file(os.path.join(folder, f"{name}.json")))
            whole[0].encode_special_tokens = True
        return np.array(whole[0].encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def fullest(waiting: Mapping[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that they come closest to ``capacity``.

    ``waiting`` counts the pieces by length.  The longest is always taken, since
    later windows have fewer ways to place it; of equal sums the one with fewer
    short pieces wins, as those fill gaps best.
    """
    longest = max(waiting)
    sums, stages = 1 << longest, []  # bit s is set if a sum of s can be reached
    limit = (1 << capacity + 1) - 1
    for length in sorted(waiting, reverse=True):
        stages.append((length, sums))
        times, step = min(waiting[length] - (length == longest), (capacity - longest) // length), 1
        while times:  # 1, 2, 4, … pieces at a time reach every number of them
            step = min(step, times)
            sums |= sums << step * length & limit
            times, step = times - step, 2 * step
        if sums >> capacity:
            break
    rest, chosen = sums.bit_length() - 1, {longest: 1}
    for length, reached in reversed(stages):
        while not reached >> rest & 1:
            rest -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


class Packer:
    """Fills the sequences of one task; ``rows`` holds the pieces placed so far.

    A piece is (document id, start, token ids, tokens of the document).
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))

    def pack(self, leave: int) -> None:
        """Fill windows until at most ``leave`` pieces wait."""
        while self.held > leave:
            chosen = fullest({length: len(pieces) for length, pieces in self.waiting.items()}, self.capacity)
            slack = self.capacity - sum(length * times for length, times in chosen.items())
            repeats = 1 if slack else min(len(self.waiting[length]) // times for length, times in chosen.items())
            for _ in range(repeats):
                window = [self._take(length) for length, times in chosen.items() for _ in range(times)]
                if slack and self.held:  # every piece that still waits is longer than the gap
                    doc_id, start, ids, total = self._take(max(self.waiting))
                    window.append((doc_id, start, ids[:slack], total))
                    self._wait((doc_id, start + slack, ids[slack:], total))
                    self._place(window)
                elif slack:
                    self._place_last(window)
                else:
                    self._place(window)

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), []).append(piece)
        self.held += 1

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.held -= 1
        return piece

    def _place(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _place_last(self, window: list[tuple]) -> None:
        """The task's last tokens, in sequences whose lengths are falling powers of two."""
        left = sum(len(ids) for _, _, ids, _ in window)
        while left:
            room, part = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc_id, start, ids, total = window.pop(0)
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    window.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(part[-1][2])
            self._place(part)


def pack_documents(docs: DataFrame, tokenizers: str | None = None, capacity: int = 1024, end_id: int = 0,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of ``capacity`` tokens.

    ``tokenizers`` is the folder with the vocabulary (default: TOKENIZER_DIR).
    A document is its tokens and then ``end_id``, so that null and empty texts
    have one token.  Returns ``doc_id``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    sequence is full, except that a task's last tokens go into sequences whose
    lengths are powers of two.

    Documents are packed where they are read, with no shuffle; a task holds
    some thousand pieces at most.  Repeated rows and ids are packed each on
    their own, null ids are kept, and other columns are not returned.  A table
    without rows gives none.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = token_encoder(folder), Packer(capacity, TaskContext.get().partitionId() << 33)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            sizes = np.cumsum([0, *pa.compute.binary_length(batch.column(1)).fill_null(0).to_pylist()])
            for first, last in portions(sizes, PORTION_BYTES):
                part = batch.slice(first, last - first)
                for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(key, np.append(encode(value or ""), np.uint32(end_id)).astype("<u4"))
                if packer.held > WAITING:
                    packer.pack(WAITING // 4)
                yield from _batches(packer, id_type)
        if packer.held:
            packer.pack(0)
            yield from _batches(packer, id_type)

    return docs.select(doc_id, text).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _batches(packer: Packer, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The rows placed so far, which the packer then forgets."""
    rows, packer.rows = packer.rows, []
    kinds = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for at in range(0, len(rows), ROWS_AT_ONCE):
        columns = zip(*rows[at : at + ROWS_AT_ONCE])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with a checksum of the ids of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
