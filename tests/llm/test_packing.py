import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm.packing import Packer, fullest, pack_documents


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8), st.integers(12, 20))
def test_fullest_finds_the_closest_sum(lengths, capacity):
    chosen = fullest(Counter(lengths), capacity)
    assert not Counter(chosen) - Counter(lengths)
    rest = Counter(lengths) - Counter([max(lengths)])
    sums = [max(lengths) + sum(c) for n in range(len(lengths)) for c in combinations(rest.elements(), n)]
    assert sum(k * v for k, v in chosen.items()) == max(s for s in sums if s <= capacity)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=40), st.integers(0, 10))
def test_packer_places_every_token_once(lengths, leave):
    packer = Packer(16, 0)
    for i, n in enumerate(lengths):
        packer.add(i, np.arange(n, dtype="<u4"))
    packer.pack(leave)
    packer.pack(0)
    tokens, fill = defaultdict(list), defaultdict(int)
    for doc, start, length, ids, total, sequence, offset in packer.rows:
        assert offset == fill[sequence] and total == lengths[doc]
        fill[sequence] += length
        tokens[doc] += [(start + i, t) for i, t in enumerate(np.frombuffer(ids, "<u4").tolist())]
    assert all(sorted(tokens[i]) == [(t, t) for t in range(n)] for i, n in enumerate(lengths))
    assert all(n == 16 or n & n - 1 == 0 for n in fill.values())


def test_documents_come_back_from_their_pieces(spark):
    texts = ["a few words", None, "", "same text " * 900, "same text " * 900, " " * 40_000 + "x", "ß漢字😀 <|endoftext|>\n\n tail", "abc" * 9000]
    docs = spark.createDataFrame([(None if i == 2 else i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, length string").repartition(2)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        parts = sorted(pieces[None if i == 2 else i])
        assert [t for _, _, ids in parts for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(a[0] + a[1] == b[0] for a, b in zip(parts, parts[1:]))
    for parts in sequences.values():
        parts.sort()
        ends = [a + n for a, n in parts]
        assert [a for a, _ in parts] == [0, *ends[:-1]] and ends[-1] & ends[-1] - 1 == 0 and ends[-1] <= 1024


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
