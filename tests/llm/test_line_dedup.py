import random
from collections import defaultdict

import numpy as np

from keyflow.llm.line_dedup import drop_common_lines
from keyflow.llm.perfect_hash import PerfectHash

SPACE = " \t\n\x0b\x0c\r"


def plain(rows, least_chars, least_docs):
    """The same result with a dictionary of all lines."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    docs = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            docs[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < least_chars or len(docs[key(x)]) < least_docs or max(docs[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out)


def test_matches_plain_search(make):
    rng = random.Random(4)
    common = ["Shared line ÀÉ %d" % i + "x" * (i % 4) for i in range(20)] + ["日本語のテキスト", "short", "", "ß" * 15, "ß" * 14]
    rows = [(i, "\n".join(rng.choice([str.lower, lambda s: f"\t{s} \r", lambda s: f"\x85{s}"])(rng.choice(common)) for _ in range(rng.randrange(12)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (93, "Shared line ÀÉ 3xxx\n" * 3), (94, "own " * 30000)]
    got = drop_common_lines(make(rows), least_chars=15, least_docs=5).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    want = plain(rows, 15, 5)
    assert sorted(map(tuple, got)) == want
    assert sum(w[2] for w in want) > 50


def test_rows_without_id_and_repeated_ids(make):
    line = "a line that several documents hold, word for word"
    got = drop_common_lines(make([(None, line), (None, line), (7, line), (7, line)]), least_docs=3).collect()
    assert sorted((str(r.doc_id), r.n_dropped) for r in got) == [("7", 0), ("7", 0), ("None", 1), ("None", 1)]
    got = drop_common_lines(make([(None, line), (None, line), (None, line)]), least_docs=3).collect()
    assert [r.n_dropped for r in got] == [0, 0, 0]
    got = drop_common_lines(make([(1, line), (1, line), (2, line)]), least_docs=3).collect()
    assert [r.n_dropped for r in got] == [0, 0, 0]


def test_empty_table_and_clashing_columns(make):
    assert drop_common_lines(make([])).count() == 0
    docs = make([(1, "one")]).selectExpr("*", "'old' as kept_text", "7 as shard", "8 as hashes")
    assert drop_common_lines(docs).select("kept_text", "shard", "hashes").collect() == [("one", 7, 8)]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64))
    index = PerfectHash(PerfectHash.build(keys).levels)
    assert np.array_equal(np.sort(index.find(keys)), np.arange(len(keys)))
    assert sum(map(len, index.levels)) < len(keys)
