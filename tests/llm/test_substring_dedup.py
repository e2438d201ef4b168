import random
from collections import Counter

from keyflow.llm.substring_dedup import remove_repeated_passages


def plain(rows, width):
    """The same result, window by window."""
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + width]) for w in texts for i in range(len(w) - width + 1))
    out = []
    for (i, _), w in zip(rows, texts):
        gone = {k for s in range(len(w) - width + 1) if seen[tuple(w[s:s + width])] > 1 for k in range(s, s + width)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def test_matches_plain_search(make):
    rng = random.Random(3)
    vocabulary = ["ab", "b", "ç", "dé f", "x" * 40, "日本"]
    shared = [rng.choice(vocabulary) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(30)))) for i in range(60)]
    rows += [(100 + i, "\t".join(shared[i:i + 20]) + f"\n own{i} " + " ".join(shared[:9])) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n "), (None, "a b c d e f"), (203, "same " * 50), (204, rows[70][1]), (204, rows[70][1])]
    got = remove_repeated_passages(make(rows), width=5).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 5)


def test_intervals_are_maximal(make):
    text = " ".join(f"w{i}" for i in range(12))
    got = remove_repeated_passages(make([(1, f"a {text} b"), (2, f"{text} c")]), width=5).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.removed] for r in got] == [[(1, 13)], [(0, 12)]]
    assert [r.kept_text for r in got] == ["a b", "c"]


def test_empty_table_and_clashing_columns(make):
    assert remove_repeated_passages(make([])).count() == 0
    docs = make([(1, "one two")]).selectExpr("*", "'old' as kept_text", "7 as bucket")
    assert remove_repeated_passages(docs, width=2).select("kept_text", "bucket", "lang").collect() == [("one two", 7, "en")]
