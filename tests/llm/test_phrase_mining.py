import random
import re
from collections import Counter, defaultdict

import pytest

from keyflow.llm import phrase_mining
from keyflow.llm.phrase_mining import deal_chunks, mine_phrases, phrase_counts, rank_phrases


def phrases_of(text, longest=5):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
        words = re.findall(r"[^\x20\x09]+", piece)
        for i in range(len(words)):
            for n in range(1, min(longest, len(words) - i) + 1):
                yield tuple(words[i : i + n])


def brute_force(docs, least, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        counts[lang or "und"].update(phrases_of(text))
    rows = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and f[p[i:j]] == a}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_phrases_as_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", block_bytes)
    random.seed(5)
    words = ["The", "of", "new", "york", "été", "漢字", "x-y", " ", *(f"w{i}" for i in range(40))]
    weights = [1 / (i + 1) for i in range(len(words))]
    gaps = [" "] * 20 + ["\t", "  ", ", ", ".\n", "\r\n", "! "]
    docs = []
    for i in range(300):
        text = "".join(w + random.choice(gaps) for w in random.choices(words, weights, k=random.randint(0, 60)))
        docs.append((random.choice(["en", "en", "de", None]), text + random.choice(["", " in the city of new york today", " a b c d e f g h"])))
    passage = " ".join(random.choices(words[8:], k=200))  # long, without breaks, shared
    docs += [("en", f"{start} {passage}") for start in ("one", "two", "three")] * 5 + [("en", None), ("en", ""), (None, "  ,,")]
    found = mine_phrases(spark.createDataFrame(docs, "lang string, text string").repartition(3), least=8, top=150)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, 8, 150)


def test_exact_beyond_64_bits(spark):
    """Frequencies of a corpus of 10**13 words, given as chunk counts."""
    rows = [("en", 0, "a b\na\n", [2, 1], [10**12, 10**11]), ("en", 0, "b\nc\n", [1, 1], [3, 10**13]), ("en", 1, "a b\n", [0], [9])]
    counts = phrase_counts(spark.createDataFrame(rows, phrase_mining.CHUNKS), 100)
    a, b, c = 10**12 + 10**11, 10**12 + 3, 10**13
    assert {r.phrase: r.times for r in counts.collect()} == {"": a + b + c, "a b": 10**12, "a": a, "b": b, "c": c}
    found = rank_phrases(counts, 5).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", 10**12, a, b, a + b + c, 1000 * 10**12 * (a + b + c) // (a * b))]


def test_shared_passages_share_their_chunks(spark):
    passage = " ".join(f"w{i * i % 97}" for i in range(400))
    docs = spark.createDataFrame([("en", f"x{i} y{i} {passage}", 1) for i in range(50)], "lang string, text string, chunks int")
    rows = deal_chunks(docs.coalesce(1), 3).collect()
    assert sum(len(r.owned) for r in rows) < 100 and sum(o * t for r in rows for o, t in zip(r.owned, r.times)) == 50 * 402


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
