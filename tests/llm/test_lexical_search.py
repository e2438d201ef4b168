import math
import random
import re
from collections import Counter

import pytest

from keyflow.llm import lexical_search
from keyflow.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    bags = [(key, Counter(split(text))) for key, text in docs]
    n_docs, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    found = {}
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in split(text)}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1))) for t in terms}
        scores = []
        for key, bag in bags:
            m = 50 + 50 * bag.total() * n_docs // max(total, 1)
            score = sum(weight[t] * (1000000000 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if bag[t])
            scores += [(-score, key is None, key or 0)] if score else []
        for rank, (score, missing, key) in enumerate(sorted(scores)[:top], 1):
            found[item, rank] = (None if missing else key, -score)
    return found


def rows(found):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()}


@pytest.mark.parametrize("pass_terms", [20_000, 12])
def test_ranks_as_brute_force(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(lexical_search, "LEAST_ROWS", 100)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 100)
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["The", "ÉTÉ", "été", "x-y", "漢字"]
    docs = [(i, " ".join(random.choices(words, k=random.randint(1, 60), weights=[1 / (j + 1) for j in range(len(words))]))) for i in range(700)]
    docs += [(1000 + i, "the w5 w50 same text") for i in range(90)]  # ties beyond the limit
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, "w59 w58"), (3, "w1 w2"), (3, "w1 w2"), (2003, "w7 " * 50_000)]
    items = [(i, " ".join(random.sample(words, 6))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "w59"), (22, "w58, THE w58"), (23, "same text")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id int, text string").repartition(3),
                           spark.createDataFrame(items, "item_id int, text string"), top=20)
    assert rows(found) == brute_force(docs, items, 20)


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([("b", "one two", 1), ("a", "one two", 2), ("c", "three", 3)], "doc_id string, text string, score int")
    items = spark.createDataFrame([("q", "two", 1)], "item_id string, text string, rank int")
    assert rank_documents(none, items).count() == 0
    assert rank_documents(some, items.limit(0)).count() == 0
    assert [r.doc_id for r in rank_documents(some, items).orderBy("rank").collect()] == ["a", "b"]
