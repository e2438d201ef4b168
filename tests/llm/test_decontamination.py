import random

from keyflow.llm.decontamination import find_passages
from keyflow.llm.edit_lsh import fewest_edits, infix_distance


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = rng.choice([[], ["new"], ["odd"]])
    return words


def test_finds_edited_passages_and_nothing_else(spark, make):
    rng = random.Random(1)
    vocabulary = ["the", "of", "and", "日"] * 12 + [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, prose(rng.randrange(12, 60))) for i in range(40)] + [(100, ["one"]), (101, prose(4))]
    rows, want = [], {}
    for i, words in items:
        for share in (0, 0.1, 0.2):
            copy = edited(words, int(share * len(words)), rng)
            want[len(rows)] = i, share
            rows.append((len(rows), " ".join([*prose(100), *copy, *prose(100)]).replace("the", "The,")))
    clean = len(rows)
    rows += [(clean + i, " ".join(prose(400))) for i in range(60)] + [(900, None), (901, ""), (902, "the " * 60000)]
    benchmark = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items] + [(200, None), (201, "...")], "item_id long, text string")
    got = find_passages(make(rows), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert all((d, i) in found for d, (i, share) in want.items() if share == 0)
    assert sum((d, i) in found for d, (i, _) in want.items()) >= 0.95 * len(want)
    words = dict(items)
    text = {i: (t or "").replace("The,", "the").split() for i, t in rows}
    for r in got:
        distance = infix_distance([w.upper() for w in words[r.item_id]], [w.upper() for w in text[r.doc_id]])[0]
        assert distance == r.edits <= 0.2 * len(words[r.item_id]) + 1e-9
        assert r.last_word - r.first_word <= 1.2 * len(words[r.item_id]) + 1


def test_distances_agree():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (12, 20))
        assert fewest_edits(a, b) == infix_distance(a, b)[0]


def test_empty_tables_and_repeated_rows(spark, make):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert find_passages(make([]), benchmark).count() == 0
    assert find_passages(make([(1, "x a b c d")]), benchmark.where("false")).count() == 0
    got = find_passages(make([(1, "x A b c d e f g h")] * 2 + [(None, "a b c d e f g h")]), benchmark).collect()
    assert sorted((str(r.doc_id), r.first_word, r.last_word) for r in got) == [("1", 1, 9), ("1", 1, 9), ("None", 0, 8)]


def test_items_may_have_ids_of_any_type(spark, make):
    words = " ".join(f"w{i}" for i in range(20))
    for kind in ("int", "string", "long"):
        items = spark.createDataFrame([(7, words)], "item_id int, text string").selectExpr(f"cast(item_id as {kind}) as item_id", "text")
        found = find_passages(make([(1, f"see {words} there")]), items)
        assert dict(found.dtypes)["item_id"] == items.dtypes[0][1] and [str(r.item_id) for r in found.collect()] == ["7"]
