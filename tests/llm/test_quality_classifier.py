import random

from keyflow.llm.quality_classifier import held_out_accuracy, score_quality
from keyflow.llm.toxic_wording import learn_wording


def corpus(n):
    """Made-up prose, and junk of three kinds that mostly comes from one source."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(n):
        good = rng.random() < 0.8
        words = [word() for _ in range(rng.randrange(20, 300))]
        if good:
            text = ". ".join(" ".join(words[k:k + 9]).capitalize() for k in range(0, len(words), 9)) + "."
        else:
            text = rng.choice([" | ".join(words), " ".join(w.upper() + "!!" for w in words), (" ".join(words[:5]) + "\n") * 30])
        rows.append((i, text, "en", "a" if good == (rng.random() < 0.9) else "b", len(text), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(1500)
    docs = spark.createDataFrame([r[:5] for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:500]] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(scores) == 1500
    right = lambda column: sum((scores[r[0]][column] >= 0.5) == bool(r[5]) for r in rows[500:]) / 1000
    assert right("quality_score") > 0.97
    assert right("meta_score") > 0.8


def test_accuracy_by_rounds(spark):
    rows = corpus(1200)
    docs = spark.createDataFrame([r[:5] for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:600]] + [(None, 1), (3, None), (10**9, 1)], "doc_id long, quality int")
    reports = held_out_accuracy(docs, labels, rounds=1).collect()
    assert [r.rounds for r in reports] == [0, 1]
    for r in reports:
        assert 80 < r.documents < 160
        assert min(r.quality_good, r.quality_bad, r.text_good, r.text_bad) > 0.9 and r.meta_good > 0.8


def test_odd_tables(spark, make):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = make([(1, None), (None, ""), (2, "x " * 50000), (2, "y"), (2, "y")])
    assert [r.quality_score for r in score_quality(docs, labels).collect()] == [0.5] * 5
    assert score_quality(make([]), labels).count() == 0
    assert score_quality(docs.select("doc_id", "text").selectExpr("*", "1 as quality", "2 as text_codes"), labels).count() == 5


def test_toxic_documents(spark):
    """Made-up prose; a few made-up insults stand in for toxic wording."""
    insults = ["Blargh!", "zonk", "(frumpf)"]
    rng = random.Random(2)
    rows = [(i, text + (" " + rng.choice(insults) if i % 8 == 0 else ""), int(i % 8 == 0)) for i, text, *_ in corpus(1600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, toxic) for i, _, toxic in rows[:800]] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.toxic_score for r in score_quality(docs, labels).collect()}
    wrong = [i for i, _, toxic in rows[800:] if (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 8
    assert {r.toxic_score for r in score_quality(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_every_telling_word_is_learned(spark):
    """Made-up insults, each in four of the toxic documents."""
    insults = [f"zonk{i}" for i in range(700)]
    texts = [(" ".join(insults[(i * 10 + k) % 700] for k in range(10)), 1) for i in range(280)] + [("plain words", 0)] * 1500
    docs = spark.createDataFrame([(i, f"some {t}") for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    weights, constant = learn_wording(docs, labels)
    assert set(weights) == {w.encode() for w in insults}
    assert min(weights.values()) > 0 > constant
