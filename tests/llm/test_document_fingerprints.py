import hashlib
import random

from keyflow.llm.document_fingerprints import NO_ID, fingerprint_report, near_fingerprints, with_half_of_next


def edited(rows):
    rows = sorted(((i, t or "") for i, t in rows), reverse=True)
    return {i: t[:len(t) - len(t) // 2] + after[:len(t) // 2] for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1])}


def test_edited_texts_and_fingerprints(make):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéß日😀") for _ in range(rng.randrange(1, 9)))
    rows = [(i * i, " ".join(word() for _ in range(300))) for i in range(60)]
    rows += [(5000, rows[7][1]), (6000, None), (7000, ""), (8000, "x"), (9000, "long text " * 20000)]
    got = {r.doc_id: r for r in fingerprint_report(make(rows), every=1).collect()}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited(rows).items()}
    assert all(got[i].n_chars == len(t or "") for i, t in rows)
    assert got[49].fingerprint == got[5000].fingerprint and got[49].n_near == 2
    assert got[6000].fingerprint == "0" * 16
    plain = [got[i * i] for i in range(2, 60)]
    assert sum(r.near_edited for r in plain) / len(plain) > 0.35 + sum(r.near_next for r in plain) / len(plain)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got.values())


def test_near_search_finds_all_within_radius(spark):
    rng = random.Random(3)
    bits = [rng.getrandbits(64) for _ in range(50)]
    for b in bits[:50]:
        for _ in range(6):
            x = b
            for _ in range(rng.randrange(1, 6)):
                x ^= 1 << rng.randrange(64)
            bits.append(x)
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    table = spark.createDataFrame([(signed(b),) for b in bits], "fingerprint long")
    got = {tuple(r) for r in near_fingerprints(table.limit(100), table, 3).collect()}
    first = [r.fingerprint for r in table.limit(100).collect()]
    assert got == {(q, signed(b)) for q in first for b in bits if ((q & (1 << 64) - 1) ^ b).bit_count() <= 3}


def test_odd_rows(make):
    assert fingerprint_report(make([])).count() == 0
    got = sorted(map(tuple, with_half_of_next(make([(None, "abcd"), (2, "efgh"), (2, "efgz"), (1, "ijkl")])).collect()), key=str)
    assert got == [(NO_ID, None, "abcd", "ab"), (1, 2, "ijkl", "ijef"), (2, 1, "efgh", "efij"), (2, 1, "efgz", "efij")]
    assert sorted(str(r.doc_id) for r in fingerprint_report(make([(1, "a b"), (1, "a b"), (None, "a b")])).collect()) == ["1", "None"]


def test_rows_that_share_an_id_keep_their_own_fingerprints(make):
    """Texts of equal length that differ in their second half only, which the edited text replaces."""
    texts = ["same first half " * 5 + tail * 20 for tail in ("abc ", "xyz ")]
    alone = {t: fingerprint_report(make([(7, t)])).first().fingerprint for t in texts}
    shared = fingerprint_report(make([(i, t) for i in (1, None) for t in texts])).collect()
    for i in (1, None):
        assert sorted(r.fingerprint for r in shared if r.doc_id == i) == sorted(alone.values())
