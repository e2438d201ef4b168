import random

import numpy as np
import xxhash

from keyflow.llm.bk_tree import Forest
from keyflow.llm.components import connected_components
from keyflow.llm.simhash_dedup import near_duplicates, near_links


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, radius):
    """Smallest position reachable, by comparing all pairs."""
    root = list(range(len(bits)))

    def find(i):
        return i if root[i] == i else find(root[i])
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(bits))]


def test_matches_comparing_all_pairs(make):
    rng = random.Random(5)
    words = ["Ab", "ç", "É", "the", "of", "日本", "x" * 30] + [f"w{i}" for i in range(60)]
    rows = []
    for g in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(300)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "long " * 40000)]
    bits = [plain_fingerprint(t) for _, t in rows]
    want = [(rows[i][0], f"{b:016x}", rows[g][0]) for i, (b, g) in enumerate(zip(bits, plain_groups(bits, 2)))]
    assert sorted(map(tuple, near_duplicates(make(rows)).collect())) == want
    assert len({w[2] for w in want}) < len(want) - 40


def test_links_connect_a_dense_ball(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    bits = {centre}
    while len(bits) < 1500:
        x = centre
        for _ in range(rng.randrange(6)):
            x ^= 1 << rng.randrange(64)
        bits.add(x)
    bits = sorted(bits)
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    roots = connected_components(near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2)).collect()
    root = {r.node: r.root for r in roots}
    got = [root.get(s, s) for s in signed]
    want = plain_groups(bits, 2)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_tree_search_finds_all_within_radius():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 1 << 12, 400).astype(np.uint64)
    tree = rng.integers(0, 3, 400)
    pairs = set(zip(*(x.tolist() for x in Forest(tree, bits).near(np.arange(400), 2))))
    assert pairs == {(i, j) for i in range(400) for j in range(400) if tree[i] == tree[j] and int(bits[i] ^ bits[j]).bit_count() <= 2}


def test_components_of_a_long_path(spark):
    ends = list(range(200))
    random.Random(1).shuffle(ends)
    links = [*zip(ends, ends[1:]), (5, 5), (None, 3), (900, 901), (900, 901)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def test_odd_rows(make):
    assert near_duplicates(make([])).count() == 0
    got = near_duplicates(make([(None, "a b"), (3, "a b"), (3, "a b"), (None, "z")])).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]
