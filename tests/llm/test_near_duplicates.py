import random

import numpy as np

from millrace.llm.groups import linked_groups
from millrace.llm.near_duplicates import near_duplicates, signatures
from millrace.llm.words import mix

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = (text or "").translate(FOLD).encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_equals_brute_force(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["Alpha", "be", "çé", "D,", "e"]) + str(rng.randrange(90))
    texts = [None, "", "  \n", "one", "One", "one two", "a b c d", "A B c d", "a b c d e", "x " * 300]
    common = [word() for _ in range(60)]
    texts += [" ".join(common + [word() for _ in range(40)]) for _ in range(40)]  # share a passage, aren't copies
    for size in (30, 200, 3000):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
        chain = list(base)  # neighbours are copies, the ends aren't
        for k in range(12):
            chain[k * size // 12 : k * size // 12 + size // 40 + 1] = [word() for _ in range(size // 40 + 1)]
            texts.append(" ".join(chain))
    texts += [texts[60].upper(), texts[60], texts[60]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(n * 3, texts[i]) for n, i in enumerate(order)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, group int, bands string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == by_brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, None), (4, "a b c"), (7, "a b c"), (7, "a b c"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (4, 4, True), (7, 4, False), (7, 4, False), (9, 9, True),
    ]


def test_signatures_estimate_similarity():
    hashes = mix(np.arange(1, 400_001, dtype=np.uint64)).reshape(200, 2000)
    for size in (40, 2000):
        overlap = int(size * 0.8)  # of two sets of this size: 0.8 / 1.2 of their union
        agree = []
        for row in hashes[:, :size]:
            other = np.concatenate([row[:overlap], mix(row[overlap:])])
            text = np.repeat([0, 1], size)
            a, b = signatures(text, np.concatenate([row, other]), 2)
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - 2 / 3) < 0.01


def test_groups_of_long_chains(spark):
    links = spark.range(3000).selectExpr("id * 7 % 3001 as a", "(id + 1) * 7 % 3001 as b")
    got = linked_groups(links).collect()
    assert len(got) == 3000 and {r.group for r in got} == {0}
