import hashlib
import random

import pytest

from millrace.llm.periodic_runs import lyndon_lengths, periodic_runs, summarize_runs


def runs_by_brute_force(words, length, exponent):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            total = at + period - start
            if at > start and total >= max(length, exponent * period):
                found.setdefault((start, total), period)  # the smallest period counts
            at += at == start
    return sorted((start, total, period) for (start, total), period in found.items())


def collapsed(words, runs):
    gone = {i for start, total, period in runs for i in range(start + period, start + total)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(500):
        drawn = [rng.randrange(4) for _ in range(rng.randrange(25))]
        ranks = [sorted(set(drawn)).index(x) for x in drawn]
        want = []
        for i in range(len(ranks)):
            end = i + 1
            while end < len(ranks) and ranks[end:] > ranks[i:]:
                end += 1
            want.append(end - i)
        assert lyndon_lengths(ranks) == want


@pytest.mark.parametrize("length,exponent", [(24, 3), (9, 2), (2, 2), (12, 4)])
def test_equals_brute_force(spark, length, exponent):
    rng = random.Random(length)
    texts = [None, "", " \n\t", "one", "a " * 70, "a b " * 30, "\x0ba b c d e f g h " * 3, "Loop  loop\n" * 20]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 6)):
            loop = [rng.choice(["é", "b", "C", "日本"]) for _ in range(rng.randrange(1, 12))]
            words += (loop * 70)[: rng.randrange(1, 70)]
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(9000)}" for _ in range(400)) + " x y z" * 400, texts[-1]]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = periodic_runs(docs, length=length, exponent=exponent).collect()
    want = []
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_brute_force(words, length, exponent)
        want.append((i, len(words), runs, collapsed(words, runs)))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == want


def test_summary(spark):
    text = "z " + "a b " * 15 + "q " + "c d e " * 15 + "r"  # both have 15 periods: the first start counts
    docs = spark.createDataFrame([(1, text), (2, "no loop"), (None, None)], "doc_id long, text string")
    first, *others = summarize_runs(periodic_runs(docs)).collect()
    lines = "1,30,2\n32,45,3\n"
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(first) == (1, 2, 1, 30, 2, 15000, digest(lines), digest("z a b q c d e r"))
    assert [tuple(r) for r in others] == [
        (2, 0, None, None, None, None, digest(""), digest("no loop")),
        (None, 0, None, None, None, None, digest(""), digest("")),
    ]


def test_empty_table(spark):
    assert summarize_runs(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
