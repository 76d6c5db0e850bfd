import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives as hn


def by_brute_force(rows, anchor, positives=5, negatives=5, percent=80, scale=256):
    own = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            own[i] = min(own.get(i, (label, v)), (label, v))
    own = {i: (label, [math.floor(scale * x) for x in v]) for i, (label, v) in own.items()}
    out = []
    for a, (label, v) in own.items():
        if not anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in own.items() if i != a)
        for p, i in [r for r in ranked if own[r[1]][0] == label][:positives]:
            near = [r for r in ranked if own[r[1]][0] != label and -percent * p <= -100 * r[0] <= -100 * p][:negatives]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("width,block", [(24, 65_536), (2, 300), (1, 50)])
def test_equals_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hn, "MOST_CANDIDATES", block)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rng = np.random.default_rng(width)
    vectors = np.round(rng.normal(size=(700, width)), 1)  # rounding makes ties
    rows = [(int(i), int(rng.integers(4)), v.tolist()) for i, v in zip(rng.permutation(900), vectors)]
    rows += rows[:3] + [(rows[4][0], 9, [9.0]), (900, 1, None), (910, None, [1.0]), (920, 1, [None]), (930, 1, [math.inf])]
    rows += [(940, 1, [0.0] * width), (950, 7, [1.0]), (960, 1, [0.5]), (None, 1, [1.0])]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, block string")
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_lists_are_read_only_as_deep_as_needed():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, size=(4000, 2))
    vectors[:40] = 200
    lists = hn.SortedLists(np.arange(4000), np.zeros(4000), vectors, 5.0)
    reads = []
    first = lists._first
    lists._first = lambda among, *rest: reads.append(among.sum()) or first(among, *rest)
    (places, scores), = lists.best(np.array([5, 1]), np.ones(4000, bool), [(0, 10**9)], 5)
    assert places.tolist() == [0, 1, 2, 3, 4] and set(scores) == {1200} and reads[-1] < 1000


def test_large_components_stay_exact(spark):
    rows = [(0, 1, [2.0**22, 1.0]), (1, 1, [2.0**22, 3.0]), (2, 2, [2.0**22, 2.0]), (3, 2, [2.0**22, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hn.hard_negatives(table, F.col("vec_id") == 0, scale=256).collect()
    assert sorted(map(tuple, got)) == by_brute_force(rows, lambda i: i == 0)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(table, F.lit(True)).count() == 0
