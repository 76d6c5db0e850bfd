import itertools
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import sharding
from millrace.llm.sharding import assign_shards, even_cuts, smallest_capacity


def every_split(sizes, shards):
    """Smallest possible largest sum, trying all first runs."""
    if shards == 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), every_split(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


def test_capacity_is_the_smallest():
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 11))]
        shards = rng.randrange(1, 5)
        assert smallest_capacity(sizes, shards) == every_split(sizes, shards)


def test_cuts_fill_all_shards_within_the_capacity():
    rng = random.Random(3)
    for _ in range(300):
        sizes = [rng.choice([1, 1, 5, 30]) * rng.randrange(1, 9) for _ in range(rng.randrange(1, 60))]
        shards = rng.randrange(1, 12)
        capacity, ends = smallest_capacity(sizes, shards), list(itertools.accumulate(sizes))
        cuts = [0, *even_cuts(ends, capacity, shards), ends[-1]]
        full = [b - a for a, b in itertools.pairwise(cuts)]
        assert len(full) == min(shards, len(sizes)) and 0 < min(full) and max(full) == capacity
    assert even_cuts(list(range(1, 18)), 2, 16)[:3] == [1, 2, 3]


def test_a_few_equally_frequent_texts_fill_all_shards(spark):
    docs = spark.range(17 * 30).selectExpr("id as doc_id", "repeat(char(97 + id % 17), 50) as text")
    full = sorted(r.b for r in assign_shards(docs).groupBy("shard").agg(F.sum("size").alias("b")).collect())
    assert full == [30 * 51] * 15 + [60 * 51]


@pytest.mark.parametrize("bits,shards", [(12, 16), (2, 5)])
def test_shards_are_balanced_gapless_and_keep_copies(spark, monkeypatch, bits, shards):
    monkeypatch.setattr(sharding, "SPLIT_BITS", bits)
    monkeypatch.setattr(sharding, "SLOT_ROWS", 40)
    rng = random.Random(6)
    texts = [None, "", "é" * 700] + ["copy " * 9] * 200
    texts += ["".join(rng.choice("abc é") for _ in range(int(rng.expovariate(0.01)))) for _ in range(900)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, size int")
    rows = assign_shards(docs, shards).collect()
    raw = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(t) + 1, zlib.crc32(t)) for i, t in enumerate(raw)]
    slots, homes, full = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[raw[r.doc_id]].add(r.shard)
        full[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(shards))
    keys = docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).alias("k"))
    order = keys.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("b")).orderBy("k").collect()
    assert max(full.values()) == smallest_capacity([r.b for r in order], shards)


def test_a_very_frequent_text_leaves_the_other_shards_even(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randrange(50, 150))) for _ in range(3200)]
    texts += ["copy " * 20] * 1600 + ["twin " * 20] * 800
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    full = sorted(r.b for r in assign_shards(docs).groupBy("shard").agg(F.sum("size").alias("b")).collect())
    assert len(full) == 16 and full[-2:] == [800 * 101, 1600 * 101]
    assert full[-3] < 1.05 * sum(full[:-2]) / 14 and full[0] > 0.8 * sum(full[:-2]) / 14


def test_few_rows(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    rows = assign_shards(spark.createDataFrame([(None, None), (None, None), (3, "a")], schema)).collect()
    assert sorted(r.size for r in rows) == [1, 1, 2]
