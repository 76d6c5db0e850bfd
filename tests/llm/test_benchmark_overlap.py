import random

import numpy as np

from millrace.llm import benchmark_overlap
from millrace.llm.benchmark_overlap import common_in_order, find_benchmark_items

SCHEMA = "doc_id long, text string, item_id string"


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(9) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        assert common_in_order(np.array(a), np.array(b)) == plain_common(a, b)


def test_finds_exact_and_reworded_items_only(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "ITEMS_A_BLOCK", 40)  # several blocks
    rng = random.Random(7)
    words = ["".join(rng.choice("aeioubcdfgklmnprst") for _ in range(rng.randrange(2, 8))) for _ in range(3000)]
    text = lambda n: [words[int(3000 ** rng.random()) - 1] for _ in range(n)]  # by Zipf's law
    items = [text(rng.randrange(15, 70)) for _ in range(100)]
    docs, want = [None, "", "\n", "one"], set()
    for i in range(400):
        body = text(rng.choice([0, 40, 400, 4000] if i % 40 == 0 else [0, 40, 200]))
        if i % 2:
            k = rng.randrange(100)
            leak = [w if rng.random() < 0.85 else rng.choice(words) for w in items[k]] if i % 4 == 1 else items[k]
            cut = rng.randrange(len(body) + 1)
            body = body[:cut] + leak + body[cut:]
            want.add((len(docs), k))
        docs.append(" ".join(body).title())
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(100, None), (101, ""), (102, " !")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], SCHEMA)
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert len(got & want) >= 0.97 * len(want) and len(got - want) <= 2


def test_finds_every_verbatim_item_of_a_large_benchmark(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioubcdfgklmnprst") for _ in range(rng.randrange(2, 8))) for _ in range(6000)]
    text = lambda n: [words[int(6000 ** rng.random()) - 1] for _ in range(n)]  # by Zipf's law
    items = [text(10 if i < 60 else 300 if i < 90 else rng.randrange(15, 60)) for i in range(2000)]
    docs = [" ".join(text(rng.randrange(90)) + item + text(rng.randrange(90))) for item in items]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], SCHEMA).repartition(8)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).filter("doc_id = item_id").select("item_id").distinct()
    assert found.count() == len(items)


def test_words_of_an_item_out_of_order_are_no_match(spark):
    # The first words of many items together come near all of them and equal none.
    items = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(" ".join(t.split()[:2]) for t in items), "x")], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert find_benchmark_items(docs, benchmark).count() == 0


def test_empty_tables_and_answers(spark):
    docs = spark.createDataFrame([(None, "the small river runs past eleven old mills", "x")] * 2, SCHEMA)
    item = [(1, "the small river runs past eleven old mills", "eleven"), (2, "the small river runs past old mills", "forty")]
    benchmark = spark.createDataFrame(item, "item_id int, text string, answer string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(None, 1)} and sum(r.item_id == 1 for r in found) == 2
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
