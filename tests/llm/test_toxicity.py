import random

from millrace.llm.toxicity import COST, fit, judge_toxicity, maximal_segments, score_toxicity


def recursive_segments(scores, lo, hi):
    """Maximal segments by definition: the best segment, then the same on both sides of it."""
    best = None
    for a in range(lo, hi):
        total = 0.0
        for b in range(a, hi):
            total += scores[b]
            if total > 1e-9 and (best is None or total > best[2] + 1e-9):
                best = (a, b, total)
    if best is None:
        return []
    return recursive_segments(scores, lo, best[0]) + [best] + recursive_segments(scores, best[1] + 1, hi)


def test_segments_equal_the_recursive_definition():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 60)
        weights = {i: rng.choice([0.131, 0.377, 1.013]) + rng.random() / 99 for i in range(n) if rng.random() < 0.2}
        scores = [weights.get(i, -COST * 3) for i in range(n)]
        got = maximal_segments(list(weights), list(weights.values()), COST * 3)
        want = recursive_segments(scores, 0, n)
        assert [s[:2] for s in got] == [s[:2] for s in want]


def test_held_out_accuracy(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic")
    rows = judge_toxicity(spark, source).filter("held_out").join(labels, "doc_id").collect()
    found = sum(r.predicted for r in rows if r.toxic == 1) / sum(r.toxic == 1 for r in rows)
    wrong = sum(r.predicted for r in rows if r.toxic == 0) / sum(r.toxic == 0 for r in rows)
    print("recall", found, "false alarms", wrong)
    assert found > 0.8 and wrong < 0.01


def test_odd_rows_and_no_labels(spark):
    schema = "doc_id long, text string, words int"
    # Insults and texts here are made up for the test.
    rows = [(i, ("you fool " if i % 3 == 0 else "a kind day ") + f"w{i}", 0) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, 1), (900, "", 1), (900, "x fool " * 500, 1)], schema)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    model = fit(docs, labels)
    got = {(r.doc_id, r.words): r for r in score_toxicity(docs, model).collect()}
    assert all(got[i, r.words].predicted == int(i % 3 == 0) for (i, _), r in got.items() if i is not None and i < 300)
    assert got[None, 0].predicted == got[900, 0].predicted == 0 and got[900, 1000].predicted == 1
    assert got[900, 1000].passages
    none = fit(docs, labels.limit(0))
    assert not any(r.predicted for r in score_toxicity(docs, none).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0
