import hashlib
import random
from collections import Counter

import pytest

from millrace.llm.repeated_passages import strip_repeated_passages


def by_brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("window,group_rows", [(35, 4096), (9, 4096), (9, 3), (3, 3)])
def test_equals_brute_force(spark, window, group_rows):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "bé", "C", "dd", "Ée", "f,", "g\x0bh", "日本"]) + str(rng.randrange(60))
    passage = [word() for _ in range(80)]
    texts = [None, "", " \n\t ", "one", "x " * 90, "a b " * 40, "y z " * 50]
    for n in (5, 40, 300, 9000):
        texts.append(" ".join(word() for _ in range(n)))
    for _ in range(30):
        cut = rng.randrange(60)
        texts.append("\n".join([word() for _ in range(20)] + passage[cut : cut + 60] + [word() for _ in range(20)]))
    texts += [texts[-1]] * 3
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, prefix int")
    got = strip_repeated_passages(docs, window=window, group_rows=group_rows).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in got] == by_brute_force(texts, window)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert strip_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "p q r s"), (None, "z"), (1, "p q r s"), (1, "p q r s"), (1, "t u v w x")]
    got = strip_repeated_passages(spark.createDataFrame(rows, schema), window=4).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 1, 0), (0, 4, 4), (1, 4, 4), (1, 4, 4), (1, 5, 0),
    ]
