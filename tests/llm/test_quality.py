import random
import re
from collections import Counter

from millrace.llm.quality import fit, judge_quality, select_documents


def measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_measures_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["a", "bé", "#x", "日本", "a|b", "\n", "\n\n", "\t", "Zz"]
    texts = [None, "", "\n \n", "a " * 40, "one two\n" * 30, "x\r\nx\r\nx"]
    texts += [" ".join(rng.choice(words[: rng.randrange(2, 10)]) for _ in range(rng.randrange(300))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in judge_quality(docs, fit(docs, labels)).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == measures(texts[row.doc_id])
        assert row.kept == (not row.base_failed)  # nothing is trusted, so the ratio keeps all
    assert judge_quality(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_verdicts_agree_with_labels(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    rows = select_documents(spark, source).join(labels, "doc_id").filter("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) > 0.99 * len(good) and sum(poor) < 0.1 * len(poor)
