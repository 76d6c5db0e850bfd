import random

import numpy as np

from millrace.llm.byte_pairs import PATTERN, encoder, read_ranks
from millrace.llm.token_counts import EDITS, apply_edits, count_tokens, edited_counts


def test_counts_after_edits_equal_new_counts(spark):
    own = encoder(read_ranks())
    rng = random.Random(12)
    signs = ["a", "B ", " the", "  ", "\n", "'", "s", "re", "ll", "12", "é", "漢", ".", "!", " ", "\t", "word", " 🙂"]
    text = lambda n: "".join(rng.choice(signs) for _ in range(n))
    rows = [(None, None, None, 1), (1, "", [(0, 0, "new")], 1), (2, None, [(3, 9, "x y")], 1), (3, "abc", [None], 1)]
    for i in range(400):
        old = text(rng.choice([1, 5, 60, 900]))
        edits = [(rng.randrange(len(old) + 3), rng.choice([0, 1, 5, 300]), text(rng.choice([0, 1, 3, 40]))) for _ in range(rng.randrange(6))]
        rows.append((i + 10, old, edits, 1))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS}, token_tree int")
    counted = count_tokens(docs)
    for row in apply_edits(counted).collect():
        pieces = PATTERN.findall(row.text or "")
        want = own.encode_pieces(pieces)[1].sum() if pieces else 0
        assert (row.token_tree[1], row.char_tree[1]) == (want, len(row.text or ""))
        sums = np.array(row.token_tree)
        assert (sums[1 : len(sums) // 2] == sums[2:].reshape(-1, 2).sum(axis=1)).all()
    assert edited_counts(docs).count() == len(rows) and edited_counts(docs.limit(0)).count() == 0


def test_edits_apply_to_the_old_places_and_reread_little(spark):
    edits = [(4, 3, "slow"), (0, 0, "<"), (0, 0, ">"), (8, 99, ""), (99, 0, "end")]
    docs = spark.createDataFrame(
        [(1, "the old fox sat", edits), (2, "a word or two " * 5000, [(35_000, 4, "new")])], f"doc_id long, text string, edits {EDITS}"
    )
    rows = {r.doc_id: r for r in apply_edits(count_tokens(docs)).collect()}
    assert rows[1].text == "<>the slow end"
    assert rows[2].reread < 200
