import numpy as np

from millrace.llm import near_vectors as nv


def by_brute_force(rows, cosine):
    """Links, and the smallest connected id, of every id; None where a vector can't link."""
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in usable)
    x = np.array([list(v) + [0] * (width - len(v)) for _, v in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, True)
    low = np.array([i for i, _ in usable])
    while (low != (low := np.where(linked, low, low.max() + 1).min(axis=1))).any():
        pass
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n) - 1, int(m)) for (i, _), n, m in zip(usable, linked.sum(axis=1), low)}


def crowd(rng, centre, count, cosine):
    """Vectors around a centre, each at about this cosine from it."""
    noise = rng.normal(size=(count, len(centre)))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return centre * cosine + noise * np.sqrt(1 - cosine**2)


def test_finds_links_between_all_kinds_of_vectors(spark):
    rng = np.random.default_rng(2)
    centres = crowd(rng, np.zeros(64), 900, 0)
    parts = [centres]
    parts += [crowd(rng, c, 2, np.cos(a / 2)) for c, a in zip(centres[:600], rng.uniform(0, 0.45, 600))]
    parts += [crowd(rng, centres[0], 1500, 0.985), crowd(rng, centres[1], 400, 0.955), crowd(rng, centres[2], 300, 0.8)]
    vectors = np.concatenate(parts).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[7:8], 500, axis=0), vectors[:50] * 3])
    ids = rng.permutation(len(vectors)) * 2
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    rows += [(1, None), (3, []), (5, [0.0] * 64), (7, [float("nan")] + [1.0] * 63), (9, [None, 1.0]), (11, [float("inf")])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, v string, a int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vectors(table).collect()}
    want = by_brute_force(rows, nv.COSINE)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)  # no link that isn't one
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    pairs = [i for i in want if 0 < want[i][0] < 10]  # links outside crowds
    assert sum(got[i][0] for i in pairs) >= 0.97 * sum(want[i][0] for i in pairs)
    assert np.mean([got[i] == want[i] for i in want]) > 0.95


def test_one_list_finds_every_link(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(100, 3)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, [1.0]), (201, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nv.near_vectors(table, cosine=0.95).collect()}
    assert got == {i: (n, low, i == low) for i, (n, low) in by_brute_force(rows, 0.95).items()}


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nv.near_vectors(spark.createDataFrame([], schema)).count() == 0
    assert nv.near_vectors(spark.createDataFrame([(4, None)], schema)).first().component_id == 4
    rows = [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (8, [-1.0, 0.0])]
    got = nv.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (8, 0, 8, True),
    ]
