"""Operators checked against brute-force versions on small made-up inputs."""

import datetime as dt
import math
import random
import re

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators.choose import pick_one
from millrace.operators.components import connected_groups
from millrace.operators.distributions import f_sf, t_quantile, t_two_sided_p
from millrace.operators.keys import assign_keys
from millrace.operators.stats import corr_matrix, describe_groups, exact_quantiles, ols
from millrace.plans import sportsbook_reports as rep


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.text(max_size=3)), min_size=0, max_size=60, unique=True),
       st.integers(1, 9))
def test_assign_keys_dense_in_order_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    got = [(r.a, r.b, r.k) for r in assign_keys(df, "k", ["a", "b"], start=5, num_partitions=parts).collect()]
    want = [(a, b, i) for i, (a, b) in enumerate(sorted(rows, key=lambda t: (t[0], t[1].encode())), start=5)]
    assert sorted(got, key=lambda t: t[2]) == want


def test_pick_one_nulls_rank_last(spark):
    rows = [(1, None, "b"), (1, 5, "z"), (1, 5, "a"), (2, None, "x"), (2, None, None)]
    got = sorted(tuple(r) for r in pick_one(spark.createDataFrame(rows, "k int, v int, s string"), ["k"],
                                             [("v", True), ("s", False)]).collect())
    assert got == [(1, 5, "a"), (2, None, "x")]


def test_pick_one_shuffles_each_row_once_and_settles_ties(spark, capsys):
    rows = [(1, 5, "b", 1.5), (1, 5, "a", 2.5), (1, 5, "b", 0.5)]
    for given_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(given_rows, "k int, v int, s string, x double").coalesce(1)
        assert [tuple(r) for r in pick_one(df, ["k"], [("v", True)]).collect()] == [(1, 5, "a", 2.5)]
    spread = spark.createDataFrame(rows, df.schema).select("k", "v", "s")
    pick_one(spread, ["k"], [("v", True), ("s", False)]).explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert shuffled == ["2"]  # the key and one copy of the row


def test_describe_matches_pandas(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 50))) for g in "abc" for _ in range(rng.randint(1, 30))]
    rows += [("d", 1.0), ("d", 2.0), ("d", 3.0), ("d", 10.0), ("e", 4.0), ("f", None)]
    got = {r.g: r for r in describe_groups(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, s in pdf.groupby("g")["v"]:
        s = s.dropna()
        if s.empty:
            assert got[g]["count"] == 0 and got[g]["q50"] is None
            continue
        assert got[g]["count"] == len(s)
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert math.isclose(got[g][name], s.quantile(q), abs_tol=1e-9)
        if len(s) > 1:
            assert math.isclose(got[g]["std"], s.std(), rel_tol=1e-9)
        else:
            assert got[g]["std"] is None
    assert (got["d"]["q25"], got["d"]["q50"], got["d"]["q75"]) == (1.75, 2.5, 4.75)


def test_corr_matrix_pairwise_complete_and_constant(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 2 * x + rng.normal(size=40)
    rows = [(float(a), float(b) if i % 5 else None, 1.0) for i, (a, b) in enumerate(zip(x, y))]
    got = {(r.col_a, r.col_b): r.r for r in corr_matrix(spark.createDataFrame(rows, "x double, y double, c double"),
                                                        ["x", "y", "c"]).collect()}
    mask = [i % 5 != 0 for i in range(40)]
    want = np.corrcoef(x[mask], y[mask])[0, 1]
    assert math.isclose(got[("x", "y")], want, rel_tol=1e-9) and got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None


def test_ols_matches_least_squares_and_drops_dependent_columns(spark):
    rng = np.random.default_rng(11)
    n = 60
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    y = 1.5 + 2.0 * a - 0.5 * b + rng.normal(scale=0.3, size=n)
    rows = [(float(p), float(q), float(2 * p + 1), 3.0, float(r)) for p, q, r in zip(a, b, y)]
    df = spark.createDataFrame(rows, "a double, b double, dup double, const3 double, y double")
    res = ols(df, "y", ["a", "dup", "b", "const3"])
    X = np.column_stack([np.ones(n), a, b])
    beta, ssr, *_ = np.linalg.lstsq(X, y, rcond=None)
    est = dict(zip(res.terms, res.estimate))
    assert np.allclose([est["const"], est["a"], est["b"]], beta, rtol=1e-8)
    assert est["dup"] is None and est["const3"] is None and res.p == 3
    s2 = ssr[0] / (n - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    ses = dict(zip(res.terms, res.std_error))
    assert np.allclose([ses["const"], ses["a"], ses["b"]], se, rtol=1e-6)
    fit = res.fit_stats()
    assert math.isclose(fit["r2"], 1 - ssr[0] / np.sum((y - y.mean()) ** 2), rel_tol=1e-9)


def test_distributions_known_values():
    assert math.isclose(t_quantile(0.975, 10), 2.2281388519649385, rel_tol=1e-9)
    # closed forms: t with one degree of freedom is Cauchy; F(2, d2) has survival (1 + 2x/d2)^(-d2/2)
    assert math.isclose(t_two_sided_p(2.0, 1), 1 - 2 / math.pi * math.atan(2.0), rel_tol=1e-10)
    assert math.isclose(f_sf(3.0, 2, 10), 1.6 ** -5, rel_tol=1e-10)
    assert math.isclose(t_two_sided_p(2.0, 5), 0.1019394789, rel_tol=1e-8)


def test_connected_groups_match_union_find(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        rows.append(("S" + str(i % 3), i // 3, f"p{rng.randint(0, 40)}" if rng.random() < 0.7 else None,
                     f"e{rng.randint(0, 60)}" if rng.random() < 0.5 else None, f"n{rng.randint(0, 90)}"))
    # one value shared by many rows, as a popular phone number would be
    rows += [("S9", j, "hot", None, f"x{j}") for j in range(30)]
    df = spark.createDataFrame(rows, "site string, oid long, phone string, email string, name string")
    got = {(r.site, r.oid): (r.group_site, r.group_oid, r.group_size)
           for r in connected_groups(df, ["site", "oid"], [F.col("phone"), F.col("email"), F.col("name")]).collect()}
    parent = {(r[0], r[1]): (r[0], r[1]) for r in rows}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for key_index in (2, 3, 4):
        first = {}
        for r in rows:
            if r[key_index] is None:
                continue
            v = (r[0], r[1])
            if r[key_index] in first:
                a, b = find(v), find(first[r[key_index]])
                parent[max(a, b)] = min(a, b)
            else:
                first[r[key_index]] = v
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    for members in groups.values():
        root = min(members)
        for m in members:
            assert got[m] == (root[0], root[1], len(members))


def test_late_arrivals_match_a_scan(spark):
    rng = random.Random(2)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(minutes=10 * i + rng.randint(-400, 30))
        rows.append((1000 + i, 1, "g", 5, "over", t))
    rows.append((1050, 1, "g", 5, "over", base))  # one id with a second, much earlier time
    df = spark.createDataFrame(rows, "bet_id long, customer_id long, game_id string, bet_amount int, "
                                     "bet_on string, placed_at timestamp_ntz")
    got = sorted((r.bet_id, r.placed_at, r.lateness_seconds) for r in rep.late_bet_arrivals(df, 3600, buckets=5).collect())
    pairs = sorted(set((r[0], r[5]) for r in rows))
    want = []
    for bid, t in pairs:
        prior = [p for b, p in pairs if b < bid]
        if prior and t < max(prior) - dt.timedelta(hours=1):
            want.append((bid, t, int((max(prior) - t).total_seconds() // 1)))
    assert got == sorted(want)


def test_zone_free_timestamps_under_a_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, dt.datetime(2024, 11, 3, 1, 30)), (1, dt.datetime(2024, 11, 3, 1, 45)),
                (2, dt.datetime(2024, 3, 10, 2, 30)), (2, dt.datetime(2024, 3, 10, 3, 10))]
        df = spark.createDataFrame(rows, "k int, t timestamp_ntz")
        got = sorted(tuple(r) for r in pick_one(df, ["k"], [("t", True)]).collect())
        assert got == [(1, dt.datetime(2024, 11, 3, 1, 45)), (2, dt.datetime(2024, 3, 10, 3, 10))]
        log = spark.createDataFrame(
            [(1, 1, "g", 5, "o", dt.datetime(2024, 3, 10, 3, 30)), (2, 1, "g", 5, "o", dt.datetime(2024, 3, 10, 1, 0))],
            "bet_id long, customer_id long, game_id string, bet_amount int, bet_on string, placed_at timestamp_ntz")
        assert [r.lateness_seconds for r in rep.late_bet_arrivals(log, 3600, buckets=2).collect()] == [9000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_either_key_join_is_an_equi_join(spark):
    from millrace.operators.joins import either_key_join

    teams = spark.createDataFrame([("A",), ("B",), ("C",)], "team string")
    games = spark.createDataFrame([("g1", "A", "B"), ("g2", "B", "A"), ("g3", "A", "A")], "gid string, home string, away string")
    got = sorted((r.team, r.gid) for r in either_key_join(teams, games, "team", ["home", "away"]).collect())
    assert got == [("A", "g1"), ("A", "g2"), ("A", "g3"), ("B", "g1"), ("B", "g2")]


def test_continue_keys_starts_three_after_the_maximum(spark):
    from millrace.operators.keys import continue_keys

    new = spark.createDataFrame([("x",), ("y",)], "name string")
    assert [r.k for r in continue_keys(new, 100, "k", ["name"]).orderBy("k").collect()] == [103, 104]
    assert [r.k for r in continue_keys(new, None, "k", ["name"]).orderBy("k").collect()] == [1, 2]


def test_quantiles_of_repeated_values(spark):
    groups = {"a": [1.0] * 500 + [2.0] * 499, None: [5.0], "b": [float(i % 7) for i in range(90)], "c": [3.0, 4.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("d", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v")
    assert {r.k: (r.q25, r.q50, r.q75) for r in got.collect()} == {
        k: tuple(np.quantile(v, [0.25, 0.5, 0.75]).tolist()) for k, v in groups.items()
    }


def test_colour_models_equal_those_with_built_indicators(spark):
    from millrace.plans import value_drivers as vd

    rng = np.random.default_rng(5)
    colors = [None, "Blue", "blue", "red", "a.b", "customer_age"] + [f"c{i}" for i in range(8)]
    rows = []
    for i in range(500):
        age, since, income, value = rng.normal(size=4) * 10
        color = colors[int(rng.integers(len(colors)))]
        missing = rng.random(4) < 0.05
        rows.append([None if m else float(v) for m, v in zip(missing, (age, since, income, value + 3 * age))] + [color])
    rows += [[None, 1.0, 2.0, 3.0, "never complete"], [1.0, None, None, None, "once"]]
    data = spark.createDataFrame(rows, "customer_age double, customer_since double, customer_income double, "
                                       "customer_value double, mode_color string")
    built, names, labels = vd.one_hot(data, "mode_color")
    want = ols(built, "customer_value", [*vd.COLOR_MEASURES, *names])
    got = vd.by_color_fit(data)
    assert got.terms == [labels.get(t, t) for t in want.terms] and got.n == want.n
    for field in ("estimate", "std_error", "t_value", "p_value", "ci_low"):
        for a, b in zip(getattr(got, field), getattr(want, field)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (field, a, b)
    want = {(r.col_a, r.col_b): r.r for r in corr_matrix(built, [*vd.COLOR_MEASURES, "customer_value", *names], labels).collect()}
    got = vd.by_color_correlation(data).collect()
    assert len(got) == len(want) == (4 + len(names)) ** 2
    for a, b, r in got:
        assert (r is None and want[a, b] is None) or math.isclose(r, want[a, b], abs_tol=1e-9), (a, b, r, want[a, b])


def test_normality_scores_known_values():
    from millrace.operators.normality import kurtosis_score, skewness_score

    def shape(values):
        d = np.array(values) - np.mean(values)
        return (d**3).mean() / (d**2).mean() ** 1.5, (d**4).mean() / (d**2).mean() ** 2 - 3

    # Published examples of both tests.
    assert math.isclose(skewness_score(shape([2, 8, 0, 4, 1, 9, 9, 0])[0], 8), 0.44626385374196975, rel_tol=1e-9)
    assert math.isclose(kurtosis_score(shape(range(20))[1], 20), -1.7058104152122062, rel_tol=1e-9)


def test_residual_diagnostics(spark):
    from millrace.operators.stats import ols_diagnostics

    rng = np.random.default_rng(8)
    x, e = rng.normal(size=200), rng.exponential(size=200)
    data = spark.createDataFrame([(i, float(a), float(2 * a + b)) for i, (a, b) in enumerate(zip(x, e))], "id int, x double, y double")
    got = ols_diagnostics(data, ols(data, "y", ["x"]), "y", ["id"])
    design = np.stack([np.ones(200), x], axis=1)
    rest = 2 * x + e - design @ np.linalg.lstsq(design, 2 * x + e, rcond=None)[0]
    spread = (rest**2).mean()
    skew, kurtosis = (rest**3).mean() / spread**1.5, (rest**4).mean() / spread**2
    want = {
        "n": 200, "skew": skew, "kurtosis": kurtosis, "jarque_bera": 200 / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "durbin_watson": (np.diff(rest) ** 2).sum() / (rest**2).sum(), "condition_number": np.linalg.cond(design),
    }
    assert all(math.isclose(got[k], v, rel_tol=1e-8) for k, v in want.items())
    assert got["omnibus"] > 20 and got["omnibus_pvalue"] < 1e-4


def test_stake_quartiles_are_near_the_right_rank(spark):
    rng = np.random.default_rng(3)
    customer = np.minimum(rng.zipf(1.3, 30_000), 2000)  # one customer holds a third of the bets
    stakes = (rng.pareto(1.5, 30_000) * 100 + customer % 7).astype(int)
    bets = spark.createDataFrame(pd.DataFrame({"customer_id": customer, "bet_amount": stakes.astype("int32")}))
    kinds = {c: [None, "type1", "type2 "][c % 3] for c in range(1, 1990)}
    customers = spark.createDataFrame(list(kinds.items()), "customer_id long, customer_type string")
    got = {r.customer_type: r for r in rep.stake_quartiles_approx(bets, customers).collect()}
    assert got.keys() == {None, "type1", "type2 "}
    for kind, row in got.items():
        own = np.sort([s for c, s in zip(customer, stakes) if kinds.get(c, "none") == kind])
        assert row.n_bets == len(own)
        for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            low, high = np.searchsorted(own, value), np.searchsorted(own, value, side="right")
            assert low < high and low - 0.01 * len(own) <= q * len(own) <= high + 0.01 * len(own)
