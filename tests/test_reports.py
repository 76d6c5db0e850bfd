"""Reports computed a second time in pandas or plain Python, over the tables with odd rows."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from millrace.plans import sales_jobs, sportsbook_jobs
from millrace.plans.value_drivers import BASE_MEASURES, TYPE_CODES
from millrace.streaming import bets as bet_streams

TS = dt.datetime(2026, 3, 2, 9, 30)


@pytest.fixture(scope="module")
def raw(odd_dir):
    return lambda name: pd.read_parquet(f"{odd_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def bets(spark, odd_dir):
    rows = sportsbook_jobs.Sources(spark, odd_dir).bets_with_time().collect()
    return pd.DataFrame(rows, columns=rows[0].__fields__)


def test_consolidation_audit_and_store(spark, odd_dir, raw, tmp_path):
    load = sales_jobs.ConsolidationLoad(spark, odd_dir, str(tmp_path), TS)
    load.run()
    lines = load.lines().collect()
    quantity = defaultdict(int)
    for r in lines:
        quantity[r.orderid] += r.lineqty or 0
    names = dict(zip(*raw("central_customers")[["custid", "custlname"]].T.values))
    names |= {r.custid: r.custlname for r in load.customers().collect()}
    sites = dict(zip(*raw("sales_staff")[["spid", "siteid"]].T.values))
    orders = load.orders().collect()
    want = [
        (r.orderid, r.odate, quantity[r.orderid], r.ototal, sites[r.sellerid], names[r.custid])
        for r in orders if r.orderid in quantity
    ]
    got = sales_jobs.consolidation_audit(spark, odd_dir, TS).collect()
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: (r[1], r[5].encode(), r[0]))

    site = {r.orderid: r.site for r in orders}
    stored = Counter(("orders", r.site) for r in orders) + Counter(("lines", site[r.orderid]) for r in lines)
    resumed = {(r.target, r.site): r.rows for r in sales_jobs.resume_consolidation(spark, odd_dir, TS).collect()}
    assert {k: n for k, n in resumed.items() if k[0] != "customers"} == stored
    assert sum(n for k, n in resumed.items() if k[0] == "customers") == load.customers().count()


def test_consolidation_without_orders(spark, odd_dir, tmp_path):
    for name in ("branch_orders", "branch_lines", "sales_staff", "product_list", "central_customers"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        (table.limit(0) if name == "branch_orders" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sales_jobs.resume_consolidation(spark, str(tmp_path)).collect() == []


def test_refused_rows_are_stored_once(spark, odd_dir, tmp_path):
    load = lambda ts, **dates: sales_jobs.ConsolidationLoad(spark, odd_dir, str(tmp_path), ts, **dates)
    load(TS, until=dt.date(2022, 1, 1)).run()
    second = load(TS + dt.timedelta(hours=1))
    second.run()
    found = [tuple(map(str, r)) for r in second.committed("rejected").drop("batch_id").collect()]
    refused = {tuple(map(str, r)) for r in sales_jobs.rejected_branch_orders(spark, odd_dir).collect()}
    assert refused <= set(found)
    assert all(r in refused or "orphan" in r[-1] for r in found)  # its order wasn't there at first


def test_profile_of_branch_columns(spark, odd_dir, raw):
    got = {(r.table_name, r.column_name): r for r in sales_jobs.profile_branch_columns(spark, odd_dir).collect()}
    for name in ("branch_orders", "branch_lines"):
        table = raw(name)
        for i, c in enumerate(table.columns, 1):
            row, text = got.pop((name, c)), [v for v in table[c] if isinstance(v, str)]
            assert (row.position, row.null_count, row.row_count) == (i, table[c].isna().sum(), len(table))
            assert row.max_length == (max(map(len, text)) if text else None)
    assert not got


def test_delay_satisfaction_correlation(spark, odd_dir):
    rows = sales_jobs.delay_satisfaction(spark, odd_dir).collect()
    table = pd.DataFrame(rows, columns=rows[0].__fields__).astype(float)
    want = table[["num_trailer", "days_delay", "avgcsat"]].corr()
    got = sales_jobs.delay_satisfaction_correlation(spark, odd_dir).collect()
    assert len(got) == 9 and all(np.isclose(r.r, want.loc[r.col_a, r.col_b]) for r in got)


def test_bettor_constraints(spark, odd_dir, raw):
    want = {}
    for r in raw("bettors").itertuples():
        required = ("customer_name", "customer_age", "customer_since", "customer_income", "household_size")
        rules = [f"not_null:{c}" for c in required if pd.isna(getattr(r, c))]
        pieces = [] if pd.isna(r.customer_name) else r.customer_name.split(" ")
        parts = {"customer_fname": (pieces[:1], 30), "customer_lname": (pieces[-1:], 30)}
        parts |= {c: ([getattr(r, c)], 50) for c in ("customer_type", "mode_color") if isinstance(getattr(r, c), str)}
        rules += [f"length:{c}" for c, (texts, most) in parts.items() if any(len(t) > most for t in texts)]
        if rules:
            want[r.customer_id] = rules
    assert {r.customer_id: r.rules for r in sportsbook_jobs.check_bettor_constraints(spark, odd_dir).collect()} == want


def test_home_stadiums_and_warehouse_sizes(spark, odd_dir, tmp_path):
    sizes = {r.table_name: r.row_count for r in sportsbook_jobs.build_sportsbook_warehouse(spark, odd_dir, str(tmp_path)).collect()}
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}").collect() for name in sizes}
    assert sizes == {name: len(rows) for name, rows in tables.items()} and len(sizes) == 5
    ids = defaultdict(int)
    for s in tables["stadiums"]:
        ids[s.stadium_name] = max(ids[s.stadium_name], s.stadium_id)
    home = {}
    for g in tables["games"]:
        if g.schedule_season == 2023 and g.stadium_neutral == "False" and g.stadium in ids:
            home[g.team_home] = max(home.get(g.team_home, 0), ids[g.stadium])
    want = {(t.team_ticker, t.team_name, home.get(t.team_name)) for t in tables["teams"]}
    assert {tuple(r) for r in sportsbook_jobs.run_backfill_team_venues(spark, odd_dir, str(tmp_path)).collect()} == want
    assert {(t.team_ticker, t.team_name, t.stadium_id) for t in tables["teams"]} == want and home
    shown = sportsbook_jobs.preview_games(spark, odd_dir).collect()
    games = {g.game_id: g for g in tables["games"]}
    assert len(shown) == 5 and all(games[r.game_id].asDict().items() >= r.asDict().items() for r in shown)


def test_approximate_bet_reports(spark, odd_dir, bets):
    stakes = bets.groupby("game_id").bet_amount.sum().sort_values(ascending=False)
    got = {r.game_id: r.approx_stake for r in sportsbook_jobs.top_staked_games_approx(spark, odd_dir).collect()}
    assert len(got) == 20 and all(abs(v - stakes[g]) <= 0.02 * stakes[g] >= 0.018 * stakes.iloc[19] for g, v in got.items())
    placed = pd.to_datetime(bets.placed_at)
    weeks = bets.groupby((placed - pd.to_timedelta(placed.dt.weekday, unit="D")).dt.date).customer_id
    want = pd.DataFrame({"n": weeks.size(), "bettors": weeks.nunique()})
    rows = sportsbook_jobs.bettor_activity_by_week_approx(spark, odd_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r.n_bets == want.n[r.week_start] and abs(r.approx_bettors - want.bettors[r.week_start]) <= 0.05 * want.bettors[r.week_start]


def test_hourly_stream_equals_pandas(spark, odd_dir, raw):
    log = raw("bet_log").sort_values(
        ["bet_id", "bet_amount", "placed_at", "bet_on", "game_id", "customer_id"],
        ascending=[True, False, True, True, True, True], na_position="last",
    ).drop_duplicates("bet_id")
    hours = log.groupby(log.placed_at.dt.floor("h")).bet_amount
    want = pd.DataFrame({"n": hours.size(), "stake": hours.sum(min_count=1)})
    got = bet_streams.stream_hourly_bet_volume(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n, stake = want.loc[r.window_start]
        assert r.n_bets == n and r.window_end - r.window_start == dt.timedelta(hours=1)
        assert r.total_stake == (None if pd.isna(stake) else stake)


def test_value_drivers(spark, odd_dir):
    customers = sportsbook_jobs.Sources(spark, odd_dir).customers().toPandas()
    values = sportsbook_jobs.customer_value(spark, odd_dir).toPandas()
    data = customers.merge(values, on="customer_id").sort_values("customer_id")
    data["customer_type_numeric"] = data.customer_type.map(TYPE_CODES).fillna(0)
    data["customer_since_years"] = data.customer_since
    data = data[[*BASE_MEASURES, "customer_value"]].astype(float)
    want = data.corr()
    got = sportsbook_jobs.value_drivers_correlation(spark, odd_dir).collect()
    assert len(got) == 36 and all(np.isclose(r.r, want.loc[r.col_a, r.col_b]) for r in got)
    design = np.column_stack([np.ones(len(data)), data[BASE_MEASURES]])
    estimate, left, *_ = np.linalg.lstsq(design, data.customer_value, rcond=None)
    rows = {r.term: r for r in sportsbook_jobs.value_drivers_ols(spark, odd_dir).collect()}
    assert np.allclose([rows[t].estimate for t in ("const", *BASE_MEASURES)], estimate, rtol=1e-5)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * left[0] / (len(data) - 6))
    assert np.allclose([rows[t].std_error for t in ("const", *BASE_MEASURES)], errors, rtol=1e-5)
    fit = sportsbook_jobs.value_drivers_fit(spark, odd_dir).first()
    assert fit.n == len(data) and np.isclose(fit.r2, 1 - left[0] / ((data.customer_value - data.customer_value.mean()) ** 2).sum())


@pytest.mark.parametrize("query", [
    sportsbook_jobs.value_drivers_by_color_correlation,
    sportsbook_jobs.value_drivers_diagnostics,
    sportsbook_jobs.value_drivers_by_color_ols,
])
def test_value_models_add_up_the_bets_once(spark, odd_dir, monkeypatch, query):
    seen = spark.sparkContext.accumulator(0)
    customer_value = sportsbook_jobs.rep.customer_value

    def counted(*args):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        values = customer_value(*args)
        return values.mapInArrow(count, values.schema)

    monkeypatch.setattr(sportsbook_jobs.rep, "customer_value", counted)
    assert query(spark, odd_dir).collect()
    assert seen.value == sportsbook_jobs.Sources(spark, odd_dir).bets().select("customer_id").distinct().count()
