"""Bets that wait for a score. A few games and bets are made up for the test; the others are the raw tables."""

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans import resettlement
from millrace.plans import sportsbook as sb
from millrace.sources.tables import read_table
from tests.conftest import as_rows


def files(store):
    return {
        week: {(f, os.stat(f"{folder}/{f}").st_mtime_ns) for f in os.listdir(folder)}
        for week, folder in store.week_files().items()
    }


@pytest.fixture()
def tables(spark, odd_dir):
    scores, franchises, bet_log = (read_table(spark, odd_dir, t) for t in ("spread_scores", "franchises", "bet_log"))
    late = (F.col("schedule_season") == 2024) & F.col("schedule_week").isin("3", "4")
    early = scores.withColumn("score_home", F.when(~late, F.col("score_home")))
    return sb.load_games(early, franchises), sb.load_games(scores, franchises), bet_log


def test_results_equal_a_fresh_load_and_other_weeks_keep_their_files(spark, tmp_path, tables):
    before, after, bet_log = tables
    store = resettlement.BetStore(spark, str(tmp_path))
    store.fill(before, sb.load_bets(bet_log, before))
    old_files = files(store)
    old = {r.bet_id: r.result for r in store.bets().collect()}
    assert store.add_games(after) == 2
    want = sb.load_bets(bet_log, after).collect()
    assert as_rows(store.bets().collect()) == as_rows(want)
    assert as_rows(store.games().collect()) == as_rows(after.collect())
    changed = {r.bet_id: r.result for r in store.settled_in(2).collect()}
    assert changed and changed == {r.bet_id: r.result for r in want if old[r.bet_id] != r.result}
    moved = {week for week, found in files(store).items() if found != old_files[week]}
    assert moved == {"w202403", "w202404"} and len(old_files) > 100
    assert store.add_games(after) is None and as_rows(store.bets().collect()) == as_rows(want)


@pytest.mark.parametrize("stop_at", ["games", "bets", "commits"])
def test_stopped_run_changes_nothing_and_is_redone(spark, tmp_path, tables, monkeypatch, stop_at):
    before, after, bet_log = tables
    store = resettlement.BetStore(spark, str(tmp_path))
    bets = sb.load_bets(bet_log.filter("game_id like '2024%'"), after)
    store.fill(before, sb.load_bets(bet_log.filter("game_id like '2024%'"), before))
    old = as_rows(store.bets().collect())
    write = resettlement.write_batch

    def stopping(df, path, *rest):
        if path.endswith(stop_at):
            raise KeyboardInterrupt
        write(df, path, *rest)

    with monkeypatch.context() as m:
        m.setattr(resettlement, "write_batch", stopping)
        with pytest.raises(KeyboardInterrupt):
            store.add_games(after)
    assert as_rows(store.bets().collect()) == old and store.games().count() == before.count()
    assert store.add_games(after) == 2
    assert as_rows(store.bets().collect()) == as_rows(bets.collect()) != old


def test_games_nobody_bet_on(spark, tmp_path, tables):
    before, after, bet_log = tables
    store = resettlement.BetStore(spark, str(tmp_path))
    store.fill(before, sb.load_bets(bet_log.filter("bet_id < 60000 and game_id like '2019%'"), before))
    assert store.add_games(after) == 2
    assert store.settled_in(2).count() == 0 and store.games().count() == after.count()
