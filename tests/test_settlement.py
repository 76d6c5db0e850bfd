"""Bet settlement, the bet choice rule and customer value on hand-made bets.

Teams, games and bets are made up for the test.
"""

import datetime as dt

from millrace.plans import sportsbook as sb
from millrace.plans import sportsbook_reports as rep

T = dt.datetime(2024, 1, 1, 12, 0)
GAMES_SCHEMA = "game_id string, team_home string, team_away string, score_home smallint, score_away smallint, " \
               "spread_favorite decimal(3,1), over_under_line decimal(4,1)"
BETLOG_SCHEMA = "bet_id long, customer_id long, game_id string, bet_amount int, bet_on string, placed_at timestamp_ntz"


def games(spark):
    from decimal import Decimal as D
    rows = [
        ("g1", "Home", "Away", 20, 22, D("-3.0"), D("41.5")),
        ("g2", "Home", "Away", 20, 23, D("-3.0"), D("43.0")),
        ("g3", "Home", "Away", 20, 24, D("-3.0"), None),
        ("g4", "Home", "Away", 20, 24, None, D("40.5")),
    ]
    return spark.createDataFrame(rows, GAMES_SCHEMA)


def results(spark, picks):
    bets = spark.createDataFrame(
        [(i, 1, g, 100, p, T) for i, (g, p) in enumerate(picks)], BETLOG_SCHEMA
    )
    return [r.result for r in sb.settle(bets, games(spark)).orderBy("bet_id").collect()]


def test_spread_is_applied_to_the_home_margin(spark):
    assert results(spark, [("g1", "Home"), ("g2", "Home"), ("g3", "Home"), ("zz", "Home")]) == [
        "win", "push", "loss", "unknown"]


def test_away_side_settles_opposite_to_home(spark):
    assert results(spark, [("g1", "Away"), ("g2", "Away"), ("g3", "Away")]) == ["loss", "push", "win"]


def test_totals_and_missing_lines(spark):
    assert results(spark, [("g1", "over"), ("g1", "under"), ("g2", "over"), ("g3", "over"), ("g4", "Home"),
                           ("g1", "Over"), ("g1", "draw"), ("g1", None)]) == [
        "win", "loss", "push", "push", "push", "unknown", "unknown", "unknown"]


def test_choice_rule_and_cutoff(spark):
    rows = [
        (50368, 1, "g1", 100, "over", T),               # below the cut-off
        (50369, 1, "g1", 100, "over", T),
        (50369, 1, "g1", 150, "over", T),               # a correction: larger stake wins
        (50370, 2, "g1", None, "over", T),
        (50370, 2, "g1", 100, "under", T + dt.timedelta(hours=1)),
        (50370, 2, "g1", 100, "over", T + dt.timedelta(hours=1)),  # same stake and time: smaller pick wins
        (50371, None, "g1", 999, "over", T),            # chosen, then dropped for its missing customer
        (50371, 3, "g1", 10, "over", T),
        (50372, 4, "g1", 10, "over", T),
        (50372, 4, "g1", 10, "over", T),                # exact repeat
    ]
    log = spark.createDataFrame(rows, BETLOG_SCHEMA)
    got = sorted((r.bet_id, r.bet_amount, r.bet_on) for r in sb.load_bets(log, games(spark)).collect())
    assert got == [(50369, 150, "over"), (50370, 100, "over"), (50372, 10, "over")]


def test_customer_value_win_label(spark):
    rows = [(1, 7, "g", 100, "x", "win", 10), (2, 8, "g", 100, "x", "push", 10)]
    bets = spark.createDataFrame(rows, "bet_id long, customer_id long, game_id string, bet_amount int, "
                                       "bet_on string, result string, commission int")
    default = {r.customer_id: r.customer_value for r in rep.customer_value(bets).collect()}
    wins = {r.customer_id: r.customer_value for r in rep.customer_value(bets, "win").collect()}
    assert default == {7: 110, 8: 20}
    assert wins == {7: -90, 8: 20}
