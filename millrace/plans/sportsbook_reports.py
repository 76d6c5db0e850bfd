"""Reports over the sportsbook warehouse.

Bets are always aggregated to one row per customer or game *before* joining
customer or game attributes, so the join sees one small row per key instead
of the raw bet volume; a bettor with a large share of all bets costs one
partial aggregate, not one overloaded join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numeric import percent
from millrace.functions.times import ntz_micros
from millrace.operators.keys import RANGE, carry, in_ranges

WIN = "win"
PUSH = "push"


def _payout(win_label: str = WIN, result: str = "result") -> F.Column:
    """What the book pays back on a bet: twice the stake on a win, the stake
    less commission on a push, nothing otherwise."""
    amt, res = F.col("bet_amount").cast("long"), F.col(result)
    return (
        F.when(res == win_label, 2 * amt)
        .when(res == PUSH, amt - F.col("commission").cast("long"))
        .otherwise(F.lit(0).cast("long"))
    )


def commission_by_customer(bets: DataFrame, customers: DataFrame) -> DataFrame:
    """Total commission per known customer (bets of unknown customers drop out)."""
    per = bets.groupBy("customer_id").agg(F.sum(F.col("commission").cast("long")).alias("total_commission"))
    return per.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")


def high_commission_share(bets: DataFrame, customers: DataFrame, threshold: int = 20000) -> DataFrame:
    """How many betting customers paid more than ``threshold`` in commission,
    out of all betting customers, and their percentage."""
    per = commission_by_customer(bets, customers)
    return per.agg(
        F.count_if(F.col("total_commission") > threshold).cast("long").alias("customers_over_20k"),
        F.count("*").cast("long").alias("total_customers"),
    ).select(
        "customers_over_20k",
        "total_customers",
        percent(F.col("customers_over_20k"), F.col("total_customers")).alias("percent_gift_baskets"),
    )


def top_commission_customers(bets: DataFrame, customers: DataFrame, threshold: int = 20000, k: int = 20) -> DataFrame:
    """The ``k`` customers above ``threshold`` who paid the most commission."""
    per = commission_by_customer(bets, customers).filter(F.col("total_commission") > threshold)
    return per.orderBy(F.desc("total_commission"), F.asc("customer_id")).limit(k).select(
        "customer_id",
        F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"),
        F.col("total_commission").cast("long"),
    )


def _results_by_customer(bets: DataFrame) -> DataFrame:
    won = F.col("result") == WIN
    return bets.groupBy("customer_id").agg(
        F.count("*").alias("bets_placed"),
        F.count_if(won).alias("bets_won"),
        F.sum(F.when(won, 2 * F.col("bet_amount").cast("long")).otherwise(0)).alias("total_amount_won"),
        F.sum(F.col("commission").cast("long")).alias("_commission"),
    )


def top_win_rates(bets: DataFrame, customers: DataFrame, min_bets: int = 6, k: int = 10) -> DataFrame:
    """Customers with at least ``min_bets`` bets who win most often, then by amount won."""
    per = _results_by_customer(bets).filter(F.col("bets_placed") >= min_bets)
    per = per.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
    per = per.withColumn("winning_percentage", percent(F.col("bets_won"), F.col("bets_placed")))
    return per.orderBy(
        F.desc("winning_percentage"), F.desc("total_amount_won"), F.asc("customer_id")
    ).limit(k).select(
        "customer_id",
        F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"),
        F.col("bets_placed").cast("long"),
        F.col("bets_won").cast("long"),
        "winning_percentage",
        F.col("total_amount_won").cast("long"),
    )


def costliest_customers(bets: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """Customers with the highest net loss to the book: twice their winning
    stakes minus all the commission they paid (stakes taken are not counted)."""
    per = _results_by_customer(bets).withColumn(
        "net_loss", F.col("total_amount_won") - F.col("_commission")
    )
    per = per.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
    return per.orderBy(F.desc("net_loss"), F.asc("customer_id")).limit(k).select(
        "customer_id",
        F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"),
        F.col("bets_placed").cast("long"),
        F.col("bets_won").cast("long"),
        F.col("net_loss").cast("long"),
    )


def weekly_book_results(games: DataFrame, bets: DataFrame, season: int = 2023) -> DataFrame:
    """Per week of ``season``: games with bets, and how many the book won
    (commission below stakes) or lost, with percentages; weeks in text order."""
    season_games = games.filter(F.col("schedule_season") == season).select("game_id", "schedule_week")
    per_game = bets.groupBy("game_id").agg(
        F.sum(F.col("commission").cast("long")).alias("_comm"),
        F.sum(F.col("bet_amount").cast("long")).alias("_stake"),
    )
    joined = per_game.join(season_games, "game_id")
    winner = F.col("_comm") < F.col("_stake")
    weekly = joined.groupBy("schedule_week").agg(
        F.count("*").alias("total_games"),
        F.count_if(winner).alias("winner_games"),
        F.count_if(~winner).alias("loser_games"),
    )
    return weekly.select(
        "schedule_week",
        F.col("total_games").cast("long"),
        F.col("winner_games").cast("long"),
        F.col("loser_games").cast("long"),
        percent(F.col("winner_games"), F.col("total_games")).alias("percent_winners"),
        percent(F.col("loser_games"), F.col("total_games")).alias("percent_losers"),
    ).orderBy("schedule_week")


def team_season_record(teams: DataFrame, games: DataFrame, bets: DataFrame, season: int = 2023) -> DataFrame:
    """Per team in ``season``: wins, losses, games beating the spread, and bets
    for and against it.

    Bets are first reduced to one row per game; each game then contributes one
    row for each of its two teams, so the ``home OR away`` condition becomes a
    plain equi-join instead of a nested loop.
    """
    sg = games.filter(F.col("schedule_season") == season).select(
        "game_id", "team_home", "team_away",
        F.col("score_home").cast("int").alias("sh"), F.col("score_away").cast("int").alias("sa"),
        F.col("spread_favorite").alias("spread"),
    )

    per_game = (
        bets.join(sg.select("game_id", "team_home", "team_away"), "game_id")
        .groupBy("game_id")
        .agg(
            F.count_if(F.col("bet_on") == F.col("team_home")).alias("on_home"),
            F.count_if(F.col("bet_on") == F.col("team_away")).alias("on_away"),
            F.max(F.col("bet_amount") < 0).alias("neg_stake"),
        )
    )
    g = sg.join(per_game, "game_id", "left")
    sides = F.array(
        F.struct(
            F.col("team_home").alias("team"), F.col("sh").alias("own"), F.col("sa").alias("opp"),
            F.col("on_home").alias("for_"), F.col("on_away").alias("against"),
        ),
        F.struct(
            F.col("team_away").alias("team"), F.col("sa").alias("own"), F.col("sh").alias("opp"),
            F.col("on_away").alias("for_"), F.col("on_home").alias("against"),
        ),
    )
    per_side = g.select("game_id", "spread", "neg_stake", F.inline(sides))
    won = F.col("own") > F.col("opp")
    beat = won & (
        F.coalesce(F.col("neg_stake"), F.lit(False))
        | F.coalesce((F.col("own") - F.col("opp")) > F.abs(F.col("spread")), F.lit(False))
    )
    per_team = per_side.groupBy("team").agg(
        F.count_distinct(F.when(won, F.col("game_id"))).alias("num_wins"),
        F.count_distinct(F.when(F.col("own") < F.col("opp"), F.col("game_id"))).alias("num_losses"),
        F.count_distinct(F.when(beat, F.col("game_id"))).alias("num_beat_spread"),
        F.sum(F.coalesce(F.col("for_"), F.lit(0))).alias("num_bets_for"),
        F.sum(F.coalesce(F.col("against"), F.lit(0))).alias("num_bets_against"),
    )
    names = teams.select(F.col("team_name")).distinct()
    return (
        per_team.join(names, per_team["team"] == names["team_name"])
        .select(
            "team_name",
            *[F.col(c).cast("long") for c in ("num_wins", "num_losses", "num_beat_spread", "num_bets_for", "num_bets_against")],
        )
        .orderBy("team_name")
    )


def customer_value(bets: DataFrame, win_label: str = "winner") -> DataFrame:
    """Value of each betting customer to the book: stakes plus commission minus payouts.

    ``win_label`` names the result that pays twice the stake. Its default,
    ``winner``, is a label settlement never writes, so by default wins are not
    deducted; pass ``win`` to deduct them.
    """
    return bets.groupBy("customer_id").agg(
        (
            F.sum(F.col("bet_amount").cast("long"))
            + F.sum(F.col("commission").cast("long"))
            - F.sum(_payout(win_label))
        ).cast("long").alias("customer_value")
    )


def customer_betting_summary(bets_with_time: DataFrame) -> DataFrame:
    """Per customer: bets by result, stakes, commission, payouts, first and last bet."""
    res = F.col("result")
    return bets_with_time.groupBy("customer_id").agg(
        F.count("*").cast("long").alias("bets"),
        F.count_if(res == "win").cast("long").alias("wins"),
        F.count_if(res == "loss").cast("long").alias("losses"),
        F.count_if(res == "push").cast("long").alias("pushes"),
        F.count_if(res == "unknown").cast("long").alias("unknowns"),
        F.sum(F.col("bet_amount").cast("long")).alias("total_stake"),
        F.sum(F.col("commission").cast("long")).alias("total_commission"),
        F.sum(_payout(WIN)).cast("long").alias("payouts"),
        F.min("placed_at").alias("first_bet_at"),
        F.max("placed_at").alias("last_bet_at"),
    )


def monthly_statements(bets_with_time: DataFrame) -> DataFrame:
    """Per customer and month with bets: stakes, commission, payouts, and the balance before and after.

    Bets shrink to one row per customer and month before balances are carried forward,
    so even the busiest customer has only a few rows to add up.
    """
    months = bets_with_time.groupBy("customer_id", F.trunc(F.to_date("placed_at"), "month").alias("month")).agg(
        F.count("*").alias("bets"),
        F.sum(F.col("bet_amount").cast("long")).alias("staked"),
        F.sum(F.col("commission").cast("long")).alias("commission"),
        F.sum(_payout(WIN)).cast("long").alias("payouts"),
    )
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("payouts") - F.col("staked") - F.col("commission")
    closing = months.withColumn("closing_balance", F.sum(change).over(upto))
    return closing.select(
        "customer_id", "month", "bets", (F.col("closing_balance") - change).alias("opening_balance"),
        "staked", "commission", "payouts", "closing_balance",
    )


def spread_settlement_review(bets: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Bets on a team whose result changes if the spread is given to the favourite, not to the home team.

    The favourite wins if its lead plus the spread, a negative number, is above 0. A game
    without a spread, or whose favourite is neither or both of its teams, stays as it is.
    """
    ids = teams.groupBy("team_name").agg(F.min("team_id").alias("_id"))
    home, away = ids.toDF("team_home", "_home_id"), ids.toDF("team_away", "_away_id")
    lead = F.col("score_home").cast("int") - F.col("score_away").cast("int")
    at_home, visiting = (F.coalesce(F.col(c) == F.col("team_favorite_id"), F.lit(False)) for c in ("_home_id", "_away_id"))
    judged = games.join(home, "team_home", "left").join(away, "team_away", "left").filter(at_home != visiting).select(
        "game_id", "team_home", "team_away", F.when(at_home, F.col("team_home")).otherwise(F.col("team_away")).alias("_favorite"),
        (F.when(at_home, lead).otherwise(-lead) + F.col("spread_favorite")).alias("_margin"),
    )
    picked = bets.join(judged.filter("_margin is not null"), "game_id").filter("bet_on in (team_home, team_away)")
    margin = F.when(F.col("bet_on") == F.col("_favorite"), F.col("_margin")).otherwise(-F.col("_margin"))
    fair = F.when(margin > 0, "win").when(margin < 0, "loss").otherwise("push")
    changed = picked.withColumn("fair_result", fair).filter("fair_result != result")
    return changed.select(
        "bet_id", "customer_id", "game_id", "bet_on", "result", "fair_result",
        (_payout(WIN, "fair_result") - _payout(WIN)).cast("long").alias("payout_change"),
    )


EXPOSURE_COLUMNS = [
    "game_id", "n_bets", "stake_over", "stake_under", "stake_home", "stake_away", "stake_other", "total_commission",
]


def bet_sides(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Tag each bet with the side it backs: over, under, home, away or other."""
    g = games.select(F.col("game_id").alias("_gid"), F.col("team_home").alias("_h"),
                                        F.col("team_away").alias("_a"))
    j = bets.join(g, bets["game_id"] == g["_gid"], "left")
    pick = F.col("bet_on")
    side = (
        F.when(pick == "over", "over")
        .when(pick == "under", "under")
        .when(pick == F.col("_h"), "home")
        .when(pick == F.col("_a"), "away")
        .otherwise("other")
    )
    return j.withColumn("side", side).drop("_gid", "_h", "_a")


def exposure_aggregates(bets: F.Column | None = None):
    """Bets, stakes by side and commission; ``bets`` counts them where a row stands for several."""
    amt = F.col("bet_amount").cast("long")
    zero = F.lit(0).cast("long")
    out = [(F.count("*") if bets is None else bets).cast("long").alias("n_bets")]
    for s in ("over", "under", "home", "away", "other"):
        out.append(F.coalesce(F.sum(F.when(F.col("side") == s, amt)), zero).alias(f"stake_{s}"))
    out.append(F.sum(F.col("commission").cast("long")).alias("total_commission"))
    return out


def game_exposure(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Per game id: bets and stakes on over, under, home, away and unrecognised picks.

    Bets are summed by game and pick first, so the join sees few rows.
    """
    picks = bets.groupBy("game_id", "bet_on").agg(
        F.count("*").alias("_bets"),
        F.sum(F.col("bet_amount").cast("long")).alias("bet_amount"),
        F.sum(F.col("commission").cast("long")).alias("commission"),
    )
    return bet_sides(picks, games).groupBy("game_id").agg(*exposure_aggregates(F.sum("_bets")))


def season_book_summary(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Per season: bets, stakes, commission, payouts, the book's net and hold percentage."""
    per_game = bets.groupBy("game_id").agg(
        F.count("*").alias("bets"),
        F.sum(F.col("bet_amount").cast("long")).alias("total_stake"),
        F.sum(F.col("commission").cast("long")).alias("total_commission"),
        F.sum(_payout(WIN)).alias("payouts"),
    )
    g = games.select("game_id", "schedule_season")
    per_season = per_game.join(g, "game_id").groupBy("schedule_season").agg(
        F.sum("bets").cast("long").alias("bets"),
        F.sum("total_stake").cast("long").alias("total_stake"),
        F.sum("total_commission").cast("long").alias("total_commission"),
        F.sum("payouts").cast("long").alias("payouts"),
    )
    net = F.col("total_stake") + F.col("total_commission") - F.col("payouts")
    return per_season.select(
        F.col("schedule_season").cast("int"),
        "bets", "total_stake", "total_commission", "payouts",
        net.cast("long").alias("book_net"),
        percent(net, F.col("total_stake")).alias("hold_pct"),
    )


def duplicate_bet_report(bet_log: DataFrame) -> DataFrame:
    """Bet ids in more than one row: exact repeats versus conflicting versions.

    Two aggregation levels: distinct rows (grouping treats nulls as equal),
    then per bet id. No group is ever collected into a list.
    """
    cols = ["bet_id", "customer_id", "game_id", "bet_amount", "bet_on", "placed_at"]
    versions = bet_log.groupBy(*cols).agg(F.count("*").alias("_rows"))
    per_id = versions.groupBy("bet_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_versions"),
        F.min("bet_amount").alias("min_amount"),
        F.max("bet_amount").alias("max_amount"),
    )
    return per_id.filter(F.col("n_rows") >= 2).select(
        "bet_id", "n_rows", "n_versions",
        F.when(F.col("n_versions") == 1, "repeat").otherwise("conflict").alias("kind"),
        F.col("min_amount").cast("int"), F.col("max_amount").cast("int"),
    )


def late_bet_arrivals(bet_log: DataFrame, tolerance_seconds: int = 3600, buckets: int | None = None) -> DataFrame:
    """Bets placed more than ``tolerance_seconds`` before a bet with a smaller id.

    The running maximum of ``placed_at`` over smaller ids is computed without
    a global window: ids are cut into ranges, one for each task; each
    range computes its own running maximum in parallel, and the maxima of
    earlier ranges (one row per range) are carried in by a small join.
    """
    ranged = in_ranges(bet_log.select("bet_id", "placed_at").distinct(), ["bet_id"], buckets)
    w = Window.partitionBy(RANGE).orderBy("bet_id").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max("placed_at").over(w))
    out = carry(local, ranged, F.max, "placed_at", "_before")
    prior = F.greatest(F.col("_local_max"), F.col("_before"))
    late = out.withColumn("prior_max", prior).filter(
        F.col("prior_max").isNotNull()
        & (F.col("placed_at") < F.col("prior_max") - F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS"))
    )
    # Whole seconds between the zone-free timestamps, with no session time zone involved.
    lateness = F.floor((ntz_micros("prior_max") - ntz_micros("placed_at")) / F.lit(1_000_000)).cast("long")
    return late.select("bet_id", "placed_at", "prior_max", lateness.alias("lateness_seconds"))


def top_staked_games(bets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` games with the most money staked.

    Per-game sums combine map-side, so the exact ranking costs one small
    shuffle; it meets any approximate-ranking tolerance.
    """
    per = bets.groupBy("game_id").agg(F.sum(F.col("bet_amount").cast("long")).alias("_stake"))
    return per.orderBy(F.desc("_stake"), F.asc("game_id")).limit(k).select(
        "game_id", F.col("_stake").cast("double").alias("approx_stake")
    )


def stake_quartiles_approx(bets: DataFrame, customers: DataFrame, k: int = 1000) -> DataFrame:
    """Approximate stake quartiles per customer type, for very large bet tables.

    Bets shrink to one quantile sketch per customer, and only sketches are joined and
    merged per type. With ``k`` values a level, a sketch's rank error is about 0.3%.
    """
    own = bets.groupBy("customer_id").agg(
        F.count("*").alias("_n"), F.kll_sketch_agg_bigint(F.col("bet_amount").cast("long"), k).alias("_stakes")
    )
    per_type = own.join(customers.select("customer_id", "customer_type"), "customer_id").groupBy("customer_type").agg(
        F.sum("_n").alias("n_bets"), F.kll_merge_agg_bigint("_stakes", k).alias("_stakes")
    )
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    return per_type.select(
        "customer_type", "n_bets",
        *[F.kll_sketch_get_quantile_bigint("_stakes", F.lit(q)).cast("int").alias(name) for name, q in quartiles.items()],
    )


def bettor_activity_by_week(bets_with_time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar week (Monday start): exact bet count and approximate distinct bettors.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per week whose size
    does not grow with the data.
    """
    week = F.to_date(F.date_trunc("week", F.col("placed_at")))
    return bets_with_time.groupBy(week.alias("week_start")).agg(
        F.count("*").cast("long").alias("n_bets"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_bettors"),
    )


def retention_cohorts(bets: DataFrame) -> DataFrame:
    """Per month of first bet: the customers still betting in each later month.

    Bets shrink to one row per customer and month first; ``placed_at`` counts as written,
    in no time zone.
    """
    month = F.trunc(F.to_date("placed_at"), "month")
    active = bets.groupBy("customer_id", month.alias("month")).agg(F.lit(1).alias("_one"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.withColumn("cohort_month", cohort).groupBy("cohort_month", months.cast("int").alias("month_no")).agg(
        F.count("*").alias("active_customers")
    )
    # Every customer of a cohort is active in its first month, so that count is the largest.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).cast("double").alias("retention_pct"),
    )
