"""Sportsbook jobs: each reads the raw extracts from a source folder and runs
one load or report as a single lazy Spark plan.

Jobs that load a table write it under ``target_dir`` (by default a fresh
folder in the session's shared checkpoint folder) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millrace.operators.stats import (
    corr_matrix,
    ols,
    ols_coefficients_frame,
    ols_diagnostics,
    ols_fit_frame,
)
from millrace.plans import sportsbook as sb
from millrace.plans import sportsbook_reports as rep
from millrace.plans.value_drivers import (
    BASE_MEASURES,
    by_color_correlation,
    by_color_fit,
    value_driver_data,
)
from millrace.session import materialize, work_dir
from millrace.sources.tables import overwrite_table, read_table


class Sources:
    """Lazily read raw sportsbook extracts from one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def games(self) -> DataFrame:
        return sb.load_games(self.spread_scores, self.franchises)

    def customers(self) -> DataFrame:
        return sb.load_bettors(self.bettors)

    def bets(self) -> DataFrame:
        return sb.load_bets(self.bet_log, self.games())

    def charged(self) -> DataFrame:
        return sb.charged_bets(self.bet_log)

    def bets_with_time(self) -> DataFrame:
        return sb.settled_bets(self.bet_log, self.games())


# ------------------------------------------------------------------- loads


def _target(spark: SparkSession, target_dir: str | None, name: str) -> str:
    return f"{(target_dir or work_dir(spark, 'sportsbook')).rstrip('/')}/{name}"


def run_load_venues(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the stadium table and return it."""
    src = Sources(spark, source_dir)
    return overwrite_table(sb.load_venues(src.venues), _target(spark, target_dir, "stadiums"))


def run_load_franchises(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the team table (stadium ids still empty) and return it."""
    src = Sources(spark, source_dir)
    return overwrite_table(sb.load_franchises(src.franchises), _target(spark, target_dir, "teams"))


def run_load_games(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the game table and its rejects; return the games."""
    src = Sources(spark, source_dir)
    overwrite_table(sb.game_rejects(src.spread_scores, src.franchises), _target(spark, target_dir, "games_rejected"))
    return overwrite_table(src.games(), _target(spark, target_dir, "games"))


def reject_unresolved_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw games from 2015 on that the game load refuses, with reasons."""
    src = Sources(spark, source_dir)
    return sb.game_rejects(src.spread_scores, src.franchises)


def preview_games(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few loaded games to check a load by eye."""
    cols = ["game_id", "schedule_date", "schedule_season", "schedule_week", "team_home",
            "score_home", "score_away", "team_away", "winner_ou", "winner_line"]
    return sb.preview(Sources(spark, source_dir).games(), n, cols)


def run_load_bettors(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the customer table and the rejected bettors; return the customers."""
    src = Sources(spark, source_dir)
    overwrite_table(sb.bettor_rejects(src.bettors), _target(spark, target_dir, "customers_rejected"))
    return overwrite_table(src.customers(), _target(spark, target_dir, "customers"))


def run_load_bets(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the bet table and return it."""
    src = Sources(spark, source_dir)
    return overwrite_table(src.bets(), _target(spark, target_dir, "bets"))


def run_backfill_team_venues(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Fill each team's stadium id in the team table from its 2023 home games."""
    src = Sources(spark, source_dir)
    stadiums = sb.load_venues(src.venues)
    teams = sb.load_franchises(src.franchises)
    filled = materialize(sb.backfill_team_venues(teams, src.games(), stadiums))
    overwrite_table(filled, _target(spark, target_dir, "teams"))
    return filled.select("team_ticker", "team_name", F.col("stadium_id").cast("long"))


WAREHOUSE_SIZES = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def build_sportsbook_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load stadiums, teams, games, customers and bets in that order, back-fill
    team stadiums once games exist, and report each table's row count.

    Every table is overwritten, so running again into the same folder replaces
    the tables instead of appending to them.
    """
    root = target_dir or work_dir(spark, "sportsbook")
    src = Sources(spark, source_dir)
    stadiums = overwrite_table(sb.load_venues(src.venues), f"{root}/stadiums")
    overwrite_table(sb.load_franchises(src.franchises), f"{root}/teams")
    overwrite_table(sb.game_rejects(src.spread_scores, src.franchises), f"{root}/games_rejected")
    games = overwrite_table(src.games(), f"{root}/games")
    teams = spark.read.parquet(f"{root}/teams")
    filled = materialize(sb.backfill_team_venues(teams, games, stadiums))
    overwrite_table(filled, f"{root}/teams")
    overwrite_table(sb.bettor_rejects(src.bettors), f"{root}/customers_rejected")
    overwrite_table(src.customers(), f"{root}/customers")
    overwrite_table(sb.load_bets(src.bet_log, games), f"{root}/bets")
    counts = [(t, spark.read.parquet(f"{root}/{t}").count()) for t in ("stadiums", "teams", "games", "customers", "bets")]
    return spark.createDataFrame(counts, WAREHOUSE_SIZES)


def stadium_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stadium names with differing entries, and what the back-fill makes of them."""
    src = Sources(spark, source_dir)
    stadiums = sb.load_venues(src.venues)
    teams = sb.backfill_team_venues(sb.load_franchises(src.franchises), src.games(), stadiums)
    return sb.stadium_name_conflicts(stadiums, teams)


def check_bet_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bets from the load cut-off that break the bet table's rules."""
    return sb.check_bet_constraints(Sources(spark, source_dir).bet_log)


def check_bettor_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bettors that break the customer table's rules."""
    return sb.check_bettor_constraints(Sources(spark, source_dir).bettors)


# ----------------------------------------------------------------- reports


def high_commission_share(spark: SparkSession, source_dir: str, threshold: int = 20000) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.high_commission_share(src.charged(), src.customers(), threshold)


def top_commission_customers(spark: SparkSession, source_dir: str, threshold: int = 20000, k: int = 20) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.top_commission_customers(src.charged(), src.customers(), threshold, k)


def top_win_rates(spark: SparkSession, source_dir: str, min_bets: int = 6, k: int = 10) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.top_win_rates(src.bets(), src.customers(), min_bets, k)


def costliest_customers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.costliest_customers(src.bets(), src.customers(), k)


def weekly_book_results(spark: SparkSession, source_dir: str, season: int = 2023) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.weekly_book_results(src.games(), src.charged(), season)


def team_season_record(spark: SparkSession, source_dir: str, season: int = 2023) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.team_season_record(src.franchises, src.games(), src.charged(), season)


def customer_value(spark: SparkSession, source_dir: str, win_label: str = "winner") -> DataFrame:
    return rep.customer_value(Sources(spark, source_dir).bets(), win_label)


def customer_betting_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.customer_betting_summary(Sources(spark, source_dir).bets_with_time())


def game_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.game_exposure(src.charged(), src.games())


def season_book_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    games = src.games()
    return rep.season_book_summary(sb.load_bets(src.bet_log, games), games)


def duplicate_bet_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.duplicate_bet_report(Sources(spark, source_dir).bet_log)


def late_bet_arrivals(spark: SparkSession, source_dir: str, tolerance_seconds: int = 3600) -> DataFrame:
    return rep.late_bet_arrivals(Sources(spark, source_dir).bet_log, tolerance_seconds)


def top_staked_games_approx(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return rep.top_staked_games(Sources(spark, source_dir).charged(), k)


def stake_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return rep.stake_quartiles_approx(src.charged(), src.customers())


def bettor_activity_by_week_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.bettor_activity_by_week(Sources(spark, source_dir).charged())


def bettor_monthly_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account statement of every bettor."""
    return rep.monthly_statements(Sources(spark, source_dir).bets_with_time())


def spread_settlement_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bets settled wrongly because the spread was given to the home team."""
    src = Sources(spark, source_dir)
    return rep.spread_settlement_review(src.bets(), src.games(), src.franchises)


def bettor_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.retention_cohorts(Sources(spark, source_dir).charged())


# ------------------------------------------------------------ value drivers


def _value_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer with a value. Models that read it more than once write it
    first, or each reading would choose and settle all bets again."""
    src = Sources(spark, source_dir)
    return value_driver_data(src.customers(), rep.customer_value(src.bets(), "winner"))


def value_drivers_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of customer value and its five drivers, every pair."""
    return corr_matrix(_value_data(spark, source_dir), [*BASE_MEASURES, "customer_value"])


def value_drivers_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of customer value on its five drivers."""
    data = _value_data(spark, source_dir)
    return ols_coefficients_frame(spark, ols(data, "customer_value", BASE_MEASURES))


def value_drivers_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goodness of fit of the customer-value regression."""
    data = _value_data(spark, source_dir)
    return ols_fit_frame(spark, ols(data, "customer_value", BASE_MEASURES))


def value_drivers_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residual diagnostics of the customer-value regression, one row per statistic.

    Durbin-Watson takes the residuals in customer id order.
    """
    data = materialize(_value_data(spark, source_dir))
    res = ols(data, "customer_value", BASE_MEASURES)
    diag = ols_diagnostics(data, res, "customer_value", ["customer_id"])
    rows = [(k, None if v is None else float(v)) for k, v in diag.items()]
    return spark.createDataFrame(rows, "statistic string, value double")


def value_drivers_by_color_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regression of customer value on age, tenure year, income and colour indicators."""
    return ols_coefficients_frame(spark, by_color_fit(materialize(_value_data(spark, source_dir))))


def value_drivers_by_color_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlations of the colour model's measures and the customer value."""
    return by_color_correlation(materialize(_value_data(spark, source_dir)))
