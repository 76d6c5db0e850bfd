"""Sportsbook warehouse: load stadiums, teams, games, customers and bets.

Each loader is a lazy plan from the raw extract to the typed target table.
Rows a loader cannot accept are returned by a companion ``*_rejects`` plan
instead of aborting the load. No join carries a broadcast hint: Spark checks
sizes itself, and the bet table grows with the business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.rules import (
    alias_key,
    game_key,
    game_winner,
    tiered_fee,
    total_outcome,
)
from millrace.functions.text import (
    bool_text,
    canonicalize_surface,
    parse_grouped_int,
    split_name,
    to_whole_int,
)
from millrace.operators.choose import pick_one
from millrace.operators.keys import assign_keys

# First bet id loaded into the warehouse; earlier ids were settled elsewhere.
FIRST_BET_ID = 50369
# First season loaded into the game table.
FIRST_SEASON = 2015
# Valid conferences and divisions of the team table.
CONFERENCES = ("AFC", "NFC")
DIVISIONS = (
    "AFC East", "AFC West", "AFC North", "AFC South",
    "NFC East", "NFC West", "NFC North", "NFC South",
)

# ------------------------------------------------------------------ stadiums


def load_venues(venues: DataFrame) -> DataFrame:
    """Stadium table: clean surface, capacity, years and coordinates; number by name.

    ``stadium_id`` counts 1, 2, 3... by stadium name then address; a name listed
    twice stays as two rows.
    """
    cleaned = venues.select(
        F.col("stadium_name"),
        F.col("stadium_location"),
        F.col("stadium_address"),
        F.col("stadium_weather_station_code"),
        parse_grouped_int("stadium_capacity").alias("stadium_capacity"),
        canonicalize_surface("stadium_surface").alias("stadium_surface"),
        F.col("stadium_type"),
        F.col("stadium_weather_type"),
        F.coalesce(F.col("stadium_open").cast("int"), F.lit(0)).alias("stadium_open"),
        F.coalesce(F.col("stadium_close").cast("int"), F.lit(0)).alias("stadium_close"),
        F.col("station"),
        F.col("name"),
        F.col("latitude").try_cast("decimal(10,6)").alias("latitude"),
        F.col("longitude").try_cast("decimal(10,6)").alias("longitude"),
        F.col("elevation").cast("double").alias("elevation"),
    )
    order = ["stadium_name", "stadium_address", *[c for c in cleaned.columns if c not in ("stadium_name", "stadium_address")]]
    keyed = assign_keys(cleaned, "stadium_id", [F.col(c).asc_nulls_first() for c in order])
    return keyed.select("stadium_id", *cleaned.columns)


# --------------------------------------------------------------------- teams


def load_franchises(franchises: DataFrame) -> DataFrame:
    """Team table: every franchise row with a ``team_ticker`` by team name.

    Rows with a conference or division outside the valid lists are kept and
    flagged in ``warnings``. ``stadium_id`` starts null; the back-fill sets it.
    """
    conf_ok = F.coalesce(F.col("team_conference").isin(*CONFERENCES), F.lit(False))
    div_ok = F.coalesce(F.col("team_division").isin(*DIVISIONS), F.lit(False))
    warnings = F.array_compact(
        F.array(
            F.when(~conf_ok, F.lit("team_conference")),
            F.when(~div_ok, F.lit("team_division")),
        )
    )
    text_cols = [
        "team_name", "team_name_short", "team_id", "team_id_pfr", "team_division",
        "team_division_pre2002", "team_conference", "team_conference_pre2002",
    ]
    base = franchises.select(*text_cols).withColumn("warnings", warnings)
    keyed = assign_keys(base, "team_ticker", [F.col(c).asc_nulls_first() for c in text_cols])
    return keyed.select(
        "team_ticker", F.lit(None).cast("int").alias("stadium_id"), *text_cols, "warnings"
    )


# --------------------------------------------------------------------- games

def _candidate_games(spread_scores: DataFrame, franchises: DataFrame, first_season: int) -> DataFrame:
    """Distinct raw games from ``first_season`` with both team ids looked up and the key built."""
    raw = spread_scores.filter(F.col("schedule_season") >= first_season).distinct()
    ids = franchises.groupBy("team_name").agg(F.min("team_id").alias("_tid"))
    home = ids.select(F.col("team_name").alias("_hname"), F.col("_tid").alias("_home_id"))
    away = ids.select(F.col("team_name").alias("_aname"), F.col("_tid").alias("_away_id"))
    resolved = (
        raw.join(home, raw["team_home"] == home["_hname"], "left")
        .join(away, raw["team_away"] == away["_aname"], "left")
        .drop("_hname", "_aname")
    )
    key = alias_key(game_key("schedule_season", "schedule_week", "_home_id", "_away_id"))
    return resolved.withColumn("_key", key)


def _flag_games(spread_scores: DataFrame, franchises: DataFrame, first_season: int) -> DataFrame:
    cand = _candidate_games(spread_scores, franchises, first_season)
    both = F.col("_home_id").isNotNull() & F.col("_away_id").isNotNull()
    # Distinct rows sharing one key conflict; a key has a handful of rows. Games without a key don't meet.
    group = F.coalesce("_key", F.concat_ws("|", "schedule_date", "team_home", "team_away"))
    flagged = cand.withColumn("_rows_with_key", F.count_if(both).over(Window.partitionBy(group)))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_home_id").isNull(), F.lit("team_home")),
            F.when(F.col("_away_id").isNull(), F.lit("team_away")),
            F.when(F.col("score_home").isNull() | F.col("score_away").isNull(), F.lit("score")),
            F.when(both & (F.col("_rows_with_key") > 1), F.lit("key_conflict")),
        )
    )
    return flagged.withColumn("_reasons", reasons)


def load_games(spread_scores: DataFrame, franchises: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Game table from ``first_season`` on, keyed ``<season><week>-<home id>-<away id>``.

    Exact repeats load once. Rows whose team does not resolve, whose score is
    missing or whose key another row also yields go to :func:`game_rejects`.
    """
    flagged = _flag_games(spread_scores, franchises, first_season)
    ok = flagged.filter(F.size("_reasons") == 0)
    wind = F.col("weather_wind_mph").cast("double")
    return ok.select(
        F.col("_key").alias("game_id"),
        F.try_to_date(F.col("schedule_date"), "MM/dd/yyyy").alias("schedule_date"),
        F.col("schedule_season").cast("int"),
        F.col("schedule_week"),
        bool_text("schedule_playoff").alias("schedule_playoff"),
        F.col("team_home"),
        F.col("score_home").cast("smallint"),
        F.col("score_away").cast("smallint"),
        F.col("team_away"),
        F.col("team_favorite_id"),
        F.col("spread_favorite").try_cast("decimal(3,1)").alias("spread_favorite"),
        F.col("over_under_line").try_cast("decimal(4,1)").alias("over_under_line"),
        F.col("stadium"),
        bool_text("stadium_neutral").alias("stadium_neutral"),
        total_outcome("score_home", "score_away", "over_under_line").alias("winner_ou"),
        game_winner("score_home", "score_away").alias("winner_line"),
        F.col("weather_temperature").try_cast("decimal(4,1)").alias("weather_temperature"),
        F.coalesce(F.when(~F.isnan(wind), wind).try_cast("smallint"), F.lit(0).cast("smallint")).alias(
            "weather_wind_mph"
        ),
        to_whole_int("weather_humidity", 0, "smallint").alias("weather_humidity"),
        F.col("weather_detail"),
    )


def game_rejects(spread_scores: DataFrame, franchises: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Raw games the game load refuses, with the ordered reasons."""
    flagged = _flag_games(spread_scores, franchises, first_season)
    return flagged.filter(F.size("_reasons") > 0).select(
        F.col("schedule_season").cast("int"),
        "schedule_week",
        "schedule_date",
        "team_home",
        "team_away",
        F.col("_reasons").alias("reasons"),
    )


# ---------------------------------------------------------------- customers

CUSTOMER_REQUIRED = ("customer_name", "customer_age", "customer_since", "customer_income", "household_size")


def load_bettors(bettors: DataFrame) -> DataFrame:
    """Customer table: split the name, cast the integers, keep the source id.

    Bettors missing a name or an integer attribute are left to
    :func:`bettor_rejects`.
    """
    complete = bettors.dropna(subset=list(CUSTOMER_REQUIRED))
    first, last = split_name("customer_name")
    return complete.select(
        F.col("customer_id").cast("long"),
        first.alias("customer_fname"),
        last.alias("customer_lname"),
        F.col("customer_age").cast("smallint"),
        F.col("customer_type"),
        F.col("customer_since").cast("smallint"),
        F.col("customer_income").cast("int"),
        F.col("household_size").cast("smallint"),
        F.col("mode_color"),
    )


def bettor_rejects(bettors: DataFrame) -> DataFrame:
    """Bettors the customer load leaves out, each with the missing attributes."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in CUSTOMER_REQUIRED])
    )
    return bettors.withColumn("reasons", missing).filter(F.size("reasons") > 0)


def check_bettor_constraints(bettors: DataFrame, name_limit: int = 30, text_limit: int = 50) -> DataFrame:
    """Bettors breaking the customer table's rules, with the rules in a fixed order."""
    first, last = split_name("customer_name")
    rules = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in CUSTOMER_REQUIRED],
            F.when(F.length(first) > name_limit, F.lit("length:customer_fname")),
            F.when(F.length(last) > name_limit, F.lit("length:customer_lname")),
            F.when(F.length("customer_type") > text_limit, F.lit("length:customer_type")),
            F.when(F.length("mode_color") > text_limit, F.lit("length:mode_color")),
        )
    )
    return (
        bettors.select(F.col("customer_id").cast("long"), rules.alias("rules"))
        .filter(F.size("rules") > 0)
    )


# --------------------------------------------------------------------- bets

BET_COLUMNS = ["bet_id", "customer_id", "game_id", "bet_amount", "bet_on", "result", "commission"]

# Which version of a bet id is kept: the largest stake (a correction), then the
# earliest placement, then the smallest pick, game and customer.
BET_PREFERENCE = [
    ("bet_amount", True),
    ("placed_at", False),
    ("bet_on", False),
    ("game_id", False),
    ("customer_id", False),
]


def choose_bet_versions(bet_log: DataFrame, first_bet_id: int | None = FIRST_BET_ID) -> DataFrame:
    """One bet_log row per bet id by :data:`BET_PREFERENCE`, from ``first_bet_id`` on.

    The id filter reaches the Parquet scan. Exact repeats collapse here too.
    """
    cols = ["bet_id", "customer_id", "game_id", "bet_amount", "bet_on", "placed_at"]
    log = bet_log.select(*cols)
    if first_bet_id is not None:
        log = log.filter(F.col("bet_id") >= first_bet_id)
    return pick_one(log, ["bet_id"], BET_PREFERENCE)


def settle(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Charge the tiered commission and settle each bet against its game.

    ``over``/``under`` compare the total score with the line; a pick equal to
    the home team wins when home minus away is above the favourite's spread, a
    pick equal to the away team when away minus home is above minus the spread.
    Equality, or a missing line or spread, is a ``push``. An unknown game or
    any other pick is ``unknown``.
    """
    g = (
        games.select(
            F.col("game_id").alias("_gid"),
            F.col("team_home").alias("_home"),
            F.col("team_away").alias("_away"),
            F.col("score_home").cast("int").alias("_sh"),
            F.col("score_away").cast("int").alias("_sa"),
            F.col("spread_favorite").alias("_spread"),
            F.col("over_under_line").alias("_line"),
        )
    )
    j = bets.join(g, bets["game_id"] == g["_gid"], "left")
    total = F.col("_sh") + F.col("_sa")
    margin = F.col("_sh") - F.col("_sa")

    def three_way(value, bound):
        return F.when(bound.isNull(), "push").when(value > bound, "win").when(value < bound, "loss").otherwise("push")

    pick = F.col("bet_on")
    result = (
        F.when(F.col("_gid").isNull(), "unknown")
        .when(pick == "over", three_way(total, F.col("_line")))
        .when(pick == "under", three_way(-total, -F.col("_line")))
        .when(pick == F.col("_home"), three_way(margin, F.col("_spread")))
        .when(pick == F.col("_away"), three_way(-margin, -F.col("_spread")))
        .otherwise("unknown")
    )
    return j.withColumn("result", result).withColumn("commission", tiered_fee("bet_amount")).drop(
        "_gid", "_home", "_away", "_sh", "_sa", "_spread", "_line"
    )


def _loadable_bets(bet_log: DataFrame, first_bet_id: int | None) -> DataFrame:
    return choose_bet_versions(bet_log, first_bet_id).dropna(subset=["customer_id", "game_id", "bet_amount"])


def charged_bets(bet_log: DataFrame, first_bet_id: int | None = FIRST_BET_ID) -> DataFrame:
    """Loaded bets with their commission but no ``result``, for reports that don't
    ask who won: the games aren't read."""
    return _loadable_bets(bet_log, first_bet_id).withColumn("commission", tiered_fee("bet_amount"))


def settled_bets(bet_log: DataFrame, games: DataFrame, first_bet_id: int | None = FIRST_BET_ID) -> DataFrame:
    """Loaded bets with the kept row's ``placed_at`` (used by time-based reports)."""
    return settle(_loadable_bets(bet_log, first_bet_id), games).select(*BET_COLUMNS, "placed_at")


def load_bets(bet_log: DataFrame, games: DataFrame, first_bet_id: int = FIRST_BET_ID) -> DataFrame:
    """Bet table: bets from ``first_bet_id`` on, one per id, charged and settled.

    Bets without a customer, game or stake are not loaded.
    """
    return settled_bets(bet_log, games, first_bet_id).select(*BET_COLUMNS)


def check_bet_constraints(bet_log: DataFrame, first_bet_id: int = FIRST_BET_ID, limit: int = 50) -> DataFrame:
    """Raw bets breaking the bet table's not-null, primary-key or length rules.

    One aggregate per bet id counts the rows breaking each rule, then the rules
    are unpivoted and only broken ones kept.
    """
    per_id = (
        bet_log.filter(F.col("bet_id") >= first_bet_id)
        .groupBy("bet_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("customer_id").isNull()).alias("nc"),
            F.count_if(F.col("game_id").isNull()).alias("ng"),
            F.count_if(F.length("game_id") > limit).alias("lg"),
            F.count_if(F.length("bet_on") > limit).alias("lb"),
        )
    )
    rules = F.array(
        F.struct(F.lit("not_null:customer_id").alias("rule"), F.col("nc").alias("rows")),
        F.struct(F.lit("not_null:game_id").alias("rule"), F.col("ng").alias("rows")),
        F.struct(F.lit("primary_key").alias("rule"), F.when(F.col("n") > 1, F.col("n")).otherwise(0).alias("rows")),
        F.struct(F.lit("length:game_id").alias("rule"), F.col("lg").alias("rows")),
        F.struct(F.lit("length:bet_on").alias("rule"), F.col("lb").alias("rows")),
    )
    return (
        per_id.select("bet_id", F.inline(rules))
        .filter(F.col("rows") > 0)
        .select("bet_id", "rule", F.col("rows").cast("long"))
    )


# ---------------------------------------------------------------- back-fill


def backfill_team_venues(teams: DataFrame, games: DataFrame, stadiums: DataFrame, season: int = 2023) -> DataFrame:
    """Give each team its home stadium: the highest stadium id among its
    non-neutral home games of ``season``, matched on stadium name.

    Teams without such a game keep their current stadium id. Returns the whole
    team table with ``stadium_id`` updated.
    """
    home_games = games.filter(
        (F.col("schedule_season") == season) & (F.col("stadium_neutral") == "False")
    ).select(F.col("team_home").alias("_team"), F.col("stadium").alias("_stadium"))
    venue_ids = (
        stadiums.select(F.col("stadium_name").alias("_stadium"), F.col("stadium_id").alias("_sid"))
    )
    best = (
        home_games.join(venue_ids, "_stadium")
        .groupBy("_team")
        .agg(F.max("_sid").alias("_new_sid"))
    )
    joined = teams.join(best, teams["team_name"] == F.col("_team"), "left")
    return joined.withColumn(
        "stadium_id", F.coalesce("_new_sid", "stadium_id").cast("int")
    ).drop("_team", "_new_sid")


def team_venues(teams: DataFrame, games: DataFrame, stadiums: DataFrame, season: int = 2023) -> DataFrame:
    """Team ticker, name and back-filled stadium id."""
    return backfill_team_venues(teams, games, stadiums, season).select(
        "team_ticker", "team_name", F.col("stadium_id").cast("long")
    )


def stadium_name_conflicts(stadiums: DataFrame, teams: DataFrame) -> DataFrame:
    """Stadium names listed more than once with differing attributes.

    ``teams`` are back-filled. Each name comes with all its ids, the columns that
    differ (a null differs from a value), the id that the back-fill picks, which is
    the largest, and the teams that got it.
    """
    compared = [c for c in stadiums.columns if c not in ("stadium_id", "stadium_name")]

    def differs(c: str):
        some_null = (F.count(c) > 0) & (F.count(c) < F.count("*"))
        return some_null | F.coalesce(F.min(c) != F.max(c), F.lit(False))

    names = stadiums.groupBy("stadium_name").agg(
        F.sort_array(F.collect_list("stadium_id")).alias("stadium_ids"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared])).alias("differing_columns"),
        F.max("stadium_id").alias("picked_stadium_id"),
    ).filter(F.size("differing_columns") > 0)
    at_home = teams.groupBy(F.col("stadium_id").cast("long").alias("picked_stadium_id")).agg(
        F.sort_array(F.collect_list("team_name")).alias("teams")
    )
    return names.join(at_home, "picked_stadium_id", "left").select(
        "stadium_name", "stadium_ids", "differing_columns", "picked_stadium_id",
        F.coalesce("teams", F.array().cast("array<string>")).alias("teams"),
    )


# ------------------------------------------------------------- warehouse glue


def preview(df: DataFrame, n: int = 5, columns=None) -> DataFrame:
    """Any ``n`` rows of a loaded table, for a look by eye."""
    out = df if columns is None else df.select(*columns)
    return out.limit(n)

