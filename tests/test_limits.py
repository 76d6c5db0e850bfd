"""Cases at the edges: tables stored as folders, empty input, many levels, long chains, odd time zones."""

from pyspark.sql import functions as F

from millrace.functions.times import hour_start
from millrace.operators.components import connected_groups
from millrace.operators.stats import corr_matrix, ols
from millrace.plans import sales_jobs
from millrace.plans import sportsbook as sb
from millrace.plans.value_drivers import one_hot
from millrace.sources.tables import read_table
from millrace.streaming import bets as bs
from millrace.streaming import entrants as es
from tests.conftest import as_rows


def test_streams_read_tables_of_several_part_files(spark, odd_dir, tmp_path):
    for name in ("bet_log", "landing_lines"):
        read_table(spark, odd_dir, name).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    games = sb.load_games(read_table(spark, odd_dir, "spread_scores"), read_table(spark, odd_dir, "franchises"))
    bets = bs.BetStreamProcessor(games, f"{tmp_path}/bets", sb.FIRST_BET_ID, ["hourly"])
    bs.run_bet_stream(bs.bet_log_stream(spark, str(tmp_path)), bets, f"{tmp_path}/bets/_checkpoint")
    want = sb.load_bets(read_table(spark, odd_dir, "bet_log"), games).collect()
    assert want and as_rows(bets.settled_bets(spark).collect()) == as_rows(want)

    lines = {}
    for source in (odd_dir, str(tmp_path)):
        root = f"{tmp_path}/entrants-{len(lines)}"
        loaded = es.EntrantStreamProcessor(read_table(spark, odd_dir, "load_ledger"), root)
        es.run_stream(es.landing_lines_stream(spark, source), loaded, f"{root}/_checkpoint")
        lines[source] = as_rows(loaded.entrants(spark).drop("corgid").collect())
    first, second = lines.values()
    assert first and first == second


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.5' t union all select null")
        got = [r[0] for r in times.select(hour_start("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:00:00", None]


def test_statistics_of_no_rows(spark):
    empty = spark.createDataFrame([], "a double, b double, y double")
    pairs = corr_matrix(empty, ["a", "b", "y"]).collect()
    assert len(pairs) == 9 and all(r.r is None for r in pairs)
    fit = ols(empty, "y", ["a", "b"])
    assert fit.n == 0 and fit.estimate == [None, None, None]


def test_every_level_gets_an_indicator(spark):
    colors = spark.range(600).select(F.format_string("c%03d", "id").alias("color"))
    _, names, labels = one_hot(colors, "color")
    assert len(names) == 599 and "color_c000" not in labels.values()


def test_a_long_chain_is_one_group(spark):
    rows = spark.range(1500).select(F.col("id"), F.floor(F.col("id") / 2).alias("a"), F.floor((F.col("id") + 1) / 2).alias("b"))
    groups = connected_groups(rows, ["id"], [F.col("a"), -F.col("b")])
    assert groups.filter("group_id <> 0 or group_size <> 1500").count() == 0


def test_consolidation_keeps_what_it_refuses(spark, odd_dir, tmp_path):
    sales_jobs.consolidate_sites(spark, odd_dir, target_dir=str(tmp_path)).count()
    written = spark.read.parquet(f"{tmp_path}/rejected").drop("batch_id")
    want = sales_jobs.plan(spark, odd_dir).rejected
    assert written.count() and as_rows(written.select(want.columns).collect()) == as_rows(want.collect())
