"""Streams end equal to the batch loads, whatever the batching and restarts."""

import shutil

from pyspark.sql import functions as F

from millrace.plans import sportsbook as sb
from millrace.plans import sportsbook_reports as rep
from millrace.streaming import bets as bs
from millrace.sources.tables import read_table
from tests.conftest import as_rows


def split_bet_log(spark, src, dest, parts=4):
    """Write the bet log as several files, late rows first, to land in two waves."""
    log = read_table(spark, src, "bet_log")
    shuffled = log.withColumn("_part", (F.xxhash64("bet_id", "bet_amount", "placed_at") % parts + parts) % parts)
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{dest}/tmp_{p}")
    return [f"{dest}/tmp_{p}" for p in range(parts)]


def land(tmp_dir, landing, wave):
    import glob
    for d in wave:
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{landing}/bet_log_{d.rsplit('_', 1)[1]}.parquet")


def test_bet_stream_with_restart_equals_batch(spark, odd_dir, tmp_path):
    games = sb.load_games(read_table(spark, odd_dir, "spread_scores"), read_table(spark, odd_dir, "franchises"))
    parts = split_bet_log(spark, odd_dir, str(tmp_path / "parts"))
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "state")
    land(tmp_path, landing, [parts[3], parts[1]])
    proc = bs.BetStreamProcessor(games, root, sb.FIRST_BET_ID, ["customer", "game"])
    bs.run_bet_stream(bs.bet_log_stream(spark, str(landing), max_files_per_trigger=1), proc, f"{root}/_checkpoint")
    land(tmp_path, landing, [parts[0], parts[2]])
    again = bs.BetStreamProcessor(games, root, sb.FIRST_BET_ID, ["customer", "game"])
    bs.run_bet_stream(bs.bet_log_stream(spark, str(landing), max_files_per_trigger=1), again, f"{root}/_checkpoint")
    batch_bets = sb.load_bets(read_table(spark, odd_dir, "bet_log"), games)
    assert as_rows(again.settled_bets(spark).collect()) == as_rows(batch_bets.collect())
    want_customers = batch_bets.groupBy("customer_id").agg(
        F.count("*").alias("n_bets"), F.sum("bet_amount").alias("total_stake"), F.sum("commission").alias("total_commission"))
    got_customers = again.aggregate(spark, "customer").select("customer_id", "n_bets", "total_stake", "total_commission")
    assert as_rows(got_customers.collect()) == as_rows(want_customers.collect())
    got_games = again.aggregate(spark, "game").select(*rep.EXPOSURE_COLUMNS)
    assert as_rows(got_games.collect()) == as_rows(rep.game_exposure(batch_bets, games).collect())


def test_replayed_epoch_is_not_counted_twice(spark, odd_dir, tmp_path):
    games = sb.load_games(read_table(spark, odd_dir, "spread_scores"), read_table(spark, odd_dir, "franchises"))
    batch = read_table(spark, odd_dir, "bet_log")
    proc = bs.BetStreamProcessor(games, str(tmp_path / "s"), sb.FIRST_BET_ID, ["customer"])
    proc(batch, 0)
    proc(batch, 0)  # the same epoch again, as after a crash before the stream's own commit
    proc(batch.limit(50), 1)  # repeats of known rows change nothing
    n = proc.aggregate(spark, "customer").agg(F.sum("n_bets")).first()[0]
    assert n == sb.load_bets(batch, games).count()
