"""Bet log as a stream: settle bets and keep exposures current as rows arrive.

Rows may arrive in any order and any batching, and a bet id may arrive again
later as a correction. Each micro-batch

1. keeps its preferred row per bet id (the bet load's choice rule);
2. compares it with the preferred committed version of that id; only a
   strictly preferred row becomes a new *version* (a repeat changes nothing);
3. appends the new versions, settled against the games, to the version log;
4. appends signed deltas (the new version's contribution minus the replaced
   one's) to each maintained aggregate;
5. commits the epoch.

The settled bet table is the preferred version per id (merge on read); an
aggregate is the sum of its deltas per key, which stays small because deltas
are summed per key inside each batch. No row is dropped for arriving late:
there is no watermark, the version log is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from millrace.functions.times import hour_start
from millrace.operators.choose import pick_one
from millrace.plans import sportsbook as sb
from millrace.plans.sportsbook_reports import EXPOSURE_COLUMNS, bet_sides, exposure_aggregates
from millrace.session import work_dir
from millrace.sources.tables import read_table
from millrace.streaming.state import EpochTables

RAW_COLUMNS = ["bet_id", "customer_id", "game_id", "bet_amount", "bet_on", "placed_at"]
# Bet ids per partition of the version log. Ids arrive roughly in order, so a
# micro-batch touches few ranges and reads only those of the committed log.
ID_RANGE = 1_000_000
BET_LOG_SCHEMA = StructType(
    [
        StructField("bet_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("game_id", StringType()),
        StructField("bet_amount", IntegerType()),
        StructField("bet_on", StringType()),
        StructField("placed_at", TimestampNTZType()),
    ]
)


def loadable() -> F.Column:
    """Bets the bet table keeps: customer, game and stake all present."""
    return F.col("customer_id").isNotNull() & F.col("game_id").isNotNull() & F.col("bet_amount").isNotNull()


def _customer_contrib(settled: DataFrame, games: DataFrame) -> DataFrame:
    return settled.filter(loadable()).groupBy("customer_id").agg(
        F.count("*").cast("long").alias("n_bets"),
        F.sum(F.col("bet_amount").cast("long")).alias("total_stake"),
        F.sum(F.col("commission").cast("long")).alias("total_commission"),
    )


def _game_contrib(settled: DataFrame, games: DataFrame) -> DataFrame:
    return bet_sides(settled.filter(loadable()), games).groupBy("game_id").agg(*exposure_aggregates())


def _hourly_contrib(settled: DataFrame, games: DataFrame) -> DataFrame:
    return settled.groupBy(hour_start("placed_at").alias("window_start")).agg(
        F.count("*").cast("long").alias("n_bets"),
        F.coalesce(F.sum(F.col("bet_amount").cast("long")), F.lit(0).cast("long")).alias("total_stake"),
        F.count("bet_amount").cast("long").alias("n_stakes"),
    )


AGGREGATES = {
    "customer": (["customer_id"], _customer_contrib),
    "game": (["game_id"], _game_contrib),
    "hourly": (["window_start"], _hourly_contrib),
}


class BetStreamProcessor:
    """``foreachBatch`` body maintaining the version log and chosen aggregates."""

    def __init__(self, games: DataFrame, root: str, first_bet_id: int | None, aggregates: list[str]):
        self.games = games
        self.root = root
        self.first_bet_id = first_bet_id
        self.aggregates = aggregates

    def tables(self, spark: SparkSession) -> EpochTables:
        return EpochTables(spark, self.root)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        t = self.tables(spark)
        rows = batch.select(*RAW_COLUMNS)
        if self.first_bet_id is not None:
            rows = rows.filter(F.col("bet_id") >= self.first_bet_id)
        rows = rows.withColumn("id_range", F.floor(F.col("bet_id") / F.lit(ID_RANGE)).cast("long"))
        ranges = [r[0] for r in rows.select("id_range").distinct().collect()]
        prior_all = t.read("versions", exclude=epoch)
        if prior_all is not None:
            prior_all = prior_all.filter(F.col("id_range").isin(ranges))  # prunes untouched ranges
        rows = rows.drop("id_range")
        cand = pick_one(rows, ["bet_id"], sb.BET_PREFERENCE).withColumn("_is_new", F.lit(1))
        if prior_all is None:
            new_versions = cand.drop("_is_new")
            replaced = None
        else:
            # Only versions of the bet ids in this batch matter; cut the log down first.
            touched = prior_all.select(*RAW_COLUMNS).join(cand.select("bet_id"), "bet_id", "left_semi")
            prior = pick_one(touched, ["bet_id"], sb.BET_PREFERENCE).withColumn("_is_new", F.lit(0))
            # Ties keep the committed version, so a repeat changes nothing.
            winner = pick_one(cand.unionByName(prior), ["bet_id"], [*sb.BET_PREFERENCE, ("_is_new", False)])
            new_versions = winner.filter(F.col("_is_new") == 1).drop("_is_new")
            replaced = prior.join(new_versions.select("bet_id"), "bet_id", "left_semi").drop("_is_new")
        settled_new = sb.settle(new_versions, self.games).select(*sb.BET_COLUMNS, "placed_at").withColumn(
            "id_range", F.floor(F.col("bet_id") / F.lit(ID_RANGE)).cast("long")
        )
        t.write("versions", settled_new, epoch, partition_by=["id_range"])
        # An epoch that only repeats known rows writes no files, so pass the schema.
        written = spark.read.schema(settled_new.schema).parquet(t.epoch_path("versions", epoch))
        written = written.drop("id_range")
        for name in self.aggregates:
            keys, contrib = AGGREGATES[name]
            plus = contrib(written, self.games).withColumn("_sign", F.lit(1))
            parts = plus
            if replaced is not None:
                old = sb.settle(replaced, self.games).select(*sb.BET_COLUMNS, "placed_at")
                parts = plus.unionByName(contrib(old, self.games).withColumn("_sign", F.lit(-1)))
            measures = [c for c in parts.columns if c not in keys and c != "_sign"]
            delta = parts.groupBy(*keys).agg(
                *[F.sum(F.col(m) * F.col("_sign")).cast("long").alias(m) for m in measures]
            )
            t.write(f"delta_{name}", delta, epoch)
        t.commit(epoch)

    # ----------------------------------------------------------- views

    def settled_bets(self, spark: SparkSession) -> DataFrame:
        versions = self.tables(spark).read("versions")
        if versions is None:
            return spark.createDataFrame([], "bet_id long, customer_id long, game_id string, bet_amount int, "
                                             "bet_on string, result string, commission int")
        best = pick_one(versions.drop("id_range"), ["bet_id"], sb.BET_PREFERENCE)
        return best.filter(loadable()).select(*sb.BET_COLUMNS)

    def aggregate(self, spark: SparkSession, name: str) -> DataFrame | None:
        keys, _ = AGGREGATES[name]
        deltas = self.tables(spark).read(f"delta_{name}")
        if deltas is None:
            return None
        measures = [c for c in deltas.columns if c not in keys]
        summed = deltas.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
        return summed.filter(F.col("n_bets") > 0)


def bet_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "bet_log*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The bet log of ``source_dir`` as a stream of rows: single files, or folders of part files."""
    reader = spark.readStream.schema(BET_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source_dir}/{file_glob}")


def run_bet_stream(stream: DataFrame, processor: BetStreamProcessor, checkpoint: str,
                   available_now: bool = True):
    """Start the stream with a checkpoint; with ``available_now`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _run(spark: SparkSession, source_dir: str, first_bet_id, aggregates) -> BetStreamProcessor:
    src_games = sb.load_games(read_table(spark, source_dir, "spread_scores"), read_table(spark, source_dir, "franchises"))
    root = work_dir(spark, "bet-stream")
    proc = BetStreamProcessor(src_games, root, first_bet_id, aggregates)
    run_bet_stream(bet_log_stream(spark, source_dir), proc, f"{root}/_checkpoint")
    return proc


def stream_bet_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settle the streamed bet log; return the settled bet table after all rows arrived."""
    return _run(spark, source_dir, sb.FIRST_BET_ID, []).settled_bets(spark)


def stream_customer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer bet count, stake and commission maintained from the streamed bet log."""
    agg = _run(spark, source_dir, sb.FIRST_BET_ID, ["customer"]).aggregate(spark, "customer")
    return agg.select("customer_id", "n_bets", "total_stake", "total_commission")


def stream_game_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-game stakes by side maintained from the streamed bet log."""
    return _run(spark, source_dir, sb.FIRST_BET_ID, ["game"]).aggregate(spark, "game").select(*EXPOSURE_COLUMNS)


def stream_hourly_bet_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly bet count and stake by placement time over every bet id, late rows included."""
    agg = _run(spark, source_dir, None, ["hourly"]).aggregate(spark, "hourly")
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "n_bets",
        F.when(F.col("n_stakes") > 0, F.col("total_stake")).alias("total_stake"),
    )
