"""Stored bets that wait for a score, settled once it arrives.

The bet table is stored by week of play. When games are added, only the weeks in
which a stored bet gets a result are written again; the files of all others stay.
A week's new files lie beside its old ones, and a commit marker says which batch
holds each week. So a run stopped at any point changes nothing, and readers see
either all of a batch or none of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.tables import update_from
from millrace.plans import sportsbook as sb
from millrace.session import materialize
from millrace.sources.tables import read_or_none, write_batch

GAMES, BETS, COMMITS = "games", "bets", "commits"


def week_of(game_id: str) -> Column:
    """Season and week, the first six digits of a game key; ``other`` for a text that isn't one."""
    week = F.regexp_extract(game_id, r"^([0-9]{6})-", 1)
    return F.when(F.length(week) > 0, F.concat(F.lit("w"), week)).otherwise("other")


class BetStore:
    """Games and their settled bets under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[tuple[int, str | None]]:
        """Batches with the weeks of bets that each one wrote."""
        marks = read_or_none(self.spark, f"{self.root}/{COMMITS}")
        return [] if marks is None else [(r.batch_id, r.week) for r in marks.select("batch_id", "week").collect()]

    def games(self) -> DataFrame:
        """All stored games."""
        batches = sorted({batch for batch, _ in self._commits()})
        return self.spark.read.parquet(*[f"{self.root}/{GAMES}/batch_id={b}" for b in batches])

    def week_files(self) -> dict[str, str]:
        """The folder that holds the bets of each week."""
        latest = {week: batch for batch, week in sorted(self._commits(), key=lambda c: c[0]) if week}
        return {week: f"{self.root}/{BETS}/batch_id={batch}/week={week}" for week, batch in latest.items()}

    def _bets(self, weeks: list[str] | None = None) -> DataFrame:
        files = self.week_files()
        return self.spark.read.option("basePath", f"{self.root}/{BETS}").parquet(
            *[files[w] for w in (files if weeks is None else weeks)]
        )

    def bets(self) -> DataFrame:
        """All stored bets."""
        return self._bets().select(*sb.BET_COLUMNS)

    def settled_in(self, batch: int) -> DataFrame:
        """Bets whose result a batch changed."""
        weeks = [week for b, week in self._commits() if b == batch and week]
        if not weeks:
            return self.bets().limit(0)
        rows = self.spark.read.parquet(*[f"{self.root}/{BETS}/batch_id={batch}/week={w}" for w in weeks])
        return rows.filter(F.col("settled_by") == batch).select(*sb.BET_COLUMNS)

    def _write(self, batch: int, games: DataFrame, bets: DataFrame | None) -> None:
        write_batch(games, f"{self.root}/{GAMES}", batch)
        marks = self.spark.createDataFrame([(None,)], "week string")
        if bets is not None:
            # Adaptive execution splits busy weeks over tasks and joins quiet ones.
            write_batch(bets.hint("rebalance", "week"), f"{self.root}/{BETS}", batch, ["week"])
            written = self.spark.read.parquet(f"{self.root}/{BETS}/batch_id={batch}")
            marks = marks.unionByName(written.select("week").distinct())
        write_batch(marks.coalesce(1), f"{self.root}/{COMMITS}", batch)

    def fill(self, games: DataFrame, bets: DataFrame) -> None:
        """Store the first games and the bets settled against them."""
        self._write(1, games, bets.withColumns({"week": week_of("game_id"), "settled_by": F.lit(1)}))

    def add_games(self, games: DataFrame) -> int | None:
        """Store those of ``games`` that are new, and settle the bets that waited for them.

        Returns the number of the batch, or None if no game is new.
        """
        new = materialize(games.join(self.games().select("game_id"), "game_id", "left_anti").select(*games.columns))
        weeks = {r[0] for r in new.select(week_of("game_id")).distinct().collect()}
        if not weeks:
            return None
        batch = max(b for b, _ in self._commits()) + 1
        touched = sorted(weeks & self.week_files().keys())
        bets = None
        if touched:
            waiting = self._bets(touched).filter("result = 'unknown'").drop("result", "commission")
            settled = sb.settle(waiting, new).filter("result != 'unknown'")
            results = materialize(settled.select("bet_id", "result", "week", F.lit(batch).alias("settled_by")))
            changed = [r.week for r in results.select("week").distinct().collect()]
            if changed:
                bets = update_from(self._bets(changed).drop("batch_id"), results, ["bet_id"], ["result", "settled_by"])
        self._write(batch, new, bets)
        return batch
