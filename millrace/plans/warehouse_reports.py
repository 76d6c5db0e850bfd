"""Checks and reports over a stored sportsbook warehouse.

The tables are those that ``build_sportsbook_warehouse`` writes. Nothing here
reads a raw extract, so the results stay the same when the extracts change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans import sportsbook_reports as rep
from millrace.plans.sportsbook_jobs import build_sportsbook_warehouse
from millrace.session import work_dir

# Columns that point to a row of another stored table, and what they point to.
REFERENCES = {
    "bets.customer_id": "customers.customer_id",
    "bets.game_id": "games.game_id",
    "games.team_home": "teams.team_name",
    "games.team_away": "teams.team_name",
    "games.team_favorite_id": "teams.team_id",
    "games.stadium": "stadiums.stadium_name",
    "teams.stadium_id": "stadiums.stadium_id",
}


class Warehouse:
    """The stored tables under one folder, each an attribute."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


def _column(store: Warehouse, path: str) -> DataFrame:
    table, column = path.split(".")
    return getattr(store, table).select(F.col(column).alias("value"))


def reference_counts(store: Warehouse, child: str, parent: str) -> DataFrame:
    """Rows of column ``child`` that are null or that no row of ``parent`` has.

    Rows are counted per value before the join, so a frequent value is one row there.
    """
    values = _column(store, child).groupBy("value").agg(F.count("*").alias("n"))
    known = _column(store, parent).distinct().withColumn("known", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return values.join(known, "value", "left").agg(
        total(F.col("n")).alias("n_rows"),
        total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        total(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(child).alias("child_column"), F.lit(parent).alias("parent_column"), "*")


def check_references(store: Warehouse) -> DataFrame:
    """One row for each of :data:`REFERENCES`, also where nothing is wrong."""
    first, *others = [reference_counts(store, child, parent) for child, parent in REFERENCES.items()]
    for other in others:
        first = first.unionByName(other)
    return first


def _figures(name: str, report: DataFrame, label: str | None) -> DataFrame:
    """A report as one row for each of its rows and numeric columns."""
    numbers = [f.name for f in report.schema if f.dataType.typeName() != "string" and f.name != label]
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
    row = F.col(label).cast("string") if label else F.lit("all")
    return report.select(F.lit(name).alias("report"), row.alias("label"), F.inline(F.array(*pairs)))


def book_figures(store: Warehouse) -> DataFrame:
    """Every number of the six book reports, made from the stored tables alone."""
    bets, customers, games = store.bets, store.customers, store.games
    reports = [
        _figures("high_commission_share", rep.high_commission_share(bets, customers), None),
        _figures("top_commission_customers", rep.top_commission_customers(bets, customers), "customer_id"),
        _figures("top_win_rates", rep.top_win_rates(bets, customers), "customer_id"),
        _figures("costliest_customers", rep.costliest_customers(bets, customers), "customer_id"),
        _figures("weekly_book_results", rep.weekly_book_results(games, bets), "schedule_week"),
        _figures("team_season_record", rep.team_season_record(store.teams, games, bets), "team_name"),
    ]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def _built(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> Warehouse:
    """The warehouse at ``warehouse_dir``; without one, it is first built from ``source_dir``."""
    if warehouse_dir is None:
        warehouse_dir = work_dir(spark, "sportsbook")
        build_sportsbook_warehouse(spark, source_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


def check_warehouse_references(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Count the values of stored tables that point to no row of the table they refer to."""
    return check_references(_built(spark, source_dir, warehouse_dir))


def report_from_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """All six book reports from one stored warehouse, in long form."""
    return book_figures(_built(spark, source_dir, warehouse_dir))
