"""Relational databases over JDBC: partitioned extracts and typed appends.

Extracts read in parallel partitions over a numeric column, so a large branch
table is not pulled through one connection; filters and column lists are
pushed into the database. Appends declare the target's column types and write
in batches from every partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcSource:
    """Where a database is and how to log in (``user``, ``password``, ``driver``...)."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)


def jdbc_query_scan(spark: SparkSession, source: JdbcSource, sql: str) -> DataFrame:
    """The result of ``sql`` run inside the database."""
    return spark.read.format("jdbc").options(url=source.url, query=sql, **dict(source.properties)).load()


def _bounds(spark: SparkSession, source: JdbcSource, table: str, column: str) -> tuple[int | None, int | None]:
    row = jdbc_query_scan(spark, source, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").first()
    return row[0], row[1]


def jdbc_table_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """A database table, whole or by column list, read in ``num_partitions``
    ranges of ``partition_column`` (its bounds are asked of the database)."""
    reader = spark.read.format("jdbc").options(url=source.url, dbtable=table, fetchsize=str(fetch_size),
                                               **dict(source.properties))
    if partition_column:
        lo, hi = _bounds(spark, source, table, partition_column)
        if lo is not None and hi is not None:
            reader = reader.options(
                partitionColumn=partition_column, lowerBound=str(lo), upperBound=str(int(hi) + 1),
                numPartitions=str(num_partitions),
            )
    df = reader.load()
    return df.select(*columns) if columns else df


def extract_branches(
    spark: SparkSession,
    sources: Mapping[str, JdbcSource],
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """One table from each branch database, stacked, with the branch as ``site``."""
    frames = [
        jdbc_table_scan(spark, src, table, partition_column=partition_column, num_partitions=num_partitions)
        .withColumn("site", F.lit(site))
        for site, src in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def jdbc_append(df: DataFrame, source: JdbcSource, table: str, column_types: Mapping[str, str] | None = None,
                batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table``, creating it with ``column_types`` if absent.

    Each partition writes over its own connection in batches of ``batch_size``;
    ``num_partitions`` caps the concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode("append").options(
        url=source.url, dbtable=table, batchsize=str(batch_size), **dict(source.properties)
    )
    if column_types:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items() if c in df.columns)
        )
    writer.save()


# Declared column types of the warehouse tables in a relational target.
WAREHOUSE_COLUMN_TYPES = {
    "stadiums": {
        "stadium_name": "VARCHAR(50)", "stadium_location": "VARCHAR(50)", "stadium_address": "VARCHAR(150)",
        "stadium_weather_station_code": "VARCHAR(30)", "stadium_surface": "VARCHAR(20)",
        "stadium_type": "VARCHAR(20)", "stadium_weather_type": "VARCHAR(20)", "station": "VARCHAR(20)",
        "name": "VARCHAR(100)",
    },
    "teams": {
        "team_name": "VARCHAR(26)", "team_name_short": "VARCHAR(12)", "team_id": "VARCHAR(3)",
        "team_id_pfr": "CHAR(3)", "team_division": "VARCHAR(9)", "team_division_pre2002": "VARCHAR(11)",
        "team_conference": "CHAR(3)", "team_conference_pre2002": "CHAR(3)",
    },
    "games": {
        "game_id": "VARCHAR(50)", "schedule_week": "VARCHAR(20)", "schedule_playoff": "VARCHAR(20)",
        "team_home": "VARCHAR(50)", "team_away": "VARCHAR(50)", "team_favorite_id": "VARCHAR(10)",
        "stadium": "VARCHAR(50)", "stadium_neutral": "VARCHAR(10)", "winner_ou": "VARCHAR(10)",
        "winner_line": "VARCHAR(10)", "weather_detail": "VARCHAR(50)",
    },
    "customers": {
        "customer_fname": "VARCHAR(30)", "customer_lname": "VARCHAR(30)", "customer_type": "VARCHAR(50)",
        "mode_color": "VARCHAR(50)",
    },
    "bets": {"game_id": "VARCHAR(50)", "bet_on": "VARCHAR(50)", "result": "VARCHAR(15)"},
}


def publish_tables(tables: Mapping[str, DataFrame], target: JdbcSource,
                   column_types: Mapping[str, Mapping[str, str]] = WAREHOUSE_COLUMN_TYPES,
                   num_partitions: int | None = None) -> None:
    """Append each loaded table to the relational target with its declared column types.

    Array columns (such as load warnings) have no portable SQL type and are
    joined into text first.
    """
    for name, df in tables.items():
        arrays = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"]
        flat = df.withColumns({c: F.array_join(c, "|") for c in arrays}) if arrays else df
        jdbc_append(flat, target, name, column_types.get(name), num_partitions=num_partitions)
