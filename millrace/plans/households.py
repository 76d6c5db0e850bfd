"""Household visit roll-up, income bands and their correlations.

Inputs: households ``(hhid, region, hhi)``, guests ``(guest_id, hhid, lname,
pass, age)`` and visits ``(guest_id)``, one row per visit. A household has one
roll-up row per guest surname (or one row with a null surname if it has no
guests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import ratio
from millrace.functions.rules import bucketize
from millrace.operators.stats import corr_matrix, describe_groups

LOCAL_REGION = "Central PA"
MINOR_AGE = 18
# Income bands: exclusive upper bounds and labels; the last label catches the rest.
INCOME_BOUNDS = (50000, 100000, 150000)
INCOME_LABELS = ("Under $50K", "$50-$100K", "$100-$150K", "Over $150K")
ROLLUP_REQUIRED = ("hhi", "lname", "members", "spcount", "u18count", "visitct", "vispp")
CORRELATION_MEASURES = ("hhi", "members", "vispp", "spcount", "u18count")


def household_rollup(households: DataFrame, guests: DataFrame, visits: DataFrame,
                     local_region: str = LOCAL_REGION) -> DataFrame:
    """Per household and surname: members, pass holders, minors, visits, visits
    per person and a local flag.

    Visits are counted per guest before any join, and guests are reduced to
    one row per (household, surname, guest) before counting, so there is no
    join fan-out to undo with DISTINCT.
    """
    visit_counts = visits.groupBy("guest_id").agg(F.count("*").alias("_visits"))
    per_guest = (
        guests.join(visit_counts, "guest_id", "left")
        .groupBy("hhid", "lname", "guest_id")
        .agg(
            F.max(F.coalesce(F.col("pass"), F.lit(False))).alias("_pass"),
            F.max(F.coalesce(F.col("age") < MINOR_AGE, F.lit(False))).alias("_minor"),
            F.sum(F.coalesce(F.col("_visits"), F.lit(0))).alias("_visits"),
        )
    )
    per_name = per_guest.groupBy("hhid", "lname").agg(
        F.count("guest_id").alias("members"),
        F.count_if(F.col("_pass") & F.col("guest_id").isNotNull()).alias("spcount"),
        F.count_if(F.col("_minor") & F.col("guest_id").isNotNull()).alias("u18count"),
        F.sum("_visits").alias("visitct"),
    )
    j = households.join(per_name, "hhid", "left")
    members = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    return j.select(
        F.col("hhid").cast("long"),
        "region",
        F.col("hhi").cast("long"),
        "lname",
        members.alias("members"),
        F.coalesce(F.col("spcount"), F.lit(0)).cast("long").alias("spcount"),
        F.coalesce(F.col("u18count"), F.lit(0)).cast("long").alias("u18count"),
        F.coalesce(F.col("visitct"), F.lit(0)).cast("long").alias("visitct"),
        F.when(members > 0, ratio(F.coalesce(F.col("visitct"), F.lit(0)), members)).alias("vispp"),
        F.when(F.col("region") == local_region, 1).otherwise(0).cast("int").alias("islocal"),
    )


def complete_local(rollup: DataFrame) -> DataFrame:
    """Local roll-up rows with every measure present."""
    return rollup.filter(F.col("islocal") == 1).dropna(subset=list(ROLLUP_REQUIRED))


def income_band_profile(rollup: DataFrame) -> DataFrame:
    """Visits per person described by income band over complete local rows."""
    banded = complete_local(rollup).withColumn(
        "income_band", bucketize(F.col("hhi"), INCOME_BOUNDS, INCOME_LABELS)
    )
    d = describe_groups(banded, ["income_band"], "vispp")
    return d.select(
        "income_band", F.col("count").cast("long").alias("n"), "mean", "std", "min",
        F.col("q25"), F.col("q50"), F.col("q75"), "max",
    )


def income_band_correlation(rollup: DataFrame) -> DataFrame:
    """Pearson correlations among income, members, visits per person, pass
    holders and minors over complete local rows."""
    return corr_matrix(complete_local(rollup), list(CORRELATION_MEASURES))
