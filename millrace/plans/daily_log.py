"""Daily watch log: clean, align with rainfall on the date, and summarise.

Inputs are the two raw daily tables as kept by the watch: the log
(``date, Security, Wails, Jump-Scares, AvgTemp, Ectograph``) and the rainfall
(``Date, Precip``), one row per date each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.stats import describe_groups, stack_stats

LOG_NAMES = {
    "date": "log_date",
    "Security": "guard",
    "Wails": "shrieks",
    "Jump-Scares": "jump_scares",
    "AvgTemp": "avg_temp",
    "Ectograph": "ectograph",
}
RAIN_NAMES = {"Date": "log_date", "Precip": "precip"}
# Guard initials and the guards' names.
GUARDS = {"H": "Hildegard", "O": "Oscar", "S": "Sherry"}
DEFAULT_TEMPERATURE = 32.0
DEFAULT_PRECIP = 0.0
DESCRIBE_STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def clean_log(log: DataFrame) -> DataFrame:
    """Rename the log's columns, spell out guard names and fill a missing temperature."""
    renamed = log.withColumnsRenamed(LOG_NAMES)
    recoded = renamed.replace(GUARDS, subset=["guard"])
    return recoded.fillna({"avg_temp": DEFAULT_TEMPERATURE})


def clean_rainfall(rain: DataFrame) -> DataFrame:
    return rain.withColumnsRenamed(RAIN_NAMES).fillna({"precip": DEFAULT_PRECIP})


def align(log: DataFrame, rain: DataFrame) -> DataFrame:
    """Full outer alignment of the cleaned log and rainfall on the date.

    The fills happen before aligning, so a date one side lacks keeps that
    side's columns null.
    """
    lg = clean_log(log)
    rn = clean_rainfall(rain)
    j = lg.join(rn, "log_date", "full_outer")
    return j.select(
        F.col("log_date").cast("date"), "guard", F.col("shrieks").cast("long"), F.col("jump_scares").cast("long"),
        F.col("avg_temp").cast("double"), F.col("ectograph").cast("double"), F.col("precip").cast("double"),
    )


def summary(aligned: DataFrame) -> DataFrame:
    """Mean ectograph over all dates, then shrieks described per guard (long)."""
    overall = aligned.agg(F.avg("ectograph").alias("mean_ectograph")).select(
        F.lit("(all)").alias("guard"), F.lit("mean_ectograph").alias("stat"), F.col("mean_ectograph").alias("value")
    )
    per_guard = describe_groups(aligned.filter(F.col("guard").isNotNull()), ["guard"], "shrieks")
    return overall.unionByName(stack_stats(per_guard, ["guard"], DESCRIBE_STATS))
