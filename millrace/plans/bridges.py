"""Bridge survey statistics: growth of moss, guardian threat and segment comparison.

Input: one row per bridge with ``bridgeid, material, length, age, cursed,
mosscover, covered, guardian, waterbody``. Outputs are long tables
(grouping, group value, [measure,] statistic, value) so that any number of
groups and statistics fit one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import ratio
from millrace.functions.rules import case_map, flag
from millrace.operators.stats import exact_quantiles

# Threat posed by each kind of guardian; any other guardian scores 0.
GUARDIAN_THREAT = {"orge": 0.1, "troll": 0.2, "squirrel": 0.01, "none": 0.0}
FLOWING_WATER = ("river", "creek")
BRIDGE_COLUMNS = ("material", "length", "age", "cursed", "mosscover", "covered", "guardian", "waterbody")


def prepare_bridges(raw: DataFrame, unknown_material: str = "unknown") -> DataFrame:
    """Fill a missing material, and derive the moss growth rate
    (cover x length / age, null for a zero age), flowing water and threat level."""
    b = raw.fillna({"material": unknown_material})
    return b.withColumns(
        {
            "mossrate": ratio(F.col("mosscover") * F.col("length"), F.col("age")),
            "flow": flag(F.col("waterbody").isin(*FLOWING_WATER), "y", "n"),
            "threatlvl": case_map("guardian", GUARDIAN_THREAT, 0.0).cast("double"),
        }
    )


_QUANTILE_STATS = ("median", "q25", "q50", "q75")


def _stats_long(df: DataFrame, requests, with_measure: bool = True) -> DataFrame:
    """Statistics of several (grouping, measure) requests in one pass.

    ``requests`` lists ``(grouping column, measure column, statistics)``. The
    requested columns are stacked into one long table
    ``(grouping, group_value, measure, value)``, so one aggregate and one
    distributed quantile pass serve every request. Returns
    ``grouping, group_value, [measure,] stat, value``.
    """
    stacked = None
    for grouping, measure, _ in requests:
        part = df.select(
            F.lit(grouping).alias("grouping"),
            F.col(grouping).cast("string").alias("group_value"),
            F.lit(measure).alias("measure"),
            F.col(measure).cast("double").alias("value"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    keys = ["grouping", "group_value", "measure"]
    v = F.col("value")
    basic = stacked.groupBy(*keys).agg(
        F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.count(v).cast("double").alias("count"), F.stddev_samp(v).alias("std"),
    )
    if any(st in _QUANTILE_STATS for _, _, stats in requests for st in stats):
        qs = exact_quantiles(stacked, keys, "value")
        cond = [basic[k].eqNullSafe(qs[k]) for k in keys]
        basic = basic.join(qs, cond, "left").select(basic["*"], "q25", "q50", "q75").withColumn("median", F.col("q50"))
    wanted = F.array(*[
        F.struct(F.lit(g).alias("_g"), F.lit(m).alias("_m"), F.lit(st).alias("stat"))
        for g, m, stats in requests for st in stats
    ])
    picked = basic.select("*", F.inline(wanted)).filter((F.col("_g") == F.col("grouping")) & (F.col("_m") == F.col("measure")))
    value = F.col("mean")
    for st in ("median", "min", "max", "count", "std", "q25", "q50", "q75"):
        if st in basic.columns:
            value = F.when(F.col("stat") == st, F.col(st)).otherwise(value)
    cols = ["grouping", "group_value"] + (["measure"] if with_measure else [])
    return picked.select(*cols, "stat", value.cast("double").alias("value"))


def growth_profile(bridges: DataFrame) -> DataFrame:
    """Length by material; age and moss cover described by curse; moss rate by
    material and by covering."""
    b = prepare_bridges(bridges)
    describe = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return _stats_long(b, [
        ("material", "length", ["mean", "median"]),
        ("cursed", "age", describe),
        ("cursed", "mosscover", describe),
        ("material", "mossrate", ["mean", "max", "min"]),
        ("covered", "mossrate", ["mean", "median"]),
    ])


def threat_profile(bridges: DataFrame) -> DataFrame:
    """Mean and median threat by flowing water and by material; mean by both."""
    b = prepare_bridges(bridges).withColumn("material_flow", F.concat_ws("|", F.col("material"), F.col("flow")))
    return _stats_long(b, [
        ("flow", "threatlvl", ["mean", "median"]),
        ("material", "threatlvl", ["mean", "median"]),
        ("material_flow", "threatlvl", ["mean"]),
    ], with_measure=False)


def segment_comparison(bridges: DataFrame) -> DataFrame:
    """Bridges meeting the compound condition, and threat in three segments of complete rows.

    One aggregate over all bridges computes every segment's count and mean.
    """
    b = prepare_bridges(bridges)
    mat, water = F.col("material"), F.col("waterbody")
    compound = ((F.col("age") > 1) & (mat == "stone")) | ((mat == "brick") & (F.col("length") >= 4.2))
    complete = F.lit(True)
    for c in (*BRIDGE_COLUMNS, "mossrate"):
        complete = complete & F.col(c).isNotNull()
    segments = {
        "compound": compound,
        "A": complete & (mat == "wood") & (water == "river"),
        "B": complete & (mat == "brick") & (water == "creek"),
        "C": complete & (mat == "stone") & (water == "marsh"),
    }
    aggs = []
    for name, cond in segments.items():
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"n_{name}"), F.avg(F.when(c, F.col("threatlvl"))).alias(f"m_{name}")]
    stats = b.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("segment"),
                F.col(f"n_{name}").cast("long").alias("rows"),
                F.col(f"m_{name}").cast("double").alias("mean_threat"),
            )
            for name in segments
        ]
    )
    return stats.select(F.inline(rows))

