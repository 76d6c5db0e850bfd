"""Connected groups of rows linked through shared key values.

Two rows are linked when they share a value of any link key. Linking every
pair of rows that share a value would grow with the square of a popular
value's rows, so each value instead links its rows to one root (its smallest
row), found with a map-side-combined ``min``. The groups are then the
connected components of these star edges, found by iterative minimum-label
propagation with root hooking and pointer jumping (in the manner of
Shiloach-Vishkin); each round is written out so the plan does not grow with
the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.keys import assign_keys
from millrace.session import materialize


def connected_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    link_keys: Sequence[Column],
) -> DataFrame:
    """One row per distinct ``id_cols`` value with its group.

    ``group_<id>`` columns hold the smallest member of the group (ordered by
    ``id_cols``) and ``group_size`` its number of members. Null link values
    link nothing. Rows must be unique on ``id_cols``.
    """
    id_cols = list(id_cols)
    keyed = df.select(*id_cols, *[k.alias(f"_k{i}") for i, k in enumerate(link_keys)])
    keyed = assign_keys(keyed, "_vid", id_cols)  # dense ids in id order: min id = smallest member

    edges = None
    for i in range(len(link_keys)):
        g = keyed.select("_vid", F.col(f"_k{i}").alias("_key")).filter(F.col("_key").isNotNull())
        roots = g.groupBy("_key").agg(F.min("_vid").alias("_root"))
        e = g.join(roots, "_key").select(F.col("_vid").alias("a"), F.col("_root").alias("b"))
        e = e.filter(F.col("a") != F.col("b"))
        edges = e if edges is None else edges.unionByName(e)
    edges = materialize(edges.distinct())
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    labels = materialize(keyed.select(F.col("_vid").alias("v"), F.col("_vid").alias("l")))
    while True:
        neighbour = both.join(labels.select(F.col("v").alias("b"), F.col("l").alias("_lb")), "b")
        best = neighbour.groupBy(F.col("a").alias("v")).agg(F.min("_lb").alias("_m"))
        # Hooking: a tree's root also takes the smallest label any member sees,
        # so whole trees merge at once instead of one edge per round.
        hooks = (
            labels.join(best, "v")
            .filter(F.col("_m") < F.col("l"))
            .groupBy(F.col("l").alias("v"))
            .agg(F.min("_m").alias("_h"))
        )
        step = labels.join(best, "v", "left").join(hooks, "v", "left").select(
            "v",
            F.col("l").alias("_old"),
            F.least("l", F.coalesce("_m", "l"), F.coalesce("_h", "l")).alias("l"),
        )
        # Pointer jumping: take the label of the label, twice, so chains halve each round.
        for _hop in range(2):
            hop = step.select(F.col("v").alias("_hv"), F.col("l").alias("_hl"))
            step = step.join(hop, step["l"] == hop["_hv"], "left").select(
                "v", "_old", F.least("l", F.coalesce("_hl", "l")).alias("l")
            )
        step = materialize(step)
        changed = step.filter(F.col("l") != F.col("_old")).limit(1).count()
        labels = step.drop("_old")
        if changed == 0:
            break

    sizes = labels.groupBy("l").agg(F.count("*").alias("group_size"))
    roots = keyed.select(F.col("_vid").alias("l"), *[F.col(c).alias(f"group_{c}") for c in id_cols])
    out = (
        keyed.select("_vid", *id_cols)
        .join(labels.withColumnRenamed("v", "_vid"), "_vid")
        .join(sizes, "l")
        .join(roots, "l")
    )
    return out.select(*id_cols, *[f"group_{c}" for c in id_cols], "group_size")
