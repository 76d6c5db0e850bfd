"""Join helpers: either-key join, key resolution.

Joins to dimension tables carry no broadcast hint: Spark broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution switches a planned shuffle join to a broadcast once the
side's actual size is known. Both are size checks, so a dimension that grows
falls back to a shuffle join by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    id_col: str,
    out_col: str,
) -> DataFrame:
    """Look up the id of each row's natural key; the lowest id wins among several.

    ``on`` pairs ``(df column, dim column)``; matching is exact. Rows with no
    match keep a null ``out_col``. No fan-out: the dimension is first reduced
    to one row per natural key.
    """
    dim_cols = [d for _, d in on]
    keyed = dim.groupBy(*dim_cols).agg(F.min(id_col).alias(out_col))
    renamed = keyed.select(
        *[F.col(d).alias(f"_mr_k{i}") for i, (_, d) in enumerate(on)], F.col(out_col)
    )
    cond = [F.col(s) == F.col(f"_mr_k{i}") for i, (s, _) in enumerate(on)]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_mr_k{i}" for i in range(len(on))])


def either_key_join(
    left: DataFrame, right: DataFrame, left_key: str, right_candidates: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join where ``left_key`` may equal any of several right columns.

    ``a = x OR a = y`` would plan as a nested-loop join; exploding the
    candidate keys turns it into an equi-join on one column.
    """
    exploded = right.withColumn(
        "_mr_either", F.explode(F.array_distinct(F.array(*[F.col(c) for c in right_candidates])))
    )
    return left.join(exploded, left[left_key] == exploded["_mr_either"], how).drop("_mr_either")
