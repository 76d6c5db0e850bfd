"""Dense surrogate keys in a given order, computed without a single-task window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned and sorted on the ordering, numbered by position inside
each partition, and shifted by the row counts of the partitions before them.
Only one count per partition reaches the driver. The positioned rows are
checkpointed first, so a recomputation after a lost executor cannot renumber
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialize

RANGE = "_mr_range"
_POS = "_mr_pos"
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _cols(order_by: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def in_ranges(df: DataFrame, order_by: Sequence, ranges: int | None = None) -> DataFrame:
    """Cut rows into ``ranges`` stretches of ``order_by`` (by default one for each
    shuffle partition), numbered upwards in column :data:`RANGE`.

    Rows equal in ``order_by`` share a range. The rows are written, because a
    second run could cut elsewhere.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *_cols(order_by)).withColumn(RANGE, F.spark_partition_id()))


def carry(rows: DataFrame, ranged: DataFrame, total, value: str, name: str) -> DataFrame:
    """Add to ``rows`` the ``total`` (such as ``F.sum``) of ``value`` over all
    earlier ranges of ``ranged``; null in the first range. One row for each range is joined."""
    per_range = ranged.groupBy(RANGE).agg(total(value).alias("_total"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(per_range.select(RANGE, total("_total").over(earlier).alias(name)), RANGE)


def assign_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` should be a unique ordering (add tie-breakers) so keys are
    repeatable. Keys are dense: no gaps whatever the partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order_by)
    positioned = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    positioned = materialize(positioned)
    part = F.shiftright(F.col(_POS), _PART_BITS)
    counts = sorted(
        (r[0], r[1]) for r in positioned.groupBy(part.alias("p")).count().collect()
    )
    if not counts:
        return positioned.drop(_POS).withColumn(name, F.lit(None).cast("long"))
    offsets, running = [0] * (counts[-1][0] + 1), 0
    for p, c in counts:
        offsets[p] = running
        running += c
    within = F.col(_POS).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    key = F.lit(start).cast("long") + F.get(F.lit(offsets).cast("array<long>"), part.cast("int")) + within
    return positioned.withColumn(name, key).drop(_POS)


def continue_keys(
    new: DataFrame,
    existing_max,
    name: str,
    order_by: Sequence,
    gap: int = 3,
    empty_start: int = 1,
) -> DataFrame:
    """Key new rows after an existing table: the first key is ``max + gap``, then steps of 1.

    ``existing_max`` is the current maximum key (None for an empty table, which
    starts at ``empty_start``).
    """
    start = empty_start if existing_max is None else int(existing_max) + gap
    return assign_keys(new, name, order_by, start=start)
