"""Split a collection into shards of nearly equal bytes, keeping equal texts together.

Documents with the same text form one group that no cut may divide. Groups are
ordered by a hash of their text, and each shard takes a run of neighbours. The
largest shard is as small as any such split allows: a binary search looks for
the smallest capacity with which a greedy walk needs no more than the wanted
shards. No shard gets more than that; within it, each cut leaves the shards before
and after it as even as it can. A group that fills such a shard by itself is set
aside in its own one, and the other groups share the remaining shards in the same
way, so one very frequent text doesn't unbalance the rest.

The walk needs sums of sizes only, so it runs on blocks of the hash order
instead of single groups. Blocks give a lower and an upper bound on the
capacity. Those blocks in which a cut may fall between the two bounds are split
further, until the bounds meet or every such block is a single group. What
reaches the driver is thus a bounded number of sums, however many groups exist.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import materialize

SHARDS = 16
#: Bits of the order by which a block is split at once.
SPLIT_BITS = 12
#: Rows that are numbered together within a shard.
SLOT_ROWS = 20_000

_KEY_BITS = 62


def _walk(ends: list[int], capacity: int, shards: int, whole: bool, at: int = 0) -> list[int] | None:
    """Running totals at which the greedy walk cuts after ``at``, or None if it needs more shards.

    ``ends`` are running totals at block ends. Unless blocks stay ``whole``, a
    cut may fall anywhere, which shows what is out of reach for certain.
    """
    cuts = []
    for _ in range(shards):
        reach = at + capacity
        if reach >= ends[-1]:
            return cuts
        at = ([0, *ends][bisect_right(ends, reach)]) if whole else reach
        cuts.append(at)
    return None


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Running totals at which to cut, each near an equal share of what is left.

    A cut comes later than that only if the remaining shards couldn't take the rest.
    """
    cuts, at = [], 0
    for others in range(shards - 1, 0, -1):
        share = at + (ends[-1] - at) / (others + 1)
        first = bisect_right(ends, at)
        last = min(bisect_right(ends, at + capacity) - 1, len(ends) - 1 - others)  # every shard gets something
        if last < first:
            continue
        fits = bisect_left(range(first, last), True, key=lambda i: _walk(ends, capacity, others, True, ends[i]) is not None)
        nearest = min(range(first, last + 1), key=lambda i: abs(ends[i] - share))
        at = ends[max(first + fits, nearest)]
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: list[int], shards: int, whole: bool = True, least: int = 0) -> int:
    """Smallest capacity with which runs of ``sizes`` fill no more than ``shards`` shards."""
    ends = list(accumulate(sizes))
    low, high = least, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _walk(ends, middle, shards, whole) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _cut_keys(groups: DataFrame, shards: int) -> tuple[list[int], int, int]:
    """Last key of every shard but the last, their capacity and the largest group's size.

    ``groups`` has ``key``, ``bytes``.
    """

    def blocks(bits: int, inside: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
        """Size and number of groups of the blocks with so many leading bits inside the given ones."""
        rows = groups
        if inside:
            before = inside[0][0]
            rows = rows.filter(F.shiftright("key", _KEY_BITS - before).isin([block for _, block in inside]))
        rows = rows.groupBy(F.shiftright("key", _KEY_BITS - bits).alias("block"))
        return {
            (bits, r.block): (r.bytes, r.groups, r.largest)
            for r in rows.agg(
                F.sum("bytes").alias("bytes"), F.count("*").alias("groups"), F.max("bytes").alias("largest")
            ).collect()
        }

    known, bits = blocks(SPLIT_BITS, []), SPLIT_BITS
    while True:
        order = sorted(known, key=lambda b: b[1] << (_KEY_BITS - b[0]))
        if not order:
            return [], 0, 0
        sizes = [known[b][0] for b in order]
        ends = list(accumulate(sizes))
        high = smallest_capacity(sizes, shards)
        largest = max(v[2] for v in known.values())
        low = smallest_capacity(sizes, shards, whole=False, least=largest)
        # A cut of any capacity between the bounds lies between these two.
        nearest, farthest, open_blocks = 0, 0, set()
        for _ in range(shards - 1):
            nearest = [0, *ends][bisect_right(ends, nearest + low)]
            farthest = min(farthest + high, ends[-1])
            first, last = bisect_right(ends, nearest), bisect_right(ends, farthest)
            open_blocks |= {b for b in order[first : last + 1] if known[b][1] > 1}
        bits = min(bits + SPLIT_BITS, _KEY_BITS)
        if low >= high or not open_blocks:
            at = {end: block for end, block in zip(ends, order, strict=True)}
            even = even_cuts(ends, high, shards)
            return [((at[c][1] + 1) << (_KEY_BITS - at[c][0])) - 1 for c in even], high, largest
        by_bits: dict[int, list] = {}
        for block in open_blocks:
            by_bits.setdefault(block[0], []).append(block)
        for depth, inside in by_bits.items():
            for block in inside:
                del known[block]
            known |= blocks(min(depth + SPLIT_BITS, _KEY_BITS), inside)


def _plan(groups: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Keys of the groups with a shard of their own, and the cuts between the others."""
    alone: list[int] = []
    while True:
        rest = groups.filter(~F.col("key").isin(alone)) if alone else groups
        cuts, capacity, largest = _cut_keys(rest, shards - len(alone))
        if capacity > largest or not largest or len(alone) == shards - 1:
            return alone, cuts
        alone.append(rest.filter(F.col("bytes") == largest).agg(F.min("key")).first()[0])


def assign_shards(documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id") -> DataFrame:
    """Shard and place of every document.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard).
    Equal texts share a shard; a null text counts as empty. With fewer groups
    than shards some shards stay empty. Repeated rows each get a slot, null ids
    are ids like others, an empty table gives an empty result, and other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.xxhash64(text).bitwiseAND(F.lit((1 << _KEY_BITS) - 1)).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = materialize(rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    alone, cuts = _plan(groups, shards)
    shard = sum((F.when(F.col("key") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for i, key in enumerate(alone):
        shard = F.when(F.col("key") == key, shards - 1 - i).otherwise(shard)
    total = groups.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64("row"), F.lit(max(shards, total // SLOT_ROWS)))
    placed = rows.withColumns({"shard": shard.cast("int"), "part": part})
    starts = placed.groupBy("shard", "part").count()
    starts = starts.selectExpr(
        "shard", "part", "sum(count) over (partition by shard order by part) - count as start"
    )
    numbered = placed.selectExpr(
        "*", "row_number() over (partition by shard, part order by row) - 1 as place"
    ).join(starts, ["shard", "part"])
    return numbered.select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        "shard",
        (F.col("start") + F.col("place")).alias("slot"),
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into sixteen shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
