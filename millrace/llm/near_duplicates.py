"""Group near-duplicate documents by SuperMinHash signatures and a check of full sets.

A document stands for its set of five-word shingles. Two documents are linked
when their sets' Jaccard similarity reaches a threshold, and linked documents
form groups.

*Signature.* SuperMinHash (Ertl, 2017) gives each shingle one random visiting
order of all slots. A slot keeps the smallest (step, random value) that any
shingle brings to it. Because a shingle visits each slot once, the slots depend
on each other in a way that lowers the variance of the estimate. Steps run for
all texts of a block together, and a text takes no further step once all its
slots are filled: long texts need one or two.

*Candidates.* Rows of slots are hashed into bands; equal bands make a bucket.
First every member is tested against one pivot of its bucket, on full sets. That
joins most copies, and buckets whose members are all in one group are done. The
members of the others mostly share a passage without being copies. They are
dealt into cells of bounded size, so that each two members meet in a cell, and
one matrix product counts the shingles that any two of a cell have in common.
A cell gives back at most one link for each member. No bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.groups import linked_groups, smallest_linked
from millrace.llm.words import Block, blocks, mix
from millrace.session import materialize

SHINGLE = 5
PERCENT = 75
SLOTS = 256
#: Five rows a band: a pair at 0.75 shares none of the 51 bands once in a million times.
BAND_ROWS = 5
#: Members, and shingles of all members, that one side of a cell holds on average at most.
CELL_MEMBERS = 1024
CELL_SHINGLES = 1 << 20

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = 0x9E3779B97F4A7C15


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, by text: the text of each, and its fingerprint."""
    hashes = block.word_hashes(fold_case=True)
    at, found = block.windows(hashes, SHINGLE)
    text = np.searchsorted(block.first, at, side="right") - 1
    counts = block.counts
    for n in range(1, SHINGLE):  # a shorter text is one shingle
        at, whole = block.windows(hashes, n)
        own = np.searchsorted(block.first, at, side="right") - 1
        short = counts[own] == n
        text, found = np.append(text, own[short]), np.append(found, whole[short])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def signatures(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """SuperMinHash signature of every text, one row of SLOTS values each; all free without shingles."""
    slots = np.full((texts, SLOTS), _FREE)
    flat = slots.reshape(-1)
    for step in range(SLOTS):
        if not len(text):
            break
        # An odd stride walks through all slots, each once, from a random start.
        stride = (shingles >> np.uint64(8)) | np.uint64(1)
        slot = (shingles + stride * np.uint64(step)) & np.uint64(SLOTS - 1)
        salt = np.uint64((step + 1) * _STEP & 0xFFFFFFFFFFFFFFFF)
        value = (mix(shingles + salt) >> np.uint64(8)) | np.uint64(step << 56)
        np.minimum.at(flat, text * SLOTS + slot.astype(np.int64), value)
        still = (slots == _FREE).any(axis=1)[text]
        text, shingles = text[still], shingles[still]
    return slots


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = SLOTS // BAND_ROWS
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1000, 1000 + bands, dtype=np.uint64))
    for batch in batches:
        for block in blocks(batch.column("text"), size=1 << 20):
            text, found = _shingles(block)
            slots = signatures(text, found, block.texts)
            rows = mix(slots[:, : bands * BAND_ROWS]).reshape(block.texts, bands, BAND_ROWS)
            keys = mix((rows * weights).sum(axis=2, dtype=np.uint64) + salts)
            total, other = np.zeros(block.texts, np.uint64), np.zeros(block.texts, np.uint64)
            np.add.at(total, text, found)
            np.add.at(other, text, mix(found))
            size = np.bincount(text, minlength=block.texts)
            filled = size > 0
            bounds = np.append(0, np.cumsum(np.where(filled, bands, 0))).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("id").slice(block.row, block.texts),
                    pa.array(size),
                    pa.array(total.view(np.int64)),
                    pa.array(other.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[filled].reshape(-1).view(np.int64))),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, found = _shingles(block)
            bounds = np.searchsorted(text, np.arange(block.texts + 1)).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("id").slice(block.row, block.texts),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.view(np.int64))),
                ],
                names=["id", "shingles"],
            )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, pivot) whose full sets are similar enough."""
    pivots = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("others"))
    both = pairs.join(sets, "id").join(pivots, "pivot")
    shared = F.size(F.array_intersect("shingles", "others"))
    union = F.size("shingles") + F.size("others") - shared
    return both.filter(shared * 100 >= union * percent).select("id", "pivot")


def _linked_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Links between the two parts of a cell, or inside its only part, that join different groups."""
    ids, group, part = (cell.column(c).to_numpy() for c in ("id", "group", "part"))
    size = pc.list_value_length(cell.column("shingles")).to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(ids)), size)
    _, column, uses = np.unique(
        pc.list_flatten(cell.column("shingles")).to_numpy(), return_inverse=True, return_counts=True
    )
    common = uses > 1  # the others are in one text only
    text, column = text[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column)
    text, column = text[order], column[order]
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(common.sum()), 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(ids), 4096), np.float32)
        has[text[here], column[here] - start] = 1
        shared += has[left] @ has[right].T
    union = size[left][:, None] + size[right] - shared
    a, b = np.nonzero((shared * 100 >= union * percent) & (group[left][:, None] != group[right]))
    child, root = smallest_linked(ids[left[a]], ids[right[b]])
    return pa.table({"id": child, "pivot": root})


def _links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between distinct sets, enough to connect all that are similar."""
    ends = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
    ends = ends.filter(F.col("pivot") < F.col("last")).drop("last")
    left = materialize(members.join(ends, "bucket").filter(F.col("id") != F.col("pivot")))
    named = left.select("id").unionByName(left.select(F.col("pivot").alias("id"))).distinct()
    sets = materialize(texts.join(named, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))
    links = materialize(_similar(left.select("id", "pivot").distinct(), sets, percent))

    rest = left.drop("pivot").join(linked_groups(links), "id", "left")
    rest = rest.withColumn("group", F.coalesce("group", "id"))
    mixed = rest.groupBy("bucket").agg(
        F.min("group").alias("low"),
        F.max("group").alias("high"),
        F.ceil(F.greatest(F.count("*") / CELL_MEMBERS, F.sum("n_shingles") / CELL_SHINGLES)).alias("parts"),
    )
    mixed = mixed.filter(F.col("low") < F.col("high")).select("bucket", "parts")
    dealt = rest.join(mixed, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = dealt.select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "group"
    )
    found = (
        cells.join(sets, "id")
        .groupBy("bucket", "low", "high")
        .applyInArrow(lambda cell: _linked_in_cell(cell, percent), "id long, pivot long")
    )
    return links.unionByName(found)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per input row: ``id_col`` (long), ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest id of the group, itself included)
    and ``kept`` (true for that one). Letters A-Z count as a-z. A text of one to
    four words is one shingle; a null or empty text has none and links with
    nothing. Rows that share an id count as one document. A row without an id
    is linked with nothing, has no ``component_id`` and is kept. An empty table
    gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), "text")
    signed = materialize(
        texts.mapInArrow(_sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>")
    )
    key = ["n_shingles", "set_a", "set_b"]
    named = signed.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    first = named.groupBy(*key).agg(F.min("id").alias("first"))
    own = named.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    members = own.select(F.explode("bands").alias("bucket"), "id", "n_shingles").distinct()
    groups = linked_groups(_links(members, texts, percent))
    sets = first.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *key, F.coalesce("group", "first").alias("group")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("group", "id")).otherwise(F.col("id"))
    return (
        signed.select("id", *key)
        .join(sets, key, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
