"""Remove word passages that occur more than once in a collection.

A suffix tree over all texts would show every repeat as an internal node, but
no machine holds such a tree. Here it is split by prefix: each suffix goes to
the group of one word sequence near its start, and a repeat of ``window``
words or more is a node that lies deep enough inside one group.

1. *Prefix.* The prefix of a suffix ends with the lowest-ranked ``GRAM``-word
   sequence among its first ``window`` words, so prefixes vary in length and
   equal windows always share a group. Neighbouring suffixes mostly share that
   sequence too and travel as one row.
2. *Census.* Groups are counted first. A prefix with more rows than
   ``group_rows`` is lengthened to the full window; a full window that is still
   as frequent is itself a node with many leaves, known to repeat, and is
   marked where it stands, without moving any row.
3. *Subtrees.* The rest is dealt out by prefix into partitions of bounded size.
   There, suffixes that agree on ``window`` words meet in one node.

Only texts' own removals travel back to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import Block, blocks, mix, spread
from millrace.session import materialize

WINDOW = 35
GRAM = 8
#: Most windows that one row of a group carries; their marks fit a long.
ROW_WINDOWS = 32
#: Rows after which a prefix is lengthened.
GROUP_ROWS = 4096
#: Most prefixes that are lengthened; beyond it the bound on rows rises instead.
MOST_LENGTHENED = 1_000_000
#: Rows of one partition of subtrees (about 14 windows each).
PARTITION_ROWS = 250_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _suffixes(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: its first word in the block, its node and its prefix."""
    hashes = block.word_hashes()
    at, nodes = block.windows(hashes, window)
    if not len(at):
        return at, nodes, nodes
    gram = min(GRAM, window)
    first, grams = block.windows(hashes, gram)
    ranks = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    ranks[first] = grams
    lowest = _sliding_min(ranks, window - gram + 1)
    return at, nodes, lowest[at]


def _runs(block: Block, at: np.ndarray, prefixes: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Where rows begin: at a new text, gap or prefix, after ROW_WINDOWS, or for each lone window."""
    text = np.searchsorted(block.first, at, side="right")
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (prefixes[1:] != prefixes[:-1]) | (text[1:] != text[:-1])
    new |= alone
    begins = np.flatnonzero(new)
    since = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    return np.flatnonzero(since % ROW_WINDOWS == 0)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    found = np.searchsorted(ordered, values)
    return ordered[np.minimum(found, len(ordered) - 1)] == values


def _census(window: int, long_prefixes: np.ndarray | None) -> Callable:
    """Emit the prefix of each row, or the nodes below prefixes that are to be lengthened."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                at, nodes, prefixes = _suffixes(block, window)
                if long_prefixes is None:
                    out = prefixes[_runs(block, at, prefixes, np.zeros(len(at), bool))]
                else:
                    out = nodes[_among(prefixes, long_prefixes)]
                yield pa.record_batch([pa.array(out.view(np.int64))], names=["prefix"])

    return run


def _deal(window: int, long_prefixes: np.ndarray, known: np.ndarray) -> Callable:
    """Emit the rows of the groups: prefix, text, first window and the windows' nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                at, nodes, prefixes = _suffixes(block, window)
                lone = _among(prefixes, long_prefixes)
                if lone.any():
                    prefixes = np.where(lone, mix(nodes), prefixes)
                    left = ~(lone & _among(nodes, known))
                    at, nodes, prefixes, lone = at[left], nodes[left], prefixes[left], lone[left]
                begins = _runs(block, at, prefixes, lone)
                text = np.searchsorted(block.first, at[begins], side="right") - 1
                bounds = (np.append(begins, len(at)) * 8).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(prefixes[begins].view(np.int64)),
                        pa.array(keys[block.row + text]),
                        pa.array((at[begins] - block.first[text]).astype(np.int32)),
                        pa.Array.from_buffers(
                            pa.binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(nodes)]
                        ),
                    ],
                    names=["prefix", "key", "at", "nodes"],
                )

    return run


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit, for each row with a repeated window, a bit for each of its windows that repeats."""
    keys, ats, lengths, nodes = [], [], [], []
    for batch in batches:
        keys.append(batch.column("key").to_numpy())
        ats.append(batch.column("at").to_numpy())
        column = batch.column("nodes")
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
        lengths.append(np.diff(bounds) // 8)
        nodes.append(np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].copy().view(np.uint64))
    if not keys:
        return
    keys, ats, lengths, nodes = map(np.concatenate, (keys, ats, lengths, nodes))
    leaves = np.sort(nodes)
    inner = leaves[1:][leaves[1:] == leaves[:-1]]
    repeated = _among(nodes, inner)
    place = spread(np.zeros(len(lengths), np.int64), lengths)
    bits = np.where(repeated, np.left_shift(1, place), 0)
    marks = np.add.reduceat(bits, np.cumsum(lengths) - lengths)
    hit = np.flatnonzero(marks)
    for i in range(0, len(hit), 100_000):
        rows = hit[i : i + 100_000]
        yield pa.record_batch(
            [pa.array(keys[rows]), pa.array(ats[rows]), pa.array(marks[rows])], names=["key", "at", "marks"]
        )


def _strip(window: int, long_prefixes: np.ndarray, known: np.ndarray) -> Callable:
    """Cut the covered words out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column("marked")
            filled = np.flatnonzero(marked.is_valid().to_numpy(zero_copy_only=False))
            inner = marked.filter(marked.is_valid())
            sizes = np.zeros(len(batch), np.int64)
            if len(filled):
                sizes[filled] = inner.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            fields = inner.flatten()
            ats = fields.field("at").to_numpy().astype(np.int64)
            marks = fields.field("marks").to_numpy()
            for block in blocks(batch.column("text")):
                rows = slice(block.row, block.row + block.texts)
                of = slice(ends[rows.start] - sizes[rows.start], ends[rows.stop - 1])
                base = np.repeat(block.first[:-1], sizes[rows]) + ats[of]
                cover = np.zeros(len(block.starts) + 1, np.int64)
                for bit in range(ROW_WINDOWS):
                    begins = base[(marks[of] >> bit) & 1 == 1] + bit
                    np.add.at(cover, begins, 1)
                    np.add.at(cover, begins + window, -1)
                if len(known):
                    at, nodes, prefixes = _suffixes(block, window)
                    begins = at[_among(prefixes, long_prefixes) & _among(nodes, known)]
                    np.add.at(cover, begins, 1)
                    np.add.at(cover, begins + window, -1)
                kept = np.cumsum(cover[:-1]) == 0
                yield _texts(batch, block, kept)

    return run


def _texts(batch: pa.RecordBatch, block: Block, kept: np.ndarray) -> pa.RecordBatch:
    """The kept words of each text, joined by single spaces."""
    starts = block.starts[kept]
    lengths = block.ends[kept] - starts + 1
    padded = np.append(block.data, np.uint8(32))
    joined = padded[spread(starts, lengths)]
    upto = np.cumsum(lengths)
    joined[upto - 1] = 32
    words = np.append(0, np.cumsum(kept))[block.first]
    bounds = np.append(0, upto)[words]
    ends = np.where(np.diff(words) > 0, bounds[1:] - 1, bounds[1:])
    raw = joined.tobytes()
    texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), ends.tolist(), strict=True)]
    rows = batch.slice(block.row, block.texts)
    columns = [rows.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "marked")]
    names = [name for name in batch.schema.names if name not in ("text", "marked")]
    return pa.record_batch(
        [
            *columns,
            pa.array(block.counts),
            pa.array(block.counts - np.diff(words)),
            pa.array(texts, pa.binary()).cast(pa.string()),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
        ],
        names=[*names, "n_words", "n_removed", "kept_text", "kept_sha256"],
    )


def _frequent(rows: DataFrame, least: int) -> np.ndarray:
    """Ascending prefixes with more than ``least`` rows; the caller's ``least`` bounds their number."""
    found = rows.groupBy("prefix").count().filter(F.col("count") > least).select("prefix").toPandas()
    return np.sort(found["prefix"].to_numpy(np.int64).view(np.uint64))


def strip_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", window: int = WINDOW, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Cut every word out that lies in a passage of ``window`` words found elsewhere.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed``,
    ``kept_text`` (the rest, joined by single spaces) and ``kept_sha256``.
    Windows are judged on the input, so all copies of a passage go. A null or
    empty text has no words; a text shorter than ``window`` keeps all of them.
    Rows equal in id and text are copies of each other like any other two
    rows. An empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_col).alias("id"), "text", F.xxhash64(F.col(id_col), F.col("text")).alias("key")
    )
    prefixes = materialize(
        texts.select("text").mapInArrow(_census(window, None), "prefix long").groupBy("prefix").count()
    )
    rows = prefixes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    least = max(group_rows, rows // MOST_LENGTHENED)
    lengthened = prefixes.filter(F.col("count") > least).select("prefix").toPandas()
    lengthened = np.sort(lengthened["prefix"].to_numpy(np.int64).view(np.uint64))
    known = np.zeros(0, np.uint64)
    if len(lengthened):
        known = _frequent(texts.select("text").mapInArrow(_census(window, lengthened), "prefix long"), least)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = (
        texts.select("key", "text")
        .mapInArrow(_deal(window, lengthened, known), "prefix long, key long, at int, nodes binary")
        .repartition(max(width, rows // PARTITION_ROWS), "prefix")
        .mapInArrow(_deep_nodes, "key long, at int, marks long")
        .groupBy("key")
        .agg(F.collect_list(F.struct("at", "marks")).alias("marked"))
    )
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    stripped = (
        texts.join(marks, "key", "left")
        .select("id", "text", "marked")
        .mapInArrow(_strip(window, lengthened, known), schema)
    )
    return stripped.withColumnRenamed("id", id_col)


def deduplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts, removed words and a digest of what is left of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return strip_repeated_passages(documents).drop("kept_text")
