"""Find passages that repeat with a period, such as looping boilerplate or stuck generators.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, and which no neighbouring word continues. A text has fewer runs than words,
and each shows up through a Lyndon word: under one of two opposite orders of the
words, its repeated part begins somewhere with the longest Lyndon word there is at
that place.

1. *Stretches.* In a run that is long enough, every sequence of a few words occurs
   twice. Stretches of such sequences are found for many texts at once; words
   outside them can't belong to a run.
2. *Lyndon words.* In each stretch, the first phase of Baier's suffix sorter
   (2016) groups suffixes until those of a group begin with the same longest Lyndon
   word. It runs under both orders; no suffix array is finished.
3. *Extension.* Each Lyndon word is extended to both sides as far as its period
   lasts, by longest common extensions, found by halving steps on fingerprints.

Every text is handled in one piece by the task that reads it; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Block, WordSlices, blocks, join_words, mix, spread

LEAST_LENGTH = 24
LEAST_EXPONENT = 3
RUN = "struct<start: long, length: long, period: long>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes start in groups by their first word. Groups are finished from the
    highest to the lowest. Each suffix of a finished group attaches itself to the
    nearest suffix on its left that lies in a lower group; that one's known
    beginning grows by the finished group's, once for each that attached, and it
    moves to a group of its own just above its old one.
    """
    size = len(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group = list(ranks)
    known = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    left = list(range(-1, size - 1))  # the nearest place that may lie in a lower group
    finished = bytearray(size + 1)  # its last entry stands for place -1 and stays 0
    lengths = [1] * size
    top = len(members) - 1
    while top >= 0:
        own = [place for place in members[top] if group[place] == top]
        length = known[top]
        attached: dict[int, int] = {}
        for place in own:
            finished[place] = 1
        for place in own:
            lengths[place] = length
            to = left[place]
            while finished[to]:
                to = left[to]
            left[place] = to
            if to >= 0:
                attached[to] = attached.get(to, 0) + 1
        by_times: dict[int, list[int]] = {}
        for to, times in attached.items():
            by_times.setdefault(times, []).append(to)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for to in by_times[times]:
                old = group[to]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    known.append(known[old] + times * length)
                    above = higher[old]
                    lower.append(old)
                    higher.append(above)
                    lower[above] = higher[old] = new
                members[new].append(to)
                group[to] = new
        top = lower[top]
    return lengths


def _stretches(block: Block, words: np.ndarray, length: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches in which every short sequence of words occurs twice in its text."""
    # With period q, a run longer than 2q + size - 2 words repeats each of its sequences of this size.
    size = length * (exponent - 2) // exponent + 1
    at, found = block.windows(words, size)
    text = np.searchsorted(block.first, at, side="right") - 1
    own = found ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), bool)
    twice[order] = same[1:] | same[:-1]
    at, text = at[twice], text[twice]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    bounds = np.flatnonzero(new)
    long = np.diff(bounds) > length - size
    return at[bounds[:-1][long]], at[bounds[1:][long] - 1] + size


def _runs(block: Block, length: int, exponent: int) -> np.ndarray:
    """All runs of a block as rows (start, length, period), ascending; starts count from the block's first word."""
    words = block.word_hashes()
    starts, ends = _stretches(block, words, length, exponent)
    sizes = ends - starts
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    place = spread(starts, sizes)
    upto = np.cumsum(sizes)
    roots = []
    for a, b in zip(upto - sizes, upto):
        ranks = np.unique(words[place[a:b]], return_inverse=True)[1]
        for order in (ranks, ranks.max() - ranks):
            roots.append(np.stack([np.arange(a, b), lyndon_lengths(order.tolist()), np.full(b - a, a), np.full(b - a, b)]))
    at, period, low, high = np.concatenate(roots, axis=1)
    slices = WordSlices(words[place])
    start = at - slices.common(at, at + period, at - low, back=True)
    total = at + period + slices.common(at, at + period, high - at - period) - start
    long = (total >= length) & (total >= exponent * period)
    return np.unique(np.stack([place[start[long]], total[long], period[long]], axis=1), axis=0)


def _find(length: int, exponent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                runs = _runs(block, length, exponent)
                start, total, period = runs.T
                looped = np.zeros(len(block.starts) + 1, np.int64)
                np.add.at(looped, start + period, 1)
                np.add.at(looped, start + total, -1)
                text = np.searchsorted(block.first, start, side="right") - 1
                bounds = np.searchsorted(text, np.arange(block.texts + 1)).astype(np.int32)
                fields = [pa.array(x) for x in (start - block.first[text], total, period)]
                yield pa.record_batch(
                    [
                        batch.column("id").slice(block.row, block.texts),
                        pa.array(block.counts),
                        pa.ListArray.from_arrays(
                            pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                        ),
                        join_words(block, np.cumsum(looped[:-1]) == 0),
                    ],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    return run


def periodic_runs(
    documents: DataFrame, id_col: str = "doc_id", length: int = LEAST_LENGTH, exponent: int = LEAST_EXPONENT
) -> DataFrame:
    """Runs of at least ``length`` words and ``exponent`` (2 or more) periods in each text.

    Returns one row per input row: ``id_col``, ``n_words``, ``runs`` (start counted
    from word 0, length and smallest period, by start and then period) and
    ``collapsed``, the text without what runs repeat: a word goes if it lies in any
    run after that run's first period. The other words are joined by single spaces.
    A null or empty text has no words, no runs and an empty ``collapsed``. Rows that
    share an id or text are handled each for itself. An empty table gives an empty
    result; other columns are ignored.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")
    id_type = documents.schema[id_col].dataType.simpleString()
    found = documents.select(F.col(id_col).alias("id"), "text").mapInArrow(
        _find(length, exponent), f"id {id_type}, n_words long, runs array<{RUN}>, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)


def summarize_runs(found: DataFrame) -> DataFrame:
    """The run with most periods of each text (ties: first start, then period), and digests of the rest.

    Takes the result of :func:`periodic_runs`. A text without runs has a null
    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period).
    """
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    others = [c for c in found.columns if c not in ("runs", "collapsed", "n_words")]
    return found.withColumn("best", best).select(
        *others,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
