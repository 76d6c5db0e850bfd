"""Mine hard negatives: for an anchor and a positive, the closest vectors of other labels that are no closer.

Scores are inner products of vectors whose components were scaled and rounded
down, so they are integers and the same on every machine.

*Search.* All vectors are dealt into blocks of bounded size. A block keeps one
sorted list of candidates for each dimension. Fagin's threshold algorithm reads
the lists from the end that the anchor's sign favours, all to the same depth, and
scores whatever turns up by random access. The values at that depth give a
threshold which no unseen candidate exceeds. Reading stops once it lies strictly
below the last score wanted in every window of scores, or below the window. In many
dimensions the lists show nearly all candidates before that; then it ends with them.

The search runs twice. The first one has one open window and finds the positives of
each anchor. In the second one, every positive gives a window for the negatives. The
best of all blocks are merged by score and id, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.vectors import is_finite, matrix
from millrace.session import materialize

SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least so much of the positive's score, in percent.
LEAST_PERCENT = 80
#: Candidates of a block on average: at most so many, or components; at least so many, if there are enough.
MOST_CANDIDATES, MOST_COMPONENTS, LEAST_CANDIDATES = 65_536, 1 << 22, 4096
#: Anchors that meet one block in one task on average at most.
ANCHORS = 32_768

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class SortedLists:
    """Candidates in order of their id, with a list for each dimension sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest: float):
        order = np.argsort(ids)
        self.ids, self.labels = ids[order], labels[order]
        # Sums of products below 2**53 are exact in floating point, where they are much faster.
        exact = vectors.shape[1] * np.abs(vectors).max(initial=0) * largest < 2**53
        self.vectors = vectors[order].astype(np.float64 if exact else np.int64)
        self.lists = np.ascontiguousarray(np.argsort(self.vectors, axis=0).T.astype(np.int32))

    def best(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the first ``count`` allowed candidates of each window of scores."""
        anchor = anchor.astype(self.vectors.dtype)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        size = len(self.ids)
        seen, scores = np.zeros(size, bool), np.zeros(size, np.int64)
        depth, upto = 0, max(count, size // 16)
        while True:
            upto = min(upto, size)
            shown = np.zeros(size, bool)
            shown[self.lists[rising, depth:upto]] = True
            shown[self.lists[falling, size - upto : size - depth]] = True
            if upto == size:
                shown[:] = True  # an anchor of zeros reads no list
            new = np.flatnonzero(shown & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen[new] = True
            last = self.vectors[self.lists[rising, upto - 1], rising] @ anchor[rising]
            last += self.vectors[self.lists[falling, size - upto], falling] @ anchor[falling]
            found = [self._first(seen & allowed, scores, window, count) for window in windows]
            if seen.all() or all(
                last < low or len(own) == count and last < own[-1] for (low, _), (_, own) in zip(windows, found)
            ):
                return found
            depth, upto = upto, 2 * upto

    @staticmethod
    def _first(among: np.ndarray, scores: np.ndarray, window: tuple[int, int], count: int):
        places = np.flatnonzero(among & (scores >= window[0]) & (scores <= window[1]))
        own = scores[places]
        if len(own) > count:
            high = own >= np.partition(own, -count)[-count]
            places, own = places[high], own[high]
        order = np.argsort(-own, kind="stable")[:count]  # equal scores stay in order of their ids
        return places[order], own[order]


def _search(width: int, scale: int, count: int, same_label: bool, percent: int) -> Callable:
    """Search a block for all anchors: an open window, or one for each positive."""

    def scaled(table: pa.Table) -> np.ndarray:
        return np.floor(matrix(table.column("v"), width) * scale).astype(np.int64)

    def run(key: tuple, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if len(anchors) and len(candidates):
            vectors = scaled(anchors)
            ids, labels = (candidates.column(c).to_numpy() for c in ("id", "label"))
            block = SortedLists(ids, labels, scaled(candidates), float(np.abs(vectors).max(initial=0)))
            positives = anchors.column("positives").to_pylist()
            names = zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist())
            for (anchor, label), vector, near in zip(names, vectors, positives):
                allowed = (block.labels == label) == same_label
                allowed &= block.ids != anchor
                windows = [(-(-p["score"] * percent // 100), p["score"]) for p in near or []] or [(_LOWEST, _HIGHEST)]
                for p, (places, scores) in zip(near or [{}], block.best(vector, allowed, windows, count)):
                    out["anchor_id"] += [anchor] * len(places)
                    out["positive_id"] += [p.get("id")] * len(places)
                    out["positive_score"] += [p.get("score")] * len(places)
                    out["id"] += block.ids[places].tolist()
                    out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Negatives for each anchor and each of its closest vectors of the same label.

    ``anchors`` is a condition on ``embeddings``. An anchor's positives are the first
    ``positives`` other vectors of its label. A pair's negatives are the first
    ``negatives`` vectors of other labels that score from ``percent`` of the positive's
    score up to that score. Higher scores come first, and smaller ids among equal ones.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a pair without negatives has no row.
    Rows without an id or label take no part, nor do vectors that are null or empty or
    have a null or non-finite component. Shorter vectors count as if filled up with
    zeros. Of rows that share an id, the one with the smallest label and then vector
    counts. Scores have to fit a long. An empty table gives an empty result; other
    columns are ignored.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("v"),
        anchors.alias("anchor"),
    )
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("v"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"), F.max("anchor").alias("anchor"))
    rows = materialize(rows.select("id", "row.label", "row.v", "anchor"))
    count, asked, width = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, min(MOST_CANDIDATES, MOST_COMPONENTS // width))
    blocks = max(-(-count // most), min(partitions, -(-count // LEAST_CANDIDATES)), 1)
    shares = max(-(-asked // ANCHORS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    others = rows.toDF(*rows.columns)  # the two sides of a cogroup must not share columns
    candidates = others.select("id", "label", "v", deal(blocks).alias("block"), every(shares).alias("share"))

    def search(asking: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        asking = asking.withColumn("share", deal(shares)).withColumn("block", every(blocks))
        found = (
            asking.groupBy("block", "share")
            .cogroup(candidates.groupBy("block", "share"))
            .applyInArrow(
                _search(width, scale, wanted, same_label, percent),
                "anchor_id long, positive_id long, positive_score long, id long, score long",
            )
        )
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)

    asking = rows.filter("anchor").select("id", "label", "v")
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    near = search(asking.withColumn("positives", none), positives, True)
    near = near.filter("score >= 0")  # no score lies between a part of a negative number and that number
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return search(asking.join(materialize(near), "id"), negatives, False).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
