"""Group linked ids by union-find, spread over tasks.

Every task unites the links it holds and returns a forest whose roots are the
smallest ids. An id whose links lay in several tasks then has several parents;
the smallest stays, and the others are linked to it. Shortening every path by
one step between passes lets chains of any length settle in few passes. The
passes go on until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import materialize


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over the links ``a[i]``-``b[i]``: each id but the smallest of its set, with that smallest."""
    ids, places = np.unique(np.stack([a, b]), return_inverse=True)
    parent = list(range(len(ids)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in places.reshape(2, -1).T.tolist():
        x, y = find(x), find(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    roots = np.array([find(x) for x in range(len(ids))], np.int64)
    child = roots != np.arange(len(ids))
    return ids[child], ids[roots[child]]


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one batch as a forest: each id once, with the smallest id of its set."""
    for batch in batches:
        ids, roots = smallest_linked(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.record_batch([pa.array(ids), pa.array(roots)], names=["id", "parent"])


def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest id of the group for every id in ``links``, two long columns of linked ids.

    Returns ``id`` and ``group``. The smallest id of a group has no row of its
    own; neither have ids linked with themselves only. Nulls link nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("parent")).distinct()
    while True:
        forest = edges.repartition("id").mapInArrow(_unite, "id long, parent long")
        lowest = forest.groupBy("id").agg(F.min("parent").alias("parent"), F.collect_set("parent").alias("all"))
        lowest = materialize(lowest)
        others = lowest.select(F.explode("all").alias("id"), "parent").filter(F.col("id") != F.col("parent"))
        above = lowest.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        raised = lowest.select("id", "parent").join(above, "parent", "left")
        steps = raised.agg(F.count("above")).first()[0] + others.limit(1).count()
        if not steps:
            return lowest.select("id", F.col("parent").alias("group"))
        edges = raised.select("id", F.coalesce("above", "parent").alias("parent")).unionByName(others).distinct()
