"""Group embeddings that point almost the same way, by inverted lists of product-quantised codes.

*Index.* K-means on a bounded sample gives the centres of the coarse
lists. Every vector belongs to the list of its nearest centre and is stored as
one byte for each subspace of its residual, together with the length of what the
code leaves out.

*Cores.* Vectors within half the largest linked angle of their centre are all
linked with each other. They form the list's core: its links are counted, not
compared, so that a crowd of near copies costs no more than its size.

*Search.* Other vectors visit their own list, and those whose border lies so near
that a linked vector is likely to be behind it. A core is visited exactly where
the angle to its centre allows a link, and so is never missed. Each pair of lists
is searched from one side.

*Distances.* A visitor looks its inner products with all codes up in one table for
each subspace. Whatever could reach the wanted cosine, given what the code leaves
out, is compared once more in double precision.

Lists are split, and visitors dealt out, into cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.groups import linked_groups
from millrace.llm.vectors import is_finite, matrix
from millrace.session import materialize

COSINE = 0.9
#: The index is fitted on at most so many vectors, and so many components in all.
SAMPLE_VECTORS, SAMPLE_VALUES = 16_384, 1 << 22
#: A list has about so many vectors, until the number of lists reaches an eighth of the sample.
LIST_VECTORS = 512
SUBSPACES, CODES = 8, 256
#: How far behind a list's border vectors are looked for, in standard deviations of a random direction.
REACH = 2.5
#: Vectors of a list, and visitors, that one cell compares on average at most.
CELL_VECTORS, CELL_VISITORS = 2048, 4096
#: Parts into which the rows of one much repeated vector are dealt.
SALTS = 64


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; the largest component is divided out first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-30)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    half = (centres**2).sum(axis=1) / 2
    return np.concatenate([(points[i : i + 4096] @ centres.T - half).argmax(axis=1) for i in range(0, len(points), 4096)])


def _means(points: np.ndarray, count: int, passes: int) -> np.ndarray:
    """Centres of ``count`` clusters by k-means from the first points on; a centre without points stays."""
    centres = points[:count].copy()
    for _ in range(passes):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Index:
    """Centres of the lists, codes of each subspace, and the angles that decide on links and visits."""

    centres: np.ndarray
    codes: np.ndarray
    cosine: float

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces of equal width."""
        size = self.codes.shape[2]
        padded = np.zeros((len(vectors), SUBSPACES * size), np.float32)
        padded[:, : vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), SUBSPACES, size)


def fit(sample: np.ndarray, vectors: int, cosine: float) -> Index:
    """Fit the index for so many vectors on a sample of unit vectors in random order."""
    points = sample.astype(np.float32)
    lists = max(1, min(vectors // LIST_VECTORS, len(points) // 8))
    centres = _means(points, lists, 6)
    centres = _merged(_unit(centres), np.bincount(_nearest(points, centres), minlength=lists), np.arccos(cosine) / 2)
    index = Index(centres, np.zeros((SUBSPACES, 1, -(-points.shape[1] // SUBSPACES)), np.float32), cosine)
    rests = index.split(points - centres[(points @ centres.T).argmax(axis=1)])
    index.codes = np.stack([_means(rests[:, i], CODES, 6) for i in range(SUBSPACES)])
    return index


def _merged(centres: np.ndarray, sizes: np.ndarray, angle: float) -> np.ndarray:
    """One centre for centres that lie close together, so that a crowd of near copies has one core."""
    close = centres @ centres.T >= np.cos(angle)
    free, out = np.ones(len(centres), bool), []
    for i in np.argsort(-sizes, kind="stable"):
        if free[i]:
            group = close[i] & free
            free[group] = False
            free[i] = False
            out.append((centres[group] * sizes[group, None]).sum(axis=0) if sizes[group].any() else centres[i])
    return _unit(np.array(out, np.float64)).astype(np.float32)


def _encode(index: Index) -> Callable:
    """Emit each vector's home, code, what the code leaves out, and the cells it visits.

    List ``i`` is cell ``2 * i``, and its core is cell ``2 * i + 1``.
    """
    angle = np.arccos(index.cosine)
    reach = np.sqrt(2 - 2 * index.cosine) * min(1, REACH / np.sqrt(index.width))
    borders = np.sqrt((2 - 2 * index.centres @ index.centres.T).clip(0)) * reach
    lists = np.arange(len(index.centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                vectors = _unit(matrix(batch.column("v"), index.width))
                near = vectors.astype(np.float32) @ index.centres.T
                home = near.argmax(axis=1)
                own = near[np.arange(len(near)), home]
                core = own > np.cos(angle / 2) + 1e-5
                rests = index.split(vectors - index.centres[home])
                codes = np.stack([_nearest(rests[:, i], index.codes[i]) for i in range(SUBSPACES)], axis=1)
                left = rests - index.codes[np.arange(SUBSPACES), codes]
                later = lists > home[:, None]
                plain = (own[:, None] - near <= borders[home]) & (later | (lists == home[:, None])) & ~core[:, None]
                cores = (near >= np.cos(min(1.5 * angle, np.pi)) - 1e-5) & (later | ~core[:, None])
                visits = np.stack([plain, cores], axis=2).reshape(len(near), -1)
                row, cell = np.nonzero(visits)
                bounds = np.searchsorted(row, np.arange(len(near) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        *(batch.column(c) for c in ("id", "copies", "v")),
                        pa.array((home * 2 + core).astype(np.int32)),
                        pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                        pa.array(np.sqrt((left**2).sum(axis=(1, 2)))),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(cell.astype(np.int32))),
                    ],
                    names=["id", "copies", "v", "home", "code", "left", "visits"],
                )

    return run


def _lowest(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of a link matrix is connected with."""
    most = np.iinfo(np.int64).max
    while True:
        across = np.minimum(others, np.where(linked, ids[:, None], most).min(axis=0))
        down = np.minimum(ids, np.where(linked, across, most).min(axis=1))
        if (across == others).all() and (down == ids).all():
            return down, across
        ids, others = down, across


def _compare(index: Index) -> Callable:
    """Emit, for all rows of a cell that have links in it, their number and the smallest id they lead to."""

    def run(cell: pa.Table) -> pa.Table:
        visitor = cell.column("visitor").to_numpy()
        ids, copies, home = (cell.column(c).to_numpy() for c in ("id", "copies", "home"))
        vectors = _unit(matrix(cell.column("v"), index.width))
        x, y = np.flatnonzero(visitor), np.flatnonzero(~visitor)
        place = cell.column("cell")[0].as_py()
        codes = np.frombuffer(b"".join(cell.column("code").take(pa.array(y)).to_pylist()), np.uint8).reshape(-1, SUBSPACES)
        left = cell.column("left").to_numpy()[y].astype(np.float32)
        tables = np.einsum("nsd,scd->snc", index.split(vectors[x]), index.codes)
        likely = np.zeros((len(x), len(y)), bool)
        for i in range(0, len(x), 512):
            about = (vectors[x[i : i + 512]] @ index.centres[place // 2])[:, None].astype(np.float32) + left
            for table, code in zip(tables[:, i : i + 512], codes.T):
                about += table[:, code]
            likely[i : i + 512] = about >= index.cosine - 1e-4
        likely &= (home[x] != place)[:, None] | (ids[x][:, None] < ids[y])  # inside a list, each pair once
        some, others = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        linked = likely[np.ix_(some, others)] & (vectors[x[some]] @ vectors[y[others]].T >= index.cosine)
        some, others = x[some], y[others]
        rows = np.append(some, others)
        links = np.append(linked @ copies[others], copies[some] @ linked)
        low = np.append(*_lowest(linked, ids[some], ids[others])) if linked.any() else ids[rows]
        hit = links > 0
        return pa.table({"id": ids[rows][hit], "links": links[hit], "low": low[hit]})

    return run


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """Rows (id, links, low): add up the links of an id; it is connected with each ``low``."""
    count, width = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count:
        return classes.selectExpr("id", "copies as links", "id as low")
    sample = classes.select("v").orderBy(F.xxhash64("id")).limit(min(SAMPLE_VECTORS, max(SAMPLE_VALUES // width, CODES)))
    index = fit(_unit(matrix(sample.toArrow().column("v"), width)), count, cosine)
    vector = classes.schema["v"].dataType.simpleString()
    coded = materialize(
        classes.mapInArrow(
            _encode(index),
            f"id long, copies long, v {vector}, home int, code binary, left float, visits array<int>",
        )
    )
    visits = coded.withColumn("cell", F.explode("visits"))
    sizes = materialize(
        coded.groupBy(F.col("home").alias("cell"))
        .agg(F.ceil(F.count("*") / CELL_VECTORS).alias("parts"))
        .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / CELL_VISITORS).alias("shares")), "cell")
    )
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    columns = ["cell", "part", "share", "id", "copies", "v", "home", "code", "left"]
    residents = coded.withColumn("cell", F.col("home")).join(sizes, "cell")
    residents = residents.withColumn("part", deal("parts")).withColumn("share", upto("shares"))
    visitors = visits.join(sizes, "cell").withColumn("share", deal("shares")).withColumn("part", upto("parts"))
    found = (
        residents.select(*columns, F.lit(False).alias("visitor"))
        .unionByName(visitors.select(*columns, F.lit(True).alias("visitor")))
        .groupBy("cell", "part", "share")
        .applyInArrow(_compare(index), "id long, links long, low long")
    )
    cores = coded.filter(F.col("home") % 2 == 1)
    crowds = cores.groupBy("home").agg(F.sum("copies").alias("all"), F.min("id").alias("low"))
    inside = cores.join(F.broadcast(crowds), "home").select("id", (F.col("all") - F.col("copies")).alias("links"), "low")
    return found.unionByName(inside)


def near_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """How many other vectors each one is linked with, and the group that links connect it to.

    Two vectors are linked if their cosine is at least ``cosine``. No weaker pair is
    linked; of the linked ones, some near the limit may be missed (the tests hold the
    share that is found against a full comparison).

    Returns one row per input row: ``id_col`` (long), ``n_links``, ``component_id``
    (the smallest id of the group, itself included) and ``kept`` (true for that one).
    A vector that is null, empty or zero or has a null or non-finite component links
    with nothing. Shorter vectors count as if filled up with zeros. Repeated rows are
    linked with each other like any equal vectors; different vectors under one id are
    taken together. A row without an id links with nothing, has no ``component_id``
    and is kept. An empty table gives an empty result; other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    usable = F.col("id").isNotNull() & is_finite("v") & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("usable", usable)
    rows = rows.withColumn("a", F.when(F.col("usable"), F.xxhash64("v"))).withColumn("b", F.when(F.col("usable"), F.xxhash64(F.lit(1), "v")))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    usable_rows = rows.filter("usable")
    classes = materialize(
        usable_rows.groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    )
    links = materialize(_links(classes.select("id", "copies", "v"), cosine))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = linked_groups(links.select("id", "low"))
    found = (
        classes.drop("v")
        .join(totals, "id", "left")
        .join(groups, "id", "left")
        .select(
            "a",
            "b",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group", "id").alias("component_id"),
        )
    )
    dealt = usable_rows.select("a", "b", "salt").distinct().join(found, ["a", "b"])
    return (
        rows.select("id", "a", "b", "salt")
        .join(dealt, ["a", "b", "salt"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def group_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
