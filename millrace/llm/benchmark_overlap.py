"""Find benchmark items in documents, reworded ones included.

*Latent space.* Items are cut into pieces short enough that some passage holds
each of them whole. Pieces are TF-IDF vectors over their words, with document
frequencies counted over the whole collection. A randomised SVD of these vectors
gives a space with at most half as many dimensions as pieces, in which related
pieces lie close: tasks multiply their pieces with a thin random matrix, and the
driver adds up the products, whose size depends on the pieces' vocabulary and not
on the documents.

*Search.* Every document is read as overlapping passages. A passage that hardly has
words of the items can't be near any of them. The others are projected into the
space and compared with all pieces; one is near a piece if it reaches most of the
piece's length there. The space blurs what is rare, so items that occur word for
word are also found by fingerprints of a few of their words in a row, which misses
none.

*Check.* A near passage counts only if the words around it hold most of the
item in the same order, by the longest common subsequence, and most of the
item's answer.

Items are handled in blocks of bounded size. One pass over the documents searches
for several blocks; a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import ASCII_SIGNS, Block, Lookup, blocks, separators, sequence_hashes, spread

ITEMS_A_BLOCK = 2000
BYTES_A_BLOCK = 600_000
#: Blocks that one pass over the documents looks for.
BLOCKS_A_PASS = 4
#: Most dimensions of a latent space; it also has at most half as many as there are pieces.
DIMENSIONS = 128
#: Words of the sequences that show an item word for word.
SEQUENCE = 8
PASSAGE = 36
STRIDE = 12
#: Most words of a piece: wherever it stands, one passage holds all of it.
PIECE = PASSAGE - STRIDE + 1
#: Least share of a piece's length in the latent space that a near passage reaches.
LEAST_REACH = 0.6
#: Least share of the lightest piece's weight that the items' words have in a near passage.
LEAST_WEIGHT = 0.7
#: Least share of an item's words found in order, and of its answer's words.
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
#: Without a given answer, the item's rarest words stand for it.
ANSWER_WORDS = 8

_WORDS = separators(ASCII_SIGNS)


@dataclass
class Pieces:
    """Pieces of the items of a block; ``words`` are places in the items' vocabulary."""

    items: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    rarity: np.ndarray
    space: np.ndarray | None = None
    vectors: np.ndarray | None = None
    norms: np.ndarray | None = None

    def of(self, piece: int) -> np.ndarray:
        return self.words[self.bounds[piece] : self.bounds[piece + 1]]


@dataclass
class Items:
    """A block of items: their words in turn as places in the vocabulary."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray
    answers: list[np.ndarray | None]
    rarity: np.ndarray | None = None
    pieces: Pieces | None = None
    sequences: list[tuple[int, Lookup, np.ndarray, np.ndarray]] | None = None

    def of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item] : self.bounds[item + 1]]

    def answer(self, item: int) -> np.ndarray:
        """Distinct words that have to be there."""
        given = self.answers[item]
        if given is not None and len(given):
            return np.unique(given)
        own = np.unique(self.of(item))
        return own[np.argsort(-self.rarity[own], kind="stable")][:ANSWER_WORDS]


def _word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for block in blocks(pa.array(texts, pa.string()), _WORDS):
        out += np.split(block.word_hashes(fold_case=True), block.first[1:-1])
    return out


def _read_items(table: pa.Table) -> Items | None:
    """The items that have words."""
    hashes = _word_hashes(table["text"].to_pylist())
    kept = [i for i, h in enumerate(hashes) if len(h)]
    if not kept:
        return None
    vocabulary, words = np.unique(np.concatenate([hashes[i] for i in kept]), return_inverse=True)
    bounds = np.append(0, np.cumsum([len(hashes[i]) for i in kept]))
    given = _word_hashes(table["answer"].to_pylist()) if "answer" in table.column_names else [None] * len(hashes)
    inside = lambda h: None if h is None else np.searchsorted(vocabulary, h[np.isin(h, vocabulary)])
    ids = table["item_id"].combine_chunks().take(pa.array(kept))
    return Items(ids, words, bounds, vocabulary, [inside(given[i]) for i in kept])


def _frequencies(shared) -> Callable:
    """Documents that contain each word of the vocabulary; place -1 counts the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        lookup, counts, texts = Lookup(vocabulary), np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            texts += len(batch)
            for block in blocks(batch.column("text"), _WORDS):
                at, place = lookup.find(block.word_hashes(fold_case=True))
                text = np.searchsorted(block.first, at, side="right") - 1
                once = np.unique(text * len(vocabulary) + place)
                counts += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], texts))], names=["place", "n"]
        )

    return run


def _multiply(words: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of the texts times a matrix with a row for each word."""
    weights = rarity[words]
    product = np.add.reduceat(weights[:, None] * matrix[words], bounds[:-1])
    return product / _norms(words, bounds, rarity)[:, None]


def _norms(words: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.add.reduceat(rarity[words] ** 2, bounds[:-1]), 1e-12))


def _gram(shared) -> Callable:
    """This task's share of A'A M, for the pieces' matrix A and a thin matrix M."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, matrix = shared.value
        total = np.zeros_like(matrix)
        for batch in batches:
            for piece in batch.column("piece").to_pylist():
                words = pieces.of(piece)
                bounds = np.array([0, len(words)])
                weight = pieces.rarity[words] / _norms(words, bounds, pieces.rarity)
                np.add.at(total, words, weight[:, None] * _multiply(words, bounds, pieces.rarity, matrix))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    return run


def latent_space(spark: SparkSession, pieces: Pieces) -> np.ndarray:
    """First right singular vectors of the pieces' TF-IDF matrix, one column each."""
    n, words = len(pieces.items), len(pieces.rarity)
    rank = max(1, min(DIMENSIONS, n // 2, words))
    matrix = np.random.default_rng(0).standard_normal((words, min(rank + 8, n, words)))
    rows = spark.range(n, numPartitions=min(4, n)).select(F.col("id").alias("piece"))
    for _ in range(2):
        matrix, _ = np.linalg.qr(matrix)
        shared = spark.sparkContext.broadcast((pieces, matrix))
        parts = rows.mapInArrow(_gram(shared), "total binary").collect()
        product = sum(np.frombuffer(p.total).reshape(matrix.shape) for p in parts)
        basis, matrix = matrix, product
    values, turn = np.linalg.eigh(basis.T @ product)
    return basis @ turn[:, np.argsort(-values)[:rank]]


def cut_items(items: Items) -> Pieces:
    """Pieces of at most ``PIECE`` words that cover all items.

    The last piece of a long item starts early enough to be as long as the others.
    """
    counts = np.diff(items.bounds)
    number = -(-counts // PIECE)
    item = np.repeat(np.arange(len(counts)), number)
    length = np.minimum(counts, PIECE)[item]
    first = items.bounds[item] + np.minimum(PIECE * spread(np.zeros(len(counts), np.int64), number), counts[item] - length)
    return Pieces(item, items.words[spread(first, length)], np.append(0, np.cumsum(length)), items.rarity)


def rare_sequences(items: Items) -> list[tuple[int, Lookup, np.ndarray, np.ndarray]]:
    """The rarest ``SEQUENCE`` words in a row of each piece, or all of a shorter one, by their number of words."""
    pieces, found = items.pieces, {}
    weights = np.append(0, np.cumsum(items.rarity[pieces.words]))
    for item, a, b in zip(pieces.items.tolist(), pieces.bounds[:-1].tolist(), pieces.bounds[1:].tolist()):
        size = min(SEQUENCE, b - a)
        starts = np.arange(a, b - size + 1)
        found.setdefault(size, []).append((starts[np.argmax(weights[starts + size] - weights[starts])], item))
    out = []
    for size, places in found.items():
        starts, owners = np.array(places).T
        hashes = sequence_hashes(items.vocabulary[pieces.words], starts, size)
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        # Items that share a sequence lie between two bounds.
        out.append((size, Lookup(distinct), np.append(first, len(order)), owners[order]))
    return out


def _place(spark: SparkSession, pieces: Pieces) -> None:
    """Give the pieces their space, whose rows carry the words' weights, and their vectors in it."""
    weighted = latent_space(spark, pieces) * pieces.rarity[:, None]
    vectors = np.add.reduceat(weighted[pieces.words], pieces.bounds[:-1])
    pieces.norms = np.linalg.norm(vectors, axis=1).astype(np.float32)
    pieces.vectors = (vectors / np.maximum(pieces.norms, 1e-9)[:, None]).astype(np.float32)
    # The last row is for words that no piece has.
    pieces.space = np.vstack([weighted, np.zeros(weighted.shape[1])]).astype(np.float32)


def common_in_order(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in words.tolist():
        if hit := free & masks.get(word, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _word_for_word(items: Items, block: Block, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item, and first and last word of each of the items' rare sequences in a block."""
    for size, lookup, bounds, owners in items.sequences:
        at, found = block.windows(hashes, size)
        where, which = lookup.find(found)
        shared = bounds[which + 1] - bounds[which]
        first = np.repeat(at[where], shared)
        yield np.searchsorted(block.first, first, side="right") - 1, owners[spread(bounds[which], shared)], first, first + size


def _near(
    items: Items, lookup: Lookup, block: Block, hashes: np.ndarray
) -> Iterator[tuple[int, int, int, int, np.ndarray, np.ndarray]]:
    """Text, item, and first and last word of each run of passages near an item."""
    pieces = items.pieces
    at, place = lookup.find(hashes)
    known = np.zeros(len(block.starts))
    known[at] = items.rarity[place] ** 2
    inside = np.append(0, np.cumsum(known))
    counts = block.counts
    passages = np.where(counts > 0, np.maximum(-(-(counts - PASSAGE) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(block.texts), passages)
    first = block.first[text] + STRIDE * spread(np.zeros(block.texts, np.int64), passages)
    last = np.minimum(first + PASSAGE, block.first[text + 1])
    least = _norms(pieces.words, pieces.bounds, items.rarity).min()
    left = np.flatnonzero(np.sqrt(np.maximum(inside[last] - inside[first], 0)) >= LEAST_WEIGHT * least)
    # Passages overlap, so each step of STRIDE words is projected once and serves all passages over it.
    steps = passages + PASSAGE // STRIDE - 1
    end = np.repeat(block.first[1:], steps)
    begin = np.minimum(np.repeat(block.first[:-1], steps) + STRIDE * spread(np.zeros(block.texts, np.int64), steps), end)
    begin, end = np.searchsorted(at, begin), np.searchsorted(at, np.minimum(begin + STRIDE, end))
    step = np.arange(len(text)) + (PASSAGE // STRIDE - 1) * text
    rows = list(_word_for_word(items, block, hashes))
    for i in range(0, len(left), 4000):
        some = left[i : i + 4000]
        over, turn = np.unique(step[some] + np.arange(PASSAGE // STRIDE)[:, None], return_inverse=True)
        nth = begin[over] + np.arange(STRIDE)[:, None]
        words = np.where(nth < end[over], place[np.minimum(nth, len(place) - 1)], len(items.vocabulary))
        projected = sum(pieces.space[w] for w in words)
        along = sum(projected[t] for t in turn.reshape(-1, len(some))) @ pieces.vectors.T
        passage, piece = np.nonzero(along >= LEAST_REACH * pieces.norms)
        rows.append((text[some[passage]], pieces.items[piece], first[some[passage]], last[some[passage]]))
    text, item, first, last = map(np.concatenate, zip(*rows, strict=True))
    if not len(text):
        return
    order = np.lexsort((first, item, text))
    text, item, first, last = text[order], item[order], first[order], last[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
    begins = np.flatnonzero(new)
    for a, b in zip(begins.tolist(), np.append(begins[1:], len(text)).tolist(), strict=True):
        yield int(text[a]), int(item[a]), int(first[a]), int(last[b - 1]), at, place


def _search(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [(items, Lookup(items.vocabulary)) for items in shared.value]
        for batch in batches:
            for block, (items, lookup) in itertools.product(blocks(batch.column("text"), _WORDS), searched):
                rows, found = [], []
                for text, item, first, last, at, place in _near(items, lookup, block, block.word_hashes(fold_case=True)):
                    own = items.of(item)
                    first = max(first - len(own), int(block.first[text]))
                    last = min(last + len(own), int(block.first[text + 1]))
                    words = place[np.searchsorted(at, first) : np.searchsorted(at, last)]
                    common = common_in_order(own, words) / len(own)
                    answer = float(np.isin(items.answer(item), words).mean())
                    if common >= LEAST_COMMON and answer >= LEAST_ANSWER:
                        start = int(block.first[text])
                        rows.append(block.row + text)
                        found.append((item, first - start, last - start, common, answer))
                if rows:
                    item, *columns = [pa.array(c) for c in zip(*found, strict=True)]
                    names = ["id", "item_id", "first_word", "last_word", "common", "answer"]
                    ids = batch.column("id").take(pa.array(rows))
                    yield pa.record_batch([ids, items.ids.take(item), *columns], names=names)

    return run


def _weigh(texts: DataFrame, searched: list[Items]) -> None:
    """Give the items the rarity of their words, counted over all documents."""
    vocabulary = np.unique(np.concatenate([items.vocabulary for items in searched]))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    seen = texts.mapInArrow(_frequencies(shared), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    seen = {r.place: r.n for r in seen.collect()}  # one row for each word of the items
    counts = np.array([seen.get(w, 0) for w in range(len(vocabulary))])
    rarity = np.log((seen.get(-1, 0) + 2) / (counts + 1))
    for items in searched:
        items.rarity = rarity[np.searchsorted(vocabulary, items.vocabulary)]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents that contain a benchmark item, exactly or reworded.

    ``benchmark`` has ``item_id``, ``text`` and, if there is one, ``answer``.
    Returns one row for each place: ``id_col``, ``item_id``, ``first_word`` and
    ``last_word`` of the region that was checked, ``common`` (share of the item's
    words found in order) and ``answer`` (share of the answer's words). Texts and
    items that are null or have no words match nothing. Repeated rows are found
    as often as they occur. Empty tables give an empty result; other columns are
    ignored.
    """
    spark = documents.sparkSession
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, id_col), (benchmark, "item_id")))
    schema = f"id {kind}, item_id {item_kind}, first_word long, last_word long, common double, answer double"
    texts = documents.select(F.col(id_col).alias("id"), "text")
    out = spark.createDataFrame([], schema)
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    n, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    item_blocks = max(-(-n // ITEMS_A_BLOCK), -(-size // BYTES_A_BLOCK))
    for start in range(0, item_blocks, BLOCKS_A_PASS):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(item_blocks))
        tables = [benchmark.filter(own == i).select(*columns).toArrow() for i in range(start, min(start + BLOCKS_A_PASS, item_blocks))]
        searched = [items for items in map(_read_items, tables) if items is not None]
        if searched:
            _weigh(texts, searched)
            for items in searched:
                items.pieces = cut_items(items)
                items.sequences = rare_sequences(items)
                _place(spark, items.pieces)
            out = out.unionByName(texts.mapInArrow(_search(spark.sparkContext.broadcast(searched)), schema))
    return out.withColumnRenamed("id", id_col)


def find_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_benchmark_items(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
