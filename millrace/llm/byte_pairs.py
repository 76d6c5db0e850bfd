"""Byte-pair encoding and decoding of whole texts by a published rank file.

A text is split into pieces by the tokenizer's pattern, and each piece is
merged on its own: of all neighbouring tokens whose bytes together are a token,
the pair with the lowest rank merges first, the leftmost of equals. A segment
tree over the piece's byte positions keeps that pair at its root. A merge
changes the pair at its own position and at its live neighbours only, so it
costs three updates of logarithmic length, and a piece of a million bytes
without a gap is no trouble.

Pieces repeat a lot, so each distinct piece of a block of texts is merged once,
and short pieces of one length class are merged side by side as NumPy rows.

The rank file is read where the job starts and sent to the tasks, whose
machines need no copy of it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import spread

#: The split pattern published with the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters of the texts that are encoded together; a longer text is encoded alone.
BLOCK_CHARS = 1_500_000
#: Longest piece, in bytes, that is merged side by side with others.
ROW_BYTES = 64

_NONE = 1 << 62


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class Encoder:
    """Merges pieces by ranks; token ids are ranks."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(self.ids.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.pairs = {}  # every way to join two tokens into one
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(self.pairs))
        self.ranks = np.array([self.pairs[k] for k in self.keys.tolist()])
        self.lengths = np.array([len(t) for t in self.tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def merge_long(self, piece: bytes) -> list[int]:
        """Tokens of one piece of any length."""
        n = len(piece)
        token = self.byte_ids[list(piece)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        width = 1 << max(n - 1, 1).bit_length()
        tree = [_NONE] * (2 * width)

        def leaf(i: int) -> int:
            if i < 0 or after[i] >= n:
                return _NONE
            rank = self.pairs.get(token[i] * self.size + token[after[i]])
            return _NONE if rank is None else rank * width + i

        tree[width : width + n] = map(leaf, range(n))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NONE:
            rank, i = divmod(tree[1], width)
            gone = after[i]
            token[i], after[i] = rank, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for place, value in ((gone, _NONE), (i, leaf(i)), (before[i], leaf(before[i]))):
                if place < 0:
                    continue
                node = place + width
                tree[node] = value
                while node > 1:
                    node >>= 1
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        out, i = [], 0
        while i < n:
            out.append(token[i])
            i = after[i]
        return out

    def merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces of at most ``width`` bytes (a power of two), and the number for each."""
        rows = len(pieces)
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(rows, width)
        # Two spare places at the end stand for "no neighbour".
        token = np.full((rows, width + 2), -1)
        token[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.minimum(np.arange(1, width + 3), width), (rows, 1))
        before = np.tile(np.append(np.arange(-1, width), width), (rows, 1))
        before[:, 0] = width + 1
        tree = np.full((rows, 2 * width), _NONE)

        def value(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            left, right = token[row, at], token[row, after[row, at]]
            rank = self._pair_ranks(left, right)
            return np.where((left < 0) | (right < 0) | (rank < 0), _NONE, rank * width + at)

        row, at = np.divmod(np.arange(rows * width), width)
        tree[row, width + at] = value(row, at)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone, last = after[row, at], before[row, at]
            token[row, at] = rank
            token[row, gone] = -1
            after[row, at] = after[row, gone]
            before[row, after[row, at]] = at
            tree[row, width + gone] = _NONE
            tree[row, width + at] = value(row, at)
            has = last < width
            tree[row[has], width + last[has]] = value(row[has], last[has])
            changed = np.concatenate([gone, at, np.where(has, last, at)]) + width
            thrice = np.tile(row, 3)
            while changed[0] > 1:
                changed >>= 1
                tree[thrice, changed] = np.minimum(tree[thrice, 2 * changed], tree[thrice, 2 * changed + 1])
            row = row[tree[row, 1] != _NONE]
        live = token[:, :width] >= 0
        return token[:, :width][live], live.sum(axis=1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in turn, and the number of tokens of each piece."""
        distinct = list(dict.fromkeys(pieces))
        code = np.fromiter(map(dict(zip(distinct, count())).__getitem__, pieces), np.int64, len(pieces))
        classes: dict[int, list[int]] = {}
        raw = [p.encode() for p in distinct]
        known = np.array([self.ids.get(p, -1) for p in raw], np.int64)
        for i in np.flatnonzero(known < 0).tolist():
            classes.setdefault(1 << (len(raw[i]) - 1).bit_length(), []).append(i)
        single = np.flatnonzero(known >= 0)
        found = [(single, known[single], np.ones(len(single), np.int64))]
        for width, members in classes.items():
            if width > ROW_BYTES:
                merged = [self.merge_long(raw[i]) for i in members]
                tokens = np.array([token for own in merged for token in own])
                found.append((np.array(members), tokens, np.array([len(own) for own in merged])))
                continue
            for i in range(0, len(members), 20_000):
                part = members[i : i + 20_000]
                found.append((np.array(part), *self.merge_rows([raw[k] for k in part], width)))
        pool = np.concatenate([tokens for _, tokens, _ in found])
        order = np.concatenate([who for who, _, _ in found])
        sizes = np.concatenate([lengths for _, _, lengths in found])
        starts, lengths = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        return pool[spread(starts[code], lengths[code])], lengths[code]

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """Bytes of all tokens in turn."""
        return self.bytes[spread(self.starts[tokens], self.lengths[tokens])]


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(ranks)


def text_blocks(texts: pa.Array, size: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of blocks of whole texts; null counts as empty."""
    row, block, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if block and chars + len(text) > size:
            yield row, block
            row, block, chars = i, [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield row, block


def text_sums(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bounds of each text's values: text i has ``counts[i]`` parts with ``lengths`` values."""
    return np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]


def _decoded(own: Encoder, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Bytes of each run of tokens between two bounds."""
    upto = np.append(0, np.cumsum(own.lengths[tokens]))[bounds].astype(np.int32)
    raw = pa.py_buffer(own.decode(tokens))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(upto), raw])


def _encode(ranks, back: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value)
        for batch in batches:
            for row, texts in text_blocks(batch.column("text")):
                pieces = [PATTERN.findall(t) for t in texts]
                counts = np.array([len(p) for p in pieces])
                tokens, lengths = own.encode_pieces([p for part in pieces for p in part])
                bounds = text_sums(counts, lengths).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens.astype(np.int32)))
                columns = [batch.column("id").slice(row, len(texts)), ids]
                columns += [_decoded(own, ids.values.to_numpy(), bounds)] * back
                yield pa.record_batch(columns, names=["id", "tokens", "decoded"][: len(columns)])

    return run


def _decode(ranks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value)
        for batch in batches:
            tokens = batch.column("tokens")
            ends = np.append(0, np.cumsum(tokens.value_lengths().fill_null(0).to_numpy()))
            values = tokens.flatten().to_numpy()
            for i in range(0, len(batch), 1000):
                some = np.arange(i, min(i + 1000, len(batch)) + 1)
                ids = values[ends[some[0]] : ends[some[-1]]]
                decoded = _decoded(own, ids, ends[some] - ends[some[0]])
                rows = batch.slice(i, len(some) - 1)
                yield pa.record_batch([*rows.columns, decoded], names=[*batch.schema.names, "decoded"])

    return run


def encode(
    documents: DataFrame, id_col: str = "doc_id", tokenizer_dir: str | None = None, back: bool = False
) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``tokens`` (array of int).

    With ``back``, the ids are decoded again in the same task, into ``decoded``.

    Special tokens' strings are ordinary text. A null or empty text has no
    tokens. Repeated rows come back as often as they came; an empty table gives
    an empty result; other columns are ignored.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))  # a file of fixed size
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), "text")
    schema = f"id {kind}, tokens array<int>" + ", decoded binary" * back
    return texts.mapInArrow(_encode(ranks, back), schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``tokens`` stands for; null counts as no tokens."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(ranks), f"{fields}, decoded binary")


def round_trip(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return encode(documents, tokenizer_dir=tokenizer_dir, back=True).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, decode them again and report digests of both."""
    return round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"))
