"""Keep token counts of documents right under edits, without encoding them anew.

A document's text is split into pieces, and each leaf of a segment tree covers a
few neighbouring pieces: how many characters they have, and how many tokens. The
root has the document's count. The trees are table columns, so a collection is
encoded once and its counts are kept from then on.

An edit finds its leaf by the character sums. From the start of that leaf the new
text is split again, until a piece ends where an untouched leaf ended: the split
depends only on what follows, so the rest is as it was. The split looks one
character past a piece's end, hence reading starts at a leaf that begins at least
two characters before the edit. Only the sums above the touched leaves change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.byte_pairs import PATTERN, encoder, read_ranks, text_blocks

LEAF_PIECES = 8
#: Type of the column ``edits``: at a character of the old text, cut so many, and put in others.
EDITS = "array<struct<at: int, cut: int, put: string>>"


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Sums in heap order: the root at 1, then each level from left to right."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return tree


class CountedText:
    """A text with its trees of character and token sums, which edits change in place."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, count: Callable[[str], int]):
        self.text, self.chars, self.tokens, self.count = text, chars, tokens, count
        self.width, self.reread = len(chars) // 2, 0

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, at: int, cut: int, put: str) -> None:
        """Replace ``cut`` characters from ``at`` on by ``put``."""
        node, start = self._leaf(max(at - 2, 0))
        shift = len(put) - cut
        self.text = self.text[:at] + put + self.text[at + cut :]
        last, end = node, start + int(self.chars[node])  # the last touched leaf, and its end in the old text
        tokens, upto = 0, start
        pieces = PATTERN.finditer(self.text, start)
        while True:
            while last < 2 * self.width - 1 and (end < at + cut or end + shift < upto):
                last += 1
                end += int(self.chars[last])
            if end >= at + cut and upto == end + shift:
                break
            piece = next(pieces)
            tokens += self.count(piece.group())
            upto = piece.end()
        self.reread += upto - start
        for other in range(node + 1, last + 1):
            if self.chars[other]:
                self._set(other, 0, 0)
        self._set(node, upto - start, tokens)


def _with_trees(ranks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_pieces
        for batch in batches:
            for row, texts in text_blocks(batch.column("text")):
                pieces = [PATTERN.findall(t) for t in texts]
                flat = [p for own in pieces for p in own]
                tokens = encode(flat)[1] if flat else np.zeros(0, np.int64)
                sizes = np.fromiter(map(len, flat), np.int64, len(flat))
                trees, at = ([], []), 0
                for own in pieces:
                    upto = at + len(own)
                    for sums, values in zip(trees, (sizes[at:upto], tokens[at:upto]), strict=True):
                        leaves = np.add.reduceat(values, np.arange(0, len(own), LEAF_PIECES)) if len(own) else values
                        sums.append(_tree(leaves))
                    at = upto
                rows = batch.slice(row, len(texts))
                bounds = pa.array(np.append(0, np.cumsum([len(t) for t in trees[0]])).astype(np.int32))
                columns = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(t).astype(np.int32))) for t in trees]
                names = [*batch.schema.names, "char_tree", "token_tree"]
                yield pa.record_batch([*rows.columns, *columns], names=names)

    return run


def _trees(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """A copy of all sums in a column of trees, and each tree as a view of its part of the copy."""
    sums = column.values.to_numpy().copy()
    bounds = column.offsets.to_numpy()
    return sums, [sums[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _apply(ranks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value)

        @lru_cache(maxsize=100_000)
        def count(piece: str) -> int:
            raw = piece.encode()
            return 1 if raw in own.ids else len(own.merge_long(raw))

        for batch in batches:
            texts, reread = [], []
            (char_sums, chars), (token_sums, tokens) = (_trees(batch.column(c)) for c in ("char_tree", "token_tree"))
            rows = zip(batch.column("text"), chars, tokens, batch.column("edits"), strict=True)
            for text, char_tree, token_tree, edits in rows:
                counted = CountedText(text.as_py() or "", char_tree, token_tree, count)
                later = len(counted.text)
                edits = [e for e in edits.as_py() or [] if e is not None]
                for e in sorted(edits, key=lambda e: e["at"] or 0)[::-1]:
                    at = min(max(e["at"] or 0, 0), len(counted.text), later)
                    counted.edit(at, min(max(e["cut"] or 0, 0), later - at), e["put"] or "")
                    later = at
                texts.append(counted.text if text.is_valid or edits else None)
                reread.append(counted.reread)
            new = {
                "text": pa.array(texts, pa.string()),
                "char_tree": pa.ListArray.from_arrays(batch.column("char_tree").offsets, pa.array(char_sums)),
                "token_tree": pa.ListArray.from_arrays(batch.column("token_tree").offsets, pa.array(token_sums)),
                "reread": pa.array(reread, pa.int64()),
            }
            kept = {n: batch.column(n) for n in batch.schema.names if n not in (*new, "edits")}
            yield pa.record_batch([*kept.values(), *new.values()], names=[*kept, *new])

    return run


def _schema(df: DataFrame, without: tuple[str, ...], added: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in without]
    return ", ".join([*kept, added])


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the trees ``char_tree`` and ``token_tree`` of every ``text``.

    Element 2 of ``token_tree`` (index 1) is the document's token count. A null
    or empty text has no tokens. All rows and other columns are kept; columns
    with the trees' names are replaced.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    documents = documents.drop("char_tree", "token_tree")
    trees = "char_tree array<int>, token_tree array<int>"
    return documents.mapInArrow(_with_trees(ranks), _schema(documents, (), trees))


def apply_edits(counted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Edit texts and bring their trees up to date.

    ``counted`` comes from ``count_tokens`` or from an earlier call and has a
    column ``edits`` (see EDITS). Places refer to the text before any edit. An
    edit that reaches into a later one ends where that begins; places beyond the
    end mean the end; edits at one place are put in as listed; null changes
    nothing. ``reread`` is the number of characters that were encoded again.
    """
    ranks = counted.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    new = "text string, char_tree array<int>, token_tree array<int>, reread long"
    return counted.mapInArrow(_apply(ranks), _schema(counted, ("text", "char_tree", "token_tree", "reread", "edits"), new))


def edited_counts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of documents before and after their ``edits``, and how much was read again."""
    before = F.get("token_tree", 1).cast("long")
    counted = count_tokens(documents.select("doc_id", "text", "edits"), tokenizer_dir)
    return apply_edits(counted.withColumn("n_before", before), tokenizer_dir).select(
        "doc_id", "n_before", before.alias("n_tokens"), F.length("text").cast("long").alias("n_chars"), "reread"
    )
