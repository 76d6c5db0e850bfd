"""Keep documents that read like trusted text: fixed rules, then a likelihood ratio.

*Rules.* Too few words, or too many words inside sequences that repeat within
the text, fail a document outright.

*Likelihood ratio.* Words, runs of signs and pairs of neighbours are hashed into
a fixed number of bins. Two multinomials over the bins are counted, one from
trusted documents and one from all. A document's score is the mean log ratio of
the two over its n-grams, so length doesn't matter. Trusted text has a known mean
and spread of that score; a document is kept unless its score lies below them by
more than chance at its length and a fixed margin explain. The same document
always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.labelled import LABELLED_DOCUMENTS, labelled
from millrace.llm.words import ASCII_SIGNS, ASCII_SPACES, Block, blocks, mix, separators

LEAST_WORDS = 20
REPEAT_WORDS = 8
MOST_REPEATED_PERCENT = 30
BINS = 1 << 14
#: How far below the trusted mean a score may lie, and how many standard errors more.
MARGIN = 0.25
ERRORS = 4.0

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINES = separators(b"\n")
_TOKENS = separators()
_TOKENS[[b for b in ASCII_SIGNS if b not in ASCII_SPACES]] = 2  # signs form words of their own


@dataclass
class Ratio:
    """Log ratio of each bin, and its mean and spread over trusted text."""

    bins: np.ndarray
    mean: float
    spread: float

    def least(self, grams: np.ndarray) -> np.ndarray:
        """Lowest score that keeps a text of so many n-grams."""
        return self.mean - MARGIN - ERRORS * self.spread / np.sqrt(np.maximum(grams, 1))


def _bins(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bin and text of every n-gram."""
    hashes = block.word_hashes()
    at, pairs = block.windows(hashes, 2)
    text = block.text_of_word()
    found = np.concatenate([hashes, pairs]) & np.uint64(BINS - 1)
    return found.astype(np.int64), np.concatenate([text, text[at]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each bin in all texts and in trusted ones; one row for each bin and task."""
    every, trusted = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
    for batch in batches:
        good = batch.column("trusted").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text"), _TOKENS):
            found, text = _bins(block)
            every += np.bincount(found, minlength=BINS)
            trusted += np.bincount(found[good[block.row + text]], minlength=BINS)
    used = np.flatnonzero(every)
    yield pa.record_batch([pa.array(used), pa.array(every[used]), pa.array(trusted[used])], names=["bin", "n", "t"])


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> Ratio:
    """Count both multinomials; trusted are about ``most`` documents labelled as good.

    Without trusted documents the ratio is even and keeps every text.
    """
    good = labelled(documents, labels.filter("quality = 1"), "quality", most).select("text", F.lit(True).alias("trusted"))
    every = documents.select("text", F.lit(False).alias("trusted"))
    counts = every.unionByName(good).mapInArrow(_count, "bin long, n long, t long")
    counts = counts.groupBy("bin").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toPandas()  # BINS rows at most
    n, t = np.ones(BINS), np.ones(BINS)
    at = counts["bin"].to_numpy(np.int64)
    t[at] += counts["t"].to_numpy(float)
    n[at] += counts["n"].to_numpy(float) - counts["t"].to_numpy(float)  # trusted texts were read twice
    if t.sum() == BINS:
        return Ratio(np.zeros(BINS), 0.0, 0.0)
    p, q = t / t.sum(), n / n.sum()
    bins = np.log(p / q)
    mean = float((p * bins).sum())
    return Ratio(bins, mean, float(np.sqrt((p * (bins - mean) ** 2).sum())))


def _repeats(block: Block, at: np.ndarray, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which of the hashed parts occur more than once in their text."""
    own = mix(hashes + mix(text + 1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    found = np.zeros(len(own), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of flags between bounds."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _measure(block: Block, lines: Block) -> dict[str, np.ndarray]:
    """What the fixed rules look at."""
    text = block.text_of_word()
    at, windows = block.windows(block.word_hashes(), REPEAT_WORDS)
    begins = at[_repeats(block, at, windows, text[at])]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + REPEAT_WORDS, -1)
    in_word = _TOKENS[block.data] != 0
    visible = np.append(0, np.cumsum(in_word))
    filled = visible[lines.ends] > visible[lines.starts]
    keys = mix(lines.word_hashes() + mix(lines.text_of_word() + 1))[filled]
    _, first = np.unique(keys, return_index=True)
    again = np.zeros(len(filled), bool)
    again[np.delete(np.flatnonzero(filled), first)] = True
    return {
        "n_words": block.counts,
        "word_chars": _per_text(in_word & ((block.data & 0xC0) != 0x80), block.offsets),
        "n_symbols": _per_text(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": _per_text(again, lines.first),
        "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, block.first),
    }


def _judge(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = shared.value
        for batch in batches:
            column = batch.column("text")
            parts = zip(blocks(column), blocks(column, _LINES), blocks(column, _TOKENS), strict=True)
            for words, lines, tokens in parts:
                found = _measure(words, lines)
                bins, text = _bins(tokens)
                grams = np.bincount(text, minlength=tokens.texts)
                total = np.bincount(text, ratio.bins[bins], minlength=tokens.texts)
                score = total / np.maximum(grams, 1)
                few = found["n_words"] < LEAST_WORDS
                failed = few | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
                found |= {"base_failed": failed, "kept": ~failed & (score >= ratio.least(grams)), "score": score}
                ids = batch.column("id").slice(words.row, words.texts)
                yield pa.record_batch([ids, *map(pa.array, found.values())], names=["id", *found])

    return run


def judge_quality(documents: DataFrame, ratio: Ratio, id_col: str = "doc_id") -> DataFrame:
    """Measures, score and verdict of every document.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``
    (mean log ratio). A null or empty text has no words and fails the rules.
    Rows are judged one by one, so repeated rows and null ids change nothing.
    An empty table gives an empty result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ratio)  # BINS numbers
    kind = documents.schema[id_col].dataType.simpleString()
    judged = documents.select(F.col(id_col).alias("id"), "text").mapInArrow(
        _judge(shared),
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double",
    )
    return judged.withColumnRenamed("id", id_col)


def select_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict on all documents, with trusted text taken from the labels."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return judge_quality(documents, fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet")))
