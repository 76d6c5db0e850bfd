"""Find toxic passages as maximum-scoring segments of word log-odds.

*Weights.* For each word, the share of toxic documents among the labelled ones
that contain it, smoothed by Dirichlet priors: a word's prior is the share of
its stem (its first bytes), and the stem's prior is the share of all. Rare
words thus say little, and inflected forms help each other. Every other word
costs a small constant.

*Passages.* A linear scan finds all maximal segments of positive total weight
(Ruzzo and Tompa, 1999), so a long text with one insult and one with an abusive
paragraph both show where it is.

*Calibration.* Under random word order the best segment of a text follows an
extreme-value law: about ``K * words * exp(-rate * weight)`` segments reach a
weight by chance (Karlin and Altschul, 1990). ``rate`` and ``K`` come from clean
labelled documents. A text's evidence is the surprise of its passages, summed,
and a logistic curve turns it into a probability. Weights and calibration are
fitted on different folds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.labelled import LABELLED_DOCUMENTS, fold, labelled
from millrace.llm.words import ASCII_SIGNS, Block, Lookup, blocks, separators
from millrace.session import materialize

STEM_BYTES = 6
#: Weight of the priors, in documents.
PRIOR_DOCUMENTS = 10.0
#: Least log-odds of a word that counts as a sign of toxicity.
LEAST_WEIGHT = 3.0
#: What every other word takes off a segment.
COST = 0.05
CALIBRATION_FOLD = 1

_WORDS = separators(ASCII_SIGNS)  # includes spaces


@dataclass
class Model:
    words: np.ndarray  # fingerprints of words, then of stems for words that are not listed
    weights: np.ndarray
    stems: np.ndarray
    stem_weights: np.ndarray
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    middle: float = 1.0

    def surprise(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How unlikely segments of this weight are in a clean text, as -log of their expected number."""
        return np.maximum(self.rate * weight - self.log_k - np.log(np.maximum(words, 1)), 0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * (evidence - self.middle), -50, 50)))


def maximal_segments(places: list[int], weights: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, weight).

    ``places`` are the words with a positive weight; each word between them
    costs ``cost``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for at, weight in zip(places, weights, strict=True):
        before = total - cost * (at - last - 1)
        total, last = before + weight, at
        first, low = at, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, low, total))
    return [(first, upto, high - low) for first, upto, low, high in found]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents that contain each word, by label."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for block in blocks(batch.column("text"), _WORDS):
            text = block.text_of_word()
            words, stems = block.word_hashes(fold_case=True), block.stem_hashes(STEM_BYTES)
            order = np.lexsort((words, text))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(text[order]) != 0) | (words[order][1:] != words[order][:-1])
            once = order[new]
            toxic = labels[block.row + text[once]].astype(np.int64)
            yield pa.record_batch(
                [pa.array(words[once].view(np.int64)), pa.array(stems[once].view(np.int64)), pa.array(toxic)],
                names=["word", "stem", "toxic"],
            )


def _passages(model: Model, lookups: tuple[Lookup, Lookup], block: Block) -> dict[int, list]:
    """Maximal segments of each text that has any."""
    words = block.word_hashes(fold_case=True)
    at, place = lookups[0].find(words)
    by_stem, stem = lookups[1].find(block.stem_hashes(STEM_BYTES))
    weight = np.full(len(words), -np.inf)
    weight[by_stem] = model.stem_weights[stem]
    weight[at] = model.weights[place]
    signs = np.flatnonzero(weight > 0)
    text = np.searchsorted(block.first, signs, side="right") - 1
    cuts = np.flatnonzero(np.diff(text)) + 1
    out = {}
    for own in np.split(signs, cuts) if len(signs) else []:
        t = int(np.searchsorted(block.first, own[0], side="right") - 1)
        out[t] = maximal_segments((own - block.first[t]).tolist(), weight[own].tolist())
    return out


def _score(shared, keep: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lookups = Lookup(model.words), Lookup(model.stems)
        for batch in batches:
            for block in blocks(batch.column("text"), _WORDS):
                evidence, passages = np.zeros(block.texts), [[] for _ in range(block.texts)]
                for t, segments in _passages(model, lookups, block).items():
                    surprise = model.surprise(np.array([s[2] for s in segments]), block.counts[t])
                    evidence[t] = surprise.sum()
                    passages[t] = [
                        {"first": a, "last": b, "weight": w}
                        for (a, b, w), x in zip(segments, surprise.tolist(), strict=True)
                        if x > 0
                    ]
                rows = batch.slice(block.row, block.texts)
                kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("weight", pa.float64())]))
                yield pa.record_batch(
                    [
                        *[rows.column(name) for name in keep],
                        pa.array(block.counts),
                        pa.array(evidence),
                        pa.array(model.probability(evidence)),
                        pa.array(passages, kind),
                    ],
                    names=[*keep, "words", "evidence", "score", "passages"],
                )

    return run


_SCORED = "words long, evidence double, score double, passages array<struct<first: long, last: long, weight: double>>"


def _weights(counts: DataFrame) -> Model:
    """Smoothed log-odds of words and stems; only those near a sign of toxicity are kept."""
    counts = materialize(counts.groupBy("word", "stem").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    stems = counts.groupBy("stem").agg(F.sum("t").alias("st"), F.sum("n").alias("sn"))
    t, n = stems.agg(F.coalesce(F.sum("st"), F.lit(0)), F.coalesce(F.sum("sn"), F.lit(0))).first()
    base = (t + 1) / (n + 2)
    odds = lambda share: F.log(share / (1 - share)) - math.log(base / (1 - base))
    stem_share = (F.col("st") + PRIOR_DOCUMENTS * base) / (F.col("sn") + PRIOR_DOCUMENTS)
    share = (F.col("t") + PRIOR_DOCUMENTS * stem_share) / (F.col("n") + PRIOR_DOCUMENTS)
    stems = stems.withColumn("stem_weight", odds(stem_share))
    words = counts.join(stems, "stem").withColumn("weight", odds(share))
    words = words.filter((F.col("weight") >= LEAST_WEIGHT) | (F.col("stem_weight") >= LEAST_WEIGHT))
    words = words.select("word", "weight").toPandas()  # words of a bounded number of documents
    stems = stems.filter(F.col("stem_weight") >= LEAST_WEIGHT).select("stem", "stem_weight").toPandas()
    kept = lambda w: np.where(w >= LEAST_WEIGHT, w, 0.0)
    return Model(
        words["word"].to_numpy(np.int64).view(np.uint64),
        kept(words["weight"].to_numpy(float)),
        stems["stem"].to_numpy(np.int64).view(np.uint64),
        kept(stems["stem_weight"].to_numpy(float)),
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a rising logistic curve, by damped Newton steps with a small ridge."""
    design = np.stack([x, np.ones_like(x)], 1)
    w = np.array([0.5, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * w
        bend = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    rise = max(w[0], 1e-3)
    return float(rise), float(-w[1] / rise)


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> Model:
    """Fit weights and calibration on about ``most`` labelled documents outside the held-out fold.

    Without labels of both kinds no text is judged toxic.
    """
    spark = documents.sparkSession
    known = labelled(documents, labels, "toxic", most)
    later = F.col("fold") == CALIBRATION_FOLD
    model = _weights(known.filter(~later).dropDuplicates(["text"]).mapInArrow(_count, "word long, stem long, toxic long"))
    seen = known.filter(later).select("label", "text").mapInArrow(
        _score(spark.sparkContext.broadcast(model), ["label"]), f"label int, {_SCORED}"
    )
    seen = seen.select("label", "words", F.transform("passages", lambda p: p["weight"]).alias("weights")).toPandas()
    label, words = seen["label"].to_numpy(float), seen["words"].to_numpy(float)
    if label.sum() in (0, len(label)):
        model.middle = math.inf
        return model
    chance = np.concatenate([*seen["weights"][label == 0], np.zeros(0)])
    # Exponential tail of chance segments, with one segment of least weight as a prior.
    model.rate = (len(chance) + 1) / ((chance - LEAST_WEIGHT).clip(0).sum() + 1.0)
    model.log_k = math.log((len(chance) + 1) / (words[label == 0].sum() + 1)) + model.rate * LEAST_WEIGHT
    evidence = [model.surprise(np.asarray(w, float), n).sum() for w, n in zip(seen["weights"], words, strict=True)]
    model.slope, model.middle = _logistic(np.array(evidence), label)
    return model


def score_toxicity(documents: DataFrame, model: Model, id_col: str = "doc_id") -> DataFrame:
    """Probability that each text is toxic, and the passages that make it so.

    Returns ``id_col``, ``words``, ``evidence``, ``score`` (0 to 1), ``passages``
    (first and last word, weight) and ``predicted`` (1 from a score of 0.5). A
    null or empty text has no evidence and gets the score that goes with none.
    Rows are judged one by one: repeated rows and null ids change nothing. An
    empty table gives an empty result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the documents fitted on
    kind = documents.schema[id_col].dataType.simpleString()
    scored = documents.select(F.col(id_col).alias("id"), "text").mapInArrow(
        _score(shared, ["id"]), f"id {kind}, {_SCORED}"
    )
    return scored.withColumnRenamed("id", id_col).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judge_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model learnt from the labelled ones."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", "predicted", "evidence", "passages"
    )
