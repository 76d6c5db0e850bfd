"""Clean a document collection for language-model training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``: a session, the documents that its
predecessor kept, and the folder of the other tables. It returns the documents
that go on, with the same columns; the last stage returns their tokens.

Documents without a text, with an empty one or without an id are no reason to stop:
each stage says what becomes of them. Of rows that repeat an id all stay or all go.
An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import benchmark_overlap, byte_pairs, near_duplicates, personal_data, toxicity
from millrace.session import materialize

#: Keys the surrogates of personal data; give your own for text that leaves the house.
SURROGATE_SECRET = "corpus"


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id isn't listed."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents judged toxic go. A null or empty text is judged like the average one, so it stays."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, toxicity.score_toxicity(docs, model).filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, that with the smallest id.

    Texts without words are nobody's duplicates and stay.
    """
    return _without(docs, near_duplicates.near_duplicates(docs).filter("not kept"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go, also if it is reworded. Null and empty texts stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlap.find_benchmark_items(docs, benchmark))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to surrogates, and ``n_chars``, where there is one, follows the new text.

    All documents stay; null texts stay null.
    """
    clean = personal_data.replace_personal_data(docs, SURROGATE_SECRET)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to. A null text counts as empty."""
    encoded = byte_pairs.encode(docs, back=True)
    return encoded.select("doc_id", "tokens", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
