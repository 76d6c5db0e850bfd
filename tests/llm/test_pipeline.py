"""The pipeline's stages on a few documents. Insults, names and items are made up for the test."""

import hashlib
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, n_chars int"


@pytest.fixture()
def folder(spark, tmp_path):
    """A benchmark of three items, and labels that mark every text with an insult."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiobdlmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [text(30) for _ in range(3)]
    texts = [text(60) + (" you are a filthy worthless moron " * 3 if i % 5 == 0 else " ") + text(30) for i in range(400)]
    spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts, items


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if t is None else len(t)) for i, t in texts], SCHEMA)


def ids(found):
    return sorted((r.doc_id for r in found.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, folder):
    path, texts, _ = folder
    docs = documents(spark, [*enumerate(texts), (500, None), (501, ""), (None, texts[1])])
    kept = pipeline.drop_toxic(spark, docs, path)
    assert kept.schema == docs.schema
    assert ids(kept) == [*[i for i in range(400) if i % 5], 500, 501, None]


def test_one_near_duplicate_stays(spark, folder):
    path, texts, _ = folder
    rows = [(1, texts[1]), (2, texts[2]), (7, texts[1] + " end"), (8, texts[2]), (8, texts[2]), (9, None), (10, None), (11, "")]
    assert ids(pipeline.drop_near_duplicates(spark, documents(spark, rows), path)) == [1, 2, 9, 10, 11]


def test_documents_with_benchmark_items_go(spark, folder):
    path, texts, items = folder
    rows = [(1, texts[1]), (2, texts[2] + " " + items[0] + " " + texts[3]), (3, items[2].upper()), (4, None), (5, "")]
    assert ids(pipeline.drop_benchmark_items(spark, documents(spark, rows), path)) == [1, 4, 5]


def test_personal_data_is_replaced(spark, folder):
    docs = documents(spark, [(1, "Write to ann.lee@mail.example.org now"), (2, "nothing here"), (3, None)])
    found = {r.doc_id: r for r in pipeline.replace_personal_data(spark, docs, folder[0]).collect()}
    assert "ann.lee" not in found[1].text and found[1].n_chars == len(found[1].text)
    assert found[2].text == "nothing here" and found[3].text is None
    assert pipeline.replace_personal_data(spark, docs.drop("n_chars"), folder[0]).columns == ["doc_id", "text", "lang"]


def test_whole_run(spark, folder):
    path, texts, items = folder
    rows = [*enumerate(texts), (600, texts[1]), (601, texts[2] + " " + items[1]), (602, None)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    got = {r.doc_id: r.text_sha256 for r in pipeline.run(spark, path).collect()}
    assert sorted(got) == [*[i for i in range(400) if i % 5], 602]
    assert all(got[i] == hashlib.sha256(texts[i].encode()).hexdigest() for i in got if i < 400)
    assert got[602] == hashlib.sha256(b"").hexdigest()


def test_empty_table_passes_through(spark, folder):
    path, *_ = folder
    docs = documents(spark, [])
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, path)
        assert docs.count() == 0
