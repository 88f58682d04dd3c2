"""The corpus pipeline from start to end, and its stages on repeated rows and rows without id; all texts are made up here."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_contaminated, drop_lines, drop_near_duplicates, drop_toxic

SAME = " ".join(f"w{i}" for i in range(40))
OTHER = " ".join(f"v{i}" for i in range(40))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", 9) for i, text in rows], "doc_id long, text string, lang string, n_chars long")


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [(1, SAME), (1, SAME), (2, SAME + " end"), (None, OTHER), (None, OTHER), (None, "a clean text"), (3, None)])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, "a clean text"), (0, OTHER), (1, SAME), (3, "")]


def test_rows_without_id_are_judged_each_on_their_own(spark, scratch):
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(None, OTHER), (None, "a clean text"), (4, SAME)])
    assert {r["text"] for r in drop_contaminated(spark, docs, scratch).collect()} == {"a clean text", SAME}
    menus = table(spark, [(None, f"menu\nown {i}") for i in range(10)])
    assert {r["text"] for r in drop_lines(spark, menus, scratch).collect()} == {f"own {i}" for i in range(10)}


def test_no_document_that_is_predicted_toxic_stays(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "keep_clean", lambda docs, model, below: docs.where(F.col("text").cast("double") < below))
    docs = table(spark, [(1, "0.1"), (2, "0.29"), (3, "0.3"), (4, "0.45"), (5, "0.9")])
    assert sorted(r["doc_id"] for r in drop_toxic(spark, docs, scratch).collect()) == [1, 2]


def test_all_stages_in_a_row(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    pieces = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pieces.select("doc_id").distinct()
    assert 0.3 * documents.count() < packed.count() < documents.count()
    assert packed.join(documents, "doc_id", "left_anti").isEmpty()
    toxic = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    assert packed.join(toxic, "doc_id").count() < 0.5 * toxic.count()

    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
