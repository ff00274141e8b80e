import os

from starmart.llm.language import UNKNOWN, held_out, learn, predict, run_language_predictions
from pyspark.sql import functions as F


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = run_language_predictions(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    langs, weights = learn(odd_docs)
    assert langs == ["de", "en"]
    clashing = odd_docs.withColumn("score", F.lit("x"))
    got = {r["doc_id"]: r for r in predict(clashing, langs, weights).collect()}
    assert len(got) == odd_docs.count()
    assert {i for i, r in got.items() if r["lang_pred"] == UNKNOWN} == {0, 1, 2, 6}
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[0]["score"] == 0
    assert predict(no_docs, langs, weights).collect() == []


def test_nothing_to_learn(spark, odd_docs, no_docs):
    langs, weights = learn(no_docs)
    assert langs == []
    assert {r["lang_pred"] for r in predict(odd_docs, langs, weights).collect()} == {UNKNOWN}


def test_fold_follows_the_checksum_of_the_id(spark):
    import zlib
    got = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in got)
