import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_remove_only_copies(spark, odd_docs, no_docs):
    docs = odd_docs
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == odd_docs.columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == set(range(16)) - {0, 1, 2, 6}
    assert kept[0] - kept[1] == {7, 11}
    assert 3 in kept[2] and 4 not in kept[2]  # alike but for capitals
    assert kept[3] == kept[2]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").collect() == []


def test_copies_are_told_by_text_where_ids_repeat(spark):
    # made-up rows: an id with two texts, one of which is copied elsewhere, rows repeated whole, and null ids
    other = "a long walk by the sea on a cold and windy day in spring"
    rows = [(5, "one text"), (9, "one text"), (5, other), (7, "twice"), (7, "twice"),
            (None, "one text"), (None, "no id"), (None, "no id"), (5, other.upper()), (3, None), (3, "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, total int")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["exact copies"](spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"] or "") for r in kept.collect()), key=str)
    assert found == sorted([(9, "one text"), (5, other), (7, "twice"), (None, "no id"), (5, other.upper()), (3, "")], key=str)
    near = [(r["doc_id"], (r["text"] or "").lower()) for r in stages["near copies"](spark, docs, "").collect()]
    assert sorted(near, key=str) == sorted([(5, "one text"), (5, other), (7, "twice"), (None, "no id"), (3, "")], key=str)


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    per_sequence = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert per_sequence.where("n > 2048").count() == 0 and pieces.count() > 0


def test_texts_without_letters_go_when_no_language_is_known(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    # the null text, the empty one, the blank one and the one of digits
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in docs.collect()} - {0, 1, 2, 6}
