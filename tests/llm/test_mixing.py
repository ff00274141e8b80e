import math
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm.mixing import find_exponent, mix_sources


def made(spark, sizes):
    rows = [(n * 10000 + i, "w " * (1 + i % 7), s) for n, (s, k) in enumerate(sizes.items()) for i in range(k)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_small_sources_repeat_up_to_the_limit(spark):
    docs = made(spark, {"big": 4000, "mid": 1000, None: 250})
    used = mix_sources(docs, max_repeats=3.0).groupBy("source").agg(
        F.sum("mix_tokens").alias("n"), F.countDistinct("doc_id").alias("d"), F.max("mix_pass").alias("p")).collect()
    total = {r["source"]: r["n"] for r in used}
    words = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    times = {s: total[s] / words[s] for s in words}
    assert {r["source"]: r["d"] for r in used} == {"big": 4000, "mid": 1000, None: 250}
    assert abs(times["big"] - 1) < 0.01 and abs(times[None] - 3) < 0.05 and 1 < times["mid"] < 3


def test_exponent_meets_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    sources = spark.createDataFrame([(s,) for s in shares], "share double")
    e = find_exponent(sources, 1.0, None)
    z = sum(s ** e for s in shares)
    assert abs(-sum(s ** e / z * math.log(s ** e / z) for s in shares) - 1.0) < 1e-4
    assert find_exponent(sources, 0.1, None) > 0.999 and find_exponent(sources, 2.0, None) == 0
    assert find_exponent(sources, None, None) == 1.0


def test_budget_is_met_and_repeatable(spark):
    docs = made(spark, {"a": 3000, "b": 3000})
    budget = 9000
    first = mix_sources(docs, budget=budget)
    assert abs(first.agg(F.sum("mix_tokens")).first()[0] - budget) < 0.01 * budget
    key = lambda df: Counter(map(tuple, df.select("doc_id", "mix_pass", "mix_place").collect()))
    assert key(first) == key(mix_sources(docs.repartition(7), budget=budget))


def test_every_use_has_a_place_of_its_own(spark):
    found = mix_sources(made(spark, {"a": 3000, "b": 700, None: 90}))
    assert found.groupBy("mix_pass", "mix_place").count().where("count > 1").isEmpty()


def test_odd_rows(odd_docs, no_docs):
    found = mix_sources(odd_docs)
    assert {r["doc_id"] for r in found.collect()} == {r["doc_id"] for r in odd_docs.collect()}
    assert found.columns[:len(odd_docs.columns)] == odd_docs.columns
    assert mix_sources(no_docs).collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = ("total", "documents", "share", "full", "part", "blocks", "block", "draw", "uses", "mix_source")
    docs = made(spark, {"a": 30, "b": 3}).withColumns({n: F.lit(n) for n in names})
    found = mix_sources(docs)
    assert found.columns == [*docs.columns, "mix_tokens", "mix_pass", "mix_place"]
    assert {tuple(r) for r in found.select(*names).collect()} == {names}
