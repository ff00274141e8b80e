import numpy as np
from pyspark.sql import functions as F

from starmart.llm.top_k import exact_top_k, whole_vectors


def brute_force(vectors, every, k):
    out = set()
    for i, (a, x) in enumerate(vectors):
        if a % every == 0:
            found = sorted((-int(np.dot(x, y)), b) for j, (b, y) in enumerate(vectors) if j != i and b != a)[:k]
            out |= {(a, n + 1, b, -s) for n, (s, b) in enumerate(found)}
    return out


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(v) for v in rng.normal(0, 0.2, 16)]) for i in range(600)]
    rows += [(i, rows[5][1]) for i in range(600, 900)]  # one vector that a third of the rows share
    odd = [(1000, None), (1010, [None] * 16), (1020, [float("nan")] * 16), (1030, [float("inf")] * 16), (1040, [0.0] * 16)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    vectors = whole_vectors(df, "vec_id", "embedding", 256.0)
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, v in rows + odd[4:]]
    got = {tuple(r) for r in exact_top_k(vectors.repartition(3), F.col("vec_id") % 10 == 0).collect()}
    assert got == brute_force(whole, 10, 5)


def test_fewer_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, -1.0])], "vec_id long, embedding array<float>")
    vectors = whole_vectors(df, "vec_id", "embedding", 1.0)
    assert [tuple(r) for r in exact_top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1)]
    assert exact_top_k(vectors.where("false"), F.lit(True)).collect() == []
