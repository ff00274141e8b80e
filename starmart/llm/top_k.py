"""Exact top-k inner products from an index ordered by impact.

Vectors are compared as integers. Each task indexes its vectors in blocks: a block's components
become postings, grouped into segments by their rounded size (impact), largest first. All queries of
a pass read the segments in that order and add up rounded scores. After each segment the part of a
vector not yet read has a known length, which bounds how far its score can still move; reading stops
when that bound leaves few vectors that could be among the best k. Those are then scored exactly.

Vectors that are null, or hold null or non-finite components, take no part. Shorter vectors count as
padded with zeros. Ties go to the smaller id. A query is never its own result. Where fewer than k
other vectors exist, all are returned. Rows that repeat an id count as separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import table

SEGMENTS = 16
BLOCK_ROWS = 4096
QUERY_ROWS = 512
QUERIES_PER_PASS = 16384
FEW = 8


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x), for vectors with finite components only."""
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull()).where(finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(v, lambda x: F.floor(x * F.lit(scale)).cast("long")).alias("v"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _segments(x: np.ndarray) -> Iterator[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]]:
    """Postings (dimension, vectors, rounded components) of each segment, and the length left unread."""
    size = np.abs(x)
    step = max(1.0, float(size.max(initial=0)) / SEGMENTS)
    level = np.ceil(size / step).astype(np.int64)
    left = x.astype(np.float64)
    for at in range(int(level.max(initial=0)), 0, -1):
        postings = []
        for d in range(x.shape[1]):
            rows = np.flatnonzero(level[:, d] == at)
            if len(rows):
                impact = np.sign(x[rows, d]) * (at - 0.5) * step
                left[rows, d] -= impact
                postings.append((d, rows, impact.astype(np.float32)))
        yield postings, np.sqrt((left * left).sum(axis=1))


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("query").cumcount() < k]


class _Search:
    """The best k so far of some queries, over the blocks of one task."""

    def __init__(self, ids: np.ndarray, q: np.ndarray, k: int):
        self.ids, self.q, self.k = ids, q, k
        self.length = np.sqrt((q.astype(np.float64) ** 2).sum(axis=1))
        self.floor = np.full(len(ids), -np.inf)
        self.best = pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64),
                                  "score": np.zeros(0, np.int64)})

    def read(self, ids: np.ndarray, x: np.ndarray, segments: list) -> None:
        q32 = self.q.astype(np.float32)
        partial = np.zeros((len(ids), len(self.q)), np.float32)
        # rounding of 32-bit sums, as a part of the largest score possible
        slack = 1e-5 * np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        possible = np.ones(partial.shape, bool)
        for postings, left in segments:
            for d, rows, impact in postings:
                partial[rows] += impact[:, None] * q32[:, d]
            reach = ((left + slack)[:, None] * self.length).astype(np.float32)
            floor = self.floor
            if len(ids) > self.k + 1:
                # one more than k, as the query itself may be among them
                sure = np.partition(partial - reach, len(ids) - self.k - 1, axis=0)[len(ids) - self.k - 1]
                floor = np.maximum(floor, sure)
            possible = partial + reach >= floor.astype(np.float32) - 1
            if possible.sum() <= FEW * self.k * len(self.q):
                break
        rows, queries = np.nonzero(possible)
        other = ids[rows] != self.ids[queries]
        rows, queries = rows[other], queries[other]
        score = np.zeros(len(rows), np.int64)
        for a in range(0, len(rows), 1 << 16):
            part = slice(a, a + (1 << 16))
            score[part] = (x[rows[part]] * self.q[queries[part]]).sum(axis=1)
        near = score >= self.floor[queries]
        found = pd.DataFrame({"query": queries[near], "vec_id": ids[rows[near]], "score": score[near]})
        self.best = _best(pd.concat([self.best, found]), self.k)
        full = self.best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == self.k]
        self.floor[full.index.to_numpy()] = full["min"].to_numpy()


def _distinct_enough(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows to keep so that of equal vectors only the k + 1 smallest ids remain; no other can be a result."""
    order = np.argsort(ids, kind="stable")
    same = pd.Series([r.tobytes() for r in x[order]])
    return order[(same.groupby(same).cumcount() <= k).to_numpy()]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of every query among all other rows of ``vectors`` (``vec_id``, ``v``).

    Queries are read in passes of about ``QUERIES_PER_PASS``, so what is broadcast stays bounded; each
    pass reads the index once.
    """
    spark = vectors.sparkSession
    queries = vectors.where(is_query)
    passes = -(-queries.count() // QUERIES_PER_PASS)
    parts = []
    for p in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == p).toPandas()
        held = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), rows["v"].to_list()))

        def search(batches: Iterable[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            ids, rows = held.value
            width = max(map(len, rows), default=0)
            q = _matrix(pd.Series(rows, dtype=object), width)
            tasks = [_Search(ids[a:a + QUERY_ROWS], q[a:a + QUERY_ROWS], k) for a in range(0, len(ids), QUERY_ROWS)]
            for batch in batches:
                for a in range(0, len(batch), BLOCK_ROWS):
                    block = batch.iloc[a:a + BLOCK_ROWS]
                    # components beyond the longest query meet only zeros
                    x = _matrix(block["v"].map(lambda r: r[:width]), width)
                    own = block["vec_id"].to_numpy()
                    keep = _distinct_enough(own, x, k)
                    segments = list(_segments(x[keep]))
                    for t in tasks:
                        t.read(own[keep], x[keep], segments)
            for t in tasks:
                yield pd.DataFrame({"query_id": t.ids[t.best["query"].to_numpy()],
                                    "vec_id": t.best["vec_id"].to_numpy(), "score": t.best["score"].to_numpy()})

        parts.append(vectors.mapInPandas(search, "query_id long, vec_id long, score long"))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = whole_vectors(table(spark, source_dir, "embeddings"), "vec_id", "embedding", 256.0)
    return exact_top_k(vectors, F.col("vec_id") % 50 == 0)
