"""Rank all documents for each query from an index stratified by document length.

A document's score sums, over the query's terms, the term's weight times an impact that grows with the term's
occurrences and falls with the document's length normaliser. The corpus is indexed in blocks. A block groups its
documents into strata of equal normaliser, and within a stratum the impact depends on the number of occurrences
alone, so it is computed once for each such number. The largest impacts of a stratum's terms bound every score in it.
Strata are visited by descending bound, each for those queries only whose k-th best score so far it can still reach.
Scores are whole numbers, so ties are exact.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with only A-Z lower-cased. Null texts and
texts without terms are never found and don't count as documents. Queries are read in passes of bounded size. Equal
scores go to the smaller id, null ids last. Query rows that repeat are ranked each on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import stored, table
from starmart.llm.text_batches import text_bytes, text_slices
from starmart.llm.word_hashes import word_hashes, words

TOP = 20
PASS_QUERIES, PASS_TEXT = 256, 1 << 14
BLOCK_POSTINGS = 1 << 21
CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max
# every byte as it counts in a term; the others separate terms
TERM_BYTES = np.full(256, 32, np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
for _low, _high, _shift in ((48, 58, 0), (65, 91, 32), (97, 123, 0)):
    TERM_BYTES[_low:_high] = np.arange(_low, _high) + _shift


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice of texts, and the row offsets into them."""
    data, offsets = text_bytes(column)
    data = TERM_BYTES[data]
    starts, stops, first = words(data, offsets)
    return word_hashes(data, starts, stops), first


def impact(tf, m):
    """What a term adds for one unit of weight when it occurs ``tf`` times in a document of normaliser ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class Queries:
    """Vocabulary of some queries and how often each query holds each term."""

    def __init__(self, texts: list[str | None]):
        hashes, ends = terms(pa.array(texts, pa.string()))
        self.vocabulary, at = np.unique(hashes, return_inverse=True)
        self.counts = np.zeros((len(texts), len(self.vocabulary)), np.int64)
        np.add.at(self.counts, (np.repeat(np.arange(len(texts)), np.diff(ends)), at), 1)

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and number of occurrences of the vocabulary in some texts, and all texts' numbers of terms."""
        hashes, ends = terms(column)
        size = np.diff(ends)
        if not len(self.vocabulary):
            return *(np.zeros(0, np.int64),) * 3, size
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        row = np.repeat(np.arange(len(size)), size)[known]
        place, tf = np.unique(row * len(self.vocabulary) + at[known], return_counts=True)
        return place // len(self.vocabulary), place % len(self.vocabulary), tf, size


class Ranking:
    """The best k documents of every query over the blocks of one task."""

    def __init__(self, weights: np.ndarray, k: int):
        # sums of doubles are exact up to 2 ** 53
        self.weights = weights.astype(np.float64 if weights.sum(axis=1).max(initial=0) < 2 ** 33 else object)
        self.k = k
        self.columns = max(1, CELLS // max(weights.shape))
        self.top = np.zeros((len(weights), k), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0

    def scores(self, queries: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        return (self.weights[queries] @ impacts.astype(self.weights.dtype)).astype(np.int64)

    def read(self, ids: np.ndarray, m: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Visit the strata of one block."""
        if not len(row):
            return
        order = np.lexsort((row, m[row]))
        row, term, tf = row[order], term[order], tf[order]
        edges = np.flatnonzero(np.diff(m[row], prepend=-1, append=-1))
        every = np.arange(len(self.top))
        bounds = np.zeros((len(every), len(edges) - 1), np.int64)
        for a in range(0, len(edges) - 1, self.columns):
            some = range(a, min(a + self.columns, len(edges) - 1))
            most = np.zeros((self.weights.shape[1], len(some)), np.int64)
            for j, s in enumerate(some):
                part = slice(edges[s], edges[s + 1])
                np.maximum.at(most[:, j], term[part], tf[part])
            bounds[:, a:a + len(some)] = self.scores(every, impact(most, m[row[edges[list(some)]]]))
        for s in np.argsort(-bounds.max(axis=0, initial=0), kind="stable"):
            part = slice(edges[s], edges[s + 1])
            documents, column = np.unique(row[part], return_inverse=True)
            by_tf = impact(np.arange(tf[part].max() + 1), m[documents[0]])
            for a in range(0, len(documents), self.columns):
                queries = np.flatnonzero(bounds[:, s] >= np.maximum(self.top[:, 0], 1))
                if not len(queries):
                    break
                own = (column >= a) & (column < a + self.columns)
                impacts = np.zeros((self.weights.shape[1], min(self.columns, len(documents) - a)), np.int64)
                impacts[term[part][own], column[own] - a] = by_tf[tf[part][own]]
                self.keep(queries, ids[documents[a:a + self.columns]], self.scores(queries, impacts))

    def keep(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        q, d = np.nonzero(scores >= np.maximum(self.top[queries, 0], 1)[:, None])
        self.found.append((queries[q], ids[d], scores[q, d]))
        self.held += len(q)
        both = np.concatenate([self.top[queries], scores], axis=1)
        self.top[queries] = np.sort(np.partition(both, -self.k, axis=1)[:, -self.k:], axis=1)
        if self.held > BLOCK_POSTINGS:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut what was found to the best k of each query: ``query, id, score``."""
        none = np.zeros(0, np.int64)
        q, ids, scores = map(np.concatenate, zip((none, none, none), *self.found))
        order = np.lexsort((ids, -scores, q))
        q = q[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < self.k
        best = q[kept], ids[order][kept], scores[order][kept]
        self.found, self.held = [best], len(best[0])
        return best


def corpus_counts(rows: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms with repeats, and the number of documents with each term of the vocabulary."""
    size = len(queries.vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for part in text_slices(batches):
            _, term, _, lengths = queries.postings(part.column("text"))
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += (np.count_nonzero(lengths), lengths.sum())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["at", "n"])

    found = np.zeros(size + 2, np.int64)
    for row in rows.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        found[row[0]] = row[1]
    return int(found[size]), int(found[size + 1]), found[:size]


def search(rows: DataFrame, queries: Queries, numbers: np.ndarray, k: int) -> DataFrame:
    """The best k documents of each task's part of ``rows`` (``doc_id, text``): ``number, doc_id, score``."""
    documents, total, holding = corpus_counts(rows, queries)
    weights = queries.counts * np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    held = rows.sparkSession.sparkContext.broadcast((queries, weights, numbers))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, numbers = held.value
        ranking, block, size, seen = Ranking(weights, k), [], 0, 0

        def visit() -> None:
            ids, m, row, term, tf = map(np.concatenate, zip(*block))
            ranking.read(ids, m, row, term, tf)
            block.clear()

        for part in text_slices(batches):
            row, term, tf, lengths = queries.postings(part.column("text"))
            ids = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            block.append((ids, 75 + 25 * lengths * documents // max(total, 1), row + seen, term, tf))
            size, seen = size + len(row), seen + len(ids)
            if size > BLOCK_POSTINGS:
                visit()
                size = seen = 0
        if block:
            visit()
        q, ids, scores = ranking.best()
        yield pa.RecordBatch.from_arrays([pa.array(numbers[q]), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         names=["number", "doc_id", "score"])

    return rows.mapInArrow(rank, "number long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k highest scores above 0 of every row of ``items``: ``item_id, rank, doc_id, score``.

    Each pass over the corpus takes about ``PASS_QUERIES`` items; an item of very many terms has a pass of its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = stored(items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("item_text"),
                                F.monotonically_increasing_id().alias("number")), "ranked_search")
    long = F.coalesce(F.length("item_text"), F.lit(0)) > PASS_TEXT
    passes = -(-asked.where(~long).count() // PASS_QUERIES)
    chosen = [~long & (F.pmod(F.xxhash64("number"), F.lit(passes)) == p) for p in range(passes)]
    chosen += [F.col("number") == r["number"] for r in asked.where(long).select("number").toLocalIterator()]
    found = None
    for some in chosen:
        part = asked.where(some).select("number", "item_text").toPandas()
        if len(part):
            best = search(rows, Queries(part["item_text"].tolist()), part["number"].to_numpy(np.int64), k)
            found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, "number").select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
