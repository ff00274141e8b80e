"""Language of documents by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three lower-cased characters by language, hashed into a fixed
number of bins, over a bounded sample of labelled documents. Prediction broadcasts the matrix of log
probabilities and sums its rows over all n-grams of each whole text. All languages count as equally
likely beforehand, so a language that fills most of the corpus isn't favoured.

A text that is null or has no letter gets ``und`` with score 0. When nothing can be learned (no
labelled text), every document gets ``und``. Ties go to the language first in alphabetical order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.scratch import table
from starmart.llm.text_batches import text_slices

BINS = 1 << 15
ORDERS = (1, 2, 3)
DOCUMENTS_PER_LANGUAGE = 3000
SMOOTHING = 0.5
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_bins(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bins of all n-grams of ``texts`` in order, and where each text's begin.

    The second array has one more entry than there are texts. N-grams don't reach from one text into the next.
    """
    lowered = [(t or "").lower() for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    for n in ORDERS:
        count = max(0, len(chars) - n + 1)
        mixed = np.full(count, n * 0x27D4EB2F & 0xFFFFFFFF, np.uint32)
        for i in range(n):
            mixed += chars[i:i + count] * FACTORS[i]
            mixed ^= mixed >> np.uint32(15)
        bins = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
        if n > 1:
            inside = np.ones(count, bool)
            for back in range(1, n):
                at = ends[1:-1] - back
                inside[at[(at >= 0) & (at < count)]] = False
            kept = np.concatenate([[0], np.cumsum(inside)])
            yield bins[inside], kept[np.minimum(ends, count)]
        else:
            yield bins, ends


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          per_language: int = DOCUMENTS_PER_LANGUAGE, id_col: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages and their log probability of each bin, from about ``per_language`` whole documents each."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        (F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) / 1e6).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BINS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    sample = labelled.where(F.col("draw") < share[F.col("lang")]).select("text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            langs = batch.column("lang").to_pylist()
            for bins, starts in ngram_bins(batch.column("text").to_pylist()):
                for lang, a, b in zip(langs, starts[:-1], starts[1:]):
                    totals.setdefault(lang, np.zeros(BINS, np.int64))
                    totals[lang] += np.bincount(bins[a:b], minlength=BINS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                names=["lang", "bin", "n"])

    found = sample.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(sizes)
    counts = np.full((BINS, len(langs)), SMOOTHING)
    counts[found["bin"].to_numpy(), np.searchsorted(langs, found["lang"].to_numpy().astype(str))] += found["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, langs: list[str], weights: np.ndarray, text_col: str = "text",
            names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language and its probability among the learned ones, under ``names``.

    Columns of ``docs`` that have these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)
    labels = np.array([*langs, UNKNOWN], dtype=object)
    schema = docs.drop(*names).schema.add(names[0], "string").add(names[1], "double")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = held.value
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            sums = np.zeros((len(texts), len(langs)))
            for bins, starts in ngram_bins(texts) if langs else ():
                some = starts[1:] > starts[:-1]
                if some.any():
                    for j in range(len(langs)):
                        sums[some, j] += np.add.reduceat(w[:, j][bins], starts[:-1][some], dtype=np.float64)
            known = np.array([bool(langs) and t is not None and LETTER.search(t) is not None for t in texts])
            best = np.where(known, sums.argmax(axis=1), len(langs)) if langs else np.zeros(len(texts), np.int64)
            part = np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1) if langs else np.ones(len(texts))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in names}
            columns[names[0]] = pa.array(labels[best].tolist(), pa.string())
            columns[names[1]] = pa.array(np.where(known, 1 / part, 0.0))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(score, schema)


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text has a letter; to all others no language can be given."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = [t is not None and LETTER.search(t) is not None for t in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def run_language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents that aren't held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    langs, weights = learn(docs.where(~held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(texts, langs, weights).select("doc_id", "held_out", "lang_pred", "score")
