"""Remove long word sequences that occur more than once in a corpus.

Sequences of ``window`` words are edges of a De Bruijn graph. Consecutive windows of a text that share
their smallest inner word group (the anchor) form a path, about ten windows long; equal text gives equal
paths wherever it stands. An anchor all of whose paths are equal doesn't branch, and its paths are
compared whole. Only where different paths meet in an anchor are windows compared one by one.

Which anchors repeat, and which branch, reaches the tasks as two Bloom filters of bounded size. A filter's
mistakes only mean that more is compared. Each task first settles what repeats within its own
texts, so a passage found in a third of the corpus is compared once for each task. What repeats is known by its
coordinates (document, first word, number of windows), which are then joined to the texts to cut them.

Words end at ASCII white space and are compared unchanged. Every occurrence of a repeated window is
removed, the first included; windows are judged on the whole input. Null texts have no words. Rows that
repeat an id are texts of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.bloom import contains, filter_bits, filter_bytes
from starmart.llm.scratch import stored, table
from starmart.llm.text_batches import text_bytes, text_slices
from starmart.llm.word_hashes import RunHashes, mixed, word_hashes, words

WINDOW = 35
MAX_FILTER_BYTES = 64 << 20
FOLD_WINDOWS = 2_000_000
PLACE_BITS = 30
COORDINATES = "doc_id long, text_key long, start int, windows int, path long, anchor long, copies int"


class Paths:
    """All paths of the texts of a slice: their row, first word in the row, windows, anchor and hash."""

    def __init__(self, texts: pa.Array, window: int):
        data, offsets = text_bytes(texts)
        starts, stops, self.begin = words(data, offsets)
        self.window, self.hashes = window, RunHashes(word_hashes(data, starts, stops))
        inner = max(1, window // 2 - 1)
        at = np.arange(max(0, len(starts) - inner + 1))
        groups = self.hashes.of(at, at + inner)
        # the place in the low bits makes the leftmost of equal groups the smallest
        low = np.uint64((1 << PLACE_BITS) - 1)
        least, width = (groups & ~low) | at.astype(np.uint64), 1
        while width < (span := window - inner + 1):
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        row = np.repeat(np.arange(len(self.begin) - 1), np.diff(self.begin))[:len(least)]
        inside = np.flatnonzero(np.arange(len(least)) + window <= self.begin[1:][row])
        place = (least[inside] & low).astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1))
        self.first = inside[new]
        self.windows = np.diff(np.append(new, len(inside)))
        self.row, self.anchor = row[self.first], groups[place[new]]
        self.path = self.hashes.of(self.first, self.first + self.windows - 1 + window)

    def split(self, chosen: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, first word, windows, hash and anchor of the chosen paths, those set ``apart`` window by window."""
        times = np.where(apart, self.windows, 1)[chosen]
        path = np.repeat(np.flatnonzero(chosen), times)
        step = np.arange(len(path)) - np.repeat(np.cumsum(times) - times, times)
        first, count = self.first[path] + step, np.where(apart, 1, self.windows)[path]
        return (self.row[path], first - self.begin[self.row[path]], count,
                self.hashes.of(first, first + count - 1 + self.window), self.anchor[path])


def _settled(found: list[np.ndarray], owner: np.ndarray) -> list[np.ndarray]:
    """One row for each different path of a task, with its copies, and merged rows for the further copies."""
    start, count, path, anchor = found
    order = np.lexsort((np.arange(len(path)), path))
    new = np.flatnonzero(np.append(True, path[order][1:] != path[order][:-1])[:len(path)])
    copies = np.diff(np.append(new, len(path)))
    first = np.zeros(len(path), bool)
    first[order[new]] = True
    of_first = np.zeros(len(path), np.int64)
    of_first[order[new]] = copies
    again = np.flatnonzero(~first)
    joins = (np.diff(owner[again], prepend=-1) == 0) & (start[again] == np.roll(start[again] + count[again], 1))
    heads = np.flatnonzero(~joins)
    merged = np.add.reduceat(count[again], heads) if len(heads) else count[:0]
    heads = again[heads]
    own = mixed(path[heads] + (start[heads] + (owner[heads] << 32)).astype(np.uint64))
    keep = np.flatnonzero(first)
    return [np.concatenate(c) for c in (
        (owner[keep], owner[heads]), (start[keep], start[heads]), (count[keep], merged), (path[keep], own),
        (anchor[keep], anchor[heads]), (of_first[keep], np.full(len(heads), 2)))]


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_key, start, windows``: runs of windows that also start elsewhere.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text.
    """
    spark = docs.sparkSession

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            p = Paths(batch.column("text"), window)
            yield pa.RecordBatch.from_arrays([pa.array(p.anchor.view(np.int64)), pa.array(p.path.view(np.int64))],
                                             names=["anchor", "path"])

    anchors = stored(docs.select("text").mapInArrow(paths, "anchor long, path long").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("paths"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("paths > 1").select("anchor", (F.col("low") != F.col("high")).alias("branching")), "repeated_spans")
    filters = []
    for part in (anchors, anchors.where("branching")):
        keys = part.select(F.col("anchor").alias("first"), F.col("anchor").alias("second"))
        filters.append(filter_bits(keys, min(MAX_FILTER_BYTES, filter_bytes(part.count()))))
    held = spark.sparkContext.broadcast(filters)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, branching = held.value
        ids, keys, found, waiting = [], [], [], 0

        def settle() -> pa.RecordBatch:
            owner = np.concatenate([f[0] for f in found])
            owner, start, count, path, anchor, copies = _settled(
                [np.concatenate([f[i] for f in found]) for i in range(1, 5)], owner)
            take = lambda parts: pa.chunked_array(parts).combine_chunks().take(pa.array(owner))
            return pa.RecordBatch.from_arrays(
                [take(ids), take(keys), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(path.view(np.int64)), pa.array(anchor.view(np.int64)), pa.array(copies.astype(np.int32))],
                names=["doc_id", "text_key", "start", "windows", "path", "anchor", "copies"])

        rows = 0
        for batch in text_slices(batches):
            p = Paths(batch.column("text"), window)
            row, *rest = p.split(contains(repeated, p.anchor, p.anchor), contains(branching, p.anchor, p.anchor))
            found.append((row + rows, *rest))
            ids.append(batch.column("doc_id"))
            keys.append(batch.column("text_key"))
            rows, waiting = rows + batch.num_rows, waiting + len(row)
            if waiting >= FOLD_WINDOWS:
                yield settle()
                ids, keys, found, waiting, rows = [], [], [], 0, 0
        if waiting:
            yield settle()

    copies = F.sum("copies").over(Window.partitionBy("path", "anchor"))
    return (docs.select("doc_id", "text_key", "text").mapInArrow(candidates, COORDINATES)
            .withColumn("copies", copies).where("copies > 1").select("doc_id", "text_key", "start", "windows"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept``, the words left joined by single spaces."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    spans = repeated_spans(rows, window).groupBy("doc_id", "text_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(spans["doc_id"]) & (rows["text_key"] == spans["text_key"]),
                       "left").select(rows["doc_id"], "text", "starts", "windows")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total, removed, kept = [], [], []
            for text, starts, counts in zip(batch.column("text").to_pylist(), batch.column("starts"),
                                            batch.column("windows")):
                tokens = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(tokens))
                if starts.is_valid:
                    edge = np.zeros(len(tokens) + 1, np.int64)
                    first = starts.values.to_numpy()
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + counts.values.to_numpy() - 1 + window, -1)
                    tokens = [tokens[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(total[-1] - len(tokens))
                kept.append(b" ".join(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    found = remove_repeats(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
