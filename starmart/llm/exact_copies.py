"""Groups of identical texts, found through an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash. The index directory starts as one slot and doubles while a bucket
holds more than its capacity, so crowded key ranges get buckets of their own; a bucket whose range
can't be divided further keeps its entries as a chain. Each map task first folds its own copies into
one entry, so a text that fills a third of the corpus reaches its bucket as one entry a task. The task
owning a bucket compares the bytes of entries with equal keys, chains different texts that share a key,
and writes the bucket's entries to the shared folder. Rows then look up their entry by key and digest.

Null texts count as empty. Of equal texts the row with the largest id stays; a null id is smaller than any
other. Rows that repeat an id with the same text stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.scratch import stored, table
from starmart.llm.survivors import text_key
from starmart.llm.text_batches import text_slices

MAX_DEPTH = 16
FOLD_BYTES = 16 << 20
NO_ID = -(1 << 63)
ENTRY = "key long, text string, text_sha256 string, keep_id long, copies long, bucket int"


def split_directory(rows_of_slot: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every slot of the finest directory, doubling while a bucket exceeds ``capacity`` rows.

    ``rows_of_slot`` has 2 ** depth counts, one for each prefix of the key. Buckets are numbered from 0
    in key order.
    """
    slots = len(rows_of_slot)
    before = np.concatenate([[0], np.cumsum(rows_of_slot)])
    width = np.full(slots, slots)
    size = slots
    while size > 1:
        start = np.arange(0, slots, size)
        over = before[start + size] - before[start] > capacity
        split = np.repeat(over, size) & (width == size)
        if not split.any():
            break
        size //= 2
        width[split] = size
    first = np.arange(slots) % width == 0
    return (np.cumsum(first) - 1).astype(np.int32)


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, text_key``.

    ``capacity`` is the number of rows a bucket holds before it splits; by default an eighth of an even
    share of the rows over the session's shuffle partitions.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("key"),
                       F.sha2(text, 256).alias("text_sha256"), text.alias("text"))
    counts = rows.groupBy(_slot(F.col("key")).cast("int").alias("slot")).count().toPandas()
    of_slot = np.zeros(1 << MAX_DEPTH, np.int64)
    of_slot[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    if capacity is None:
        capacity = max(64, int(of_slot.sum()) // (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    directory = spark.sparkContext.broadcast(split_directory(of_slot, capacity))

    def folded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within a stretch of a task's rows as one entry each."""
        for batch in text_slices(batches, limit=FOLD_BYTES):
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            frame = pd.DataFrame({"key": keys, "sha": batch.column("text_sha256").to_pandas(), "id": ids})
            grouped = frame.groupby(["key", "sha"], sort=False)["id"]
            first = ~frame.duplicated(["key", "sha"]).to_numpy()
            rows = batch.take(pa.array(np.flatnonzero(first)))
            slot = (keys[first].view(np.uint64) >> np.uint64(64 - MAX_DEPTH)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("text"), rows.column("text_sha256"),
                 pa.array(grouped.transform("max").to_numpy()[first]),
                 pa.array(grouped.transform("size").to_numpy()[first].astype(np.int64)),
                 pa.array(directory.value[slot])],
                names=["key", "text", "text_sha256", "keep_id", "copies", "bucket"])

    entries = rows.mapInArrow(folded, ENTRY)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owned = entries.repartition(partitions, "bucket").groupBy("bucket", "key", "text", "text_sha256").agg(
        F.nullif(F.max("keep_id"), F.lit(NO_ID)).alias("keep_id"), F.sum("copies").alias("group_size"))
    index = stored(owned.drop("text"), "exact_copies").drop("bucket")
    return rows.drop("text").join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        F.col("key").alias("text_key"))


def run_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of identical texts every document belongs to, and which document of it stays."""
    return exact_copies(table(spark, source_dir, "documents")).drop("text_key")
