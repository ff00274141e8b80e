"""A stored table in buckets, of which each batch rewrites only those it touches.

The new buckets of a batch take effect together, when the batch is entered in the commit log. A run that stops before
that changes nothing. Earlier bucket files stay on storage.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.streaming.commits import BatchCommitLog

# One row for each bucket that a batch wrote, and one without bucket that names the batch.
ENTRIES = "bucket bigint, applied bigint, path string, batch string"
COMPACT_EVERY = 50


def _latest(entries: DataFrame) -> DataFrame:
    """The last entry of each bucket, and the names of all batches."""
    newest = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("applied")))
    places = entries.where("bucket IS NOT NULL").withColumn("n", newest).where("n = 1").drop("n")
    return places.unionByName(entries.where("bucket IS NULL"))


class BucketedTable:
    """Rows of ``schema`` in ``root``; ``bucket`` gives a row's bucket number.

    One instance writes at a time; others see its batches when they are made anew.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column):
        self.spark, self.root, self.schema, self.bucket = spark, root.rstrip("/"), schema, bucket.cast("bigint")
        self.log = BatchCommitLog(spark, f"{self.root}/log")

    @functools.cached_property
    def _entries(self) -> list[tuple]:
        """The log's entries, read once; ``replace`` adds its own."""
        return [tuple(r) for r in _latest(self.log.read("places", ENTRIES)).orderBy("applied").collect()]

    def places(self) -> dict[int, str | None]:
        """Folder of each bucket, null for one that has become empty."""
        return {bucket: path for bucket, _, path, _ in self._entries if bucket is not None}

    def has(self, batch: str) -> bool:
        return any(name == batch for *_, name in self._entries)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` fall into."""
        return {r[0] for r in rows.select(self.bucket).distinct().collect()}

    def rows(self, buckets: set[int] | None = None) -> DataFrame:
        """All stored rows, or those of some buckets; no other bucket is read."""
        paths = [p for b, p in self.places().items() if p and (buckets is None or b in buckets)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, batch: str, buckets: set[int], rows: DataFrame, parts: dict[str, DataFrame] | None = None) -> None:
        """Let ``rows`` be the content of ``buckets``, and commit ``parts`` with them under the name of the batch."""
        applied = max((number for _, number, _, _ in self._entries), default=0) + 1
        folder = f"{self.root}/rows/{applied}_{uuid.uuid4().hex}"
        # rebalancing keeps a bucket in few files, yet splits a very large one over several tasks
        rows.withColumn("bucket", self.bucket).hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(folder)
        filled = self.spark.read.schema(f"{self.schema}, bucket bigint").parquet(folder).select("bucket").distinct()
        filled = {r["bucket"] for r in filled.collect()}
        entries = [(b, applied, f"{folder}/bucket={b}" if b in filled else None, None) for b in sorted(buckets)]
        entries.append((None, applied, None, batch))
        self.log.write(applied, {"places": self.spark.createDataFrame(entries, ENTRIES).coalesce(1), **(parts or {})})
        self._entries.extend(entries)
        if applied % COMPACT_EVERY == 0:
            self.log.snapshot("places", ENTRIES, _latest)
