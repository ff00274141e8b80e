"""Type 2 history kept from run to run and brought up to date one batch at a time.

Versions are stored in buckets of keys. A batch reads the buckets that hold its keys, writes them anew and leaves all
others alone, so its cost follows its own size and not that of the history. The new buckets take effect together, when the
batch is entered in the commit log; a run that stops before that changes nothing, and a batch entered is never applied again.
Earlier bucket files stay on storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.streaming.commits import BatchCommitLog

PLACES = "bucket int, applied int, path string"


class StoredHistory:
    """Versions of each ``key`` in ``root``: a new one opens when a ``tracked`` column changes; ``carried`` columns of
    the open version are overwritten. The number of buckets is fixed when a history starts."""

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: list[str], carried: list[str], buckets: int = 64):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.tracked, self.carried, self.buckets = tracked, carried, buckets
        self.log = BatchCommitLog(spark, f"{self.root}/log")

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.carried, *self.tracked, "valid_from", "valid_to"]

    def places(self) -> dict[int, str]:
        """Folder of each bucket; there are at most ``buckets``."""
        found = self.log.read("places", PLACES).groupBy("bucket").agg(F.max_by("path", "applied").alias("path"))
        return {r["bucket"]: r["path"] for r in found.collect()}

    def versions(self, buckets: set[int] | None = None) -> DataFrame | None:
        """All versions, or those of some buckets; None if nothing is stored there."""
        paths = [p for b, p in self.places().items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths).select(*self.columns) if paths else None

    def _bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def apply(self, date: dt.date, batch: DataFrame) -> bool:
        """Apply the states of one date, one row for each key at most; returns False if that date was applied before.

        Dates are applied in ascending order. The first one starts the history.
        """
        number = int(date.strftime("%Y%m%d"))
        if self.log.is_committed(number):
            return False
        batch = self._bucket(batch.select(self.key, *self.carried, *self.tracked))
        touched = {r["bucket"] for r in batch.select("bucket").distinct().collect()}
        now = F.lit(date)
        known = self.versions(touched)
        opened = batch.drop("bucket")
        if known is not None:
            current = known.where("valid_to IS NULL")
            names = {c: f"new_{i}" for i, c in enumerate(opened.columns)}
            new = opened.select(*[F.col(c).alias(n) for c, n in names.items()])
            same = F.lit(True)
            for c in self.tracked:
                same &= F.col(c).eqNullSafe(F.col(names[c]))
            met = current.join(new, F.col(self.key) == F.col(names[self.key]), "left")
            given = F.col(names[self.key]).isNotNull()
            kept = met.select(
                self.key, *[F.when(given & same, F.col(names[c])).otherwise(F.col(c)).alias(c) for c in self.carried],
                *self.tracked, "valid_from", F.when(given & ~same, now).alias("valid_to"))
            fresh = new.join(current, (F.col(self.key) == F.col(names[self.key])) & same, "left_anti")
            opened = fresh.select(*[F.col(n).alias(c) for c, n in names.items()])
        result = opened.withColumns({"valid_from": now, "valid_to": F.lit(None).cast("date")}).select(*self.columns)
        if known is not None:
            result = known.where("valid_to IS NOT NULL").unionByName(kept).unionByName(result)
        folder = f"{self.root}/versions/{number}_{uuid.uuid4().hex}"
        self._bucket(result).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        rows = [(b, number, f"{folder}/bucket={b}") for b in sorted(touched)]
        self.log.write(number, {"places": self.spark.createDataFrame(rows, PLACES).coalesce(1)})
        return True
