"""Check newly received rows against everything received before, by a stored index of keys.

The index holds the last row of each key, in buckets of neighbouring keys. Keys are given out in rising order, so the rows of a
day fall into the newest bucket and the few that hold keys sent again; only those are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.bucketed import BucketedTable
from starmart.operators.hot_keys import written

COUNTS = ("extract_date date, received_rows bigint, new_keys bigint, repeated_rows bigint, changed_rows bigint")


class KeyIndex:
    """Index of a table with columns ``schema``, whose rows arrive at ``arrived``; ``width`` keys share a bucket."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, arrived: str = "ExtractedAt",
                 width: int = 1_000_000):
        self.key, self.arrived = key, arrived
        self.stored = BucketedTable(spark, root, schema, F.floor(F.col(key) / width))

    def counts(self) -> DataFrame:
        """Per day checked so far: rows received, new keys, and rows that repeat or change the last row of their key."""
        return self.stored.log.read("counts", COUNTS)

    def check(self, rows: DataFrame) -> bool:
        """Check the days in ``rows`` that come after the last day checked; returns False if there are none.

        A day is checked once and must be complete. Rows without a key or time of arrival are left out. Rows of one key and
        time are copies of each other; if they differ, the greatest value of each column counts.
        """
        day = F.to_date(self.arrived)
        fresh = rows.where(F.col(self.key).isNotNull() & F.col(self.arrived).isNotNull())
        done = self.counts().agg(F.max("extract_date")).first()[0]
        if done is not None:
            fresh = fresh.where(F.col(self.arrived) >= F.date_add(F.lit(done), 1).cast("timestamp_ntz"))
        last_day = fresh.agg(F.max(day)).first()[0]
        if last_day is None:
            return False
        columns = rows.columns
        others = [c for c in columns if c not in (self.key, self.arrived)]
        received = fresh.groupBy(self.key, self.arrived).agg(
            *[F.max(c).alias(c) for c in others], F.count(F.lit(1)).alias("_copies"))
        buckets = self.stored.touched(fresh)
        known = self.stored.rows(buckets).select(*columns).withColumn("_copies", F.lit(0).cast("bigint"))

        by_key = Window.partitionBy(self.key).orderBy(self.arrived)
        same = F.lit(True)
        for c in others:
            same &= F.col(c).eqNullSafe(F.lag(c).over(by_key))
        first = F.lag(self.arrived).over(by_key).isNull()
        judged = written(known.unionByName(received).select(
            *columns, "_copies", F.when(first, "new").when(same, "repeated").otherwise("changed").alias("_verdict"),
            F.lead(self.arrived).over(by_key).isNull().alias("_last")), "judged_keys")

        verdict = lambda name: F.count(F.when(F.col("_verdict") == name, 1))
        counts = judged.where("_copies > 0").groupBy(day.alias("extract_date")).agg(
            F.sum("_copies").alias("received_rows"), verdict("new").alias("new_keys"),
            (F.sum(F.col("_copies") - 1) + verdict("repeated")).alias("repeated_rows"),
            verdict("changed").alias("changed_rows"))
        self.stored.replace(str(last_day), buckets, judged.where("_last").select(*columns), {"counts": counts})
        return True
