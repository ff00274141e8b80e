"""References to rows that had not arrived yet, kept until the row they need arrives and after.

The stored table holds the first arrival of every parent id, and every reference that was open at first. It lies in buckets
of neighbouring ids, so a batch reads and rewrites only the ids around those it names. All that is kept are earliest times,
so batches may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.bucketed import BucketedTable
from starmart.operators.hot_keys import written

# A row without child_key says when the parent ``missing_id`` first arrived.
SCHEMA = "relationship string, child_key bigint, missing_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz"
PARENT = ["relationship", "missing_id"]


class OpenReferences:
    def __init__(self, spark: SparkSession, root: str, width: int = 1_000_000):
        ids = F.floor(F.col("missing_id") / width)
        self.stored = BucketedTable(spark, root, SCHEMA, F.xxhash64("relationship", ids))

    def references(self) -> DataFrame:
        """Every reference that came before its parent; ``closed_at`` is null while the parent is missing."""
        return self.stored.rows().where("child_key IS NOT NULL")

    def apply(self, batch: str, parents: DataFrame, children: DataFrame) -> bool:
        """Enter one batch of arrivals; returns False if a batch of that name was applied before.

        ``parents`` has the columns relationship, missing_id and at; ``children`` has child_key too. Rows with a null in
        any of them are left out. A parent that arrives together with a reference is in time.
        """
        if self.stored.has(batch):
            return False
        arrivals = parents.dropna().groupBy(*PARENT).agg(F.min("at").alias("arrived"))
        named = children.dropna().groupBy("relationship", "child_key", "missing_id").agg(F.min("at").alias("opened_at"))
        buckets = self.stored.touched(parents.dropna().select(*PARENT).unionByName(children.dropna().select(*PARENT)))
        known = self.stored.rows(buckets)
        before = known.where("child_key IS NULL").select(*PARENT, F.col("opened_at").alias("arrived"))
        # read from files, so that the references to one frequent parent can be split over several tasks
        arrivals = written(before.unionByName(arrivals).groupBy(*PARENT).agg(F.min("arrived").alias("arrived")), "arrivals")
        waiting = known.where("child_key IS NOT NULL").select("relationship", "child_key", "missing_id", "opened_at")
        waiting = waiting.unionByName(named).groupBy("relationship", "child_key", "missing_id").agg(
            F.min("opened_at").alias("opened_at"))
        still = waiting.join(arrivals, PARENT, "left").where("arrived IS NULL OR arrived > opened_at").select(
            "relationship", "child_key", "missing_id", "opened_at", F.col("arrived").alias("closed_at"))
        kept = arrivals.select("relationship", F.lit(None).cast("bigint").alias("child_key"), "missing_id",
                               F.col("arrived").alias("opened_at"), F.lit(None).cast("timestamp_ntz").alias("closed_at"))
        self.stored.replace(batch, buckets, still.unionByName(kept))
        return True
