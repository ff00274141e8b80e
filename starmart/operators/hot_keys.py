"""Joins on keys that a large part of all rows share.

Adaptive execution splits a skewed partition only where nothing after the join relies on rows of one key
being together, and not where the other side comes from an aggregation. These helpers split such keys in any plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import scratch_dir

MOST_KEYS = 64
PARTS = 64
MIN_ROWS = 1_000_000


def frequent_keys(rows: DataFrame, key: str, min_rows: int = MIN_ROWS, most: int = MOST_KEYS) -> list:
    """The keys with ``min_rows`` rows or more; of more than ``most`` such keys the most frequent.

    What remains has at most one in ``most`` of all rows under any key.
    """
    counts = rows.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") >= min_rows))
    return [r[0] for r in counts.orderBy(F.desc("count")).limit(most).collect()]


def join_split(rows: DataFrame, side: DataFrame, key: str, spread_by: str, frequent: list, parts: int = PARTS) -> DataFrame:
    """Inner join of ``rows`` with the smaller ``side``, dealing each frequent key out over ``parts`` partitions.

    Rows of a frequent key are dealt by the values of ``spread_by``, and that key's rows of ``side`` go to every part.
    Other keys have one part, as in an ordinary join.
    """
    if not frequent:
        return rows.join(side, key)
    hot = F.col(key).isin(frequent)
    dealt = rows.withColumn("_part", F.when(hot, F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0))
    last = F.when(hot, F.lit(parts - 1)).otherwise(0).cast("long")
    copied = side.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return dealt.join(copied, [key, "_part"]).drop("_part")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which lets Spark split the rows that are joined to it."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
