"""Key checks and gapless numbering.

Spark's session catalog enforces neither primary nor foreign keys, so the
checks are data jobs that report violations instead of refusing rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import scratch_dir


def pk_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null or repeated key values of one table with the number of rows holding each."""
    return (
        df.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("key_value").isNull() | (F.col("n") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "n")
    )


def fk_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relationship: str) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key (left anti join)."""
    child_key = child.columns[0]
    parents = parent.select(F.col(parent_key).alias("_parent_key"))
    return (
        child.where(F.col(column).isNotNull())
        .join(parents, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(
            F.lit(relationship).alias("relationship"),
            F.col(child_key).cast("bigint").alias("child_key"),
            F.col(column).cast("bigint").alias("missing_id"),
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def gapless_number(
    df: DataFrame, order_by: list[Column], name: str = "row_no", offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``offset + 1 .. offset + N`` in ``order_by`` order without gaps.

    A global ``row_number()`` window would pull every row into one task. Here
    the rows are range-partitioned on the ordering and sorted within each
    partition, then checkpointed so partition contents are fixed; each row's
    number is its position in its partition plus the number of rows in all
    earlier partitions. The per-partition counts table has one row per
    partition and is broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint()
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.lit(offset).cast("bigint") + F.col("_start") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_start")
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, written first.

    Read from files, they leave Spark free to split the rows of one frequent key over several tasks of a join.
    """
    path = scratch_dir(df.sparkSession, "keys")
    df.select(key).distinct().write.parquet(path)
    return df.sparkSession.read.parquet(path)


def assign_keys(existing: DataFrame, rows: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """Give rows with a null ``key`` new keys after the largest key in ``existing`` and ``rows``.

    New keys are gapless and follow ``order_by``; rows that already have a key
    keep it, so no new key can collide with one. The largest key is one
    aggregate value.
    """
    top = existing.select(key).unionByName(rows.select(key)).agg(F.max(key)).first()[0] or 0
    keyless = rows.where(F.col(key).isNull())
    numbered = gapless_number(keyless.drop(key), order_by, key, offset=int(top)).select(*rows.columns)
    return rows.where(F.col(key).isNotNull()).unionByName(numbered)


def rank_within(df: DataFrame, group: str, order: Column, name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """``rank()`` of each row within its ``group`` by ``order``, without one task per group.

    A window partitioned by the group would sort a whole group in one task,
    however large. Here rows are range-partitioned on (group, order), which
    keeps equal keys in one partition, so ties never straddle partitions;
    each row is ranked within its partition and group, then shifted by the
    number of rows of its group in earlier partitions. The per-partition
    counts table has at most one row per partition and group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(group), order).checkpoint()
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    local = F.rank().over(Window.partitionBy("_pid", group).orderBy(order))
    tagged = tagged.withColumn("_local", local)
    counts = tagged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    offsets = offsets.select(F.col(group).alias("_group"), F.col("_pid").alias("_at"), "_start")
    same = tagged[group].eqNullSafe(offsets["_group"]) & (tagged["_pid"] == offsets["_at"])
    return (
        tagged.join(offsets, same)
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_start", "_group", "_at")
    )
