"""Slowly changing dimensions over dated update batches.

Batches are applied "in date order", but every rule here depends only on the
order of one key's own rows, so all batches are applied in one pass with
windows partitioned by key: no loop over batches, no lineage that grows with
the number of batches, and the work per key is bounded by its number of
batches.

Within a batch identical rows count once; a key with two or more different
rows in one batch is rejected for that batch (``split_batch``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import customer_columns, employee_columns, product_columns
from starmart.sources.store import scratch_dir

HISTORY_START = dt.date(2023, 12, 1)


def split_batch(updates: DataFrame, key: str, batch_col: str = "BatchDate") -> tuple[DataFrame, DataFrame]:
    """(accepted, conflicting) rows of update batches.

    Copies within a batch collapse to one row; keys with several different
    rows in one batch are returned as conflicts with their batch date.
    """
    rows = updates.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(batch_col, key))
    tagged = rows.withColumn("_n", n)
    return tagged.where("_n = 1").drop("_n"), tagged.where("_n > 1").drop("_n")


def scd_type0(current: DataFrame, accepted: DataFrame, key: str, batch_col: str = "BatchDate") -> DataFrame:
    """Type 0: existing keys never change; a new key enters with its first accepted row."""
    value_cols = [c for c in current.columns]
    first = (
        accepted.join(current.select(key).distinct(), key, "left_anti")
        .groupBy(key)
        .agg(F.min_by(F.struct(*[c for c in value_cols if c != key]), F.col(batch_col)).alias("_r"))
        .select(key, "_r.*")
    )
    return current.unionByName(first.select(*value_cols))


def scd_type1(current: DataFrame, accepted: DataFrame, key: str, batch_col: str = "BatchDate") -> DataFrame:
    """Type 1: the latest accepted row of a key replaces it; absent keys stay."""
    value_cols = [c for c in current.columns]
    latest = (
        accepted.groupBy(key)
        .agg(F.max_by(F.struct(*[c for c in value_cols if c != key]), F.col(batch_col)).alias("_r"))
        .select(key, "_r.*")
        .select(*value_cols)
    )
    return latest.unionByName(current.join(latest.select(key), key, "left_anti"))


def scd_type2(
    states: DataFrame, key: str, date_col: str, tracked: list[str], carried: list[str]
) -> DataFrame:
    """Type 2 versions from a dated sequence of states per key.

    ``states`` holds one row per key and date (the initial load and every
    accepted batch row). A state whose tracked values differ null-safely from
    the previous state of its key closes the open version and opens a new one
    from its date; otherwise the open version takes its ``carried`` values.
    Versions are half-open ``[valid_from, valid_to)``, null ``valid_to`` is current.
    """
    by_key = Window.partitionBy(key).orderBy(date_col)
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(c).over(by_key).eqNullSafe(F.col(c))
    opens = F.when(F.row_number().over(by_key) == 1, 1).when(same, 0).otherwise(1)
    runs = states.withColumn("_opens", opens).withColumn(
        "_version", F.sum("_opens").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = runs.groupBy(key, "_version").agg(
        F.min(date_col).alias("valid_from"),
        *[F.first(c).alias(c) for c in tracked],
        F.max_by(F.struct(*carried), F.col(date_col)).alias("_latest"),
    )
    return versions.select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in carried], *tracked, "valid_from",
        F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).alias("valid_to"),
    )


def product_history(
    products: DataFrame, product_updates: DataFrame, categories: DataFrame, suppliers: DataFrame,
    start: dt.date = HISTORY_START,
) -> tuple[DataFrame, DataFrame]:
    """(versions, conflicts) of the product dimension kept as type 2 on price and band."""
    accepted, conflicts = split_batch(product_updates, "ProductId")
    base = product_columns(products, categories, suppliers).withColumn("_date", F.lit(start).cast("date"))
    batch = product_columns(accepted, categories, suppliers, extra=("BatchDate",)).withColumnRenamed(
        "BatchDate", "_date"
    )
    versions = scd_type2(
        base.unionByName(batch), "productsId", "_date",
        tracked=["price", "price_category"], carried=["product_name", "category_name", "supplier_name"],
    )
    cols = ["productsId", "product_name", "category_name", "supplier_name", "price", "price_category",
            "valid_from", "valid_to"]
    return versions.select(*cols), conflicts


def customer_history(customers: DataFrame, customer_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(state, conflicts) of the customer dimension kept as type 0."""
    accepted, conflicts = split_batch(customer_updates, "CustomerId")
    current = customer_columns(customers).distinct()
    incoming = customer_columns(accepted, extra=("BatchDate",))
    return scd_type0(current, incoming, "customerId"), conflicts


def employee_history(employees: DataFrame, employee_updates: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(state, conflicts) of the employee dimension kept as type 1."""
    accepted, conflicts = split_batch(employee_updates, "EmployeeId")
    current = employee_columns(employees, as_of)
    incoming = employee_columns(accepted, as_of, extra=("BatchDate",))
    return scd_type1(current, incoming, "employeesId"), conflicts


def versions_as_of(rows: DataFrame, versions: DataFrame, key: Column, date: Column) -> DataFrame:
    """Join each row to the version of its key valid on its date.

    Versions of a key are contiguous; the first one is also used for dates
    before it. This is an equi-join on the key with a range condition, so
    Spark can broadcast a small version table or sort-merge a large one. The
    prepared versions are written first: read from files, they leave Spark free to
    split the rows of one frequent key over several tasks.
    """
    spark = versions.sparkSession
    first = F.min("valid_from").over(Window.partitionBy("productsId"))
    path = scratch_dir(spark, "versions")
    versions.withColumn(
        "_from", F.when(F.col("valid_from") != first, F.col("valid_from"))).write.parquet(path)
    v = spark.read.parquet(path)
    cond = (
        (key == v["productsId"])
        & (v["_from"].isNull() | (date >= v["_from"]))
        & (v["valid_to"].isNull() | (date < v["valid_to"]))
    )
    return rows.join(v, cond).drop("_from")


def band_transitions(versions: DataFrame) -> DataFrame:
    """Count moves between price bands at each change date (consecutive versions of a product)."""
    nxt = Window.partitionBy("productsId").orderBy("valid_from")
    pairs = versions.select(
        "valid_to", F.col("price_category").alias("from_band"),
        F.lead("valid_from").over(nxt).alias("_next_from"), F.lead("price_category").over(nxt).alias("to_band"),
    )
    return (
        pairs.where(F.col("_next_from").isNotNull() & (F.col("valid_to") == F.col("_next_from")))
        .groupBy(F.col("_next_from").alias("change_date"), "from_band", "to_band")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )
