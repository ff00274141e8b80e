"""Approximate aggregates: distinct customers, quantity quantiles and heavy-hitter products.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which are built per partition and merged, so memory per
group stays bounded however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.current import current_lines
from starmart.sources.tables import Sources


def approx_distinct_customers_by_month(order_headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++, relative sd ``rsd``)."""
    orders = order_headers.where(F.col("OrderDate").isNotNull() & F.col("CustomerId").isNotNull())
    return orders.groupBy(F.year("OrderDate").alias("rok"), F.month("OrderDate").alias("mesiac")).agg(
        F.approx_count_distinct("CustomerId", rsd).cast("bigint").alias("customers")
    )


def approx_quantity_quantiles(order_lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 95th percentile of current line quantity per product.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most n / ``accuracy``.
    """
    lines = current_lines(order_lines).where(F.col("ProductId").isNotNull() & F.col("Quantity").isNotNull())
    q = F.percentile_approx("Quantity", [0.5, 0.95], accuracy)
    return lines.groupBy(F.col("ProductId").alias("product_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    ).select("product_id", "n", F.col("_q")[0].cast("int").alias("q50"), F.col("_q")[1].cast("int").alias("q95"))


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product is a partial-then-final hash aggregate, so a product
    holding a large part of the lines is reduced map-side; the counts are
    exact, which is within any error bound.
    """
    lines = order_lines.where(F.col("ProductId").isNotNull())
    total = lines.count()
    return (
        lines.groupBy(F.col("ProductId").alias("product_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .where(F.col("lines") >= F.lit(share * total))
    )


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(Sources(spark, source_dir).order_headers)


def run_approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_quantity_quantiles(Sources(spark, source_dir).order_lines)


def run_approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(Sources(spark, source_dir).order_lines)
