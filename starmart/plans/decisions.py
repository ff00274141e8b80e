"""Reports that decide something: stock classes, price effects and who will order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.current import current_lines, priced_lines, unique_orders
from starmart.operators.keys import gapless_number
from starmart.plans.history import product_versions
from starmart.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 1, 1)
POSITIONS_PER_BLOCK = 10_000


def abc_classes(lines: DataFrame) -> DataFrame:
    """Products by revenue with their running share: A below 80 % before them, B below 95 %, else C.

    Running sums are taken within blocks of positions and shifted by the blocks before, so no task
    orders all products.
    """
    revenue = lines.groupBy(F.col("ProductId").alias("product_id")).agg(
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
    placed = gapless_number(revenue, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], "position")
    placed = placed.withColumn("_part", F.greatest(F.coalesce("revenue", F.lit(0)), F.lit(0)).cast("decimal(31,2)")) \
        .withColumn("_block", F.floor((F.col("position") - 1) / POSITIONS_PER_BLOCK))
    blocks = placed.groupBy("_block").agg(F.sum("_part").alias("_sum"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"),
                           F.sum("_sum").over(Window.partitionBy()).alias("_all"))
    upto = F.sum("_part").over(Window.partitionBy("_block").orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0)) + F.col("_earlier")
    before, total = F.col("_upto") - F.col("_part"), F.col("_all")
    label = F.when((total > 0) & (before < total * F.lit("0.80").cast("decimal(3,2)")), "A").when(
        (total > 0) & (before < total * F.lit("0.95").cast("decimal(3,2)")), "B").otherwise("C")
    share = F.when(total > 0, F.col("_upto").cast("double") / total.cast("double"))
    return placed.join(blocks, "_block").withColumn("_upto", upto).select(
        "product_id", "revenue", "position", share.alias("cumulative_share"), label.alias("abc_class"))


def run_product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return abc_classes(priced_lines(s.order_lines, s.order_headers, s.products))


def price_effects(order_lines: DataFrame, order_headers: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """Units a day under the old and the new price of every change; lines are summed per product and day first."""
    until = F.lit(as_of).cast("date")
    lasting = versions.where(F.col("valid_from") < until).select(
        F.col("productsId").alias("product_id"), "price", "valid_from",
        F.least("valid_to", until).alias("_end"))
    days = unique_orders(order_headers).select("OrderId", F.to_date("OrderDate").alias("_day")).where("_day is not null")
    sold = (current_lines(order_lines).where("Quantity is not null").join(days, "OrderId")
            .groupBy(F.col("ProductId").alias("_product"), "_day").agg(F.sum("Quantity").alias("_units")))
    within = ((F.col("product_id") == F.col("_product")) & (F.col("_day") >= F.col("valid_from"))
              & (F.col("_day") < F.col("_end")))
    daily = lasting.join(sold, within, "left").groupBy("product_id", "price", "valid_from", "_end").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).alias("_units")).withColumn(
        "_rate", F.col("_units").cast("double") / F.datediff("_end", "valid_from"))
    order = Window.partitionBy("product_id").orderBy("valid_from")
    return daily.select(
        "product_id", F.col("valid_from").alias("change_date"), F.lag("price").over(order).alias("old_price"),
        F.col("price").alias("new_price"), F.lag("_rate").over(order).alias("old_units_per_day"),
        F.col("_rate").alias("new_units_per_day")).where("old_price <> new_price")


def run_price_change_effect(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = Sources(spark, source_dir)
    return price_effects(s.order_lines, s.order_headers, product_versions(spark, source_dir)[0], as_of)


def customers_at(days: DataFrame, day: dt.date) -> DataFrame:
    """Customers with orders before ``day``: days since the latest, and how many."""
    at = F.lit(day).cast("date")
    return days.where(F.col("order_day") < at).groupBy("customer_id").agg(
        F.datediff(at, F.max("order_day")).alias("recency_days"), F.count(F.lit(1)).alias("orders"))


def reorder_probability(order_headers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """Probability that each customer orders within ``horizon`` days of ``as_of``.

    A logistic regression on recency and the logarithm of the order count, fitted on what customers did in
    the ``horizon`` days before ``as_of``.
    """
    days = unique_orders(order_headers).where("CustomerId is not null and OrderDate is not null").select(
        F.col("CustomerId").alias("customer_id"), F.to_date("OrderDate").alias("order_day"))
    start = as_of - dt.timedelta(days=horizon)
    came_back = days.where(F.col("order_day").between(F.lit(start), F.lit(as_of - dt.timedelta(days=1)))).select(
        "customer_id", F.lit(1.0).alias("label")).distinct()
    known = customers_at(days, start).join(came_back, "customer_id", "left").fillna(0.0, ["label"])
    features = {"_recency": F.col("recency_days").cast("double"), "_orders": F.log("orders")}
    known, asked = known.withColumns(features), customers_at(days, as_of).withColumns(features)
    m = known.agg(F.min("label").alias("low"), F.max("label").alias("high"),
                  *[f(c).alias(f"{n}{c}") for c in features for n, f in (("mean", F.mean), ("sd", F.stddev_samp))]).first()
    if m["low"] == m["high"]:
        return asked.select("customer_id", "recency_days", "orders", F.lit(m["low"]).cast("double").alias("probability"))
    scaled = {c: (F.col(c) - m[f"mean{c}"]) / m[f"sd{c}"] if m[f"sd{c}"] else F.lit(0.0) for c in features}
    gather = VectorAssembler(inputCols=list(features), outputCol="features")
    # Spark halves the penalty
    model = LogisticRegression(regParam=0.01, standardization=False, maxIter=500, tol=1e-12).fit(
        gather.transform(known.withColumns(scaled)))
    return model.transform(gather.transform(asked.withColumns(scaled))).select(
        "customer_id", "recency_days", "orders", vector_to_array("probability")[1].alias("probability"))


def run_customer_reorder_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return reorder_probability(Sources(spark, source_dir).order_headers)


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
PRODUCT_ABC_CLASSES_SQL = """
WITH cur AS (SELECT * FROM order_lines
             QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1),
hdr AS (SELECT DISTINCT OrderId FROM order_headers WHERE OrderDate IS NOT NULL),
rev AS (SELECT c.ProductId AS product_id, CAST(SUM(c.Quantity * p.Price) AS DECIMAL(31,2)) AS revenue
        FROM cur c JOIN hdr h ON c.OrderId = h.OrderId JOIN products p ON c.ProductId = p.ProductId
        WHERE c.Quantity IS NOT NULL GROUP BY 1),
pos AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS position,
               greatest(coalesce(revenue, 0), 0) AS part FROM rev),
run AS (SELECT *, SUM(part) OVER (ORDER BY position) AS upto, SUM(part) OVER () AS total FROM pos)
SELECT product_id, revenue, position, CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END
         AS cumulative_share,
       CASE WHEN total > 0 AND upto - part < 0.80 * total THEN 'A'
            WHEN total > 0 AND upto - part < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM run"""
