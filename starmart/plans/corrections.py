"""What later knowledge changes: credits for corrected prices, and revenue restated as lines arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import line_total
from starmart.operators.current import current_lines, unique_orders
from starmart.operators.history import split_batch
from starmart.operators.hot_keys import written
from starmart.operators.two_times import notices_by_key, value_as_known
from starmart.sources.tables import Sources

START = dt.date(1900, 1, 1)
BACKDATED_DAYS = 30


def price_notices(products: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Price notices from the product extracts: known from their batch on, and for odd ids valid from 30 days earlier.

    The extracts don't say from when a price should have held, so this rule stands in for the notices' own dates.
    Products with different rows in one batch are left out of it.
    """
    rows = products.withColumn("BatchDate", F.lit(START)).unionByName(product_updates)
    accepted, _ = split_batch(rows, "ProductId")
    backdated = (F.col("ProductId") % 2 != 0) & (F.col("BatchDate") > F.lit(START))
    return accepted.select(
        "ProductId", "Price", F.col("BatchDate").alias("known_from"),
        F.when(backdated, F.date_sub("BatchDate", BACKDATED_DAYS)).otherwise(F.col("BatchDate")).alias("valid_from"))


def price_correction_credits(order_lines: DataFrame, order_headers: DataFrame, notices: DataFrame,
                             as_of: dt.date) -> DataFrame:
    """Per customer: what was charged by the prices known on the order date, and what is right as known on ``as_of``.

    Lines are summed by customer, product and day before prices are looked up, and the notices are read from files, so that
    a frequent product can be split over several tasks.
    """
    orders = unique_orders(order_headers).where("OrderDate IS NOT NULL AND CustomerId IS NOT NULL").select(
        "OrderId", "CustomerId", F.to_date("OrderDate").alias("day"))
    bought = current_lines(order_lines).where("Quantity IS NOT NULL").join(orders, "OrderId").groupBy(
        "CustomerId", "ProductId", "day").agg(F.sum("Quantity").alias("units"))
    by_product = written(notices_by_key(notices, "ProductId", "Price"), "price_notices")
    priced = bought.join(by_product, "ProductId").select(
        F.col("CustomerId").alias("customer_id"), "units",
        value_as_known("notices", F.col("day"), F.col("day")).alias("old"),
        value_as_known("notices", F.col("day"), F.lit(as_of)).alias("new"))
    total = lambda price: F.sum(line_total("units", price)).cast("decimal(31,2)")
    sums = priced.where("old != new").groupBy("customer_id").agg(total("old").alias("charged"), total("new").alias("corrected"))
    return sums.withColumn("credit", (F.col("charged") - F.col("corrected")).cast("decimal(31,2)"))


def revenue_restatement(order_lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each order month as it was known at the end of every month.

    A version of a line counts from the month in which both it and its order are known until the month of the next
    version. Each is entered once as it starts and once, negated, as it ends; running totals over these few monthly sums give
    every state, so no line is repeated for the months in which it stays the same.
    """
    month = lambda c: F.trunc(c, "month")
    lines = order_lines.withColumn("from_month", month("ExtractedAt")).groupBy("OrderDetailId", "from_month").agg(
        *[F.max_by(c, "ExtractedAt").alias(c) for c in ("OrderId", "ProductId", "Quantity")])
    lines = lines.withColumn("next_month", F.lead("from_month").over(Window.partitionBy("OrderDetailId").orderBy("from_month")))
    orders = order_headers.where("OrderDate IS NOT NULL").groupBy("OrderId").agg(
        month(F.min("OrderDate")).alias("order_month"), month(F.min("ExtractedAt")).alias("order_known"))
    prices = written(products.select("ProductId", "Price"), "prices")
    known = lines.where("Quantity IS NOT NULL").join(written(orders, "order_months"), "OrderId").join(prices, "ProductId").select(
        "order_month", F.greatest("from_month", "order_known").alias("start"), F.col("next_month").alias("end"),
        line_total("Quantity", "Price").alias("revenue")).where("end IS NULL OR start < end")
    entry = lambda at, sign: F.struct(F.col(at).alias("known_month"), F.lit(sign).alias("sign"))
    monthly = known.select("order_month", "revenue", F.explode(F.array(entry("start", 1), entry("end", -1))).alias("e")).where(
        "e.known_month IS NOT NULL").groupBy("order_month", "e.known_month").agg(
        F.sum("e.sign").alias("lines"), F.sum(F.when(F.col("revenue").isNotNull(), F.col("e.sign"))).alias("priced"),
        F.sum(F.col("revenue") * F.col("e.sign")).alias("revenue"))

    received = order_lines.select("ExtractedAt").union(order_headers.select("ExtractedAt"))
    last = F.lit(received.agg(month(F.max("ExtractedAt"))).first()[0]).cast("date")
    step = F.expr("interval 1 month")
    # one row per pair of months
    states = monthly.groupBy("order_month").agg(F.min("known_month").alias("first")).select(
        "order_month", F.explode(F.sequence("first", last, step)).alias("known_month"))
    by_month = Window.partitionBy("order_month").orderBy("known_month")
    so_far = lambda c: F.coalesce(F.sum(c).over(by_month), F.lit(0))
    states = states.join(monthly, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", so_far("lines").alias("lines"),
        F.when(so_far("priced") > 0, so_far("revenue")).cast("decimal(31,2)").alias("revenue"))
    amount = F.coalesce("revenue", F.lit(0))
    return states.withColumn("change", (amount - F.lag(amount).over(by_month)).cast("decimal(31,2)"))


def run_price_correction_credits(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    s = Sources(spark, source_dir)
    return price_correction_credits(s.order_lines, s.order_headers, price_notices(s.products, s.product_updates), as_of)


def run_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return revenue_restatement(s.order_lines, s.order_headers, s.products)


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
PRICE_CORRECTION_CREDITS_SQL = """
WITH rows AS (SELECT DISTINCT *, DATE '1900-01-01' AS BatchDate FROM products UNION SELECT * FROM product_updates),
notices AS (
  SELECT ProductId, Price, BatchDate AS known,
         CASE WHEN ProductId % 2 <> 0 AND year(BatchDate) > 1900 THEN BatchDate - 30 ELSE BatchDate END AS valid
  FROM rows QUALIFY count(*) OVER (PARTITION BY ProductId, BatchDate) = 1),
lines AS (
  SELECT l.OrderDetailId, l.ProductId, l.Quantity, h.CustomerId, CAST(h.OrderDate AS DATE) AS day
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1) l
  JOIN (SELECT DISTINCT OrderId, CustomerId, OrderDate FROM order_headers) h ON l.OrderId = h.OrderId),
old AS (SELECT l.*, n.Price AS old FROM lines l JOIN notices n ON n.ProductId = l.ProductId AND valid <= day AND known <= day
        QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY known DESC) = 1),
both_prices AS (
  SELECT o.*, n.Price AS new FROM old o JOIN notices n ON n.ProductId = o.ProductId AND valid <= day AND known <= DATE '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY known DESC) = 1)
SELECT CustomerId AS customer_id, sum(Quantity * old) AS charged, sum(Quantity * new) AS corrected,
       sum(Quantity * old) - sum(Quantity * new) AS credit
FROM both_prices WHERE Quantity IS NOT NULL AND CustomerId IS NOT NULL AND old <> new GROUP BY 1"""

REVENUE_RESTATEMENT_SQL = """
WITH received AS (SELECT ExtractedAt FROM order_lines UNION ALL SELECT ExtractedAt FROM order_headers),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ExtractedAt)), date_trunc('month', max(ExtractedAt)),
                                              INTERVAL 1 MONTH)) AS DATE) AS m FROM received),
known AS (SELECT m, l.* FROM months JOIN order_lines l ON l.ExtractedAt < m + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY m, OrderDetailId ORDER BY ExtractedAt DESC) = 1),
orders AS (SELECT OrderId, OrderDate, min(ExtractedAt) AS arrived FROM order_headers GROUP BY ALL),
sums AS (SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS o, m, count(*) AS n, sum(Quantity * Price) AS r
         FROM known k JOIN orders h ON k.OrderId = h.OrderId AND h.arrived < m + INTERVAL 1 MONTH
         JOIN products p ON p.ProductId = k.ProductId
         WHERE Quantity IS NOT NULL AND OrderDate IS NOT NULL GROUP BY ALL),
spine AS (SELECT o, months.m FROM (SELECT o, min(m) AS first FROM sums GROUP BY o) f JOIN months ON months.m >= first)
SELECT o AS order_month, m AS known_month, coalesce(n, 0) AS lines, r AS revenue,
       coalesce(r, 0) - lag(coalesce(r, 0)) OVER (PARTITION BY o ORDER BY m) AS change
FROM spine LEFT JOIN sums USING (o, m)"""
