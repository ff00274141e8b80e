"""How the base of active customers changes from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.tables import Sources

WINDOW_DAYS = 90


def active_customer_trend(order_headers: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per calendar day: customers who ordered in the last ``window_days`` days, and who joined, returned or lapsed.

    An order keeps its customer active for ``window_days`` days. Only orders at either end of an active spell change the
    count, so each spell gives one row as it starts and one as it ends, and the counts are running totals over the days. No
    customer is repeated for the days in which they stay active. Repeated orders count once; those without a
    customer or date don't count.
    """
    if window_days < 1:
        raise ValueError("window_days must be 1 or more")
    ordered = order_headers.where("CustomerId IS NOT NULL AND OrderDate IS NOT NULL").select(
        "CustomerId", F.to_date("OrderDate").alias("day")).distinct()
    by_customer = Window.partitionBy("CustomerId").orderBy("day")
    around = ordered.withColumns({"before": F.lag("day").over(by_customer), "after": F.lead("day").over(by_customer)})
    ends = F.date_add("day", window_days)
    change = lambda when, day, kind: F.when(when, F.struct(day.alias("day"), F.lit(kind).alias("kind")))
    changes = around.select(F.explode(F.array(
        change(F.col("before").isNull(), F.col("day"), "joined"),
        change(F.datediff("day", "before") > window_days, F.col("day"), "returned"),
        change(F.col("after").isNull() | (F.datediff("after", "day") > window_days), ends, "lapsed"))).alias("c")).where(
        "c IS NOT NULL")
    count = lambda kind: F.count_if(F.col("c.kind") == kind).alias(kind)
    daily = changes.groupBy("c.day").agg(count("joined"), count("returned"), count("lapsed"))
    days = ordered.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    none = F.lit(0).cast("long")
    filled = days.join(daily, "day", "left").select(
        "day", *[F.coalesce(c, none).alias(c) for c in ("joined", "returned", "lapsed")])
    # one row per calendar day
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.sum(F.col("joined") + F.col("returned") - F.col("lapsed")).over(so_far)
    return filled.select("day", active.alias("active_customers"), "joined", "returned", "lapsed")


def run_active_customer_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_customer_trend(Sources(spark, source_dir).order_headers)


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
ACTIVE_CUSTOMER_TREND_SQL = """
WITH ordered AS (SELECT DISTINCT CustomerId AS c, CAST(OrderDate AS DATE) AS d FROM order_headers
                 WHERE CustomerId IS NOT NULL AND OrderDate IS NOT NULL),
active AS (SELECT DISTINCT c, d + CAST(k AS INTEGER) AS day FROM ordered, range(90) r(k)),
firsts AS (SELECT c, min(d) AS first FROM ordered GROUP BY c),
today AS (SELECT a.day, count(*) AS n, count(*) FILTER (a.day = f.first) AS joined,
                 count(*) FILTER (a.day > f.first AND p.c IS NULL) AS returned, count(p.c) AS stayed
          FROM active a JOIN firsts f ON a.c = f.c LEFT JOIN active p ON p.c = a.c AND p.day = a.day - 1 GROUP BY a.day),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM ordered)
SELECT s.day, coalesce(t.n, 0) AS active_customers, coalesce(t.joined, 0) AS joined, coalesce(t.returned, 0) AS returned,
       coalesce(y.n, 0) - coalesce(t.stayed, 0) AS lapsed
FROM days s LEFT JOIN today t ON t.day = s.day LEFT JOIN today y ON y.day = s.day - 1"""
