"""Checks of data as it arrives: keys sent before, references to missing rows, and how columns drift month by month.

Each keeps what it has seen under ``root``, so that the next run reads only what has come since. Without a root, a run starts
from nothing in the scratch folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.growing_profile import GrowingProfile
from starmart.operators.key_index import KeyIndex
from starmart.operators.keys import union_all
from starmart.operators.open_references import OpenReferences
from starmart.sources.store import scratch_dir
from starmart.sources.tables import SOURCE_SCHEMAS, Sources

KEYS = {"order_headers": "OrderId", "order_lines": "OrderDetailId"}
# (child table, referring column, parent table)
REFERENCES = (("order_headers", "CustomerId", "customers"), ("order_headers", "EmployeeId", "employees"),
              ("order_lines", "ProductId", "products"), ("order_lines", "OrderId", "order_headers"))
UPDATES = {"customers": "customer_updates", "employees": "employee_updates", "products": "product_updates"}
BEFORE_ALL = dt.date(1900, 1, 1)


def run_daily_key_check(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per table and day of extraction: how many keys are new, sent again or changed."""
    s, root, found = Sources(spark, source_dir), root or scratch_dir(spark, "key_index"), []
    for table, key in KEYS.items():
        index = KeyIndex(spark, f"{root}/{table}", SOURCE_SCHEMAS[table], key)
        index.check(s.table(table))
        found.append(index.counts().select(F.lit(table).alias("table_name"), "*"))
    return union_all(found)


def run_growing_table_profile(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Nulls, distinct values and median of every column of the order tables, as they stood after each month."""
    s, root, found = Sources(spark, source_dir), root or scratch_dir(spark, "growing_profile"), []
    for table in KEYS:
        profile = GrowingProfile(spark, f"{root}/{table}")
        profile.extend(s.table(table))
        found.append(profile.report(s.table(table)).select(F.lit(table).alias("table_name"), "*"))
    return union_all(found)


def arrivals(s: Sources) -> tuple[DataFrame, DataFrame]:
    """(parents, children) of all references with the time at which each row arrived."""
    parents, children = [], []
    for child, column, parent in REFERENCES:
        name = F.lit(f"{child}.{column}").alias("relationship")
        rows, missing = s.table(child), F.col(column).alias("missing_id")
        children.append(rows.select(name, F.col(KEYS[child]).alias("child_key"), missing, F.col("ExtractedAt").alias("at")))
        if parent in UPDATES:
            at = F.lit(BEFORE_ALL).cast("timestamp_ntz").alias("at")
            parents.append(s.table(parent).select(name, missing, at))
            parents.append(s.table(UPDATES[parent]).select(name, missing, F.col("BatchDate").cast("timestamp_ntz").alias("at")))
        else:
            parents.append(s.table(parent).select(name, missing, F.col("ExtractedAt").alias("at")))
    return union_all(parents), union_all(children)


def run_open_references(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Orders and lines that came before a row they refer to, applied year by year; years applied before are skipped."""
    parents, children = arrivals(Sources(spark, source_dir))
    open_references = OpenReferences(spark, root or scratch_dir(spark, "open_references"))
    years = parents.select(F.year("at").alias("year")).union(children.select(F.year("at"))).distinct().dropna()
    for year in sorted(r["year"] for r in years.collect()):
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
        within = (F.col("at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("at") < F.lit(end).cast("timestamp_ntz"))
        open_references.apply(str(year), parents.where(within), children.where(within))
    return open_references.references()


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
_JUDGED = """
SELECT '{table}' AS table_name, CAST(ExtractedAt AS DATE) AS extract_date, row_number() OVER w = 1 AS is_new,
       lag(row({others})) OVER w IS NOT DISTINCT FROM row({others}) AS same
FROM {table} WINDOW w AS (PARTITION BY {key} ORDER BY ExtractedAt)"""

DAILY_KEY_CHECK_SQL = "WITH judged AS (" + _JUDGED.format(
    table="order_headers", key="OrderId", others="CustomerId, EmployeeId, OrderDate, ShipperId",
) + " UNION ALL " + _JUDGED.format(table="order_lines", key="OrderDetailId", others="OrderId, ProductId, Quantity") + """)
SELECT table_name, extract_date, count(*) AS received_rows, count(*) FILTER (is_new) AS new_keys,
       count(*) FILTER (NOT is_new AND same) AS repeated_rows, count(*) FILTER (NOT is_new AND NOT same) AS changed_rows
FROM judged GROUP BY ALL"""

OPEN_REFERENCES_SQL = """
WITH parents AS (
  SELECT 'order_headers.CustomerId' AS relationship, CustomerId AS id, TIMESTAMP '1900-01-01' AS moment FROM customers
  UNION ALL SELECT 'order_headers.CustomerId', CustomerId, BatchDate FROM customer_updates
  UNION ALL SELECT 'order_headers.EmployeeId', EmployeeId, TIMESTAMP '1900-01-01' FROM employees
  UNION ALL SELECT 'order_headers.EmployeeId', EmployeeId, BatchDate FROM employee_updates
  UNION ALL SELECT 'order_lines.ProductId', ProductId, TIMESTAMP '1900-01-01' FROM products
  UNION ALL SELECT 'order_lines.ProductId', ProductId, BatchDate FROM product_updates
  UNION ALL SELECT 'order_lines.OrderId', OrderId, ExtractedAt FROM order_headers),
children AS (
  SELECT 'order_headers.CustomerId' AS relationship, OrderId AS child_key, CustomerId AS id, ExtractedAt AS moment FROM order_headers
  UNION ALL SELECT 'order_headers.EmployeeId', OrderId, EmployeeId, ExtractedAt FROM order_headers
  UNION ALL SELECT 'order_lines.ProductId', OrderDetailId, ProductId, ExtractedAt FROM order_lines
  UNION ALL SELECT 'order_lines.OrderId', OrderDetailId, OrderId, ExtractedAt FROM order_lines),
p AS (SELECT relationship, id, min(moment) AS moment FROM parents GROUP BY ALL),
c AS (SELECT relationship, child_key, id, min(moment) AS moment FROM children WHERE id IS NOT NULL GROUP BY ALL)
SELECT c.relationship, c.child_key, c.id AS missing_id, c.moment AS opened_at, p.moment AS closed_at
FROM c LEFT JOIN p USING (relationship, id) WHERE p.moment IS NULL OR p.moment > c.moment"""
