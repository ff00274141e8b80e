"""Analytic reports over priced current order lines.

All reports start from ``priced_lines``: per line the latest extract, joined
to one header row per order and to its product, with ``revenue`` = Quantity x
Price in cents. Sums are exact decimals (``decimal(31,2)``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.labels import UNKNOWN_CATEGORY, age_band, iso_day, weekday_label
from starmart.operators.current import current_lines, priced_lines, unique_orders
from starmart.operators.hot_keys import written
from starmart.operators.keys import rank_within
from starmart.sources.tables import Sources

DEFAULT_AS_OF = dt.date(2025, 1, 1)
MONEY = "decimal(31,2)"


def _revenue() -> Column:
    return F.sum("revenue").cast(MONEY).alias("revenue")


def _orders() -> Column:
    return F.count_distinct("OrderId").cast("bigint").alias("orders")


def _lines() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("lines")


def _priced(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    s = Sources(spark, source_dir)
    return s, priced_lines(s.order_lines, s.order_headers, s.products)


def with_category_name(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Category name of the line's product; null or unknown ids get the default name."""
    cat = categories.select(F.col("CategoryId").alias("_cid"), F.col("CategoryName").alias("_cname"))
    return lines.join(cat, lines["CategoryId"] == cat["_cid"], "left").withColumn(
        "category_name", F.when(F.col("_cid").isNull(), F.lit(UNKNOWN_CATEGORY)).otherwise(F.col("_cname"))
    ).drop("_cid", "_cname")


def sales_by_employee_age_group(lines: DataFrame, employees: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    emp = employees.select(F.col("EmployeeId").alias("_eid"), "BirthDate")
    return (
        lines.join(emp, lines["EmployeeId"] == emp["_eid"], "left")
        .groupBy(age_band("BirthDate", as_of).alias("age_group"))
        .agg(_revenue(), _lines())
    )


def sales_by_category_month(lines: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        with_category_name(lines, categories)
        .groupBy("rok", "mesiac", "category_name")
        .agg(_revenue(), F.sum("Quantity").cast("bigint").alias("quantity"))
    )


def customer_country(customers: DataFrame) -> DataFrame:
    """One country per customer id: the smallest non-null Country among its rows."""
    return customers.groupBy("CustomerId").agg(F.min("Country").alias("country"))


def revenue_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        lines.join(written(customer_country(customers), "countries"), "CustomerId", "left")
        .groupBy("country")
        .agg(_revenue(), _orders(), F.count_distinct("CustomerId").cast("bigint").alias("customers"))
    )


def supplier_revenue(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    sup = suppliers.select(F.col("SupplierId").alias("_sid"), F.col("SupplierName").alias("supplier_name"))
    # Names are joined to sums: an aggregate that carries a string sorts its rows, and lines are many.
    sums = lines.groupBy(F.col("SupplierId").alias("supplier_id")).agg(
        _revenue(), F.sum("Quantity").cast("bigint").alias("units"))
    return (
        sums.join(sup, sums["supplier_id"] == sup["_sid"], "left")
        .groupBy("supplier_id")
        .agg(F.first("supplier_name", ignorenulls=True).alias("supplier_name"), _revenue(),
             F.sum("units").cast("bigint").alias("units"))
    )


def top_customers(lines: DataFrame, k: int = 20) -> DataFrame:
    ranking = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = (
        lines.where(F.col("CustomerId").isNotNull())
        .groupBy(F.col("CustomerId").alias("customer_id"))
        .agg(_revenue(), _orders())
        .orderBy(*ranking)
        .limit(k)
    )
    # At most k rows remain, so this window runs on a bounded input.
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("position"),
        "customer_id", "revenue", "orders",
    ).orderBy("position")


def weekday_sales(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(iso_day("OrderDate").cast("int").alias("iso_day"),
                      weekday_label("OrderDate", iso=True).alias("den_v_tyzdni"))
        .agg(_revenue(), _orders())
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("rok", "mesiac").agg(_revenue())


def monthly_revenue_yoy(lines: DataFrame) -> DataFrame:
    """Each month against the same month a year earlier (one row per month: a small table)."""
    months = monthly_revenue(lines)
    prev = months.select((F.col("rok") + 1).alias("rok"), "mesiac", F.col("revenue").alias("prev_year_revenue"))
    growth = F.when(
        F.col("prev_year_revenue") != 0,
        F.col("revenue").cast("double") / F.col("prev_year_revenue").cast("double") - 1,
    )
    return months.join(prev, ["rok", "mesiac"], "left").select(
        "rok", "mesiac", "revenue", "prev_year_revenue", growth.alias("growth")
    )


def cumulative_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Running revenue total over months; the monthly table is bounded by the calendar."""
    upto = Window.orderBy("rok", "mesiac").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_revenue(lines).withColumn(
        "cumulative_revenue", F.sum("revenue").over(upto).cast(MONEY)
    )


def product_share_in_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per product, its share of the category total and its rank in the category.

    Category totals are a grouped aggregate joined back, and ranks come from
    ``rank_within``, so no task holds a whole category.
    """
    per_product = (
        with_category_name(lines, categories)
        .groupBy(F.col("ProductId").alias("product_id"), "category_name")
        .agg(_revenue())
    )
    totals = per_product.groupBy(F.col("category_name").alias("_category")).agg(F.sum("revenue").alias("_total"))
    ranked = rank_within(per_product, "category_name", F.col("revenue").desc_nulls_last(), "_rank")
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return ranked.join(totals, F.col("category_name").eqNullSafe(F.col("_category"))).select(
        "product_id", "category_name", "revenue", share.alias("share"),
        F.when(F.col("revenue").isNotNull(), F.col("_rank")).cast("int").alias("rank_in_category"),
    )


def customer_rfm(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    last = F.max(F.to_date("OrderDate"))
    return (
        lines.where(F.col("CustomerId").isNotNull())
        .groupBy(F.col("CustomerId").alias("customer_id"))
        .agg(last.alias("last_order_date"), F.count_distinct("OrderId").cast("bigint").alias("frequency"),
             F.sum("revenue").cast(MONEY).alias("monetary"))
        .select("customer_id", "last_order_date",
                F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("int").alias("recency_days"),
                "frequency", "monetary")
    )


def customer_place(customers: DataFrame) -> DataFrame:
    """One (country, city) per customer id: the smallest by (Country, City), nulls last."""
    order_key = F.struct(F.col("Country").isNull(), F.col("Country"), F.col("City").isNull(), F.col("City"))
    place = F.min_by(F.struct("Country", "City"), order_key)
    return customers.groupBy("CustomerId").agg(place.alias("_p")).select(
        "CustomerId", F.col("_p.Country").alias("country"), F.col("_p.City").alias("city")
    )


def revenue_rollup_country_city(lines: DataFrame, customers: DataFrame) -> DataFrame:
    rolled = (
        lines.join(written(customer_place(customers), "places"), "CustomerId", "left")
        .rollup("country", "city")
        .agg(_revenue(), _lines(), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "country", "city", "revenue", "lines")


def monthly_sales_pivot(lines: DataFrame) -> DataFrame:
    """One row per year with a revenue column per month, by conditional aggregation in one pass."""
    months = [
        F.sum(F.when(F.col("mesiac") == m, F.col("revenue"))).cast(MONEY).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return lines.groupBy("rok").agg(*months, F.sum("revenue").cast(MONEY).alias("total"))


def employee_sales_rank(lines: DataFrame) -> DataFrame:
    per = (
        lines.where(F.col("EmployeeId").isNotNull())
        .groupBy("rok", F.col("EmployeeId").alias("employee_id"))
        .agg(_revenue(), _orders())
    )
    return rank_within(per, "rok", F.col("revenue").desc_nulls_last(), "rank_in_year").select(
        "rok", "employee_id", "revenue", "orders", "rank_in_year"
    )


def shipper_monthly_volume(lines: DataFrame, shippers: DataFrame) -> DataFrame:
    shp = shippers.select(F.col("ShipperId").alias("_shid"), F.col("ShipperName").alias("shipper_name"))
    return (
        lines.join(shp, lines["ShipperId"] == shp["_shid"], "left")
        .groupBy("rok", "mesiac", "shipper_name")
        .agg(_orders(), _lines(), _revenue())
    )


def average_order_value_by_month(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("rok", "mesiac").agg(_orders(), _revenue())
        .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))
    )


def order_size_distribution(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    sizes = current_lines(order_lines).groupBy("OrderId").agg(F.count(F.lit(1)).alias("_n"))
    orders = order_headers.select("OrderId").distinct()
    return (
        orders.join(sizes, "OrderId", "left")
        .groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_lines"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def sample_orders(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Lines of a Bernoulli sample of orders.

    Each order is kept independently with probability ``fraction``, decided
    by a seeded hash of its OrderId, so the sample is the same on every run and
    for every partitioning.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("OrderId")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return lines.where(u < fraction)


def sampled_revenue_estimate(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return (
        sample_orders(lines, fraction, seed)
        .groupBy("rok", "mesiac")
        .agg((F.sum("revenue").cast("double") / fraction).alias("est_revenue"))
    )


def run_sales_by_employee_age_group(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return sales_by_employee_age_group(lines, s.employees)


def run_sales_by_category_month(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return sales_by_category_month(lines, s.categories)


def run_revenue_by_country(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return revenue_by_country(lines, s.customers)


def run_supplier_revenue(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return supplier_revenue(lines, s.suppliers)


def run_top_customers(spark, source_dir):
    return top_customers(_priced(spark, source_dir)[1])


def run_weekday_sales(spark, source_dir):
    return weekday_sales(_priced(spark, source_dir)[1])


def run_monthly_revenue_yoy(spark, source_dir):
    return monthly_revenue_yoy(_priced(spark, source_dir)[1])


def run_cumulative_monthly_revenue(spark, source_dir):
    return cumulative_monthly_revenue(_priced(spark, source_dir)[1])


def run_product_share_in_category(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return product_share_in_category(lines, s.categories)


def run_customer_rfm(spark, source_dir):
    return customer_rfm(_priced(spark, source_dir)[1])


def run_revenue_rollup_country_city(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return revenue_rollup_country_city(lines, s.customers)


def run_monthly_sales_pivot(spark, source_dir):
    return monthly_sales_pivot(_priced(spark, source_dir)[1])


def run_employee_sales_rank(spark, source_dir):
    return employee_sales_rank(_priced(spark, source_dir)[1])


def run_shipper_monthly_volume(spark, source_dir):
    s, lines = _priced(spark, source_dir)
    return shipper_monthly_volume(lines, s.shippers)


def run_average_order_value_by_month(spark, source_dir):
    return average_order_value_by_month(_priced(spark, source_dir)[1])


def run_order_size_distribution(spark, source_dir):
    s = Sources(spark, source_dir)
    return order_size_distribution(s.order_lines, s.order_headers)


def run_sampled_revenue_estimate(spark, source_dir):
    return sampled_revenue_estimate(_priced(spark, source_dir)[1])


# Orders-only reports -------------------------------------------------------

def dated_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order with a non-null customer and order date."""
    return unique_orders(order_headers).where(
        F.col("CustomerId").isNotNull() & F.col("OrderDate").isNotNull()
    )


def customer_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Customers active per cohort month and months since the cohort started.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with very many orders contributes at most one row per month to
    the later joins.
    """
    active = dated_orders(order_headers).select(
        "CustomerId", F.trunc(F.to_date("OrderDate"), "month").alias("month")
    ).distinct()
    cohorts = active.groupBy("CustomerId").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (
        active.join(cohorts, "CustomerId")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "customers", "cohort_size")
    )


def customer_reorder_gaps(order_headers: DataFrame) -> DataFrame:
    days = dated_orders(order_headers).select("CustomerId", F.to_date("OrderDate").alias("d")).distinct()
    per = days.groupBy(F.col("CustomerId").alias("customer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_days"),
        F.min("d").alias("first_order_date"), F.max("d").alias("last_order_date"),
    )
    gap = F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1)
    return per.where(F.col("order_days") >= 2).withColumn("mean_gap_days", gap.cast("double"))


def extraction_lag_report(order_headers: DataFrame, late_after_days: int = 30) -> DataFrame:
    orders = unique_orders(order_headers).where(F.col("OrderDate").isNotNull())
    lag = F.timestamp_diff("SECOND", F.col("OrderDate"), F.col("ExtractedAt"))
    return (
        orders.select(F.year("OrderDate").alias("rok"), F.month("OrderDate").alias("mesiac"), lag.alias("lag"))
        .groupBy("rok", "mesiac")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if(F.col("lag") > late_after_days * 86400).cast("bigint").alias("late_orders"),
            F.floor(F.max("lag") / 86400).cast("bigint").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("orders"))
    )


def dormant_customers(order_headers: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF,
                      quiet_days: int = 365) -> DataFrame:
    known = customers.select(F.col("CustomerId").alias("_kid")).distinct()
    per = dated_orders(order_headers).groupBy(F.col("CustomerId").alias("customer_id")).agg(
        F.max(F.to_date("OrderDate")).alias("last_order_date"),
        F.count_distinct("OrderId").cast("bigint").alias("orders"),
    )
    return (
        per.where(F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")) > quiet_days)
        .join(known, F.col("customer_id") == F.col("_kid"), "left")
        .select("customer_id", "last_order_date", "orders", F.col("_kid").isNotNull().alias("known"))
    )


def run_customer_cohort_retention(spark, source_dir):
    return customer_cohort_retention(Sources(spark, source_dir).order_headers)


def run_customer_reorder_gaps(spark, source_dir):
    return customer_reorder_gaps(Sources(spark, source_dir).order_headers)


def run_extraction_lag_report(spark, source_dir):
    return extraction_lag_report(Sources(spark, source_dir).order_headers)


def run_dormant_customers(spark, source_dir):
    s = Sources(spark, source_dir)
    return dormant_customers(s.order_headers, s.customers)


# Reference SQL (DuckDB dialect) over the extracts registered as views, used by the tests.
PRICED_LINES_CTE = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1),
hdr AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY ExtractedAt) = 1),
lines AS (
  SELECT c.OrderDetailId, c.OrderId, c.ProductId, c.Quantity, h.CustomerId, h.EmployeeId, h.ShipperId,
         h.OrderDate, p.Price, p.CategoryId, p.SupplierId, c.Quantity * p.Price AS revenue,
         CAST(year(h.OrderDate) AS INTEGER) AS rok, CAST(month(h.OrderDate) AS INTEGER) AS mesiac
  FROM cur c JOIN hdr h ON c.OrderId = h.OrderId JOIN products p ON c.ProductId = p.ProductId
  WHERE c.Quantity IS NOT NULL AND h.OrderDate IS NOT NULL)
"""

SALES_BY_CATEGORY_MONTH_SQL = PRICED_LINES_CTE + """
SELECT rok, mesiac, CASE WHEN c.CategoryId IS NULL THEN 'Neznáma kategória' ELSE c.CategoryName END AS category_name,
       CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, CAST(SUM(Quantity) AS BIGINT) AS quantity
FROM lines l LEFT JOIN categories c ON l.CategoryId = c.CategoryId GROUP BY 1, 2, 3"""

REVENUE_BY_COUNTRY_SQL = PRICED_LINES_CTE + """
, cc AS (SELECT CustomerId, min(Country) AS country FROM customers GROUP BY CustomerId)
SELECT cc.country, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, COUNT(DISTINCT l.OrderId) AS orders,
       COUNT(DISTINCT l.CustomerId) AS customers
FROM lines l LEFT JOIN cc ON l.CustomerId = cc.CustomerId GROUP BY 1"""

SUPPLIER_REVENUE_SQL = PRICED_LINES_CTE + """
SELECT l.SupplierId AS supplier_id, any_value(s.SupplierName) AS supplier_name,
       CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, CAST(SUM(Quantity) AS BIGINT) AS units
FROM lines l LEFT JOIN suppliers s ON l.SupplierId = s.SupplierId GROUP BY 1"""

TOP_CUSTOMERS_SQL = PRICED_LINES_CTE + """
, per AS (SELECT CustomerId AS customer_id, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue,
                 COUNT(DISTINCT OrderId) AS orders FROM lines WHERE CustomerId IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, revenue, orders
FROM per ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 20"""

WEEKDAY_SALES_SQL = PRICED_LINES_CTE + """
SELECT CAST(isodow(OrderDate) AS INTEGER) AS iso_day,
       CASE isodow(OrderDate) WHEN 1 THEN 'Pondelok' WHEN 2 THEN 'Utorok' WHEN 3 THEN 'Streda'
            WHEN 4 THEN 'Štvrtok' WHEN 5 THEN 'Piatok' WHEN 6 THEN 'Sobota' WHEN 7 THEN 'Nedeľa' END AS den_v_tyzdni,
       CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, COUNT(DISTINCT OrderId) AS orders
FROM lines GROUP BY 1, 2"""

_MONTHS = PRICED_LINES_CTE + """
, m AS (SELECT rok, mesiac, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue FROM lines GROUP BY 1, 2)"""

MONTHLY_REVENUE_YOY_SQL = _MONTHS + """
SELECT m.rok, m.mesiac, m.revenue, p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM m LEFT JOIN m p ON p.rok = m.rok - 1 AND p.mesiac = m.mesiac"""

CUMULATIVE_MONTHLY_REVENUE_SQL = _MONTHS + """
SELECT rok, mesiac, revenue,
       CAST(SUM(revenue) OVER (ORDER BY rok, mesiac ROWS UNBOUNDED PRECEDING) AS DECIMAL(31,2)) AS cumulative_revenue
FROM m"""

PRODUCT_SHARE_IN_CATEGORY_SQL = PRICED_LINES_CTE + """
, per AS (
  SELECT l.ProductId AS product_id,
         CASE WHEN c.CategoryId IS NULL THEN 'Neznáma kategória' ELSE c.CategoryName END AS category_name,
         CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue
  FROM lines l LEFT JOIN categories c ON l.CategoryId = c.CategoryId GROUP BY 1, 2)
SELECT product_id, category_name, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY category_name) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY category_name) AS DOUBLE) END AS share,
       CASE WHEN revenue IS NOT NULL THEN CAST(rank() OVER (PARTITION BY category_name ORDER BY revenue DESC NULLS LAST) AS INTEGER) END
         AS rank_in_category
FROM per"""

CUSTOMER_RFM_SQL = PRICED_LINES_CTE + """
SELECT CustomerId AS customer_id, max(CAST(OrderDate AS DATE)) AS last_order_date,
       CAST(DATE '2025-01-01' - max(CAST(OrderDate AS DATE)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT OrderId) AS frequency, CAST(SUM(revenue) AS DECIMAL(31,2)) AS monetary
FROM lines WHERE CustomerId IS NOT NULL GROUP BY 1"""

REVENUE_ROLLUP_COUNTRY_CITY_SQL = PRICED_LINES_CTE + """
, place AS (
  SELECT CustomerId, Country AS country, City AS city FROM customers
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY Country NULLS LAST, City NULLS LAST) = 1)
SELECT CAST(CASE grouping(country, city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       country, city, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue, COUNT(*) AS lines
FROM lines l LEFT JOIN place p ON l.CustomerId = p.CustomerId
GROUP BY ROLLUP (country, city)"""

MONTHLY_SALES_PIVOT_SQL = PRICED_LINES_CTE + "\nSELECT rok, " + ", ".join(
    f"CAST(SUM(CASE WHEN mesiac = {m} THEN revenue END) AS DECIMAL(31,2)) AS m{m:02d}" for m in range(1, 13)
) + ", CAST(SUM(revenue) AS DECIMAL(31,2)) AS total FROM lines GROUP BY rok"

EMPLOYEE_SALES_RANK_SQL = PRICED_LINES_CTE + """
, per AS (SELECT rok, EmployeeId AS employee_id, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue,
                 COUNT(DISTINCT OrderId) AS orders FROM lines WHERE EmployeeId IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY rok ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_in_year FROM per"""

SHIPPER_MONTHLY_VOLUME_SQL = PRICED_LINES_CTE + """
SELECT rok, mesiac, s.ShipperName AS shipper_name, COUNT(DISTINCT OrderId) AS orders, COUNT(*) AS lines,
       CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue
FROM lines l LEFT JOIN shippers s ON l.ShipperId = s.ShipperId GROUP BY 1, 2, 3"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = PRICED_LINES_CTE + """
SELECT rok, mesiac, COUNT(DISTINCT OrderId) AS orders, CAST(SUM(revenue) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT OrderId) AS avg_order_value
FROM lines GROUP BY 1, 2"""

ORDER_SIZE_DISTRIBUTION_SQL = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1),
sizes AS (SELECT o.OrderId, COUNT(c.OrderDetailId) AS n
          FROM (SELECT DISTINCT OrderId FROM order_headers) o LEFT JOIN cur c ON c.OrderId = o.OrderId GROUP BY 1)
SELECT CAST(n AS INTEGER) AS n_lines, COUNT(*) AS orders FROM sizes GROUP BY 1"""

_DATED_ORDERS = """
WITH o AS (
  SELECT * FROM order_headers WHERE CustomerId IS NOT NULL AND OrderDate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY ExtractedAt) = 1)"""

CUSTOMER_COHORT_RETENTION_SQL = _DATED_ORDERS + """
, a AS (SELECT DISTINCT CustomerId, date_trunc('month', CAST(OrderDate AS DATE)) AS month FROM o),
c AS (SELECT CustomerId, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c ON a.CustomerId = c.CustomerId JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2"""

CUSTOMER_REORDER_GAPS_SQL = _DATED_ORDERS + """
, d AS (SELECT DISTINCT CustomerId, CAST(OrderDate AS DATE) AS d FROM o)
SELECT CustomerId AS customer_id, COUNT(*) AS order_days, min(d) AS first_order_date, max(d) AS last_order_date,
       CAST(max(d) - min(d) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days
FROM d GROUP BY 1 HAVING COUNT(*) >= 2"""

EXTRACTION_LAG_REPORT_SQL = """
WITH o AS (
  SELECT *, date_diff('second', OrderDate, ExtractedAt) AS lag FROM order_headers WHERE OrderDate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY ExtractedAt) = 1)
SELECT CAST(year(OrderDate) AS INTEGER) AS rok, CAST(month(OrderDate) AS INTEGER) AS mesiac, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE lag > 2592000) AS late_orders, CAST(floor(max(lag) / 86400) AS BIGINT) AS max_lag_days,
       CAST(COUNT(*) FILTER (WHERE lag > 2592000) AS DOUBLE) / COUNT(*) AS late_share
FROM o GROUP BY 1, 2"""

DORMANT_CUSTOMERS_SQL = _DATED_ORDERS + """
SELECT CustomerId AS customer_id, max(CAST(OrderDate AS DATE)) AS last_order_date, COUNT(DISTINCT OrderId) AS orders,
       CustomerId IN (SELECT CustomerId FROM customers) AS known
FROM o GROUP BY 1 HAVING DATE '2025-01-01' - max(CAST(OrderDate AS DATE)) > 365"""
