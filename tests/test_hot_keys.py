"""Joins on a key that most rows share are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from starmart.operators.facts import matched_lines
from starmart.operators.history import versions_as_of
from starmart.operators.hot_keys import frequent_keys, join_split
from starmart.plans.sales import revenue_by_country

SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


@pytest.fixture
def no_broadcasts(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_frequent_product_is_priced_by_several_tasks(spark, no_broadcasts):
    # made up: nine in ten rows are of product 7
    rows = spark.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 500).alias("ProductId"), "id",
        F.expr("date'2024-01-01' + cast(id % 300 as int)").alias("day"))
    versions = spark.range(500).selectExpr(
        "id productsId", "explode(array(date'2024-01-01', date'2024-06-01')) valid_from").selectExpr(
        "*", "if(month(valid_from) = 1, date'2024-06-01', null) valid_to", "month(valid_from) price")
    priced = versions_as_of(rows, versions, F.col("ProductId"), F.col("day"))
    found = priced.collect()
    assert len(found) == 200_000
    assert all(r.price == (6 if r.day.month >= 6 else 1) for r in found)
    assert "skew=true" in priced._jdf.queryExecution().executedPlan().toString()


def test_frequent_product_and_its_sum_are_split(spark, no_broadcasts):
    # made up: nine in ten lines are of product 7
    lines = spark.range(0, 20_000, 1, 4).selectExpr(
        "id OrderDetailId", "id % 900 OrderId", "if(id % 10 > 0, 7, id % 50) ProductId", "1 Quantity")
    orders = spark.range(900).selectExpr("id OrderId", "1L CustomerId", "1L EmployeeId", "1L ShipperId", "current_date() order_date")
    products = spark.range(50).selectExpr("id productsId", "cast(id as decimal(10,0)) price")
    assert frequent_keys(lines, "ProductId", 1000) == [7]
    split = matched_lines(lines, orders, products, min_rows=1000)
    plain = matched_lines(lines, orders, products)
    assert sorted(split.collect()) == sorted(plain.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spread = split.where("product_id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 3 and max(r["count"] for r in spread) < 9_000
    none = join_split(lines, products.withColumnRenamed("productsId", "ProductId"), "ProductId", "OrderId", [])
    assert none.count() == 20_000


def test_frequent_customer_is_placed_by_several_tasks(spark, no_broadcasts):
    # made up: nine in ten lines are of customer 3
    lines = spark.range(0, 200_000, 1, 16).selectExpr(
        "id OrderId", "if(id % 10 > 0, 3, id % 500) CustomerId", "cast(1 as decimal(31,2)) revenue")
    customers = spark.range(500).selectExpr("id CustomerId", "if(id = 3, 'Norway', 'Chile') Country")
    found = revenue_by_country(lines, customers)
    assert {r["country"]: r["revenue"] for r in found.collect()} == {"Norway": 180_000, "Chile": 20_000}
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
