"""Co-purchase reports: pairs, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.baskets import frequent_itemsets, pair_rules, product_pairs
from starmart.sources.tables import Sources


def run_market_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pairs(Sources(spark, source_dir).order_lines, min_orders=5)


def run_frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_itemsets(Sources(spark, source_dir).order_lines, min_support=0.001)


def run_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return pair_rules(Sources(spark, source_dir).order_lines, min_orders=5, min_confidence=0.1)


# Reference SQL (DuckDB dialect): exact counts by brute-force self-joins, used by the tests.
_BASKET_ITEMS = """
WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY OrderDetailId ORDER BY ExtractedAt DESC) = 1),
bi AS (SELECT DISTINCT OrderId, ProductId FROM cur WHERE ProductId IS NOT NULL AND Quantity > 0),
nb AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT OrderId FROM bi)),
p2 AS (SELECT a.ProductId AS x, b.ProductId AS y, COUNT(*) AS c
       FROM bi a JOIN bi b ON a.OrderId IS NOT DISTINCT FROM b.OrderId AND a.ProductId < b.ProductId
       GROUP BY 1, 2),
p1 AS (SELECT ProductId AS x, COUNT(*) AS c FROM bi GROUP BY 1)"""

MARKET_BASKET_PAIRS_SQL = _BASKET_ITEMS + """
SELECT x AS product_a, y AS product_b, c AS orders FROM p2 WHERE c >= 5"""

FREQUENT_ITEMSETS_SQL = _BASKET_ITEMS + """,
p3 AS (SELECT a.ProductId AS x, b.ProductId AS y, c.ProductId AS z, COUNT(*) AS c
       FROM bi a JOIN bi b ON a.OrderId IS NOT DISTINCT FROM b.OrderId AND a.ProductId < b.ProductId
       JOIN bi c ON c.OrderId IS NOT DISTINCT FROM b.OrderId AND b.ProductId < c.ProductId
       GROUP BY 1, 2, 3),
sets AS (SELECT [x] AS items, 1 AS size, c FROM p1 UNION ALL
         SELECT [x, y], 2, c FROM p2 UNION ALL SELECT [x, y, z], 3, c FROM p3)
SELECT items, size, c AS orders, c / nb.n AS support FROM sets, nb WHERE c >= ceil(0.001 * nb.n)"""

ASSOCIATION_RULES_SQL = _BASKET_ITEMS + """,
both_ways AS (SELECT x AS a, y AS b, c FROM p2 UNION ALL SELECT y, x, c FROM p2)
SELECT w.a AS antecedent, w.b AS consequent, w.c / nb.n AS support, w.c / pa.c AS confidence,
       (w.c / pa.c) / (pb.c / nb.n) AS lift
FROM both_ways w JOIN p1 pa ON pa.x = w.a JOIN p1 pb ON pb.x = w.b, nb
WHERE w.c >= 5 AND w.c / pa.c >= 0.1"""
