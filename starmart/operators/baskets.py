"""Market-basket mining for sets of up to three products.

A basket is the set of distinct products of one order's current lines with a positive quantity. Larger
sets are built from smaller frequent ones only: products that are too rare are dropped before baskets
are joined to themselves, and only frequent pairs are extended to triples. Sets of four or more are
never formed, so baskets that many orders share cost no more than their pairs and triples.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.current import current_lines


# A task counts the pairs of its baskets in memory, so the number of tasks follows the number of items.
ITEMS_PER_TASK = 500_000


def basket_items(order_lines: DataFrame) -> DataFrame:
    """Distinct ``basket, item`` of all orders, written once; lines without an order form one basket."""
    lines = current_lines(order_lines).where(F.col("ProductId").isNotNull() & (F.col("Quantity") > 0))
    return lines.select(F.struct("OrderId").alias("basket"), F.col("ProductId").alias("item")).distinct().checkpoint()


def basket_count(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def frequent_items(items: DataFrame, min_orders: int) -> DataFrame:
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def _pairs_in_baskets(items: DataFrame, min_orders: int) -> DataFrame:
    """``basket, a, b`` with a < b, both frequent."""
    parts = max(1, math.ceil(items.count() / ITEMS_PER_TASK))
    kept = items.join(frequent_items(items, min_orders).select("item"), "item").repartition(parts, "basket")
    a, b = (kept.select("basket", F.col("item").alias(n)) for n in ("a", "b"))
    return a.join(b, "basket").where("a < b")


def frequent_pairs(items: DataFrame, min_orders: int) -> DataFrame:
    return _pairs_in_baskets(items, min_orders).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)


def frequent_triples(items: DataFrame, pairs: DataFrame, min_orders: int) -> DataFrame:
    """Triples all of whose pairs are frequent, counted over baskets."""
    held = _pairs_in_baskets(items, min_orders).join(pairs.select("a", "b"), ["a", "b"])
    further = held.select("basket", "a", F.col("b").alias("c"))
    last = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return held.join(further, ["basket", "a"]).where("b < c").join(last, ["b", "c"]).groupBy("a", "b", "c").agg(
        F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def frequent_itemsets(order_lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets of one to three items in at least ``min_support`` of baskets."""
    items = basket_items(order_lines)
    n = basket_count(items)
    least = max(1, math.ceil(min_support * n - 1e-9))
    pairs = frequent_pairs(items, least).checkpoint()
    sets = [df.select(F.array(*names).alias("items"), F.lit(len(names)).alias("size"), "orders") for df, names in (
        (frequent_items(items, least), ["item"]), (pairs, ["a", "b"]),
        (frequent_triples(items, pairs, least), ["a", "b", "c"]))]
    return sets[0].unionByName(sets[1]).unionByName(sets[2]).withColumn("support", F.col("orders") / F.lit(n))


def product_pairs(order_lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    return frequent_pairs(basket_items(order_lines), min_orders).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders")


def pair_rules(order_lines: DataFrame, min_orders: int = 5, min_confidence: float = 0.1) -> DataFrame:
    """Single-product rules with support, confidence and lift."""
    items = basket_items(order_lines)
    n = float(basket_count(items))
    pairs = frequent_pairs(items, min_orders).select("a", "b", "orders")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "orders"))
    single = frequent_items(items, min_orders)
    of = lambda name: single.select(F.col("item").alias(name), F.col("orders").alias(f"n_{name}"))
    confidence = F.col("orders") / F.col("n_a")
    return both.join(of("a"), "a").join(of("b"), "b").select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"), (F.col("orders") / F.lit(n)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_b") / F.lit(n))).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)
