"""Current order lines: one row per line, the latest extract winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import line_total

LINE_COLUMNS = ["OrderDetailId", "OrderId", "ProductId", "Quantity", "ExtractedAt"]


def latest_by_key(df: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """Per ``key`` the row with the greatest ``order_col``.

    Rows sharing the key and ``order_col`` are copies, so any of them may
    win. ``max_by`` is an aggregate, so copies and older versions are reduced
    map-side before the shuffle on the key. When every column has a
    fixed-width type each column gets its own ``max_by``, which Spark runs as
    a hash aggregate without sorting; otherwise the row is packed into one
    struct (a sort-based aggregate).
    """
    others = [c for c in columns if c != key]
    types = dict(df.dtypes)
    fixed = all(types[c] in _FIXED_WIDTH or _small_decimal(types[c]) for c in others)
    if fixed:
        picks = [
            (F.max(c) if c == order_col else F.max_by(F.col(c), F.col(order_col))).alias(c) for c in others
        ]
        return df.groupBy(key).agg(*picks).select(key, *others)
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_latest")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


_FIXED_WIDTH = {"bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "date",
                "timestamp", "timestamp_ntz"}


def _small_decimal(type_name: str) -> bool:
    if not type_name.startswith("decimal("):
        return False
    return int(type_name[8:].split(",")[0]) <= 18


def current_lines(order_lines: DataFrame) -> DataFrame:
    """One row per OrderDetailId: the row with the greatest ExtractedAt."""
    return latest_by_key(order_lines, "OrderDetailId", "ExtractedAt", LINE_COLUMNS)


def unique_orders(order_headers: DataFrame) -> DataFrame:
    """One row per OrderId; rows sharing an OrderId are copies of one order."""
    return order_headers.dropDuplicates(["OrderId"])


def priced_lines(order_lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines with their order and product, priced with cents.

    Lines without a matching order or product, with a null Quantity or with a
    null OrderDate are left out; zero and negative quantities stay.
    ``revenue`` is Quantity times the source Price (null if Price is null).
    """
    hdr = unique_orders(order_headers).select(
        "OrderId", "CustomerId", "EmployeeId", "ShipperId", "OrderDate"
    ).where(F.col("OrderDate").isNotNull())
    prod = products.select("ProductId", "Price", "CategoryId", "SupplierId")
    return (
        current_lines(order_lines)
        .where(F.col("Quantity").isNotNull())
        .join(hdr, "OrderId")
        .join(prod, "ProductId")
        .withColumn("revenue", line_total("Quantity", "Price"))
        .withColumn("rok", F.year("OrderDate"))
        .withColumn("mesiac", F.month("OrderDate"))
    )
