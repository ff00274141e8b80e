"""Price and revenue arithmetic with exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_units(price: Column | str) -> Column:
    """Round a price to whole units, halves up (19.50 gives 20)."""
    p = F.col(price) if isinstance(price, str) else price
    return p.cast("decimal(10,0)")


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity times price; null when either side is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p
