"""Sets of order ids as bitmaps, which merge without the rows they were made from.

Distinct counts of parts can't be added up: an order may be in several parts. The parts' bitmaps can be merged, and
the merged bits counted, exactly. A set is stored as blocks of 32,768 ids, so a large set is spread over many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_sets(rows: DataFrame, id_col: str, *labels: Column | str) -> DataFrame:
    """The set of ids under each combination of labels: the labels, ``block`` and ``ids``. Null ids don't count."""
    return rows.where(F.col(id_col).isNotNull()).groupBy(*labels, F.bitmap_bucket_number(F.col(id_col)).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col(id_col))).alias("ids"))


def set_sizes(sets: DataFrame, *labels: str) -> DataFrame:
    """How many distinct ids all the sets under the same labels hold together: the labels and ``size``."""
    merged = sets.groupBy(*labels, "block").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("part"))
    return merged.groupBy(*labels).agg(F.sum("part").alias("size"))
