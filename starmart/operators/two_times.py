"""Values with two time axes: from when a value holds, and from when it is known.

A notice may correct the past: it holds from a day before it was known. "The price on day x as known on day y" is the latest
notice known by y among those that hold by x.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def notices_by_key(notices: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with its ``notices``, latest first, from rows with the columns known_from and valid_from.

    A key has one notice for each ``known_from`` at most, so the list is as long as the number of batches that named the key.
    """
    notice = F.struct("known_from", "valid_from", F.col(value).alias("value"))
    return notices.groupBy(key).agg(F.sort_array(F.collect_list(notice), asc=False).alias("notices"))


def value_as_known(notices: Column | str, on: Column, by: Column) -> Column:
    """The value that holds on day ``on`` as known on day ``by``; null if none was known."""
    fits = F.filter(notices, lambda n: (n["valid_from"] <= on) & (n["known_from"] <= by))
    return F.get(fits, F.lit(0))["value"]
