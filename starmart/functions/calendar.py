"""Calendar attributes of a date, as stored in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.labels import season_label, weekday_label


def calendar_columns(date: Column | str) -> list[Column]:
    """den, mesiac, rok, sezona and den_v_tyzdni (as-written weekday shift) of a date column."""
    d = F.col(date) if isinstance(date, str) else date
    return [
        F.dayofmonth(d).alias("den"),
        F.month(d).alias("mesiac"),
        F.year(d).alias("rok"),
        season_label(d).alias("sezona"),
        weekday_label(d).alias("den_v_tyzdni"),
    ]
