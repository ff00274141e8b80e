"""Label expressions for bands, seasons and weekdays.

The dashboards are labelled in Slovak. All labels are built with ``F.when``
chains so that a null input gives the documented null label and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label used when the input is null: "unknown".
UNKNOWN = "Neznáme"

# Price bands (low, medium, high) of the rounded whole-unit price.
PRICE_LOW, PRICE_MEDIUM, PRICE_HIGH = "Nízka", "Stredná", "Vysoká"

# Employee age bands: under 20, 20-29, 30-39, 40-49, 50 and over (years).
AGE_BANDS = ("Pod 20 rokov", "20-29 rokov", "30-39 rokov", "40-49 rokov", "50 a viac rokov")

# Seasons: winter (Dec-Feb), spring (Mar-May), summer (Jun-Aug), autumn (Sep-Nov).
WINTER, SPRING, SUMMER, AUTUMN = "Zima", "Jar", "Leto", "Jeseň"

# Weekday names, Monday to Sunday.
WEEKDAYS = ("Pondelok", "Utorok", "Streda", "Štvrtok", "Piatok", "Sobota", "Nedeľa")

# Defaults for a product without a category name or supplier name.
UNKNOWN_CATEGORY = "Neznáma kategória"
UNKNOWN_SUPPLIER = "Neznámy dodávateľ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band(price: Column | str) -> Column:
    """Band of a whole-unit price: below 20 low, 20 to 50 inclusive medium, above 50 high."""
    p = _col(price)
    return (
        F.when(p < 20, PRICE_LOW)
        .when(p.between(20, 50), PRICE_MEDIUM)
        .when(p > 50, PRICE_HIGH)
        .otherwise(UNKNOWN)
    )


def year_difference(birth: Column | str, as_of: dt.date | str) -> Column:
    """Age as the difference of calendar years, ignoring birthdays."""
    return F.year(F.lit(as_of).cast("date")) - F.year(_col(birth))


def age_band(birth: Column | str, as_of: dt.date | str) -> Column:
    """Age band from calendar years; a future birth date falls in the youngest band."""
    d = year_difference(birth, as_of)
    return (
        F.when(d < 20, AGE_BANDS[0])
        .when(d.between(20, 29), AGE_BANDS[1])
        .when(d.between(30, 39), AGE_BANDS[2])
        .when(d.between(40, 49), AGE_BANDS[3])
        .when(d >= 50, AGE_BANDS[4])
        .otherwise(UNKNOWN)
    )


def season_label(ts: Column | str) -> Column:
    """Season of a date or timestamp; null gives the unknown label."""
    m = F.month(_col(ts))
    return (
        F.when(m.isin(12, 1, 2), WINTER)
        .when(m.isin(3, 4, 5), SPRING)
        .when(m.isin(6, 7, 8), SUMMER)
        .when(m.isin(9, 10, 11), AUTUMN)
        .otherwise(UNKNOWN)
    )


def iso_day(ts: Column | str) -> Column:
    """Weekday number, 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(ts)) + 1


def _weekday_name(n: Column) -> Column:
    expr = F.when(n == 1, WEEKDAYS[0])
    for i, name in enumerate(WEEKDAYS[1:], start=2):
        expr = expr.when(n == i, name)
    return expr


def weekday_label(ts: Column | str, iso: bool = False) -> Column:
    """Weekday label of a date.

    With ``iso=False`` the label follows the legacy load, which numbers days
    from Sunday = 1 and then names them from Monday, so each label is one day
    ahead (Sunday is labelled Monday). With ``iso=True`` Monday is day 1 and
    every label names the real day. A null date gives null.
    """
    n = iso_day(ts) if iso else F.dayofweek(_col(ts))
    return _weekday_name(n)
