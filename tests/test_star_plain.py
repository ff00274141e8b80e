"""The star and its reports against a calculation with plain Python dictionaries."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.operators.dimensions import dim_date
from starmart.plans import dashboard as D
from starmart.plans import star as S
from starmart.sources.tables import Sources

SEASONS = {12: "Zima", 1: "Zima", 2: "Zima", 3: "Jar", 4: "Jar", 5: "Jar", 6: "Leto", 7: "Leto", 8: "Leto",
           9: "Jeseň", 10: "Jeseň", 11: "Jeseň"}


def whole(price):
    return None if price is None else int(price.quantize(Decimal(1), ROUND_HALF_UP))


def band(price):
    if price is None:
        return "Neznáme"
    return "Nízka" if price < 20 else "Stredná" if price <= 50 else "Vysoká"


def lines_with_dates(spark, folder):
    """(line row without its date key, order date) of every match, the dates' order counts, and the extracts."""
    t = {n: Sources(spark, folder).table(n).collect() for n in
         ("customers", "employees", "shippers", "products", "order_headers", "order_lines")}
    versions = Counter(r.CustomerId for r in set(t["customers"]))
    staff, carriers = {r.EmployeeId for r in t["employees"]}, {r.ShipperId for r in t["shippers"]}
    price = {r.ProductId: whole(r.Price) for r in t["products"]}
    per_order, per_day = defaultdict(list), Counter()
    for o in t["order_headers"]:
        day = o.OrderDate and o.OrderDate.date()
        per_day[day] += 1
        if day and o.EmployeeId in staff and o.ShipperId in carriers:
            per_order[o.OrderId] += [(o, day)] * versions[o.CustomerId]
    found = []
    for line in t["order_lines"]:
        if line.ProductId in price:
            p, q = price[line.ProductId], line.Quantity
            total = None if p is None or q is None else p * q
            found += [((line.OrderDetailId, line.OrderId, o.CustomerId, o.EmployeeId, line.ProductId, o.ShipperId,
                        q, total), day) for o, day in per_order[line.OrderId]]
    return found, per_day, t


def day_keys(per_day, grain):
    keys, at = {}, 1
    for day in sorted(d for d in per_day if d):
        n = per_day[day] if grain == "order" else 1
        keys[day], at = range(at, at + n), at + n
    return keys


@pytest.mark.parametrize("which,grain", [("sf0001", "order"), ("sf0001", "day"), ("odd", "order"), ("odd", "day")])
def test_fact_and_reports(spark, request, which, grain):
    folder = request.getfixturevalue(which)
    found, per_day, t = lines_with_dates(spark, folder)
    keys = day_keys(per_day, grain)
    run = S.run_star_schema_build if grain == "order" else S.run_star_schema_build_daily
    got = Counter((r[0], r[1], r[2], r[3], r[4], r[5], r[7], None if r[8] is None else int(r[8]), r[6])
                  for r in run(spark, folder).collect())
    assert got == Counter((*row, key) for row, day in found for key in keys[day])

    products = {r.ProductId: (r.ProductName, band(whole(r.Price))) for r in t["products"]}
    carriers = {r.ShipperId: r.ShipperName for r in t["shippers"]}
    sums = defaultdict(dict)

    def add(report, label, value):
        old = sums[report].get(label)
        sums[report][label] = old if value is None else value + (old or 0)

    for row, day in found:
        times, quantity, total = len(keys[day]), row[6], row[7]
        add("top", products[row[4]][0], None if quantity is None else quantity * times)
        add("month", (day.year, day.month), None if total is None else total * times)
        add("season", SEASONS[day.month], None if total is None else total * times)
        add("band", products[row[4]][1], times)
        add("shipper", carriers[row[5]], times)
    reports = D.dashboard(S.star_from_sources(spark, folder, date_grain=grain))
    values = lambda name, n=1: {(r[0] if n == 1 else tuple(r[:n])): None if r[n] is None else int(r[n])
                                for r in reports[name].collect()}
    assert values("monthly_sales", 2) == sums["month"]
    assert values("sales_by_season") == sums["season"]
    assert values("orders_by_price_category") == sums["band"]
    assert values("orders_by_shipper") == sums["shipper"]
    last = lambda item: (item[1] is None, -(item[1] or 0), item[0] is None, item[0] or "")
    assert list(values("top_products").items()) == sorted(sums["top"].items(), key=last)[:10]


def test_calendar_is_written_by_several_tasks_with_one_key_per_order(spark, sf001, tmp_path):
    orders = Sources(spark, sf001).staging("order_headers")
    dim_date(orders, "order").write.parquet(str(tmp_path / "calendar"))
    assert len(list((tmp_path / "calendar").glob("part-*"))) > 1
    got = spark.read.parquet(str(tmp_path / "calendar")).orderBy("datedId").select("datedId", "order_date").collect()
    assert [r[0] for r in got] == list(range(1, orders.count() + 1))
    days = [r[1] for r in got if r[1]]
    assert days == sorted(days) and all(r[1] is None for r in got[len(days):])
