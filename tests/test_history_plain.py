"""Employee and product history, and what is reported from it, against plain Python."""

from collections import Counter, defaultdict

import pytest
from test_star_plain import band, whole

from starmart.plans import history as H
from starmart.plans.sales import run_sales_by_employee_age_group
from starmart.sources.tables import Sources


def age_label(birth):
    if birth is None:
        return "Neznáme"
    decade = (2025 - birth.year) // 10 * 10
    return "Pod 20 rokov" if decade < 20 else "50 a viac rokov" if decade >= 50 else f"{decade}-{decade + 9} rokov"


def accepted(updates, key):
    """Update rows by date, without copies and without keys that a batch gives two different rows."""
    rows = set(updates.collect())
    times = Counter((r.BatchDate, r[key]) for r in rows)
    return sorted((r for r in rows if times[r.BatchDate, r[key]] == 1), key=lambda r: r.BatchDate)


def content(df):
    return Counter(map(tuple, df.collect()))


def versions_by_product(s):
    categories = {r.CategoryId: r.CategoryName for r in s.categories.collect()}
    suppliers = {r.SupplierId: r.SupplierName for r in s.suppliers.collect()}
    states = [(H.HISTORY_START, r) for r in s.products.collect()]
    states += [(r.BatchDate, r) for r in accepted(s.product_updates, "ProductId")]
    found = defaultdict(list)
    for day, r in states:
        names = [r.ProductName, categories.get(r.CategoryId) or "Neznáma kategória",
                 suppliers.get(r.SupplierId) or "Neznámy dodávateľ"]
        price, versions = whole(r.Price), found[r.ProductId]
        if versions and versions[-1]["price"] == price:
            versions[-1]["names"] = names
            continue
        if versions:
            versions[-1]["end"] = day
        versions.append({"names": names, "price": price, "start": day, "end": None})
    return found


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_employees_take_their_latest_values(spark, folder):
    s = Sources(spark, folder)
    latest = {r.EmployeeId: r for r in accepted(s.employee_updates, "EmployeeId")}
    rows = [r for r in s.employees.collect() if r.EmployeeId not in latest] + list(latest.values())
    found = H.run_scd_type1_employees(spark, folder).select("employeesId", "first_name", "last_name", "birth_date", "age_group")
    assert content(found) == Counter((r.EmployeeId, r.FirstName, r.LastName, r.BirthDate, age_label(r.BirthDate)) for r in rows)


def test_product_versions_bands_and_prices(spark, folder):
    s = Sources(spark, folder)
    versions = versions_by_product(s)
    want = Counter((key, *v["names"], v["price"], band(v["price"]), v["start"], v["end"])
                   for key, all_of in versions.items() for v in all_of)
    assert content(H.run_scd_type2_products(spark, folder)) == want

    moves = Counter((b["start"], band(a["price"]), band(b["price"])) for v in versions.values() for a, b in zip(v, v[1:]))
    assert content(H.run_price_band_migration(spark, folder)) == Counter((*move, n) for move, n in moves.items())

    days = {r.OrderId: r.OrderDate.date() for r in s.order_headers.collect() if r.OrderDate}
    lines = Counter()
    for r in s.order_lines.collect():
        if r.OrderId in days and r.ProductId in versions:
            day, all_of = days[r.OrderId], versions[r.ProductId]
            price = ([v for v in all_of if v["start"] <= day] or all_of[:1])[-1]["price"]
            total = None if price is None or r.Quantity is None else price * r.Quantity
            lines[r.OrderDetailId, r.OrderId, r.ProductId, day, r.Quantity, price, total] += 1
    assert content(H.run_price_as_of_lines(spark, folder)) == lines


def test_sales_by_age_of_the_employee(spark, folder):
    s = Sources(spark, folder)
    birth = {r.EmployeeId: r.BirthDate for r in s.employees.collect()}
    price = {r.ProductId: r.Price for r in s.products.collect()}
    orders = {r.OrderId: r for r in s.order_headers.collect() if r.OrderDate}
    current = {r.OrderDetailId: r for r in sorted(s.order_lines.collect(), key=lambda r: r.ExtractedAt)}
    sums, lines = defaultdict(list), Counter()
    for r in current.values():
        if r.Quantity is not None and r.OrderId in orders and r.ProductId in price:
            label = age_label(birth.get(orders[r.OrderId].EmployeeId))
            lines[label] += 1
            if price[r.ProductId] is not None:
                sums[label].append(r.Quantity * price[r.ProductId])
    want = Counter((k, sum(sums[k]) if sums[k] else None, n) for k, n in lines.items())
    assert content(run_sales_by_employee_age_group(spark, folder)) == want
