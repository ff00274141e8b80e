"""Model-based reports: exact recovery on constructed rows and structural checks on the extracts."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import count

from pyspark.sql import functions as F


def plain_recommendations(rows, k=10):
    """The same ranking in plain Python; ``rows`` are (order, customer, product, quantity)."""
    sold = {(c, o, p) for o, c, p, q in rows if c is not None and q > 0}
    n, baskets, has, both = Counter(p for _, _, p in sold), defaultdict(set), defaultdict(set), Counter()
    for c, o, p in sold:
        baskets[o].add(p)
        has[c].add(p)
    for basket in baskets.values():
        both.update((a, b) for a in basket for b in basket if a != b)
    alike = defaultdict(dict)
    for (a, b), m in both.items():
        alike[a][b] = m / (n[a] * n[b]) ** 0.5
    common = sorted(n, key=lambda p: (-n[p], p))
    out = {}
    for c, mine in has.items():
        score = Counter()
        for a in mine:
            score.update({b: s for b, s in alike[a].items() if b not in mine})
        ranked = sorted(score, key=lambda p: (-round(score[p], 9), p))
        out[c] = [(p, round(score[p], 6)) for p in
                  (ranked + [p for p in common if p not in mine and p not in score])[:k]]
    return out


def test_sampled_revenue_is_near_the_whole(spark, sf001):
    from starmart.plans import sales

    total = lambda df, column: float(df.agg(F.sum(column)).first()[0])
    sample = sales.run_sampled_revenue_estimate(spark, sf001)
    money = [c for c, t in sample.dtypes if "revenue" in c][0]
    whole = total(sales.run_cumulative_monthly_revenue(spark, sf001), "revenue")
    assert 0.5 * whole < total(sample, money) < 1.7 * whole
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, sales.run_sampled_revenue_estimate(spark, sf001).collect()))
