import math
import random
import re
from collections import Counter

from starmart.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain_search(docs, items, k):
    """Score every document for every item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_search_equals_scoring_everything(spark, odd_docs, monkeypatch):
    monkeypatch.setattr("starmart.llm.ranked_search.PASS_QUERIES", 8)
    monkeypatch.setattr("starmart.llm.ranked_search.PASS_TEXT", 300)
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "Fox", "é", "zwölf", "a1"] + [f"w{rng.randrange(60)}"] * 5)
    texts = [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    texts += texts[:40]  # ties
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.unionByName(made, allowMissingColumns=True).repartition(3)
    questions = [" ".join(word() for _ in range(rng.randrange(1, 30))) for _ in range(20)]
    questions += [None, "", "?!", "absent", "the the The fox", "w1 " * 200]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    for k in (1, 20):
        want = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], list(enumerate(questions)), k)
        assert {tuple(r) for r in ranked_search(docs, items, k).collect()} == want


def test_empty_tables_and_null_ids(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked_search(no_docs, items).collect() == []
    assert ranked_search(odd_docs, items.where("false")).collect() == []
    docs = spark.createDataFrame([(None, "a fox"), (7, "a fox"), (8, "hen"), (9, "pig")], "doc_id long, text string")
    assert [(r["rank"], r["doc_id"]) for r in ranked_search(docs, items).orderBy("rank").collect()] == [(1, 7), (2, None)]
