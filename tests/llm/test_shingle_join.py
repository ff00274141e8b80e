import random
import re

import numpy as np
import pytest

from starmart.llm.shingle_join import prefix_entries, shingle_join


def plain_sets(rows, width=4):
    out = []
    for doc, text in rows:
        text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append((doc, {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()))
    return out


def plain_join(rows, percent=85):
    sets = plain_sets(rows)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(sets):
        low[find(i)] = min(low.get(find(i), doc), doc)
    return {(doc, len(s), low[find(i)]) for i, (doc, s) in enumerate(sets)}


def made_texts(rng):
    """Texts made up for the test: families of edited copies, a passage shared by many, and short texts."""
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randrange(40))
    passage = [word() for _ in range(30)]
    texts = []
    for size in (6, 9, 12, 30, 80, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randrange(0, 1 + size // 40 + 1)):
                    copy[rng.randrange(len(copy))] = word()
                if rng.random() < 0.3:
                    copy = copy[:rng.randrange(max(1, int(size * 0.8)), size + 1)]
                if rng.random() < 0.3:
                    copy = copy + passage
                texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("classes", [(16, 256), (1, 3)])
def test_join_equals_comparing_all_pairs(spark, odd_docs, classes):
    texts = made_texts(random.Random(5))
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.unionByName(made, allowMissingColumns=True)
    want = plain_join([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {tuple(r) for r in shingle_join(docs, classes=classes).collect()} == want
    assert len({c for _, _, c in want}) < len(want) - 50


@pytest.mark.parametrize("percent", [85, 90, 95])
def test_short_texts_link_with_one_shingle_more(spark, percent):
    """Every text made up here is the start of a longer one, so each size meets the sizes next to it."""
    rows = [(100 * family + n, " ".join(f"w{family}x{i}" for i in range(n)))
            for family, sizes in enumerate([range(1, 40), *([n, n + 1] for n in range(3, 25))]) for n in sizes]
    found = shingle_join(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    assert {tuple(r) for r in found.collect()} == plain_join(rows, percent)


def test_empty_table_and_null_ids(spark, no_docs):
    assert shingle_join(no_docs).collect() == []
    rows = [(None, "one two three four five"), (3, "one two three four five"), (None, None)]
    found = shingle_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 3), (3, 2, 3), (None, 0, None)], key=str)


def test_linked_sets_share_an_entry():
    """Any two sets over the threshold meet, whatever classes their tokens have."""
    rng = np.random.default_rng(8)
    for _ in range(3000):
        n = int(rng.integers(6, 60))
        tokens = rng.choice(200, n, replace=False)
        a, b = tokens[rng.random(n) > 0.06], tokens[rng.random(n) > 0.06]
        if 100 * len(np.intersect1d(a, b)) < 85 * len(np.union1d(a, b)) or set(a) == set(b):
            continue
        counts = rng.choice([2, 20, 300], 200)
        found = [set(prefix_entries(len(s), counts[s], s.astype(np.int64)).tolist()) for s in (a, b)]
        assert found[0] & found[1]


def test_low_thresholds_are_refused(no_docs):
    with pytest.raises(ValueError):
        shingle_join(no_docs, percent=60)
