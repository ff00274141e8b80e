import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starmart.llm.components import components
from starmart.llm.exact_copies import exact_copies, split_directory
from starmart.llm.near_copies import fingerprint, fingerprint_links, near_copies
from starmart.llm.repeated_spans import remove_repeats


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, odd_docs, no_docs):
    groups = defaultdict(list)
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    for i, t in rows:
        groups[t].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), digest(t)) for i, t in rows}
    for found in (exact_copies(odd_docs), exact_copies(odd_docs, capacity=1)):
        assert {tuple(r) for r in found.drop("text_key").collect()} == want
    assert exact_copies(no_docs).collect() == []


def test_directory_doubles_only_where_crowded():
    counts = np.zeros(16, np.int64)
    counts[[0, 1, 9]] = [5, 5, 1]
    found = split_directory(counts, 5)
    assert found[0] != found[1] and len(set(found[8:])) == 1
    assert (np.diff(found) >= 0).all()
    assert set(split_directory(counts, 100)) == {0}


def plain_fingerprint(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def joined(values, linked):
    """Smallest member of each value's component, by trying every pair."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_copies(odd_docs, no_docs):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in odd_docs.collect()}
    assert all(fingerprint(r["text"]) == prints[r["doc_id"]] for r in odd_docs.collect())
    want = joined(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: (r["bits"] & (1 << 64) - 1, r["component_id"]) for r in near_copies(odd_docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert near_copies(no_docs).collect() == []


@pytest.mark.parametrize("max_bits, crowd", [(0, 1024), (2, 1024), (2, 8), (3, 40)])
def test_fingerprint_links_are_all_near_pairs(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(15)} | {0, (1 << 64) - 1}
    for _ in range(120):  # chains of neighbours a few bits apart
        v = rng.choice(sorted(values))
        for b in rng.sample(range(64), rng.randint(1, max_bits + 1)):
            v ^= 1 << b
        values.add(v)
    shared = rng.getrandbits(32)  # many fingerprints with the same lower half
    values |= {rng.getrandbits(14) << 32 | shared for _ in range(100)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = sorted((a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), max_bits, crowd)
    assert sorted(map(tuple, links.collect())) == want


def test_fingerprint_links_refuse_long_distances(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.range(1).toDF("bits"), 12)


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(2).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def without_repeats(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        kept = [x for x, k in zip(w, keep) if k]
        out.append((len(w), len(w) - len(kept), " ".join(kept)))
    return out


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_spans(spark, odd_docs, no_docs, window):
    rng = random.Random(window)
    shared = " ".join(rng.choice("abcdefgh") * 2 for _ in range(60))
    texts = [f"{rng.random()} {shared[:rng.randint(60, 180)]} {rng.random()} end" for _ in range(60)]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "start", "key").unionByName(made, allowMissingColumns=True)
    rows = docs.collect()
    want = {(r["doc_id"], *w) for r, w in zip(rows, without_repeats([r["text"] for r in rows], window))}
    assert {tuple(r) for r in remove_repeats(docs, window).collect()} == want
    assert remove_repeats(no_docs, window).collect() == []
