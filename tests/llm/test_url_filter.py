import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.url_filter import RULES, Cascade, build_cascade, judge_urls, key_table, unwanted_hosts

URLS = [
    None, "", "no scheme.org/x", "http://Example.ORG/es/a", "https://a.example.org/es/", "http://example.org/en/12?q#f",
    "http://example.org/en/2", "http://example.org", "http://x.com/fr/1", "http://x.com/de/1", "http://badexample.org/es/1",
    "ftp://bad.net/a?u=http://x.org/", "http://bad.net#x", "http://sub.bad.net/", "http://ÜBER.com/fr/", "://", "http:///en",
    "http://" + "a." * 300 + "org/" + "p" * 5000,
]


def expected(url, listed):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r, v) for r, v in RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if host in listed else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS + URLS[3:5])],
                                  "page_id long, url string, host string, rule string")
    listed = spark.createDataFrame([("bad.net",), (None,)], "host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, listed).collect()}
    assert got == {i: expected(u, {"bad.net"}) for i, u in enumerate(URLS + URLS[3:5])}
    assert judge_urls(pages.where("false"), listed).collect() == []


def test_long_lists_are_split(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.net",), ("sub.bad.net",), ("nowhere.net",)], "host string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, listed, max_level_bytes=8).collect()}  # five keys a level
    assert got == {i: expected(u, {"bad.net", "sub.bad.net"}) for i, u in enumerate(URLS)}


def test_unwanted_words_are_whole_parts_of_a_name(spark):
    hosts = ["alphabets.net", "free-bets.net", "casino.com", "downloads-x.org", "a.ads-x.org", "spamalot.net"]
    pages = spark.createDataFrame([(f"http://{h}/casino",) for h in hosts] + [(None,)], "url string")
    assert {r["host"] for r in unwanted_hosts(pages).collect()} == {"free-bets.net", "casino.com", "a.ads-x.org"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20000).selectExpr("cast(id as string) key")
    cascade = build_cascade(key_table(universe.where("key % 7 = 0"), universe))
    keys = universe.selectExpr("cast(key as long) id", "xxhash64(key) a", "xxhash64(1, key) b").toPandas()
    assert len(cascade.levels) > 1
    assert (cascade.listed(keys["a"].to_numpy(), keys["b"].to_numpy()) == (keys["id"] % 7 == 0)).all()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-2**63, 2**63 - 1), max_size=20))
def test_without_levels_nothing_is_listed(keys):
    found = np.array(keys, np.int64)
    assert not Cascade([]).listed(found, found).any()
