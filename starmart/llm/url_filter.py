"""Judge page addresses by rules and a host list held in one Bloom filter cascade.

The first level of the cascade encodes the listed keys, the second the keys of the corpus that
pass the first by mistake, the third the listed keys that pass the second, and so on until a level
has no mistakes left. Membership is therefore exact for every key of the corpus the cascade was
built over, and judging an address needs no join: the levels are a few bits a listed key. Where a level would
grow too large to hand to every task, the keys are halved by hash until it isn't; each part has a cascade of its own
and judges the addresses in turn.

Rules are ``host/path-prefix`` with a verdict. A rule fits its host and all subdomains when the
address's path starts with the rule's path; the longest fitting rule wins. An address that no rule
fits is blocked when its host is on the host list and allowed otherwise.

Null addresses and those without ``://`` have an empty host and path, fit no rule and are allowed.
Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bloom import contains, filter_bits, filter_bytes
from starmart.llm.scratch import stored, table

RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
)
UNWANTED_HOST = r"(^|[.-])(adult|ads|bets|casino|pills|porn|spam)([.-]|$)"
MAX_LEVEL_BYTES = 256 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


class Cascade:
    """Levels of bits; even levels encode listed keys and odd levels encode unlisted ones."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many levels each key passes before the first that rejects it."""
        depth = np.zeros(len(first), np.int32)
        alive = np.arange(len(first))
        for level, bits in enumerate(self.levels):
            alive = alive[contains(bits, first[alive], second[alive], level)]
            depth[alive] = level + 1
        return depth

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.passes(first, second) % 2 == 1


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _share(key: Column) -> Column:
    """The hash by which keys are split over cascades."""
    return F.xxhash64(F.lit(2), key)


def key_table(listed: DataFrame, universe: DataFrame) -> DataFrame:
    """The hashes of every key of ``listed`` and ``universe`` (one string column ``key`` each), and whether it is listed."""
    keys = listed.select("key", F.lit(True).alias("listed")).unionByName(
        universe.select("key", F.lit(False).alias("listed")))
    first, second = _hashes(F.col("key"))
    return stored(keys.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")).select(
        "listed", first.alias("first"), second.alias("second"), _share(F.col("key")).alias("share")), "url_keys")


def build_cascade(keys: DataFrame, max_level_bytes: int = MAX_LEVEL_BYTES) -> Cascade | None:
    """A cascade exact for every key of a key table, or None if a level would be larger than allowed."""
    levels: list[np.ndarray] = []
    while True:
        side = keys.where("listed" if len(levels) % 2 == 0 else "not listed")
        if levels:
            held = keys.sparkSession.sparkContext.broadcast(levels)

            @F.pandas_udf("boolean")
            def mistaken(a: pd.Series, b: pd.Series) -> pd.Series:
                passed = Cascade(held.value).passes(a.to_numpy(), b.to_numpy())
                return pd.Series(passed == len(held.value))

            side = side.where(mistaken("first", "second"))
        count = side.count()
        if not count:
            return Cascade(levels)
        size = filter_bytes(count)
        if size > max_level_bytes:
            return None
        levels = [*levels, filter_bits(side, size, len(levels))]


def build_cascades(keys: DataFrame, max_level_bytes: int = MAX_LEVEL_BYTES) -> Iterator[tuple[int, int, Cascade]]:
    """``parts, part, cascade``: cascades for the keys whose share modulo ``parts`` is ``part``, one at a time."""
    waiting = [(1, 0)]
    while waiting:
        parts, part = waiting.pop()
        cascade = build_cascade(keys.where(F.pmod("share", F.lit(parts)) == part), max_level_bytes)
        if cascade is None:
            waiting += [(2 * parts, part), (2 * parts, part + parts)]
        else:
            yield parts, part, cascade


def _rule_keys(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Every key under which a rule could fit: host suffixes and path prefixes as long as the rules'."""
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - len(r.partition("/")[0])) for r, _ in rules})
    spots = [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, n)) for labels, n in shapes]
    return F.array(*[F.concat(F.lit(verdict + " "), s) for verdict in ("allow", "block") for s in spots])


def _members(levels: Broadcast) -> Callable[..., Column]:
    """A function that tells which keys of an array are listed, given the arrays of their hashes."""
    @F.pandas_udf("array<boolean>")
    def members(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=object)
        hit = Cascade(levels.value).listed(np.concatenate(a.to_list()), np.concatenate(b.to_list()))
        return pd.Series(np.split(hit, np.cumsum(a.map(len).to_numpy())[:-1]))

    return members


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: Iterable[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url", max_level_bytes: int = MAX_LEVEL_BYTES) -> DataFrame:
    """One row per page: id, host, path, the winning rule or null, and the verdict.

    ``listed_hosts`` has one string column ``host``; ``rules`` are (``host/path``, verdict) pairs.
    """
    spark, rules = pages.sparkSession, tuple(rules)
    host, path = F.col("host"), F.col("path")
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    keyed = parts.withColumn("keys", F.concat(_rule_keys(host, path, rules),
                                              F.array(F.concat(F.lit("host "), host))))
    listed = spark.createDataFrame([(f"{v} {r}",) for r, v in rules], "key string").unionByName(
        listed_hosts.select(F.concat(F.lit("host "), F.col("host")).alias("key")))
    first, second = F.transform("keys", lambda k: _hashes(k)[0]), F.transform("keys", lambda k: _hashes(k)[1])
    judged = None
    for parts, part, cascade in build_cascades(key_table(listed, keyed.select(F.explode("keys").alias("key")).distinct()),
                                               max_level_bytes):
        levels = spark.sparkContext.broadcast(cascade.levels)
        hit = _members(levels)(first, second)
        if parts == 1:
            judged = keyed.withColumn("hit", hit)
            break
        own = F.zip_with("keys", hit, lambda k, h: h & (F.pmod(_share(k), F.lit(parts)) == part))
        if judged is not None:
            own = F.zip_with("hit", own, lambda x, y: x | y)
        # written, so that tasks hold one part's levels at a time
        judged = stored((keyed if judged is None else judged).withColumn("hit", own), "url_parts")
        levels.unpersist()
    found = F.transform(F.filter(F.arrays_zip("keys", F.col("hit")), lambda x: x["hit"]), lambda x: x["keys"])
    fitting = F.transform(F.filter("found", lambda k: ~k.startswith("host ")),
                          lambda k: F.struct(F.length(k).alias("n"), F.substring(k, 1, 5).alias("verdict"),
                                             F.substr(k, F.lit(7)).alias("rule")))
    best = F.array_max(fitting)
    by_list = F.when(F.exists("found", lambda k: k.startswith("host ")), "block").otherwise("allow")
    return (judged.withColumn("found", found).withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", by_list).alias("verdict")))


def unwanted_hosts(pages: DataFrame, url_col: str = "url", words: str = UNWANTED_HOST) -> DataFrame:
    """Hosts of the corpus with an unwanted word between dots or hyphens, as a host list."""
    return pages.select(host_of(F.col(url_col)).alias("host")).where(F.col("host").rlike(words)).distinct()


def run_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for every crawled page, with the corpus's unwanted host names as the host list."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, unwanted_hosts(pages))
