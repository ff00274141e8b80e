"""Link texts whose sets of word shingles are alike, by an index of token-combination prefixes.

Two sets link when their intersection holds at least ``percent`` of their union. A token is the hash of a
shingle. The search narrows in four steps, each exact:

1. Equal sets become one set, so copies never meet in pairs.
2. A screen. The lowest tokens of linked sets mostly agree, so a set stays only if enough of its lowest tokens
   occur in another set. This leaves sets made largely of text that repeats elsewhere.
3. The index. Tokens are ordered from rare to frequent and each set enters a prefix of them: rare tokens alone,
   frequent ones as combinations of two or three neighbours in the order. Prefixes are extended for combinations,
   as one differing token breaks several of them: a token counts 1, 1/2 or 1/3 by its class, and a prefix ends once
   it counts more than the tokens that a linked set may lack. Linked sets then share an entry.
4. Verification on whole sets. Every set is first compared with one set that it shares most entries with. Then only
   sets of one entry that are not joined yet are compared, so a large group of near copies costs no pairs within it.

A text with fewer words than a shingle is one shingle. Null texts and texts without words have empty sets and link
with nothing; their component is their own id. Repeated rows link. Null ids never name a component unless all ids are null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bloom import contains, filter_bits, filter_bytes
from starmart.llm.components import components
from starmart.llm.scratch import stored, table
from starmart.llm.survivors import text_key
from starmart.llm.text_batches import text_bytes, text_slices
from starmart.llm.word_hashes import RunHashes, mixed, word_hashes, words

SHINGLE_WORDS = 4
PERCENT = 85
CLASSES = (16, 256)
PARITY_BITS = 512
MAX_FILTER_BYTES = 32 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within a text, and the row offsets into them."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, stops, first = words(data, offsets)
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), shingles)
    start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    hashes = RunHashes(word_hashes(data, starts, stops)).of(start, start + np.minimum(count, width)[row])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def _lists(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """A list column of the ranges ``starts`` to ``stops`` of ``values``."""
    sizes = stops - starts
    ends = np.concatenate([[0], np.cumsum(sizes)])
    taken = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[taken].view(np.int64)))


def lacking(size, percent: int):
    """Tokens of a set of ``size`` that a linked set may lack."""
    return size * (100 - percent) // 100


def described(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, the set's ``size``, its 128-bit key (``k1, k2``) and its lowest tokens, ``low``."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, ends = shingle_sets(batch.column("text"), width)
            a, b = ends[:-1], ends[1:]
            size, most = b - a, lacking(b - a, percent)
            linkable = size * (100 - percent) >= percent  # at least with itself and one token more
            keys = [RunHashes(values).of(a, b).view(np.int64) for values in (hashes, mixed(hashes + np.uint64(7)))]
            low = _lists(hashes, a, a + np.where(linkable, np.minimum(size, most + most // 2 + 1), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size, pa.int64()), *map(pa.array, keys), low],
                names=["doc_id", "text_key", "size", "k1", "k2", "low"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(each, "doc_id long, text_key long, size long, k1 long, k2 long, low array<long>")


def held_filter(keys: DataFrame, name: str):
    """A Bloom filter over the long column ``name``, broadcast; at most ``MAX_FILTER_BYTES``.

    It only spares a join rows without a partner, so one that is too full costs time and no results.
    """
    both = keys.select(F.col(name).alias("first"), F.col(name).alias("second"))
    return keys.sparkSession.sparkContext.broadcast(
        filter_bits(both, min(MAX_FILTER_BYTES, filter_bytes(keys.count()))))


def screened(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` of the sets with enough low tokens in other sets.

    Of two linked sets, take the one whose low tokens end first. All but the tokens it may lack are low in the other
    set too. The bound is that of the smallest set that could link.
    """
    low = sets.select("set_id", F.explode("low").alias("token"))
    shared = stored(low.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
                    .where("a < b").select("token"), "shingle_join")
    held = held_filter(shared, "token")

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("low")
            tokens, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            some = np.flatnonzero(contains(held.value, tokens, tokens))
            row = pa.array(np.repeat(np.arange(len(ends) - 1), np.diff(ends))[some])
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").take(row), batch.column("size").take(row), pa.array(tokens[some])],
                names=["set_id", "size", "token"])

    smallest = F.ceil(F.col("size") * percent / 100)
    needed = F.floor(F.floor(smallest * (100 - percent) / 100) / 2) + 1
    found = sets.select("set_id", "size", "low").mapInArrow(repeated, "set_id long, size long, token long")
    return found.join(shared, "token").groupBy("set_id", "size").count().where(F.col("count") >= needed).select("set_id")


def whole_sets(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``set_id, tokens`` of the ``chosen`` sets (``set_id, first``), read from their texts again.

    A set comes more than once if the row it was read from does.
    """
    wanted = chosen.select("set_id", F.col("first.doc_id").alias("wanted_id"), F.col("first.text_key").alias("wanted_key"))
    held = held_filter(wanted, "wanted_key")

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for part in text_slices([batch.filter(pa.array(contains(held.value, keys, keys)))]):
                hashes, ends = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), _lists(hashes, ends[:-1], ends[1:])],
                    names=["doc_id", "text_key", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_key") == F.col("wanted_key"))
    return rows.mapInArrow(each, "doc_id long, text_key long, tokens array<long>").join(wanted, same).select("set_id", "tokens")


def prefix_entries(size: int, counts: np.ndarray, tokens: np.ndarray, percent: int = PERCENT,
                   classes: tuple[int, int] = CLASSES) -> np.ndarray:
    """Index entries of one set: ``tokens`` are those shared with other sets, ``counts`` the number of sets with each.

    Weights are in sixths. Tokens of no other set come first in the order and make no entries.
    """
    order = np.lexsort((tokens, counts))
    kind = 1 + np.searchsorted(classes, counts[order])
    tokens = tokens[order].view(np.uint64)
    places = [np.flatnonzero(kind == k) for k in (1, 2, 3)]
    weight = np.zeros(len(tokens), np.int64)
    for k, at in enumerate(places, 1):
        weight[at[k - 1:]] = 6 // k
    total = 6 * (size - len(tokens)) + np.concatenate([[0], np.cumsum(weight)])
    end = int(np.argmax(100 * total > 6 * (100 - percent) * size))
    entries = []
    for k, at in enumerate(places, 1):
        run = tokens[at[at < end]]
        if len(run) >= k:
            entry = np.full(len(run) - k + 1, k, np.uint64)
            for i in range(k):
                entry = mixed(entry * np.uint64(0x9E3779B97F4A7C15) + run[i:len(run) - k + 1 + i])
            entries.append(entry)
    return np.concatenate(entries) if entries else np.zeros(0, np.uint64)


def parities(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each of ``PARITY_BITS`` bits.

    Sets differ in at least as many tokens as bits.
    """
    odd = np.bincount(tokens & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose whole sets link; ``sets`` has ``set_id, size, tokens``."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"),
                                    F.col("tokens").alias(f"tokens_{name}"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.col("size_a") + F.col("size_b") - both)).select("a", "b")


def linked_sets(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of all linked sets; ``entries`` has ``entry, set_id, size, own, parity``.

    ``own`` counts a set's tokens that no other set has. The set with the fewest stands for an entry, as a group of
    edited copies lies closest to it. Own tokens and ``parity`` (see ``parities``) bound how much two sets differ at least.
    """
    place = F.struct("own", "set_id")
    hubs = stored(entries.groupBy("entry").agg(F.min(place).alias("hub"), F.max(place).alias("last")).where("hub < last")
                  .select("entry", F.col("hub.set_id").alias("hub")), "shingle_join")
    nearest = (entries.join(hubs, "entry").where("set_id <> hub").groupBy("set_id", "hub").count()
               .groupBy("set_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")))
    links = stored(verified(nearest.select(F.col("hub").alias("a"), F.col("set_id").alias("b")), sets, percent),
                   "shingle_join")
    joined = components(links)
    # members of an entry that are not joined yet
    known = stored(entries.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("root", F.coalesce("root", "set_id")), "shingle_join")
    split = known.groupBy("entry").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("entry")
    left = stored(known.join(split, "entry"), "shingle_join")
    other = left.select("entry", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "own", "parity", "root")])
    differing = F.col("own") + F.col("own_b")
    for i in range(PARITY_BITS // 64):
        differing += F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i]))
    differing = F.greatest(differing, F.abs(F.col("size") - F.col("size_b")))
    near = (100 - percent) * (F.col("size") + F.col("size_b")) >= (100 + percent) * differing
    pairs = left.join(other, "entry").where((F.col("set_id") < F.col("set_id_b")) & (F.col("root") != F.col("root_b")) & near)
    more = verified(pairs.select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")).distinct(), sets, percent)
    return components(links.union(more))


def shingle_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                 percent: int = PERCENT, classes: tuple[int, int] = CLASSES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Tokens of up to ``classes[0]`` sets count as rare, of up to ``classes[1]`` as middling. ``percent`` is 85 or more: below that, combinations of small sets could miss a link.
    """
    if not 85 <= percent <= 100:
        raise ValueError("percent must be between 85 and 100")
    rows = stored(described(docs, id_col, text_col, width, percent), "shingle_join")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    groups = rows.where("size > 0").groupBy("k1", "k2").agg(first, F.first("size").alias("size"), F.first("low").alias("low"))
    sets = stored(groups.withColumn("set_id", F.monotonically_increasing_id()), "shingle_join")
    chosen = stored(sets.join(screened(sets, percent), "set_id").select("set_id", "size", "first"), "shingle_join")
    tokens = stored(whole_sets(docs, chosen, id_col, text_col, width), "shingle_join").select(
        "set_id", F.explode("tokens").alias("token"))
    counts = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"), F.min("set_id").alias("a"),
                                                F.max("set_id").alias("b")).where("a < b").select("token", "count"),
                    "shingle_join")
    shared = tokens.join(counts, "token").groupBy("set_id").agg(F.collect_set(F.struct("count", "token")).alias("t"))
    shared = stored(shared.select("set_id", F.col("t.count").alias("counts"), F.col("t.token").alias("tokens")).join(
        chosen.select("set_id", "size"), "set_id"), "shingle_join")

    def enter(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [prefix_entries(*row, percent, classes) for row in zip(batch["size"], batch["counts"], batch["tokens"])]
            many = [len(f) for f in found]
            yield pd.DataFrame({"entry": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64),
                                "set_id": batch["set_id"].repeat(many), "size": batch["size"].repeat(many),
                                "own": (batch["size"] - batch["tokens"].map(len)).repeat(many),
                                "parity": batch["tokens"].map(parities).repeat(many)})

    entries = stored(shared.mapInPandas(enter, "entry long, set_id long, size long, own long, parity array<long>"), "shingle_join")
    roots = linked_sets(entries, shared, percent).withColumnRenamed("node", "set_id")
    rooted = sets.select("set_id", "k1", "k2", "first").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    named = stored(rooted.join(lowest, "root").select("k1", "k2", F.col("lowest.doc_id").alias("component_id")),
                   "shingle_join")
    own: Column = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(named, ["k1", "k2"], "left").select("doc_id", F.col("size").alias("n_shingles"),
                                                         own.alias("component_id"))


def run_shingle_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents share nearly all their four-word shingles, directly or through others."""
    return shingle_join(table(spark, source_dir, "documents"))
