"""Near copies by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each set when more than half of a text's word shingles hash to a set bit
there. Fingerprints that differ in few bits link their documents. The fingerprint is cut into segments, few enough that
two near fingerprints always have one in which they differ in one bit at most. Each segment has a table of the
fingerprints by their bits there. A search looks up all values within one bit of its own segments and
compares the whole fingerprints it finds.

Where many fingerprints share a segment's value, its table is cut further by the bits outside the segment: near
fingerprints agree in one of ``max_bits + 1`` parts of these, so no pair is lost. This goes on until no value is
crowded or the bits left can't tell more than a few thousand fingerprints apart.

Equal fingerprints enter the index once, however many documents share them. A text with fewer words
than a shingle is one shingle; a null text or one without words has fingerprint zero, linked like any other.
Repeated rows share a component. A null id is larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.scratch import stored, table
from starmart.llm.survivors import text_key
from starmart.llm.text_batches import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PART = 1 << 16
ALL = (1 << 64) - 1
CROWD = 1024
LEAST_BITS = 12


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; A-Z is lower-cased and words end at ASCII white space."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    stops = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    words = min(words, len(tokens))
    starts, stops = starts[:len(tokens) - words + 1].tolist(), stops[words - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for a in range(0, len(starts), PART):
        hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[a:a + PART], stops[a:a + PART])]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``bits``, the fingerprint as a signed 64-bit number."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_key", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(each, "doc_id long, text_key long, bits long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cut(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` in ``parts`` runs of about equal length."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [sum(bits[len(bits) * i // parts:len(bits) * (i + 1) // parts]) for i in range(parts)]


def _entries(bits: DataFrame, segments: list[int], ball: bool) -> DataFrame:
    """``mask, value, bits``: each fingerprint under its bits in every segment.

    With ``ball`` also under the values with one set bit cleared. Of two values that differ in one bit, one is the other with
    that bit cleared, so searching these finds every pair from one of its sides.
    """
    keys = []
    for segment in segments:
        value = F.col("bits").bitwiseAND(F.lit(_signed(segment)))
        key = lambda v: F.struct(F.lit(_signed(segment)).alias("mask"), v.alias("value"))
        keys.append(key(value))
        if ball:
            set_bits = [F.lit(_signed(1 << b)) for b in range(64) if segment >> b & 1]
            keys += [F.when(value.bitwiseAND(bit) != 0, key(value.bitwiseXOR(bit))) for bit in set_bits]
    return bits.select("bits", F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL").select("key.*", "bits")


def _cut_further(entries: DataFrame, finer: dict[int, list[int]]) -> DataFrame:
    """Each entry once for every part of the bits outside its mask, with that part added to mask and value."""
    parts = F.create_map(*[x for mask, added in finer.items()
                           for x in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(p)) for p in added]))])
    return entries.withColumn("part", F.explode(parts[F.col("mask")])).select(
        F.col("mask").bitwiseOR(F.col("part")).alias("mask"),
        F.col("value").bitwiseOR(F.col("bits").bitwiseAND(F.col("part"))).alias("value"), "bits")


def fingerprint_links(bits: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """All pairs ``a, b`` of fingerprints within ``max_bits`` of one another, each once.

    ``bits`` has distinct values. A value that more than ``crowd`` fingerprints share is cut further.
    """
    if not 0 <= max_bits < LEAST_BITS:
        raise ValueError(f"max_bits must be from 0 to {LEAST_BITS - 1}")
    masks = _cut(ALL, max_bits // 2 + 1)
    entries, searches = _entries(bits, masks, ball=False), _entries(bits, masks, ball=True)
    key, found = ["mask", "value"], []
    while True:
        crowded = stored(entries.groupBy(*key).count().where(
            (F.col("count") > crowd) & (F.bit_count("mask") < 64 - LEAST_BITS)).select(*key), "crowded")
        # only masks with a crowded value, of the few that there are
        masks = [r["mask"] & ALL for r in crowded.select("mask").distinct().collect()]
        calm = entries.join(crowded, key, "left_anti") if masks else entries
        pairs = searches.join(calm.withColumnRenamed("bits", "other"), key).where(
            (F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits))
        found.append(pairs.select(F.least("bits", "other").alias("a"), F.greatest("bits", "other").alias("b")))
        if not masks:
            return reduce(DataFrame.union, found).distinct()
        finer = {m: _cut(ALL & ~m, max_bits + 1) for m in masks}
        entries, searches = (stored(_cut_further(d.join(crowded, key, "left_semi"), finer), "crowded")
                             for d in (entries, searches))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, bits, component_id, kept``.

    ``component_id`` is the smallest id of the row's near copies. ``kept`` marks the row that stands for them:
    the one with that id and, where the id repeats, with the smallest ``text_key``.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "near_copies")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = rows.groupBy("bits").agg(F.min(place).alias("first"))
    roots = components(fingerprint_links(first.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    rooted = first.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    # written, so that the join below may split a fingerprint that many documents share
    named = stored(rooted.drop("first").join(smallest, "root").select(
        "bits", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_key")), "near_copies")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key"))
    return rows.join(named, "bits").select("doc_id", "text_key", "bits", "component_id", kept.alias("kept"))


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    found = near_copies(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
