"""Mix sources by temperature: share to the power of an exponent, realised as block permutations.

Each source's weight is its share of all tokens raised to an exponent between 0 (all sources alike) and 1
(as they come), normalised. The exponent is bisected: the largest that reaches a target entropy, or the
smallest that keeps every source within a repetition limit; the limit wins where both are given. The
budget defaults to the fewest tokens with which every document is used at least once.

A source is read in passes. Whole passes take every document. For the last, part pass, the source's
documents are dealt into blocks of about ``BLOCK_DOCUMENTS``; each block is put in a pseudo-random order and
read until its part of the budget is met, to the nearest document. No source, however large, is ordered
in one task.

Null sources form one source. Null and empty texts count as one token, so they keep their place. Results
are the same for the same rows and seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import stored, table

BLOCK_DOCUMENTS = 512
PLACE_BITS = 20
MAX_REPEATS = 2.0
SEED = 17
ADDED = ("mix_tokens", "mix_pass", "mix_place")


def word_count(text: Column) -> Column:
    """Words of a text, one at least."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def _measure(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent: the normaliser, the entropy of the weights, and the largest share / weight."""
    columns = []
    for i, e in enumerate(exponents):
        power = F.pow("share", F.lit(e))
        columns += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("share") * e).alias(f"h{i}")]
    row = sources.agg(*columns, F.min("share").alias("low"), F.max("share").alias("high")).first()
    return [(z := row[f"z{i}"], math.log(z) - row[f"h{i}"] / z, (row["high"] / row["low"]) ** (1 - e))
            for i, e in enumerate(exponents)]


def find_exponent(sources: DataFrame, target_entropy: float | None, max_repeats: float | None,
                  sections: int = 8, steps: int = 8) -> float:
    """Narrow [0, 1] to the exponent that meets the targets; ``sources`` has ``share``.

    Each step measures ``sections`` points in one pass over the sources, so the driver never holds them.
    """
    def narrow(holds_above) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(steps):
            points = [low + (high - low) * i / sections for i in range(sections + 1)]
            above = [holds_above(m) for m in _measure(sources, points)]
            first = next((i for i, x in enumerate(above) if x), sections)
            low, high = points[max(0, first - 1)], points[first]
        return low, high

    found = []
    if target_entropy is not None:
        found.append(narrow(lambda m: m[1] < target_entropy)[0])
    if max_repeats is not None:
        found.append(narrow(lambda m: m[2] <= max_repeats * (1 + 1e-12))[1])
    return max(found, default=1.0)


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
                budget: int | None = None, tokens: Column | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with one row per use of a document, and the columns ``mix_tokens, mix_pass, mix_place``, which
    replace columns of the same names.

    ``mix_pass`` numbers the uses of a document from 1; reading by ``mix_pass, mix_place`` interleaves the
    blocks of all sources and keeps the order within each block. ``max_repeats`` limits how much oftener the smallest source is read than the largest.
    """
    tokens = word_count(F.col(text_col)) if tokens is None else tokens
    # numbered names, so that columns of the caller's never clash with the ones added here
    given = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
    key, text = F.col(given[id_col]), F.col(given[text_col])
    counted = docs.select(*[F.col(name).alias(own) for name, own in given.items()],
                          F.col(source_col).alias("source"), tokens.alias("mix_tokens"))
    result = lambda rows: rows.select(*[F.col(own).alias(name) for name, own in given.items() if name not in ADDED], *ADDED)
    totals = counted.groupBy("source").agg(F.sum("mix_tokens").alias("total"), F.count(F.lit(1)).alias("documents"))
    totals = stored(totals, "mixing")
    whole = totals.agg(F.sum("total")).first()[0]
    if not whole:
        return result(counted.withColumns({"mix_pass": F.lit(1), "mix_place": F.lit(0).cast("long")}))
    sources = totals.withColumn("share", F.col("total") / F.lit(whole))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    norm = _measure(sources, [exponent])[0][0]
    weight = F.pow("share", F.lit(exponent)) / norm
    if budget is None:
        budget = sources.agg(F.max(F.col("total") / weight)).first()[0]
    times = F.round(weight * budget / F.col("total"), 9)
    plan = sources.select(F.col("source").alias("mix_source"), F.floor(times).cast("int").alias("full"),
                          (times - F.floor(times)).alias("part"),
                          F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))
    rows = counted.join(plan, counted["source"].eqNullSafe(plan["mix_source"]))
    # ids may repeat or be null, so the text has a say in the block
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), key, text)).withColumn("block", F.pmod("draw", "blocks"))
    block = Window.partitionBy("mix_source", "block")
    order = block.orderBy(F.xxhash64(F.lit(seed + 1), "draw"), key, "mix_tokens")
    middle = F.sum("mix_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_tokens") / 2
    extra = (middle < F.col("part") * F.sum("mix_tokens").over(block)).cast("int")
    # the block's place in the upper bits, that of the document within it in the lower
    place = F.xxhash64(F.lit(seed), "mix_pass", "mix_source", "block").bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(
        F.pmod(F.col("number"), F.lit(1 << PLACE_BITS)).cast("long"))
    return result(rows.withColumns({"uses": F.col("full") + extra, "number": F.row_number().over(order)}).where("uses > 0")
                  .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), "uses")))
                  .withColumn("mix_place", place))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order, with sources evened out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
