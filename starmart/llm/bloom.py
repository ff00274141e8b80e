"""Bloom filter bits built by Spark tasks and tested with numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
HASHES = 4
BLOCK_WORDS = 8192


def positions(first: np.ndarray, second: np.ndarray, salt: int, size: int) -> np.ndarray:
    """Bit positions of keys, given by two 64-bit hashes each; one row for each hash function."""
    steps = np.arange(salt * HASHES + 1, (salt + 1) * HASHES + 1, dtype=np.uint64)[:, None]
    x = first.view(np.uint64)[None, :] + steps * (second.view(np.uint64)[None, :] | np.uint64(1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def contains(bits: np.ndarray, first: np.ndarray, second: np.ndarray, salt: int = 0) -> np.ndarray:
    """Whether each key may be in the filter; a key that was added always is."""
    at = positions(first, second, salt, len(bits) * 64)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)


def filter_bytes(count: int) -> int:
    return 8 * max(1, -(-count * BITS_PER_KEY // 64))


def filter_blocks(keys: DataFrame, size: int, salt: int = 0) -> DataFrame:
    """``block, words``: the filter's 64-bit words in blocks of ``BLOCK_WORDS``, without the blocks that are empty."""
    def spots(batches: Iterable[pd.DataFrame]):
        for b in batches:
            at = np.unique(positions(b["first"].to_numpy(), b["second"].to_numpy(), salt, size * 8))
            yield pd.DataFrame({
                "word": (at >> np.uint64(6)).astype(np.int64),
                "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64),
            })

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        words, at = np.zeros(BLOCK_WORDS, np.int64), rows["word"].to_numpy(np.int64)
        words[at % BLOCK_WORDS] = rows["bits"]
        return pd.DataFrame({"block": [at[0] // BLOCK_WORDS], "words": [words.tobytes()]})

    rows = keys.mapInPandas(spots, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return rows.groupBy(F.floor(F.col("word") / BLOCK_WORDS)).applyInPandas(filled, "block long, words binary")


def filter_bits(keys: DataFrame, size: int, salt: int = 0) -> np.ndarray:
    """A filter of ``size`` bytes over the long columns ``first`` and ``second``, as 64-bit words.

    Tasks put the filter together in blocks, which reach the driver a partition at a time. Word by word, the rows
    would take many times the filter's size there.
    """
    out = np.zeros(size // 8, np.uint64)
    for row in filter_blocks(keys, size, salt).toLocalIterator():
        part = out[row["block"] * BLOCK_WORDS:][:BLOCK_WORDS]
        part[:] = np.frombuffer(row["words"], np.uint64)[:len(part)]
    return out
