import numpy as np
from pyspark.sql import functions as F

from starmart.llm.bloom import BLOCK_WORDS, contains, filter_bits, filter_blocks, positions


def test_filter_reaches_the_driver_in_blocks(spark):
    """A full filter comes as few large rows and equals one built in place."""
    size = 8 * (3 * BLOCK_WORDS + 5)
    keys = spark.range(50_000).select(F.xxhash64("id").alias("first"), F.xxhash64("id", F.lit(1)).alias("second"))
    first, second = (keys.toPandas()[c].to_numpy() for c in ("first", "second"))
    want = np.zeros(size // 8, np.uint64)
    at = positions(first, second, 2, size * 8).ravel()
    np.bitwise_or.at(want, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
    found = filter_bits(keys, size, 2)
    assert (found == want).all() and contains(found, first, second, 2).all()
    assert filter_blocks(keys, size, 2).count() == 4


def test_filter_without_keys_is_empty(spark):
    assert not filter_bits(spark.range(0).selectExpr("id first", "id second"), 64).any()
