"""Scale settings sized from the input."""

from starmart.session import MB, scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * MB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 100 * (1 << 40) // (256 * MB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.autoBroadcastJoinThreshold"] == str(64 * MB)
    assert big["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
