import pytest

from loadloom.llm.shards import SHARD_BYTES_SETTING


@pytest.fixture
def small_shards(spark):
    """Lower the shard size so that even a tiny corpus is split into many shards."""
    spark.conf.set(SHARD_BYTES_SETTING, "8000")
    yield
    spark.conf.unset(SHARD_BYTES_SETTING)
