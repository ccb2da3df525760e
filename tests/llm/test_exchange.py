"""Tests for sizing the hash exchange on corpora too large to materialize in a test."""

import pytest

from loadloom.llm import exchange
from loadloom.llm.shards import DEFAULT_SHARD_BYTES, get_shard_bytes
from tests.llm.making import documents


@pytest.fixture
def sized_for(spark, monkeypatch):
    """Return a function that computes the range count and shard size for a corpus size in bytes."""

    def compute_sizes(total_bytes):
        monkeypatch.setattr(
            exchange,
            "shard_count",
            lambda df, shard_bytes: -(-total_bytes // shard_bytes),
        )
        n_ranges = exchange.get_num_ranges(documents(spark, []))
        return n_ranges, exchange.get_exchange_shard_bytes(spark, n_ranges)

    return compute_sizes


@pytest.mark.parametrize("total", [1 << 30, 1 << 36, 1 << 40, 100 << 40])
def test_shuffle_blocks_grow_at_most_linearly_and_range_size_approximates_shard_size(
    sized_for, total
):
    n_ranges, shard_bytes = sized_for(total)
    assert n_ranges * total / shard_bytes <= total / 256
    assert total / n_ranges == pytest.approx(shard_bytes, rel=0.01)
    assert (shard_bytes == DEFAULT_SHARD_BYTES) == (total <= 1 << 36)


def test_configured_shard_size_applies_regardless_of_corpus_size(
    spark, small_shards, sized_for
):
    assert sized_for(10**6 * get_shard_bytes(spark)) == (10**6, get_shard_bytes(spark))
