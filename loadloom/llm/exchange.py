"""Find the hashes shared between corpus shards without creating a Spark row per hash.

There are about as many hashes as words, and most occur once. Each shard therefore pre-aggregates its occurrences into
one entry per hash, and serializes the entries into one shuffle block per hash range. The first shuffle groups the
entries of all shards by range and emits responses for shared hashes only. A second shuffle groups each shard's
responses with its saved state.

This bounds skew: however frequent a hash is, its range receives one entry per shard, and a shard receives at most one
response per entry.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.arrays import find_runs
from loadloom.llm.shards import (
    SHARD_BYTES_SETTING,
    Columns,
    parse_arrow_schema,
    to_record_batch,
    get_shard_bytes,
    shard_count,
    iter_shards,
)

# Shuffle block schema. Ranges have non-negative addresses and shards have negative ones. A block that a shard
# addresses to itself holds its state.
_PARCELS = "address long, sender long, body binary"
_PARCELS_PER_BATCH = 4096
_RANGES_PER_PARTITION = 4

# Minimum bytes of input text per shuffle block, so the block count grows at most linearly with the corpus.
_TEXT_PER_PARCEL = 256


class HashExchange(ABC):
    """Base class for hash exchanges. Subclasses define the per-shard map, per-range reduce and finalize steps."""

    entry_type: np.dtype
    answer_type: np.dtype
    schema: str

    @abstractmethod
    def announce(self, shard: pa.RecordBatch) -> tuple[np.ndarray, tuple]:
        """Return one entry per distinct ``hash``, sorted by that field, and the arrays to save as shard state."""

    @abstractmethod
    def answer(
        self, entries: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the responses to a range's hash-sorted entries, and the destination shard address of each."""

    @abstractmethod
    def conclude(self, state: tuple, responses: np.ndarray) -> Columns:
        """Build a shard's output from its saved state and the responses it received."""

    def run(self, rows: DataFrame, order: list[str], n_ranges: int) -> DataFrame:
        """Run the exchange on rows with a ``text`` column, using ``n_ranges`` from :func:`get_num_ranges`.

        Rows are sorted by ``order`` within each partition so that a retried task produces the same shards.
        """
        shard_bytes = get_exchange_shard_bytes(rows.sparkSession, n_ranges)
        block_schema = parse_arrow_schema(_PARCELS)
        result_schema = parse_arrow_schema(self.schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(
                iter_shards(batches, "text", shard_bytes)
            ):
                address = -1 - (TaskContext.get().partitionId() << 31 | shard_index)
                entries, state = self.announce(shard)
                yield to_record_batch(
                    [
                        [address],
                        [address],
                        [zstandard.compress(pickle.dumps(state), 1)],
                    ],
                    block_schema,
                )
                yield from _build_shuffle_blocks(
                    entries,
                    (entries["hash"] >> 32) * np.uint64(n_ranges) >> 32,
                    address,
                    block_schema,
                )

        def reduce_range(blocks: pa.Table) -> pa.Table:
            address = blocks["address"][0].as_py()
            if address < 0:
                return blocks.cast(block_schema)
            parts = [
                _deserialize_records(body.as_buffer(), self.entry_type)
                for body in blocks["body"]
            ]
            senders = np.repeat(
                blocks["sender"].to_numpy(), [len(part) for part in parts]
            )
            entries = np.concatenate(parts)
            hash_order = np.argsort(entries["hash"])
            responses, destinations = self.answer(
                entries.take(hash_order), senders[hash_order]
            )
            destination_order = np.argsort(destinations, kind="stable")
            response_batches = _build_shuffle_blocks(
                responses.take(destination_order),
                destinations[destination_order],
                address,
                block_schema,
            )
            return pa.Table.from_batches(response_batches, block_schema)

        def finalize_shard(blocks: pa.Table) -> pa.Table:
            bodies = dict(zip(blocks["sender"].to_pylist(), blocks["body"].to_pylist()))
            state = pickle.loads(
                zstandard.decompress(bodies.pop(blocks["address"][0].as_py()))
            )
            responses = [
                _deserialize_records(body, self.answer_type)
                for _, body in sorted(bodies.items())
            ]
            columns = self.conclude(
                state, np.concatenate([np.zeros(0, self.answer_type), *responses])
            )
            return pa.table(to_record_batch(columns, result_schema))

        entry_blocks = rows.sortWithinPartitions(*order).mapInArrow(
            map_partition, _PARCELS
        )
        response_blocks = entry_blocks.groupBy("address").applyInArrow(
            reduce_range, _PARCELS
        )
        return response_blocks.groupBy("address").applyInArrow(
            finalize_shard, self.schema
        )


def get_num_ranges(rows: DataFrame) -> int:
    """Return the number of hash ranges: one per shard to bound range size, and several per partition to balance load.

    Every shard sends a block to every range. Beyond 64 GiB of text, the range count and the shard size therefore both
    grow with the square root of the corpus size, unless the shard size is set in the session config.
    """
    spark = rows.sparkSession
    n_ranges = shard_count(rows, get_shard_bytes(spark))
    if _is_shard_size_adaptive(spark):
        n_ranges = min(
            n_ranges, math.isqrt(n_ranges * get_shard_bytes(spark) // _TEXT_PER_PARCEL)
        )
    return max(
        n_ranges,
        _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_exchange_shard_bytes(spark: SparkSession, n_ranges: int) -> int:
    """Return the shard size in bytes for an exchange over ``n_ranges`` hash ranges."""
    return (
        max(get_shard_bytes(spark), n_ranges * _TEXT_PER_PARCEL)
        if _is_shard_size_adaptive(spark)
        else get_shard_bytes(spark)
    )


def _is_shard_size_adaptive(spark: SparkSession) -> bool:
    return spark.conf.get(SHARD_BYTES_SETTING, None) is None


def _build_shuffle_blocks(
    records: np.ndarray, addresses: np.ndarray, sender: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    starts, lengths = find_runs(addresses)
    for batch_start in range(0, len(starts), _PARCELS_PER_BATCH):
        batch = slice(batch_start, batch_start + _PARCELS_PER_BATCH)
        bodies = [
            _serialize_records(records[start : start + length])
            for start, length in zip(starts[batch], lengths[batch])
        ]
        yield to_record_batch(
            [addresses[starts[batch]], [sender] * len(bodies), bodies], schema
        )


def _serialize_records(records: np.ndarray) -> bytes:
    """Compress records as byte planes, since the high bytes of sorted hashes and small integers compress well."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), 1
    )


def _deserialize_records(body: bytes | pa.Buffer, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()
