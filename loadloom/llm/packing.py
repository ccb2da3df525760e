"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than the window."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
    struct_column,
)
from loadloom.llm.shards import (
    Columns,
    parse_arrow_schema,
    to_record_batch,
    get_shard_bytes,
    shard_count,
    iter_shards,
)
from loadloom.llm.tokenizing import Vocabulary

WINDOW_TOKENS = 2048

# Bytes of text per packing pool. This fills thousands of windows, so a larger pool would not improve packing.
POOL_BYTES = 16 << 20

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_OUTPUT_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_BATCH = 256


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window_size: int = WINDOW_TOKENS,
    pad_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into rows of ``sequence_id, n_tokens, input_ids, pieces``.

    Documents longer than ``window_size`` are first split into full windows and a remainder. Pieces are
    hash-partitioned into pools of bounded size in a single shuffle. Within a pool, pieces are assigned longest first
    to the open window with the smallest sufficient capacity. Ties in length are broken by ``doc_id``.

    ``input_ids`` holds little-endian uint32 values, padded to ``window_size`` unless ``n_tokens`` is a power of
    two. ``pieces`` maps each ``offset`` in the sequence to its document and token range.

    Null or empty text produces only the end-of-document token. Every row is packed, including rows with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input produces no sequences.
    """
    id_dtype = vocabulary.id_type()
    output_schema = parse_arrow_schema(_SEQUENCE_SCHEMA)
    texts = documents.select("doc_id", "text")
    pool_id = F.pmod(
        F.xxhash64("doc_id", "start", "ids"), F.lit(shard_count(texts, pool_bytes))
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        # Only exact duplicate rows, which share a hash, can skew a pool. An oversized pool is packed shard by shard.
        for pieces in iter_shards(batches, "ids", 2 * pool_bytes * id_dtype.itemsize):
            for columns in _pack_sequences(pieces, id_dtype, window_size, pad_id):
                yield to_record_batch(
                    [next_id + np.arange(len(columns[0])), *columns], output_schema
                )
                next_id += len(columns[0])

    pooled_pieces = _tokenize_and_split(
        texts, vocabulary, id_dtype, window_size
    ).withColumn("pool", pool_id)
    return pooled_pieces.groupBy("pool").applyInArrow(pack_pool, _SEQUENCE_SCHEMA)


class WindowCapacityTree:
    """Max segment tree that indexes open windows by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def put(self, window_id: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._windows[remaining].append(window_id)
        self._set(remaining, remaining)

    def take_tightest(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fitting window and return its id and remaining capacity, or None if no window fits."""
        if self._tree[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < required)
        remaining = node - self._leaves
        window_id = self._windows[remaining].pop()
        if not self._windows[remaining]:
            self._set(remaining, 0)
        return window_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node >>= 1


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply best-fit bin packing in input order and return each piece's window id and offset within that window."""
    open_windows = WindowCapacityTree(capacity)
    n_windows = 0
    placements = []
    for length in lengths.tolist():
        window_id, remaining = open_windows.take_tightest(length) or (
            n_windows,
            capacity,
        )
        n_windows = max(n_windows, window_id + 1)
        placements.append((window_id, capacity - remaining))
        if remaining > length:
            open_windows.put(window_id, remaining - length)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _tokenize_and_split(
    texts: DataFrame, vocabulary: Vocabulary, id_dtype: np.dtype, window_size: int
) -> DataFrame:
    shard_bytes = get_shard_bytes(texts.sparkSession)
    output_schema = parse_arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for shard in iter_shards(batches, "text", shard_bytes):
            encode = encode or vocabulary.encoder()
            ids, counts = encode(shard["text"])
            ids = np.insert(
                ids.astype(id_dtype), lengths_to_offsets(counts)[1:], vocabulary.end_id
            )
            counts = counts + 1
            n_pieces = -(-counts // window_size)
            rows = segment_ids(n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * window_size
            offsets = (
                lengths_to_offsets(np.minimum(counts[rows] - starts, window_size))
                * id_dtype.itemsize
            )
            yield to_record_batch(
                [
                    shard["doc_id"].take(rows),
                    starts,
                    counts[rows],
                    binary_column(ids, offsets),
                ],
                output_schema,
            )

    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _pack_sequences(
    pieces: pa.RecordBatch, id_dtype: np.dtype, window_size: int, pad_id: int
) -> Iterator[Columns]:
    data, byte_offsets = to_byte_buffer(pieces["ids"])
    ids = data.view(id_dtype)
    token_offsets = byte_offsets // id_dtype.itemsize
    table = pieces.append_column(
        "length", pa.array(np.diff(token_offsets))
    ).append_column("source", pa.array(token_offsets[:-1]))
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    table = table.drop_columns("ids").take(
        pc.sort_indices(table, [("length", "descending"), *tie_breakers])
    )

    window_ids, offsets = pack_best_fit(table["length"].to_numpy(), window_size)
    order = np.argsort(window_ids, kind="stable")
    for batch_start in range(0, window_ids.max() + 1, _SEQUENCES_PER_BATCH):
        indices = order[
            slice(
                *np.searchsorted(
                    window_ids,
                    [batch_start, batch_start + _SEQUENCES_PER_BATCH],
                    sorter=order,
                )
            )
        ]
        batch_pieces, rows = table.take(indices), window_ids[indices] - batch_start
        lengths = batch_pieces["length"].to_numpy()
        n_tokens = np.bincount(rows, lengths).astype(np.int64)
        bounds = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), window_size, n_tokens)
        )
        input_ids = np.full(bounds[-1], pad_id, _OUTPUT_ID_DTYPE)
        for target, source, length in zip(
            bounds[rows] + offsets[indices], batch_pieces["source"].to_numpy(), lengths
        ):
            input_ids[target : target + length] = ids[source : source + length]
        fields = {
            name: batch_pieces[name]
            for name in ("doc_id", "start", "length", "doc_tokens")
        }
        piece_metadata = list_column(
            rows, len(n_tokens), struct_column(**fields, offset=offsets[indices])
        )
        yield n_tokens, binary_column(
            input_ids, bounds * _OUTPUT_ID_DTYPE.itemsize
        ), piece_metadata
