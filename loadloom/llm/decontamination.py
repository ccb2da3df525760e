"""Detect benchmark contamination in training documents with suffix arrays, and remove contaminated documents.

A suffix array is built for each corpus shard during the scan, and every suffix of every benchmark item is looked up
in it by binary search. Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
They are compared by value, not by hash.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    find_covered_intervals,
    list_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    span_minima,
    struct_column,
)
from loadloom.llm.documents import row_key, unwrap_rows, wrap_rows
from loadloom.llm.shards import Columns, annotate, map_shards, shard_count
from loadloom.llm.suffix_array import PatternSearch, SuffixArray
from loadloom.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from loadloom.sources.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Bytes of benchmark text shipped to the tasks at a time. A larger benchmark requires one corpus scan per block.
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id, text`` rows.

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter. The new columns are:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window
    * ``hit_spans``: the matched words, as half-open ranges of word offsets
    * ``item_ids``: the sorted distinct ids of the items with a matching window
    * ``longest_match``: the longest contiguous match with one item, in words, or 0 if there are no hits
    * ``contaminated``: whether there are hits and they cover at least ``percent`` percent of the words

    Null or empty text has no words, in either table. Each document row is evaluated on its own text, regardless of
    its id. Duplicate items count once, and an item with a null id matches but is not listed. An empty benchmark
    matches nothing. Documents are only shuffled if the benchmark is larger than ``block_bytes``.
    """
    annotated = _with_hits(documents, benchmark, window, block_bytes).withColumn(
        "n_hit", _total_span_length(F.col("hit_spans"))
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return annotated.withColumn("contaminated", is_contaminated)


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving all columns unchanged."""
    return unwrap_rows(
        find_contamination(wrap_rows(documents), benchmark, **options).where(
            ~F.col("contaminated")
        )
    )


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact prefix match in the corpus for every suffix of every benchmark item.

    Returns ``item_id, item_start, length, doc_id, doc_start``, with offsets and lengths in words. Ties are broken by
    smallest document id (nulls last), then by earliest position. A suffix whose first word is not in the corpus has
    no row. Items that share an id are treated as one.
    """
    schema = f"item_id {_item_id_type(benchmark)}, item_start long, length long, doc_id long, doc_start long"
    texts = documents.select("doc_id", "text")

    def select_longest(matches: DataFrame) -> DataFrame:
        sort_key = F.struct(
            -F.col("length"), F.col("doc_id").isNull(), "doc_id", "doc_start"
        )
        best_match = F.min_by(
            F.struct("length", "doc_id", "doc_start"), sort_key
        ).alias("best")
        return (
            matches.groupBy("item_id", "item_start")
            .agg(best_match)
            .select("item_id", "item_start", "best.*")
        )

    def match_block(items: _BenchmarkBlock) -> DataFrame:
        return materialize(
            select_longest(
                map_shards(
                    texts,
                    lambda shard: _find_longest_shard_matches(shard, items),
                    schema,
                )
            ),
            "matches",
        )

    return select_longest(
        reduce(
            DataFrame.union,
            map(match_block, _iter_benchmark_blocks(benchmark, block_bytes)),
        )
    )


class _EncodedTexts:
    """Texts encoded as vocabulary ids. Id 0 terminates each text and also represents out-of-vocabulary words."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        self.counts = words.counts
        self.rows = segment_ids(words.counts + 1)
        self.firsts = lengths_to_offsets(words.counts + 1)[:-1]
        self.values = np.zeros(len(self.rows), np.int32)
        vocab_indices = pc.index_in(words.column(), vocabulary).fill_null(-1).to_numpy()
        self.values[concat_ranges(self.firsts, self.counts)] = vocab_indices + 1

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.firsts[self.rows[positions]]


class _BenchmarkBlock(_EncodedTexts):
    """A block of benchmark items. Its words form the vocabulary, since no other word can be part of a match."""

    def __init__(self, table: pa.Table):
        words = Words(table["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE)
        self.ids = table["item_id"].combine_chunks()
        self.vocabulary = words.column().unique()
        super().__init__(words, self.vocabulary)
        self.index = SuffixArray(self.values)


def _item_id_type(benchmark: DataFrame) -> str:
    return dict(benchmark.dtypes)["item_id"]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items = benchmark.select("item_id", "text").distinct()
    n_blocks = shard_count(items, block_bytes)
    for block_id in range(n_blocks):
        yield _BenchmarkBlock(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            ).toArrow()
        )


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    hits_schema = (
        "n_words long, hit_spans array<struct<start: long, end: long>>, "
        f"item_ids array<{_item_id_type(benchmark)}>, longest_match long"
    )

    def with_block_hits(df: DataFrame, items: _BenchmarkBlock) -> DataFrame:
        return annotate(
            df, ["text"], lambda texts: _find_hits(texts, items, window), hits_schema
        )

    def materialize_hits(items: _BenchmarkBlock) -> DataFrame:
        hits = with_block_hits(
            documents.select(row_key().alias("key"), "text"), items
        ).where(F.col("longest_match") > 0)
        return materialize(hits.drop("text").distinct(), "hits")

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    annotated = with_block_hits(documents, next(blocks))
    if remaining_hits := [materialize_hits(items) for items in blocks]:
        annotated = _merge_hits(annotated, reduce(DataFrame.union, remaining_hits))
    return annotated.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def _merge_hits(annotated: DataFrame, hits: DataFrame) -> DataFrame:
    hits_by_key = hits.groupBy("key").agg(
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        ),
        F.max("longest_match").alias("longest_match"),
    )
    spans, item_ids = (
        F.coalesce(F.concat(f"row.{name}", name), f"row.{name}")
        for name in ("hit_spans", "item_ids")
    )
    return unwrap_rows(
        wrap_rows(annotated).join(hits_by_key, "key", "left"),
        hit_spans=_merge_spans(spans),
        item_ids=item_ids,
        longest_match=F.greatest("row.longest_match", "longest_match"),
    )


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(extended))
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.concat(acc, F.array(span))
        )

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_or_append)


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_hits(texts: pa.Array, items: _BenchmarkBlock, window: int) -> Columns:
    corpus = _EncodedTexts(Words(texts, ALPHANUMERIC_LOWER_TABLE), items.vocabulary)
    index = SuffixArray(corpus.values)
    widths = np.clip(items.counts, 1, window)[items.rows]
    lengths, low, high = PatternSearch(index, items.values).longest(widths)
    matches = np.flatnonzero(lengths == widths)

    # Identical windows share a suffix array range, so deduplicate them and expand each range only once.
    _, first_indices, item_window_ids = np.unique(
        low[matches] << 32 | widths[matches], return_index=True, return_inverse=True
    )
    distinct = matches[first_indices]
    sizes = high[distinct] - low[distinct]
    positions = index.positions[concat_ranges(low[distinct], sizes)]
    window_ids = segment_ids(sizes)
    starts = corpus.within_text(positions)
    rows, starts, ends = find_covered_intervals(
        corpus.rows[positions], starts, starts + widths[distinct][window_ids]
    )
    doc_indices, item_indices = _join_distinct_pairs(
        window_ids, corpus.rows[positions], item_window_ids, items.rows[matches]
    )
    return (
        corpus.counts,
        list_column(rows, len(texts), struct_column(start=starts, end=ends)),
        list_column(doc_indices, len(texts), items.ids.take(item_indices)),
        _longest_match_per_text(corpus, items, rows, starts, ends),
    )


def _join_distinct_pairs(
    left_keys: np.ndarray,
    left_values: np.ndarray,
    right_keys: np.ndarray,
    right_values: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Inner join on the keys and return the sorted, distinct pairs of left and right values."""
    left_keys, left_values = np.divmod(np.unique(left_keys << 32 | left_values), 2**32)
    right_keys, right_values = np.divmod(
        np.unique(right_keys << 32 | right_values), 2**32
    )
    starts, ends = (
        np.searchsorted(left_keys, right_keys, side) for side in ("left", "right")
    )
    return np.divmod(
        np.unique(
            left_values[concat_ranges(starts, ends - starts)] << 32
            | np.repeat(right_values, ends - starts)
        ),
        2**32,
    )


def _longest_match_per_text(
    corpus: _EncodedTexts,
    items: _BenchmarkBlock,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return each text's longest match length by looking up its hit spans in the benchmark index.

    Looking up benchmark suffixes in the corpus index would only find the best-matching text in the shard.
    """
    positions = concat_ranges(corpus.firsts[rows] + starts, ends - starts + 1)
    hit_words = corpus.values[positions]
    hit_words[lengths_to_offsets(ends - starts + 1)[1:] - 1] = 0
    max_lengths = np.zeros(len(corpus.counts), np.int64)
    np.maximum.at(
        max_lengths,
        corpus.rows[positions],
        PatternSearch(items.index, hit_words).longest().lengths,
    )
    return max_lengths


def _find_longest_shard_matches(
    shard: pa.RecordBatch, items: _BenchmarkBlock
) -> Columns:
    shard = shard.sort_by("doc_id")
    corpus = _EncodedTexts(
        Words(shard["text"], ALPHANUMERIC_LOWER_TABLE), items.vocabulary
    )
    index = SuffixArray(corpus.values)
    lengths, low, high = PatternSearch(index, items.values).longest()
    matches = np.flatnonzero(lengths)
    positions = span_minima(index.positions, low[matches], high[matches])
    item_columns = items.ids.take(items.rows[matches]), items.within_text(matches)
    return (
        *item_columns,
        lengths[matches],
        shard["doc_id"].take(corpus.rows[positions]),
        corpus.within_text(positions),
    )
