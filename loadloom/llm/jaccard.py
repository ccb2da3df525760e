"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Build the inverted index and deduplicate identical shingle sets.
2. Assign each set to buckets (the ``homes`` column) keyed by the leaders of its shortest posting lists. Similar sets
   are guaranteed to share a bucket, while long boilerplate lists generate no candidate pairs.
3. Split each bucket into tiles of bounded size. Within a tile, run each set as a T-occurrence query against the other
   sets' lists. To avoid double counting, a pair is counted only in the bucket of its first common list.
4. Instead of pairs, each tile emits every set's link count and an edge to the smallest node in its component.

Deduplication needs clusters but not link counts, so it skips pairs already known to be connected. Its cost for a
group of near-duplicates is therefore linear in the group size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    to_byte_buffer,
    find_runs,
)
from loadloom.llm.components import find_connected_components
from loadloom.llm.divide_skip import divide_skip
from loadloom.llm.documents import (
    ROW_KEY_TYPE,
    compact_partitions,
    disable_broadcast,
    row_key,
    unwrap_rows,
    wrap_rows,
)
from loadloom.llm.exchange import get_num_ranges
from loadloom.llm.inverted_lists import LIST_DTYPE, InvertedLists
from loadloom.llm.shards import parse_arrow_schema, to_record_batch, get_shard_bytes
from loadloom.operators.groups import join_group_stats
from loadloom.sources.workspace import materialize, materialize_and_clean_up

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

_LINKED = f"node {ROW_KEY_TYPE}, root {ROW_KEY_TYPE}, links long"

# A bucket of n sets is split into sqrt(n / 16) chunks, or more if its byte size requires it. This spreads a large
# group of near-duplicates across many tiles while limiting how often each set is replicated.
_SETS_PER_SQUARED_CHUNKS = 16

# Approximate number of sets sampled per bucket and compared with all the others first. Does not affect results.
_SCOUTS = 64


def cluster_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of ``width``-word shingles,
    or a single shingle if it has fewer words; shingles are compared by 64-bit hash. Two documents are linked if
    their Jaccard similarity is at least ``percent``. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` is the number of directly linked documents, including exact duplicates.

    Text that is null or has no words yields an empty set and no links. Each row is a separate document, even with
    duplicate ids; a null id is never the smallest. Other columns are ignored. Empty input produces empty output.
    """
    rows, sets = _distinct_sets(documents, width, percent)
    edges = _linked(_explode_buckets(sets), F.lit(False), percent)
    link_counts = disable_broadcast(
        edges.groupBy("node").agg(F.sum("links").alias("links"))
    )
    roots = disable_broadcast(find_connected_components(edges.select("node", "root")))
    set_stats = sets.join(link_counts, "node", "left").join(roots, "node", "left")
    set_stats = set_stats.select(
        "digest",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    clusters = join_group_stats(
        rows.select("key", "n_shingles", "digest"),
        disable_broadcast(set_stats),
        "key",
        ["digest"],
        "left",
    )
    return clusters.select(
        "key.doc_id",
        "n_shingles",
        F.coalesce("root", "key")["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """

    def find_canonical_keys() -> DataFrame:
        rows, sets = _distinct_sets(documents, width, percent)
        roots = disable_broadcast(
            _find_similarity_components(_explode_buckets(sets), percent)
        )
        digest_roots = sets.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        clusters = join_group_stats(
            rows.select("key", "digest"),
            disable_broadcast(digest_roots),
            "key",
            ["digest"],
            "left",
        )
        return (
            clusters.where(F.col("key") == F.coalesce("root", "key"))
            .select("key")
            .distinct()
        )

    canonical_keys = disable_broadcast(
        materialize_and_clean_up(documents.sparkSession, find_canonical_keys, "keepers")
    )
    return unwrap_rows(
        wrap_rows(documents)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
    )


def _distinct_sets(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the :class:`InvertedLists` rows and one ``node`` per distinct set that has duplicates or may link."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 percent, not {percent}"
        )
    texts = documents.select(row_key().alias("key"), "text")
    lists = InvertedLists(width, percent).run(texts, ["key"], get_num_ranges(texts))
    rows = materialize(compact_partitions(lists), "inverted-lists")

    by_digest = rows.where(F.col("n_shingles") > 0).groupBy("digest")
    sets = by_digest.agg(
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("size"),
        F.max("lists").alias("lists"),
        F.max("homes").alias("homes"),
    )
    return rows, materialize(
        sets.where((F.col("copies") > 1) | (F.size("homes") > 0)), "sets"
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.select(
        F.explode("homes").alias("home"), "node", "copies", "size", "lists"
    )


def _find_similarity_components(bucketed: DataFrame, percent: int) -> DataFrame:
    """Run :func:`find_connected_components` on the similarity graph, skipping redundant comparisons.

    The first pass compares a small sample of each bucket with all of its sets. This fully covers small buckets and
    connects most of a near-duplicate group. The second pass compares the remaining pairs, except those within the
    bucket's largest component.
    """
    counts = disable_broadcast(
        bucketed.groupBy("home").count().where(F.col("count") > _SCOUTS)
    )
    is_deferred = F.coalesce(
        F.pmod(F.xxhash64("home", "node"), "count") >= _SCOUTS, F.lit(False)
    )
    with_counts = join_group_stats(bucketed, counts, "node", ["home"], "left")
    roots = find_connected_components(
        _linked(with_counts, is_deferred, percent).select("node", "root")
    )

    deferred = with_counts.where(is_deferred).join(
        disable_broadcast(roots), "node", "left"
    )
    deferred = deferred.withColumn("root", F.coalesce("root", "node"))
    components = deferred.groupBy("home", "root").count().groupBy("home")
    largest = components.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("parts"),
    )
    unresolved_buckets = materialize(largest.where(F.col("parts") > 1), "divided-homes")
    if unresolved_buckets.isEmpty():
        return roots
    remaining = join_group_stats(
        deferred, disable_broadcast(unresolved_buckets), "node", ["home"]
    )
    extra_edges = _linked(remaining, F.col("root") == F.col("largest"), percent)
    return find_connected_components(roots.union(extra_edges.select("node", "root")))


def _linked(bucketed: DataFrame, is_passive: Column, percent: int) -> DataFrame:
    """Find the links in each bucket, skipping pairs where both sets are passive."""
    return materialize(
        compact_partitions(_search(_build_tiles(bucketed, is_passive), percent)),
        "linked",
    )


def _build_tiles(bucketed: DataFrame, is_passive: Column) -> DataFrame:
    """Build one row per pair of chunks in a bucket, with member sets sorted by chunk and then by size.

    Passive sets go into separate chunks, which are numbered last and paired only with active chunks.
    """
    spark = bucketed.sparkSession

    def count_chunks(condition: Column) -> Column:
        count = F.count_if(condition)
        size = F.sum(F.when(condition, F.length("lists")).otherwise(0))
        chunks_by_size = F.least(F.ceil(size / get_shard_bytes(spark)), count)
        return F.greatest(
            F.floor(F.sqrt(count / _SETS_PER_SQUARED_CHUNKS)), chunks_by_size
        )

    buckets = bucketed.groupBy("home").agg(
        F.count("*").alias("sets"),
        count_chunks(~is_passive).alias("active"),
        count_chunks(is_passive).alias("passive"),
    )
    n_active = F.col("active")
    n_passive = F.col("passive")
    node_hash = F.xxhash64("node")
    with_counts = join_group_stats(
        bucketed,
        disable_broadcast(buckets.where((F.col("sets") > 1) & (n_active > 0))),
        "node",
        ["home"],
    )
    chunk_id = F.when(is_passive, n_active + F.pmod(node_hash, n_passive)).otherwise(
        F.pmod(node_hash, n_active)
    )
    n_tiles = F.when(is_passive, n_active).otherwise(n_active + n_passive)
    paired = with_counts.withColumn("own", chunk_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tiled = paired.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    member = F.struct(
        (F.col("own") > F.col("low")).alias("in_second"),
        "size",
        "node",
        "copies",
        "lists",
    )
    # Tiles are expensive to process relative to their byte size, so AQE must not coalesce these partitions.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    groups = tiled.repartition(n_partitions, "home", "low", "high").groupBy(
        "home", "low", "high"
    )
    tiles = groups.agg(F.sort_array(F.collect_list(member)).alias("members"))
    return tiles.select(
        "home", (F.col("low") == F.col("high")).alias("one_chunk"), "members"
    )


def _search(tiles: DataFrame, percent: int) -> DataFrame:
    output_schema = parse_arrow_schema(_LINKED)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            bounds = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            roots = np.arange(len(members))
            link_counts = np.zeros(len(members), np.int64)
            for bucket, is_single_chunk, start, end in zip(
                batch["home"], batch["one_chunk"], bounds, bounds[1:]
            ):
                tile_roots, link_counts[start:end] = _search_tile(
                    members[start:end], bucket.as_py(), is_single_chunk.as_py(), percent
                )
                roots[start:end] = tile_roots + start
            matched = np.flatnonzero(link_counts)
            nodes = members.field("node")
            yield to_record_batch(
                [nodes.take(matched), nodes.take(roots[matched]), link_counts[matched]],
                output_schema,
            )

    return tiles.mapInArrow(search_batches, _LINKED)


def _search_tile(
    members: pa.StructArray, bucket: int, is_single_chunk: bool, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's root index (the connected set with the smallest id) and linked document count in a tile."""
    sizes, copies = (members.field(name).to_numpy() for name in ("size", "copies"))
    data, byte_offsets = to_byte_buffer(members.field("lists"))
    entries = data.view(LIST_DTYPE)
    bounds = byte_offsets // LIST_DTYPE.itemsize
    order = np.lexsort((entries["id"], entries["length"]))
    list_ids = np.empty(len(entries), np.int64)
    list_ids[order] = segment_ids(find_runs(entries["id"][order])[1])
    weights = entries["weight"].astype(np.int64)
    in_bucket = entries["leader"] == bucket

    n_indexed = members.field("in_second").false_count
    postings = np.sort(
        (list_ids << 32 | segment_ids(np.diff(bounds)))[: bounds[n_indexed]]
    )
    starts = np.searchsorted(100 * sizes[:n_indexed], percent * sizes)
    ends = (
        np.arange(len(sizes))
        if is_single_chunk
        else np.searchsorted(percent * sizes[:n_indexed], 100 * sizes, "right")
    )

    nodes = members.field("node")
    id_order = (
        pc.sort_indices(nodes, [(name, "ascending") for name in nodes.type.names])
        .to_numpy()
        .astype(np.int64)
    )
    labels = np.argsort(id_order)
    link_counts = np.zeros(len(sizes), np.int64)
    for query in range(0 if is_single_chunk else n_indexed, len(sizes)):
        start = starts[query]
        end = ends[query]
        query_slice = slice(bounds[query], bounds[query + 1])
        if start >= end:
            continue
        min_overlaps = -(
            -percent * (sizes[query] + sizes[start:end]) // (100 + percent)
        )
        matches = divide_skip(
            postings,
            list_ids[query_slice],
            weights[query_slice],
            in_bucket[query_slice],
            start,
            min_overlaps,
        )
        if len(matches):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = merge_mask[labels[query]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return id_order[labels], link_counts
