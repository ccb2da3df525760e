"""Tests for DivideSkip, connected components and the Jaccard join against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import jaccard
from loadloom.llm.components import find_connected_components
from loadloom.llm.divide_skip import divide_skip
from loadloom.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    prose,
    make_ngrams,
    spaced_words,
    with_conflicting_columns,
    words,
)


def brute_force(texts, width, percent):
    shingles = [
        set(make_ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in map(spaced_words, texts)
    ]
    roots, degrees = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= percent * len(shingles[left] | shingles[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [(i, len(shingles[i]), roots[i], degrees[i]) for i in range(len(texts))]


@settings(deadline=None, database=None, max_examples=200)
@given(st.integers(0, 10**6))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    membership = rng.random((40, 700)) < rng.random((40, 1)) ** rng.choice([1, 8])
    membership[0, 0] = True
    query_lists = np.sort(rng.choice(40, rng.integers(1, 40), replace=False))
    weights = rng.integers(1, 5, len(query_lists))
    eligible = rng.random(len(query_lists)) < 0.8
    first_id = int(rng.integers(0, 300))
    min_overlaps = rng.integers(1, weights.sum() // 2 + 2) + rng.integers(0, 3, 350)
    query_membership = membership[query_lists, first_id : first_id + len(min_overlaps)]
    expected = first_id + np.flatnonzero(
        (weights @ query_membership >= min_overlaps)
        & eligible[query_membership.argmax(axis=0)]
    )
    list_ids, set_ids = np.nonzero(membership)
    np.testing.assert_array_equal(
        divide_skip(
            list_ids << 32 | set_ids,
            query_lists,
            weights,
            eligible,
            first_id,
            min_overlaps,
        ),
        expected,
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    expected = {
        **dict.fromkeys(range(101, 140), 100),
        **dict.fromkeys([*range(501, 560), 999], 500),
        9: 8,
    }
    assert (
        dict(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_clusters_match_brute_force_with_skew_boilerplate_and_chains(
    spark, small_shards
):
    hot_text = prose(1, 120)
    boilerplate = prose(2, 60)
    chain_words = words(3, 200)
    texts = [hot_text] * 110 + [
        replace_random_words(hot_text, seed, seed % 5) for seed in range(120)
    ]
    texts += [f"{boilerplate} {prose(10 + seed, seed)}" for seed in range(40)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 80, 8)]
    texts += [
        prose(4, 34),
        prose(4, 44),
        prose(5, 33),
        prose(5, 44),
        prose(6, 20_000),
        replace_random_words(prose(6, 20_000), 1, 99),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 9,
        "a " * 900,
    ]
    Random(0).shuffle(texts)
    actual = cluster_near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts, 5, 75)


def test_clusters_match_brute_force_when_all_shingles_are_frequent(spark):
    texts = [prose(seed, 4 + seed % 25, 6) for seed in range(250)]
    actual = cluster_near_duplicates(
        documents(spark, texts), width=2, percent=55
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts, 2, 55)


def test_deduplication_matches_brute_force_when_hot_buckets_contain_many_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_SCOUTS", 3)
    texts = [
        replace_random_words(prose(1, 120), seed, 1 + seed % 5) for seed in range(300)
    ]
    expected = [
        doc_id for doc_id, _, root, _ in brute_force(texts, 5, 75) if doc_id == root
    ]
    assert 10 < len(expected) < 200
    assert (
        sorted(
            row.doc_id
            for row in drop_near_duplicates(documents(spark, texts)).collect()
        )
        == expected
    )


def test_deduplication_avoids_all_pairs_comparison_in_large_cluster(spark, monkeypatch):
    pair_counts, original_search = [], jaccard._search

    def search_spy(tiles, percent):
        for one_chunk, in_second in tiles.select(
            "one_chunk", "members.in_second"
        ).collect():
            n_first = in_second.count(False)
            n_second = in_second.count(True)
            pair_counts.append(
                n_first * (n_first - 1) // 2 if one_chunk else n_first * n_second
            )
        return original_search(tiles, percent)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    texts = [f"{prose(1, 60)} copy{i}" for i in range(4000)]
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ] == [0]
    assert sum(pair_counts) < 100 * len(texts)


def test_keeps_one_row_per_cluster_with_null_negative_and_duplicate_ids(spark):
    first, second, third = (prose(seed, 100) for seed in range(3))
    expected = [
        (-4, replace_random_words(first, 1, 1)),
        (2, second),
        (None, third),
        (5, None),
        (6, None),
    ]
    duplicates = [(2, first), (None, first), (2, second), (None, third)]
    df = with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        cluster_near_duplicates(documents(spark, []), percent=0)
