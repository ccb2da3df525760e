"""Tests for compact windows and substring deduplication against brute-force references."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import passages
from loadloom.llm.arrays import mix64
from loadloom.llm.compact_windows import PassageMatchConfig, build_cartesian_nodes
from loadloom.llm.passages import remove_repeated_passages
from loadloom.llm.shards import SHARD_BYTES_SETTING
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    make_ngrams,
    spaced_words,
    with_conflicting_columns,
    words,
)


def removed_words(row) -> set[int]:
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def assert_passages_deduplicated(rows, texts, rule):
    """Assert that all exact repeats are removed, each removal mostly matches an earlier source, and the rest is kept."""
    seen = set()
    for row, doc_words in zip(rows, map(spaced_words, texts), strict=True):
        ngrams, removed = make_ngrams(doc_words, rule.min_words), removed_words(row)
        assert {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(rule.min_words)
        } <= removed
        seen.update(ngrams)
        for start, end, source_id, similarity in row.passages:
            shingles = set(make_ngrams(doc_words[start:end], rule.width))
            shared_shingles = shingles & set(
                make_ngrams(spaced_words(texts[source_id]), rule.width)
            )
            assert source_id < row.doc_id and end - start >= rule.min_words
            assert (
                len(shared_shingles) / len(shingles) >= similarity >= rule.percent / 100
            )
        assert spaced_words(row.text) == [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ]
        assert row.n_removed_words == len(removed)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, min_length):
    hashes = mix64(np.array(sum(texts, []), np.int64))
    starts, centres, ends = build_cartesian_nodes(
        hashes, np.array([len(text) for text in texts], np.int64), min_length
    )
    offset = 0
    for text in texts:
        for start in range(offset, offset + len(text)):
            for end in range(start + min_length, offset + len(text) + 1):
                (centre,) = centres[
                    (starts <= start)
                    & (start <= centres)
                    & (centres < end)
                    & (end <= ends)
                ]
                assert hashes[centre] == hashes[start:end].min()
        offset += len(text)


def test_repetitive_text_produces_few_windows():
    assert (
        build_cartesian_nodes(
            np.ones(100_000, np.uint64), np.array([100_000]), 50
        ).shape[1]
        < 6000
    )


def test_finds_repeats_despite_hot_shingles_and_regardless_of_partitioning(
    spark, small_shards
):
    hot_passage = prose(1, 70)
    short_passage = prose(2, 45)
    rare_suffix = prose(3, 8)
    texts = [
        f"{prose(100 + i, 30)} {short_passage} {prose(200 + i, 30)}" for i in range(30)
    ]
    texts += [
        f"{prose(300 + i, i)}\n{hot_passage} {prose(400 + i, 20)}" for i in range(40)
    ]
    texts += [
        f"{prose(500 + i, 25)} {short_passage} {rare_suffix} {prose(600 + i, 9)}"
        for i in range(2)
    ]
    texts += [
        prose(4, 50),
        prose(4, 50).upper(),
        prose(5, 49),
        prose(5, 49),
        "la " * 3000,
        "la " * 60,
    ]
    texts += [
        f"{prose(6, 60)} {prose(6, 60)}",
        prose(7, 20_000),
        f"new {prose(7, 20_000)} end",
        None,
        "",
        " ",
    ]
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert_passages_deduplicated(rows, texts, PassageMatchConfig())
    assert [row.n_removed_words for row in rows[:72]] == [0] * 31 + [70] * 39 + [0, 53]
    assert [row.text for row in rows[-6:]] == [
        texts[-6],
        texts[-5],
        "new end",
        None,
        "",
        " ",
    ]

    spark.conf.set(SHARD_BYTES_SETTING, str(1 << 30))
    assert (
        sorted(remove_repeated_passages(documents(spark, texts).coalesce(1)).collect())
        == rows
    )


def test_removes_all_exact_repeats_when_all_shingles_are_frequent(spark):
    rule = PassageMatchConfig(min_words=9, width=2)
    texts = [prose(seed, 60, 3 + seed % 2 * 9) for seed in range(120)]
    rows = sorted(remove_repeated_passages(documents(spark, texts), rule).collect())
    assert_passages_deduplicated(rows, texts, rule)
    assert sum(row.n_removed_words > 0 for row in rows) > 30


def test_finds_passages_with_replaced_inserted_and_deleted_words(spark):
    texts, rng = [], Random(0)
    for seed in range(60):
        edited = words(seed, 130)
        for pos in (86, 43):
            edited[pos : pos + rng.randint(0, 1)] = ["new"] if seed % 3 else []
        texts += [
            prose(seed, 200),
            f"{prose(1000 + seed, 40)} {' '.join(edited)} {prose(2000 + seed, 40)}",
        ]
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert_passages_deduplicated(rows, texts, PassageMatchConfig())
    assert sum(row.n_removed_words >= 125 for row in rows[1::2]) >= 58
    assert all(row.text == text for row, text in zip(rows[::2], texts[::2]))


def test_finds_passages_adjacent_in_duplicate_but_not_in_source(spark):
    texts = []
    for seed in range(0, 30, 3):
        first = words(seed, 130)
        second = words(seed + 1, 130)
        source = [*first, *words(seed + 2, 500), *second]
        for passage in (first, second):
            passage[43] = passage[86] = "new"
        texts += [
            " ".join(source),
            " ".join(first + second if seed % 2 else second + first),
        ]
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert_passages_deduplicated(rows, texts, PassageMatchConfig())
    assert [row.n_removed_words for row in rows] == [0, 260] * 10


def test_finds_similar_passages_when_earlier_documents_contain_their_fragments(spark):
    texts, duplicate_ids = [], []
    for seed, docs_per_fragment in ((0, 1), (10, 5), (20, 150)):
        fragments = [prose(seed + i, 45) for i in range(3)]
        for fragment in fragments * docs_per_fragment:
            texts.append(
                f"{prose(1000 + len(texts), 30)} {fragment} {prose(2000 + len(texts), 30)}"
            )
        texts += ["{} a {} b {}".format(*fragments), "{} c {} d {}".format(*fragments)]
        duplicate_ids.append(len(texts) - 1)
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert_passages_deduplicated(rows, texts, PassageMatchConfig())
    assert {
        row.doc_id: row.n_removed_words for row in rows if row.passages
    } == dict.fromkeys(duplicate_ids, 137)


def test_avoids_all_pairs_comparison_for_runs_of_frequent_words(spark, monkeypatch):
    # Synthetic noise: each text has a unique word between two shared runs, each too short to count as a passage.
    texts = [f"{'la ' * 40}own{i} {'di ' * 40}" for i in range(150)]
    pair_counts = []
    original_as_claims = passages._as_claims

    def as_claims_spy(matches_df, sources):
        pair_counts.append(matches_df.select("doc_id", "source_id").distinct().count())
        return original_as_claims(matches_df, sources)

    monkeypatch.setattr(passages, "_as_claims", as_claims_spy)
    assert [
        row.text
        for row in sorted(remove_repeated_passages(documents(spark, texts)).collect())
    ] == texts
    assert sum(pair_counts) <= 2 * len(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 7), min_size=3, max_size=30), st.integers(1, 7))
def test_candidate_ranges_are_exactly_those_with_enough_distinct_shared_shingles(
    inner_tokens, n_shared
):
    rule = PassageMatchConfig(min_words=5, width=1)
    tokens = [0, *inner_tokens, 0]
    expected = set()
    for start in range(len(tokens)):
        for stop in range(start + rule.min_tokens, len(tokens) + 1):
            is_shared = [token < n_shared for token in set(tokens[start:stop])]
            if max(tokens[start], tokens[stop - 1]) < n_shared and 100 * sum(
                is_shared
            ) >= rule.percent * len(is_shared):
                expected.update(range(start, stop))
    candidate_ranges = passages._find_candidate_ranges(
        np.array(tokens), np.array(tokens) < n_shared, rule
    )
    assert {
        pos for start, stop in candidate_ranges for pos in range(start, stop)
    } == expected


def test_edge_case_ids_extra_columns_and_empty_input(spark):
    shared, other = prose(1, 60), prose(2, 60)
    unchanged_rows = [(None, shared), (-5, shared), (-5, shared), (9, other)]
    df = with_conflicting_columns(
        documents(spark, [*unchanged_rows, (9, shared), (2**62, f"é {shared}")])
    )
    rows = remove_repeated_passages(df).collect()
    expected = [*unchanged_rows, (9, ""), (2**62, "é")]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert_conflicting_columns_preserved(rows)
    assert remove_repeated_passages(documents(spark, [])).collect() == []
