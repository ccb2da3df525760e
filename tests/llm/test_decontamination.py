"""Tests for suffix arrays and benchmark decontamination against brute-force references."""

import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from loadloom.llm.suffix_array import SuffixArray
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    lowercase_ascii,
    get_executed_plan,
    prose,
    make_ngrams,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force(text, items, ngram_size):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        width = min(ngram_size, len(split(item)))
        item_ngrams = set(make_ngrams(split(item), width)) if width else set()
        for start, ngram in enumerate(make_ngrams(doc_words, width)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3])))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    positions = SuffixArray(np.array(symbols)).positions.tolist()
    suffixes = [symbols[pos : symbols.index(0, pos)] for pos in positions]
    assert suffixes == sorted(suffixes)
    assert sorted(positions) == np.flatnonzero(symbols).tolist()


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1200])
def test_hits_match_brute_force_regardless_of_block_size(
    spark, small_shards, block_bytes
):
    items = [(i, prose(i, 3 + 2 * i, 4)) for i in range(7)]
    items += [
        (3, items[3][1]),
        (20, None),
        (21, "?!"),
        (None, "Größe, MATTERS"),
        (22, "w1 " * 40),
    ]
    texts = [prose(100 + i, 3 * i, 5) for i in range(60)] + [
        None,
        "",
        "größe-matters",
        "w1 " * 30_000,
        items[6][1],
    ]
    result_df = find_contamination(
        documents(spark, texts),
        documents(spark, items, ITEM_SCHEMA),
        5,
        block_bytes=block_bytes,
    )
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        hit_positions = [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(
            row.text, items, 5
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions) and 20 * len(hit_positions) >= row.n_words,
        )
    assert [row.longest_match for row in sorted(rows)[-5:]] == [0, 0, 2, 40, 15]


def test_longest_matches_and_positions_match_brute_force(spark, small_shards):
    items = [prose(i, 12, 4) + " nowhere w0" for i in range(4)]
    texts = [prose(50 + i, 30, 4) for i in range(50)]
    expected = set()
    for item_id, item in enumerate(map(split, items)):
        for start in range(len(item)):
            suffixes = (
                (i, pos, doc_words[pos:])
                for i, doc_words in enumerate(map(split, texts))
                for pos in range(len(doc_words))
            )
            neg_length, doc_id, pos = min(
                (-len(commonprefix([item[start:], suffix])), i, pos)
                for i, pos, suffix in suffixes
            )
            expected |= (
                {(item_id, start, -neg_length, doc_id, pos)} if neg_length else set()
            )
    matches_df = find_longest_matches(
        documents(spark, texts), documents(spark, items, ITEM_SCHEMA), block_bytes=700
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_removes_documents_at_five_percent_threshold_and_preserves_the_rest(spark):
    item = prose(1, 13)
    rows = [(1, f"{item} {prose(2, 247)}"), (1, f"{item} {prose(2, 248)}")]
    rows += [(None, None), (None, None), (2, prose(1, 12))]
    df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "true AS contaminated"
    )
    cleaned_df = remove_contaminated(df, documents(spark, [item], ITEM_SCHEMA))
    assert cleaned_df.columns == df.columns and "Exchange" not in get_executed_plan(
        cleaned_df
    )
    actual = cleaned_df.collect()
    assert [(row.doc_id, row.text, row.contaminated) for row in actual] == [
        (*row, True) for row in rows[1:]
    ]
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "book", [prose(1, 100_000), "la " * 100_000], ids=["varied", "repetitive"]
)
def test_handles_very_long_text_in_both_corpus_and_benchmark(spark, book):
    docs_df = documents(spark, [f"preface {book}"])
    items_df = documents(spark, [book], ITEM_SCHEMA)
    assert find_contamination(docs_df, items_df).select(
        "n_hit", "longest_match"
    ).first() == (100_000, 100_000)
    assert find_longest_matches(docs_df, items_df).where("item_start = 0").first()[
        2:
    ] == (100_000, 0, 1)


def test_empty_inputs(spark):
    assert (
        remove_contaminated(
            documents(spark, ["a"]), documents(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        remove_contaminated(
            documents(spark, []), documents(spark, ["a"], ITEM_SCHEMA)
        ).count()
        == 0
    )
