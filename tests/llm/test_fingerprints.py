"""Tests for quartile digests against a byte-by-byte reference implementation."""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa

from loadloom.llm.fingerprints import (
    MAX_DISTANCE,
    compute_distances,
    compute_digests,
    with_fingerprint,
    with_similarity,
)
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    raw, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + raw
    for end in range(5, len(padded) + 1):
        current, *preceding = padded[end - 5 : end][::-1]
        for salt, (second, third) in enumerate(combinations(preceding, 2), start=1):
            value = (
                int.from_bytes([current, second, third, salt], "little")
                * 0x85EBCA6B
                % 2**32
            )
            counts[(value ^ value >> 13) * 0xC2B2AE35 % 2**32 >> 24] += 1
    quartiles = sorted(counts)[63:192:64]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return (
        bytes([zlib.crc32(raw) % 256, int(4 * math.log2(len(raw) + 1)), *ratios]).hex()
        + f"{body:0128x}"
    )


def test_digests_match_reference_regardless_of_other_texts_in_batch():
    texts = [
        None,
        "",
        "a",
        "añb\0",
        "x" * 65_515,
        "",
        "edge",
        prose(1, 9000),
        "",
        prose(2, 50),
    ]
    expected = [reference_fingerprint(text) for text in texts]
    for offset in range(6):
        assert compute_digests(pa.array(texts)[offset:]) == expected[offset:]
    assert compute_digests(pa.array([None], pa.string())) == expected[:1]


def test_distance_increases_with_edits_and_is_bounded_and_symmetric():
    text = prose(1, 400)
    other_digests = pa.array(
        compute_digests(
            pa.array(
                [
                    *(
                        replace_random_words(text, 2, n_edits)
                        for n_edits in (0, 4, 40, 200)
                    ),
                    "é" * 10**6,
                ]
            )
        )
    )
    base_digests = pa.array(compute_digests(pa.array([text] * len(other_digests))))
    distances = compute_distances(base_digests, other_digests).to_numpy()
    assert (
        distances[0] == 0
        and (np.diff(distances) > 0).all()
        and distances[-1] == MAX_DISTANCE
    )
    assert (
        compute_distances(other_digests, base_digests).to_pylist() == distances.tolist()
    )


def test_fingerprints_and_compares_every_row_without_shuffle(spark, small_shards):
    texts = [
        None,
        "",
        prose(1, 3000),
        prose(1, 3000),
        prose(1, 3000) + " the end counts too" * 500,
    ]
    fingerprinted_df = with_fingerprint(
        with_conflicting_columns(documents(spark, texts)).selectExpr(
            "*", "1 AS fingerprint"
        )
    )
    paired_df = fingerprinted_df.selectExpr(
        "*", f"'{reference_fingerprint(texts[2])}' AS other", "string(NULL) AS nothing"
    )
    similarity_df = with_similarity(
        paired_df, "fingerprint", near="other", unknown="nothing"
    )
    assert "Exchange" not in get_executed_plan(similarity_df)
    rows = similarity_df.collect()
    assert rows[0].fingerprint == rows[1].fingerprint
    assert [row.near for row in rows[:4]] == [0, 0, 1, 1] and 0 < rows[4].near < 1
    assert {row.unknown for row in rows} == {None}
    assert_conflicting_columns_preserved(rows)
    assert with_fingerprint(documents(spark, [])).collect() == []
