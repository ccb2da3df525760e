"""Tests for language identification, using synthetic languages with distinct syllables."""

from random import Random

import pytest

from loadloom.llm.language import MAX_LANGUAGES, identify_languages, train_dictionaries
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka ri to mu sen lo",
    "bb": "ar ki ot um nes ol",
    "cc": "да но ви ле ст ру",
}


def generate_text(language: str, seed: int, count: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(2, 4)))
        for _ in range(count)
    )


LABELLED_SAMPLES = [
    (language, generate_text(language, seed, 60))
    for language in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        spark.createDataFrame(LABELLED_SAMPLES, SCHEMA),
        sample_texts=20,
        dictionary_bytes=4000,
    )


def test_dictionaries_are_bounded_and_ignore_order_duplicates_and_invalid_rows(
    spark, dictionaries
):
    rows = [
        *LABELLED_SAMPLES[::-1],
        *LABELLED_SAMPLES[:1] * 50,
        (None, "unlabelled"),
        ("aa", None),
        ("dd", "12 !"),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert (
        train_dictionaries(df, sample_texts=20, dictionary_bytes=4000) == dictionaries
    )
    assert (
        list(dictionaries) == list(SYLLABLES)
        and max(map(len, dictionaries.values())) <= 4000
    )


def test_identifies_unseen_documents_using_full_text(spark, dictionaries, small_shards):
    cases = [
        (language, generate_text(language, 100 + n, n))
        for language in SYLLABLES
        for n in (8, 40, 300)
    ] * 2
    cases += [("cc", generate_text("cc", 99, 30).upper().replace(" ", "!! 7"))]
    cases += [("bb", f"{generate_text('aa', 1, 700)} {generate_text('bb', 1, 30_000)}")]
    predictions_df = identify_languages(
        with_conflicting_columns(spark.createDataFrame(cases, SCHEMA)), dictionaries
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    rows = predictions_df.collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (language, False) for language, _ in cases
    ]
    assert all(0 < row.score <= 1 for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_rejects_non_alphabetic_and_ambiguous_texts(spark, dictionaries):
    *non_alphabetic, unknown_script = identify_languages(
        documents(spark, [None, "", "12 €", "漢字 かな"]), dictionaries
    ).collect()
    assert {(row.lang_pred, row.score, row.rejected) for row in non_alphabetic} == {
        ("und", 0, True)
    }
    assert unknown_script.rejected and unknown_script.lang_pred in SYLLABLES
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    assert identify_languages(
        documents(spark, [generate_text("aa", 1, 50)]), identical_dictionaries
    ).first()[2:] == ("x", 0, True)


def test_single_language_empty_inputs_and_language_limit(spark, dictionaries):
    df = documents(spark, [generate_text("aa", 77, 20)])
    assert not identify_languages(df, {"aa": dictionaries["aa"]}).first().rejected
    assert identify_languages(
        df, train_dictionaries(documents(spark, [], SCHEMA))
    ).first()[2:] == ("und", 0, True)
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
    with pytest.raises(ValueError, match="lang"):
        train_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'word' AS text"
            )
        )
