"""Tests for removing boilerplate lines shared across many sites."""

from pyspark.sql import functions as F

from loadloom.llm.lines import remove_boilerplate
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        ((1, "a", "Menu\nown\n\ntwo sites\nown"), ("own\n\ntwo sites\nown", 1)),
        ((2, "b", " Menu\r\n\ntwo sites\nMenu"), ("\ntwo sites", 2)),
        ((2, "c", "menu\n\nMenu\n"), ("menu\n\n", 1)),
        ((3, "c", "Menu"), ("", 1)),
        ((None, None, "two sites\nMenu"), ("two sites", 1)),
        ((4, "d", None), (None, 0)),
        ((5, "e", ""), ("", 0)),
        ((6, "a", f"{long_text}\nMenu"), (long_text, 1)),
        *[((7, "hot", "one site\nMenu"), ("one site", 1))] * 20,
    ]
    df = with_conflicting_columns(documents(spark, [row for row, _ in cases], SCHEMA))
    cleaned_df = remove_boilerplate(df, min_sites=3)
    rows = cleaned_df.collect()
    assert cleaned_df.columns == [*df.columns, "n_removed_lines"]
    actual = [(row.doc_id, row.source, row.text, row.n_removed_lines) for row in rows]
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], *expected) for row, expected in cases), key=str
    )
    assert_conflicting_columns_preserved(rows)


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (site, f"s{site}", "\n".join(str(n) for n in site_counts if site < n))
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows, SCHEMA), F.upper("source"), min_sites=300, precision=7
    )
    assert cleaned_df.where("doc_id = 0").first().text.split("\n") == [
        str(n) for n in site_counts if n < 300
    ]


def test_spare_mirrors_preserves_mirrored_articles(spark):
    rows = [
        (site, f"s{site}", text)
        for site in range(3)
        for text in ("An\narticle", f"Menu\n{site}")
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows, SCHEMA), min_sites=3, spare_mirrors=True
    )
    assert sorted(row.text for row in cleaned_df.collect()) == [
        "0",
        "1",
        "2",
        *["An\narticle"] * 3,
    ]


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [], SCHEMA)).collect() == []
