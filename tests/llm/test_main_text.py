"""Tests for main-text extraction, using synthetic pages the decision tree was not trained on."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.html_blocks import extract_text_blocks
from loadloom.llm.labelled_pages import generate_labelled_pages
from loadloom.llm.main_text import SHALLOW_FEATURES, extract_main_text, train_block_tree
from tests.llm.making import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

SCHEMA = "page_id long, html string"
LINES = [
    "Headline",
    prose(1, 45),
    "Yes.",
    "A section",
    f"{prose(2, 20)} see this {prose(3, 9)}",
    "one",
    prose(4, 30),
]
BODY = (
    f"<p>{LINES[1]}<p>{LINES[2]}</p><h2>{LINES[3]}</h2><p>{LINES[4].replace('see this', '<a href=x>see this</a>')}</p>"
    f"<ul><li>{LINES[5]}</ul><blockquote><p>{LINES[6]}</p></blockquote>"
)
STORY = f"<h1>{LINES[0]}</h1>{BODY}"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(5)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{prose(i, 130)}</p></div>" for i in range(10, 14)
)
NOTICE = f"<p>{prose(20, 30)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{LINES[0]}</h1></header>"
    f"<aside>{NOTICE}</aside>{BODY}<section id='comments'>{COMMENTS}</section></article></main><footer>{NOTICE}",
    "named": f"<div class='cookieBar'>{NOTICE}</div><div class='content-sidebar-wrap'><div class='post has-comments'>"
    f"{STORY}<div class='ad-slot'>{NOTICE}</div></div><div id=sidebar>{NOTICE}</div></div>",
    "nameless": f"<DIV>{MENU}</DIV><div>{NOTICE}</div><div>{STORY}</div><div>{COMMENTS}</div><div>All rights</div>",
    "in a form": f"<form><div>{MENU}</div><div>{STORY}<h3>Related</h3>{MENU}</div><div>{NOTICE}</div></form>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<td>{STORY}<td>{NOTICE}<tr><td>Imprint</table>",
    "headline apart": f"<div class=a>{MENU}</div><h1>{LINES[0]}</h1><div class=b>{BODY}</div><div class=c>Legal</div>",
    "divs as paragraphs": f"<div>{MENU}</div><div><h1>{LINES[0]}</h1><div>{'</div><div>'.join(LINES[1:])}</div></div>"
    f"<div>{NOTICE}</div>",
    "nested comments": f"<div id=topnav>Home</div><article>{STORY}<article>{NOTICE}</article><ol class=commentlist>"
    f"<li>{NOTICE}</ol></article>",
    "flat": f"{MENU}{STORY}{MENU}<p>All rights reserved</p>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def collect_splits(tree) -> set[tuple[str, int]]:
    return (
        set()
        if isinstance(tree, bool)
        else {tree[:2]} | collect_splits(tree.up_to) | collect_splits(tree.above)
    )


def test_strips_markup_scripts_and_hidden_text():
    html = (
        "<!DOCTYPE html><title>T</title><SCRIPT>a = '<p>x</p>'</SCRIPT><style>p {}</style><!-- <p>no</p> -->"
        "<p title='a > b hidden'>1 < 2 &amp;lt; caf&eacute;&#33;\n\t un<b>broken</b><span hidden>no</span>&nbsp;<br>"
        "<a href=x>ab</a> cd<svg/><select><option>no</select><script>never closed"
    )
    blocks = [block[:3] for block in extract_text_blocks(html)]
    assert blocks == [("1 < 2 &lt; café! unbroken", 6, 0), ("ab cd", 2, 0.5)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" x&",
                "<p>",
                "</p>",
                "<li>",
                "</div>",
                "<div ",
                "<a href>",
                "<!--",
                "<td>",
            ]
        )
    )
)
def test_arbitrary_markup_produces_normalized_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def test_extracts_article_from_every_layout(spark, tree):
    pages_df = spark.createDataFrame(
        list(LAYOUTS.items()), "layout string, html string"
    )
    actual = {
        layout: text.split("\n")
        for layout, text in extract_main_text(pages_df, tree).collect()
    }
    assert actual == dict.fromkeys(LAYOUTS, LINES)


def test_tree_splits_on_word_and_link_features_of_block_and_neighbours(tree):
    used_features = {
        (feature, neighbour != 0)
        for feature, neighbour in collect_splits(tree)
        if feature in SHALLOW_FEATURES
    }
    assert len(used_features) == 4


def test_drops_asides_and_keeps_article_paragraphs_regardless_of_neighbours(
    spark, tree
):
    templates = ("<p>{}</p>", "<h2>{}</h2>", "<p><a href=x>{}</a></p>")
    neighbours = [
        "",
        *(
            template.format("other " * n_words)
            for template in templates
            for n_words in (1, 5, 12, 60)
        ),
    ]
    pages = [
        f"<aside>{before}{after}</aside><article><p>{'main ' * n_words}</p></article><footer>{after}{before}</footer>"
        for before, after, n_words in product(neighbours, neighbours, (1, 8, 40))
    ]
    texts = [
        row.text
        for row in extract_main_text(documents(spark, pages, SCHEMA), tree).collect()
    ]
    assert {tuple(set(text.split())) for text in texts} == {("main",)}


def test_training_labels_determine_extracted_text(spark):
    rows = [
        (f"<p>{prose(n, n)}<p><a href=x>link {n}</a>", f"link {n}")
        for n in range(1, 30)
    ] + [(None, None)]
    links_only_tree = train_block_tree(
        spark.createDataFrame(rows, "html string, main_text string"), SHALLOW_FEATURES
    )
    page_df = documents(spark, ["<p>a b c<p><a href=y>kept</a>"], SCHEMA)
    assert extract_main_text(page_df, links_only_tree).first().text == "kept"
    assert (
        train_block_tree(spark.createDataFrame([], "html string, main_text string"))
        is False
    )


def test_edge_case_pages(spark, tree, small_shards):
    paragraphs = [prose(seed, 20) for seed in range(8000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{NOTICE}</footer>", ""),
        ("<div>" * 20_000 + prose(1, 50), prose(1, 50)),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(documents(spark, [html for html, _ in cases], SCHEMA)),
        tree,
    )
    assert "Exchange" not in get_executed_plan(extracted_df)
    rows = extracted_df.collect()
    assert [row.text for row in rows] == [text for _, text in cases]
    assert_conflicting_columns_preserved(rows)
    assert extract_main_text(documents(spark, [], SCHEMA), tree).collect() == []
