"""Synthetic training data for the main-text classifier, for use until you have your own labelled pages.

The classifier uses word counts, not the words themselves. These pages therefore combine typical sections and markup
styles at varying lengths, with one placeholder word for the article and another for everything else.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.html_blocks import extract_text_blocks

PAGES_PER_LAYOUT = 160

_LINK = "a href=/"
_SUBHEADING = "h2|h3|h4|h5|h6"
_PAGE_SECTIONS = (
    "top",
    "menu",
    "notice",
    "advert",
    "story",
    "comments",
    "sidebar",
    "bottom",
)

# Section wrappers for each layout: semantic tags, descriptive classes, opaque classes, table cells, no block element.
_LAYOUTS = (
    (
        "header",
        "nav",
        "div role=dialog",
        "div class=ad",
        "article",
        "section id=comments",
        "aside",
        "footer",
    ),
    tuple(
        f"div class={name}"
        for name in "header menu notice advert story comments sidebar footer".split()
    ),
    tuple(f"div class=c{index}" for index in range(len(_PAGE_SECTIONS))),
    ("td",) * len(_PAGE_SECTIONS),
    ("span",) * len(_PAGE_SECTIONS),
)


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate a deterministic DataFrame of ``html`` pages and their expected ``main_text``."""
    rng, rows = Random(0), []
    for layout in _LAYOUTS * PAGES_PER_LAYOUT:
        html = _generate_page(rng, dict(zip(_PAGE_SECTIONS, layout)))
        rows.append(
            (
                html,
                "\n".join(
                    block.text
                    for block in extract_text_blocks(html)
                    if block.text.startswith("main")
                ),
            )
        )
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["html", "main_text"]))


def _generate_page(rng: Random, section_tags: dict[str, str]) -> str:
    def make_element(tags: str, word: str, min_words: int, max_words: int) -> str:
        tag = rng.choice(tags.split("|"))
        return f"<{tag}>{' '.join([word] * rng.randint(min_words, max_words))}</{tag.split()[0]}>"

    def maybe(probability: float, content: str) -> str:
        return content if rng.random() < probability else ""

    def wrap_section(name: str, content: str) -> str:
        return f"<{section_tags[name]}>{content}</{section_tags[name].split()[0]}>"

    def make_links(max_words: int, heading_prob: float) -> str:
        item_tag = rng.choice(["li", "li", "p", "h2", "h3"])
        items = (
            f"<{item_tag}>{make_element(_LINK, 'other', 1, max_words)}</{item_tag}>"
            for _ in range(rng.randint(1, 4))
        )
        return maybe(heading_prob, make_element(_SUBHEADING, "other", 1, 4)) + "".join(
            items
        )

    def make_passage() -> str:
        long_text = make_element("p", "main", 16, 120)
        short_text = make_element("p", "main", 1, 10)
        citation = f"<p>{make_element('i', 'main', 3, 30)} {make_element(_LINK, 'main', 1, 8)}</p>"
        bullets = f"<ul>{make_element('li', 'main', 1, 3)}{make_element('li', 'main', 1, 12)}</ul>"
        return maybe(0.3, make_element(_SUBHEADING, "main", 1, 8)) + rng.choice(
            [long_text, long_text, short_text, citation, bullets]
        )

    # Flat pages omit notices and comments, which are indistinguishable from the article without wrapper elements.
    is_flat = section_tags["story"] == "span"
    optional_prob = 0.0 if is_flat else 0.5
    passages = [
        make_element("p", "main", 30, 150),
        *(make_passage() for _ in range(rng.randint(0, 4))),
    ]
    passages += [
        maybe(0.4, make_links(16, 0.5)),
        maybe(
            optional_prob,
            f"<aside>{make_element('p|h3|' + _LINK, 'other', 1, 20)}</aside>",
        ),
    ]
    body = "".join(rng.sample(passages, len(passages))) + maybe(
        is_flat, make_element("p", "main", 20, 90)
    )
    headline = maybe(0.85, f"<h1>{make_element('b|b|b|' + _LINK, 'main', 1, 14)}</h1>")
    story = maybe(0.3, headline + wrap_section("story", body)) or wrap_section(
        "story", headline + body
    )
    comments = "".join(
        f"<div>{make_element('h4|b', 'other', 1, 4)}{make_element('p', 'other', 3, 100)}</div>"
        for _ in range(2)
    )
    leading_sections = [
        maybe(0.7, wrap_section("top", make_element("p|h1", "other", 1, 6))),
        wrap_section("menu", make_links(2, 0.0)),
        maybe(
            optional_prob, wrap_section("notice", make_element("p", "other", 10, 25))
        ),
        maybe(
            optional_prob, wrap_section("advert", make_element("p|h4", "other", 1, 18))
        ),
    ]
    trailing_sections = [
        maybe(optional_prob if headline else 0.0, wrap_section("comments", comments)),
        maybe(0.5, wrap_section("sidebar", make_links(7, 0.5))),
        maybe(
            0.8,
            wrap_section(
                "bottom",
                maybe(1 - optional_prob, make_links(6, 0.0))
                + make_element("p", "other", 2, 14),
            ),
        ),
    ]
    return (
        maybe(0.8, "".join(leading_sections))
        + story
        + maybe(0.8, "".join(trailing_sections))
    )
