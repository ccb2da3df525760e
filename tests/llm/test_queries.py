"""Tests for the built-in corpus queries on the sample tables."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loadloom.llm import queries, queries_sql
from tests.comparing import assert_same_table, run_sql


def given(data_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir)
    assert_same_table(
        getattr(queries, name)(spark, data_dir).select(*expected.column_names), expected
    )


def test_packed_pieces_cover_all_tokens_with_minimal_padding(spark, data_dir):
    tokenizer = Tokenizer.from_str(queries.load_word_vocabulary().definition)
    expected = []
    for doc_id, text in given(data_dir, "documents", "doc_id", "text").items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces_by_offset = {
            start: token_ids[start : start + 2048]
            for start in range(0, len(token_ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in pieces_by_offset.items()
        ]
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_later_duplicates_of_long_documents_are_emptied(spark, data_dir):
    texts = given(data_dir, "documents", "doc_id", "text")
    seen = set()
    for row in sorted(queries.documents_without_repeats(spark, data_dir).collect()):
        text = texts.pop(row.doc_id)
        assert (row.text == text) == (not row.passages)
        assert row.text == "" or text not in seen or len(text.split()) < 50
        seen.add(text)
    assert not texts


def test_page_texts_extracts_article_text_blocks(spark, data_dir):
    pages = given(data_dir, "pages", "page_id", "html")
    for row in queries.page_texts(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
    assert not pages


def test_language_id_has_high_accuracy_and_low_rejection_rate_on_holdout(
    spark, data_dir
):
    languages = given(data_dir, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(languages)
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.01
