"""End-to-end tests for the corpus pipeline, using sample text with synthetic cases injected for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from loadloom.llm.queries import read_table
from loadloom.sources.workspace import materialize
from tests.llm.making import replace_random_words, with_conflicting_columns

FOOTER = "Subscribe to our newsletter today"


def test_pipeline_applies_each_stage_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    source_table = pq.read_table(f"{data_dir}/documents.parquet")
    english_words = [
        word
        for row in source_table.to_pylist()
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean_texts = {
        doc_id: " ".join(english_words[doc_id::300][:150]) for doc_id in range(40)
    }
    injected_texts = {
        100: None,
        101: "123 456",
        102: clean_texts[0],
        103: replace_random_words(clean_texts[1], 1, 1),
        None: clean_texts[2],
        104: FOOTER,
    }
    texts = [
        *((doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()),
        *injected_texts.items(),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": f"site {doc_id}"}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[5]], source_table.schema),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [clean_texts[7][:300]]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = with_conflicting_columns(read_table(spark, str(tmp_path), "documents"))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        rows_by_stage[name] = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["language_id"] == {*clean_texts, 102, 103, 104, None}
    assert ids_by_stage["line_dedup"] == {*clean_texts, 102, 103, None}
    assert ids_by_stage["jaccard_join"] == set(clean_texts)
    expected = [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items() if doc_id != 7
    ]
    assert (
        sorted(
            (row.doc_id, row.text, row.n_chars)
            for row in rows_by_stage["decontamination"]
        )
        == expected
    )

    sequences = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    } == ids_by_stage["decontamination"]


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
