"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous one's output.

A stage takes a SparkSession, the documents and the data directory. All but the last preserve the input columns.
Handling of null ids, duplicate rows, extra columns and empty tables is defined by each stage's operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.decontamination import remove_contaminated
from loadloom.llm.documents import unwrap_rows, wrap_rows
from loadloom.llm.jaccard import drop_near_duplicates
from loadloom.llm.language import identify_languages, train_dictionaries
from loadloom.llm.lines import remove_boilerplate
from loadloom.llm.packing import pack_documents
from loadloom.llm.queries import read_table, load_word_vocabulary
from loadloom.operators.groups import repartition_if_few_files
from loadloom.sources.workspace import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on the labelled documents and drop documents with no clear match or no letters."""
    classified_df = identify_languages(
        repartition_if_few_files(wrap_rows(docs), "key"), train_dictionaries(docs)
    )
    return unwrap_rows(classified_df.where(~F.col("rejected")))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop boilerplate-only documents.

    Exact duplicates count as a single source, so that the next stage can keep one of them.
    """
    cleaned_df = remove_boilerplate(
        wrap_rows(docs).drop("key"), site="row.source", spare_mirrors=True
    )
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return unwrap_rows(
        cleaned_df.where(should_keep), n_chars=F.length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark table in ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 token ids."""
    return pack_documents(docs, load_word_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
