"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.archive import ContentArchive
from loadloom.llm.decontamination import find_contamination
from loadloom.llm.jaccard import cluster_near_duplicates
from loadloom.llm.labelled_pages import generate_labelled_pages
from loadloom.llm.language import identify_languages, train_dictionaries
from loadloom.llm.lines import remove_boilerplate
from loadloom.llm.main_text import extract_main_text, train_block_tree
from loadloom.llm.packing import pack_documents
from loadloom.llm.passages import remove_repeated_passages
from loadloom.llm.tokenizing import Vocabulary
from loadloom.llm.warc import (
    PAGE_ID_FIELD,
    REFERRED_PAGE_FIELD,
    pages_to_records,
    read_warc,
    warc_field,
    write_warc,
)
from loadloom.operators.groups import repartition_if_few_files
from loadloom.sources.workspace import new_shared_path, staging_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary() -> Vocabulary:
    """Load the lowercasing BPE vocabulary from ``TOKENIZER_DIR``, with id 1 as the end-of-document token."""
    return Vocabulary.from_file(
        "word_bpe_49k.json", end_id=1, by_word=True, by_letter=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched item count and contamination flag.

    ``items_sha256`` is a digest of the matched item ids, sorted as strings and joined with commas.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return one row per piece, with its position and a checksum of its packed token ids."""

    def add_checksum(piece: Column) -> Column:
        ids = F.col("input_ids").substr(
            (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int")
        )
        return piece.withField("ids_crc32", F.crc32(ids))

    documents = repartition_if_few_files(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    sequences = pack_documents(documents, load_word_vocabulary())
    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", add_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count, near-duplicate cluster and number of direct matches."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, ingest them into a content-addressed archive, and return capture metadata.

    Size and SHA-1 are computed on the restored payload. For a revisit, that is the payload of the ``refers_to`` page.
    """
    archive = ContentArchive(spark, new_shared_path(spark, "archive"))
    with staging_folder(spark, "crawl") as staging_dir:
        write_warc(
            pages_to_records(read_table(spark, data_dir, "pages")),
            f"{staging_dir}/warc",
        )
        archive.add(read_warc(spark, f"{staging_dir}/warc"))
    payload = F.when(F.col("problem").isNull(), F.col("payload")).otherwise(
        F.raise_error(F.col("problem"))
    )
    return archive.captures().select(
        warc_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field(REFERRED_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, and count the lines removed from each document."""
    return remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and list them for each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(
        repartition_if_few_files(pages, "page_id"),
        train_block_tree(generate_labelled_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then identify the language of all of them, including the ``held_out`` set."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    dictionaries = train_dictionaries(documents.where(~F.col("held_out")))
    texts = repartition_if_few_files(
        documents.select("doc_id", "held_out", "text"), "doc_id"
    )
    return identify_languages(texts, dictionaries).drop("text")
