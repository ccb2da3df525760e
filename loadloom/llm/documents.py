"""Helpers for joining results back to documents that may have duplicate or null ids and arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Build a join key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Return ``key, doc_id, text, row``, nesting all other columns in the ``row`` struct to avoid name collisions."""
    row = F.struct("*").withField("text", F.lit(""))
    return documents.select(row_key().alias("key"), "doc_id", "text", row.alias("row"))


def unwrap_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Restore the columns passed to :func:`wrap_rows` in their original order, adding or replacing ``updates``."""
    row = F.col("row")
    for name, value in ({"text": F.col("text")} | updates).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for results that grow with the corpus.

    Spark might otherwise broadcast them based on their compressed size, which is far below their in-memory size.
    """
    return df.hint("merge")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions before writing results that are much smaller than their tasks' input."""
    return df.hint("rebalance")
