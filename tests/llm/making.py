"""Helpers for building small synthetic test corpora."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that needs escaping.
CONFLICTING_COLUMNS = "key row salt position positions digest root candidates column_0 blocks a.b`c".split()


def words(seed: int, count: int, vocab_size: int = 10**6) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def prose(seed: int, count: int, vocab_size: int = 10**6) -> str:
    return " ".join(words(seed, count, vocab_size))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index in Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lowercase_ascii(text))


def make_ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def documents(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from row tuples, or from plain texts with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
        schema,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
