"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.arrays import segment_ids
from loadloom.llm.shards import Columns, annotate, map_shards
from loadloom.llm.words import ALPHABETIC_LOWER_TABLE, Words

UNDETERMINED = "und"

SAMPLE_TEXTS = 1000
DICTIONARY_BYTES = 64 << 10
MIN_MARGIN = 0.02

# Together with the sample and dictionary sizes, this bounds the broadcast data: the sample hashes and the model.
MAX_LANGUAGES = 1000

# Compress in chunks; otherwise a long text acts as its own dictionary and narrows the margins between languages.
_CHUNK_BYTES = 4096

# Zstandard stores very short input uncompressed. Zero padding forces compression at the same cost for every language.
_PADDING = bytes(64)

_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4
_SECTION_BYTES = 256


def train_dictionaries(
    labelled_df: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train a raw-content dictionary per ``lang`` from its top words by document frequency, most frequent last.

    Each dictionary is trained on at most ``sample_texts`` distinct texts, sampled by hash so the result is
    deterministic. Rows with no language or no letters are ignored, and duplicates count once.
    """
    texts = labelled_df.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    if labelled_df.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} values, so it does not name languages"
        )
    doc_words = map_shards(
        _sample_per_language(texts, sample_texts),
        _distinct_words,
        "lang string, word string",
    )
    counts = (
        doc_words.groupBy("lang", "word").count().withColumn("draw", F.xxhash64("word"))
    )
    # Hash-partition words into sections that are filled in parallel, so no single task ranks a whole language.
    n_sections = max(dictionary_bytes // _SECTION_BYTES, 1)
    section_window = Window.partitionBy(
        "lang", F.pmod("draw", F.lit(n_sections))
    ).orderBy(F.desc("count"), "draw")
    running_sizes = counts.withColumn(
        "filled", F.sum(F.octet_length("word") + 1).over(section_window)
    )
    top_words = running_sizes.where(F.col("filled") < dictionary_bytes // n_sections)
    table = top_words.toArrow().sort_by([("count", "ascending"), ("draw", "ascending")])
    words = defaultdict(list)
    for language, word in zip(table["lang"].to_pylist(), table["word"].to_pylist()):
        words[language].append(word)
    return {
        language: f" {' '.join(words[language])} ".encode()
        for language in sorted(words)
    }


def identify_languages(
    df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on the full ``text``. Does not shuffle.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken alphabetically. ``score``, from
    0 to 1, is the fraction of bytes saved over the runner-up, or over no dictionary if there is only one language.
    A text is ``rejected`` if that margin is below ``min_margin``, as with mixed, unknown and very short texts.

    Case, digits and punctuation are ignored. Text that is null or has no letters is labelled ``und``, scored 0 and
    rejected, as is every text if there are no dictionaries. Duplicate rows get the same prediction.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return annotate(
        df,
        ["text"],
        lambda texts: _classify(texts, dictionaries, min_margin),
        output_schema,
    )


def _sample_per_language(texts: DataFrame, size: int) -> DataFrame:
    """Hash each language's texts into ``size`` buckets and sample one per bucket. Selection shuffles only hashes."""
    hashed = texts.withColumn("draw", F.xxhash64("text"))
    sampled_hashes = hashed.groupBy("lang", F.pmod("draw", F.lit(size))).agg(
        F.min("draw").alias("draw")
    )
    return (
        hashed.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHABETIC_LOWER_TABLE)


def _distinct_words(shard: pa.RecordBatch) -> Columns:
    words = _words(shard["text"])
    occurrences = pa.table({"row": segment_ids(words.counts), "word": words.column()})
    distinct = occurrences.group_by(["row", "word"], use_threads=False).aggregate([])
    return (
        shard["lang"].take(distinct["row"].combine_chunks()),
        distinct["word"].combine_chunks(),
    )


def _build_compressor(dictionary_content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=_MIN_MATCH_LENGTH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> list[int]:
    compress = _build_compressor(dictionary_content).compress
    return [
        sum(
            len(compress(text[start : start + _CHUNK_BYTES] + _PADDING))
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        for text in texts
    ]


def _classify(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> Columns:
    if not dictionaries:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            np.ones(len(texts), bool),
        )
    languages = sorted(dictionaries)
    normalized = [b" " + text for text in _words(texts).joined().to_pylist()]
    sizes = np.array(
        [
            _compressed_sizes(normalized, dictionaries[language])
            for language in languages
        ]
    )
    runner_up = (
        np.sort(sizes, axis=0)[1]
        if len(languages) > 1
        else _compressed_sizes(normalized, b"")
    )
    has_letters = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    margins = np.where(has_letters, np.maximum(1 - sizes.min(axis=0) / runner_up, 0), 0)
    predictions = np.where(
        has_letters, np.array(languages, object)[sizes.argmin(axis=0)], UNDETERMINED
    )
    return predictions, margins, ~has_letters | (margins < min_margin)
