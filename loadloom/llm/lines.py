"""Remove boilerplate lines that appear on many distinct sites.

A line repeated on every page of a single site has a site count (``spread``) of one and is kept. Lines are split on
``\\n``, trimmed of whitespace and compared by 64-bit hash.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import disable_broadcast, row_key, unwrap_rows, wrap_rows
from loadloom.operators.groups import join_group_stats
from loadloom.sources.workspace import materialize, materialize_and_clean_up

MIN_SITES = 10

# Each HyperLogLog sketch has 2**HLL_PRECISION registers.
HLL_PRECISION = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6

_WHITESPACE = " \t\x0b\x0c\r"


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    precision: int = HLL_PRECISION,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` distinct sites from ``text``, and add ``n_removed_lines``.

    Sketches are merged before and after the shuffle, so a line on millions of sites costs a few kilobytes per task.
    Exact site counts are computed only for lines whose estimate is near the threshold.

    With ``spare_mirrors``, identical texts count towards only one of their sites. An article mirrored across many
    sites is then left to near-duplicate removal, which keeps one copy, instead of losing all its lines here.

    Blank lines and null texts are preserved, and text that is entirely boilerplate becomes empty. Null sites are not
    counted, but their documents are still cleaned. Each input row is returned once, even with null or duplicate ids.
    Empty input produces empty output.
    """

    def find_lines_to_remove() -> DataFrame:
        occurrences = materialize(_explode_line_hashes(documents, site), "lines")
        site_lines = occurrences.where(F.col("site").isNotNull())
        if spare_mirrors:
            site_lines = site_lines.groupBy("line", "key.text_hash").agg(
                F.min("site").alias("site")
            )
        boilerplate = materialize(
            _find_frequent_lines(
                site_lines.select("line", "site"), min_sites, precision
            ),
            "boilerplate",
        )
        matches = join_group_stats(
            occurrences, boilerplate, "key", ["line"], "left_semi"
        )
        return matches.groupBy("key").agg(F.collect_set("position").alias("positions"))

    joined = wrap_rows(documents).join(
        disable_broadcast(
            materialize_and_clean_up(
                documents.sparkSession, find_lines_to_remove, "cuts"
            )
        ),
        "key",
        "left",
    )
    is_unchanged = F.col("positions").isNull()
    return unwrap_rows(
        joined,
        text=F.when(is_unchanged, F.col("text")).otherwise(
            _remove_lines(F.col("text"), F.col("positions"))
        ),
        n_removed_lines=F.when(is_unchanged, 0)
        .otherwise(F.size("positions"))
        .cast("long"),
    )


def _explode_line_hashes(documents: DataFrame, site: Column | str) -> DataFrame:
    keyed = documents.select(row_key(), site, "text").toDF("key", "site", "text")
    keyed = keyed.withColumn(
        "site", F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    )
    lines = keyed.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("position", "content")
    )
    content = F.btrim("content", F.lit(_WHITESPACE))
    return lines.where(content != "").select(
        "key", "position", "site", F.xxhash64(content).alias("line")
    )


def _find_frequent_lines(
    site_lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    error_margin = max(
        1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimates = site_lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("spread")
    )
    estimates = materialize(
        estimates.where(F.col("spread") >= min_sites - error_margin), "spreads"
    )
    is_above_margin = F.col("spread") > min_sites + error_margin
    borderline = join_group_stats(
        site_lines.distinct(),
        estimates.where(~is_above_margin),
        "site",
        ["line"],
        "left_semi",
    )
    confirmed = borderline.groupBy("line").count().where(F.col("count") >= min_sites)
    return (
        estimates.where(is_above_margin).select("line").union(confirmed.select("line"))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda variable so the text is split once rather than on every line lookup.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
