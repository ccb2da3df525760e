"""Extract the main text of web pages using a decision tree over shallow text-block features.

Following Kohlschütter, Fankhauser and Nejdl (WSDM 2010), each block is classified by the word count and link density
of the block and its immediate neighbours. These features cannot distinguish a long user comment from the article, or
a one-word paragraph from a label, so the tree also uses heading and block location features.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.html_blocks import extract_text_blocks
from loadloom.llm.shards import annotate

SHALLOW_FEATURES = ("words", "link_density")
BLOCK_FEATURES = (*SHALLOW_FEATURES, "heading", "place")

# Maximum number of labelled pages used for training.
SAMPLE_PAGES = 2000

# Minimum number of labelled blocks per leaf, to avoid overfitting to a single outlier page.
_MIN_BLOCKS_PER_LEAF = 8

_BLOCKS_TYPE = "array<struct<text: string, words: int, link_density: double, heading: int, place: int>>"
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class SplitNode(NamedTuple):
    """A tree node that splits on a feature of the current (0), previous (-1) or next (1) block."""

    measure: str
    neighbour: int
    threshold: float
    up_to: "Tree"
    above: "Tree"


# A leaf is a boolean indicating whether the block is main text.
Tree = SplitNode | bool


def train_block_tree(
    labelled_df: DataFrame,
    feature_names: Sequence[str] = BLOCK_FEATURES,
    max_depth: int = 8,
    sample_pages: int = SAMPLE_PAGES,
) -> Tree:
    """Train a decision tree on ``html`` and ``main_text`` rows, where ``main_text`` has one main block per line.

    Uses at most ``sample_pages`` pages, selected by smallest hash. Nulls are treated as empty. If the input has no
    blocks, returns a tree that rejects every block.
    """
    features = [(name, offset) for offset in (0, -1, 1) for name in feature_names]
    pages = (
        labelled_df.select("html", "main_text")
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(sample_pages)
    )

    def build_example(block: Column, index: Column) -> Column:
        values = F.array(
            *(
                _get_block_feature(F.col("blocks"), index, *feature).cast("double")
                for feature in features
            )
        )
        is_main = F.array_contains(
            F.split("main_text", "\n"), block["text"]
        ).eqNullSafe(True)
        return F.struct(values.alias("values"), is_main.cast("double").alias("label"))

    examples = _with_blocks(pages, "blocks").select(
        F.inline(F.transform("blocks", build_example))
    )
    examples = examples.select(
        array_to_vector("values").alias("features"), "label"
    ).persist()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=_MIN_BLOCKS_PER_LEAF,
        impurity="entropy",
        seed=0,
    )
    try:
        if examples.isEmpty():
            return False
        model = classifier.fit(examples)
    finally:
        examples.unpersist()
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]), features)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks classified as main text, one per line in page order. Does not shuffle.

    Pages that are null, empty or have no main blocks yield an empty string. Malformed markup is parsed on a
    best-effort basis, with no length or depth limit. Each input row is returned once, including duplicates.
    """
    blocks = F.col("text")
    main_blocks = F.filter(
        blocks, lambda _, index: _tree_to_column(tree, blocks, index)
    )
    return _with_blocks(pages, "text").withColumn(
        "text", F.array_join(main_blocks["text"], "\n")
    )


def _with_blocks(pages: DataFrame, output_col: str) -> DataFrame:
    def parse_pages(htmls: pa.Array) -> list:
        return [[extract_text_blocks(html or "") for html in htmls.to_pylist()]]

    return annotate(
        pages.withColumn(output_col, F.col("html")).drop("html"),
        [output_col],
        parse_pages,
        f"{output_col} {_BLOCKS_TYPE}",
    )


def _get_block_feature(
    blocks: Column, index: Column, feature_name: str, offset: int
) -> Column:
    return F.coalesce(F.get(blocks, index + offset)[feature_name], F.lit(0))


def _tree_to_column(tree: Tree, blocks: Column, index: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left = (
        _get_block_feature(blocks, index, tree.measure, tree.neighbour)
        <= tree.threshold
    )
    return F.when(is_left, _tree_to_column(tree.up_to, blocks, index)).otherwise(
        _tree_to_column(tree.above, blocks, index)
    )


def _parse_tree(lines: Iterator[str], features: list[tuple[str, int]]) -> Tree:
    """Parse a tree from ``toDebugString`` output, the only form in which PySpark exposes its nodes."""
    line = next(lines).strip()
    split = _SPLIT_PATTERN.fullmatch(line)
    if not split:
        return float(line.removeprefix("Predict:")) > 0
    left = _parse_tree(lines, features)
    next(lines)
    return SplitNode(
        *features[int(split[1])], float(split[2]), left, _parse_tree(lines, features)
    )
