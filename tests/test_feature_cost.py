"""The feature table needs a single sort, and its generated code is small enough to be JIT-compiled."""

import re

import pytest

from loadloom.operators.groups import BLOCK_ROWS_SETTING, DEFAULT_BLOCK_ROWS
from loadloom.plans.features import build_feature_table
from tests.making import EDGE_CASE_BLOCK_ROWS
from tests.test_physical_plans import get_explain_output

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "rows_per_block", [DEFAULT_BLOCK_ROWS, EDGE_CASE_BLOCK_ROWS], ids=["whole", "cut"]
)
def test_generated_methods_stay_within_jit_size_limit(spark, odd_dir, rows_per_block):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(BLOCK_ROWS_SETTING, str(rows_per_block))
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_explain_output(build_feature_table(session, odd_dir), "codegen"),
    )
    assert max(map(int, sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_defaults_and_features_share_one_sort(spark, odd_dir):
    assert get_explain_output(build_feature_table(spark, odd_dir)).count("Sort [") == 1
