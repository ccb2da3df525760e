"""Grouped UDFs receive sorted rows, and groups that are already sorted are not copied."""

import numpy as np
import pyarrow as pa
import pytest

from loadloom.models import kernels


@pytest.mark.parametrize("places", [[1, 2, 3], [2, 3, 1]])
def test_group_udf_sorts_only_unsorted_input(spark, places):
    values, received = np.array(places, float), []
    udf = kernels._make_group_udf(
        ["key"],
        "place",
        lambda group: received.append(group["value"]) or [{"count": 3}],
        "count int",
    )
    assert udf(
        pa.table({"key": ["a"] * 3, "place": places, "value": values})
    ).to_pylist() == [{"key": "a", "count": 3}]
    assert received[0].tolist() == [1, 2, 3]
    assert np.shares_memory(received[0], values) == (places == sorted(places))
