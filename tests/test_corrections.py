"""Tests that stations are split into blocks based on their deduplicated row count."""

import pytest

from loadloom.domain import STATION
from loadloom.operators.incremental import build_latest_series
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from tests.comparing import assert_rows


@pytest.mark.parametrize("other_rows", [20, 150])
def test_station_with_many_corrections_is_not_split(spark, block_rows, other_rows):
    block_rows(100)
    versions_df = spark.range(300 + other_rows).selectExpr(
        f"if(id < 300, 'corrected', 'other') AS {STATION}",
        "timestamp_ntz'2024-01-01' + if(id < 300, id % 10, id) * INTERVAL 15 MINUTES AS ts",
        "id AS update_id",
    )
    series = build_latest_series(versions_df)
    split_stations = (
        set()
        if series.large is None
        else {row[STATION] for row in series.large.collect()}
    )
    assert split_stations == ({"other"} if other_rows > 100 else set())
    expected = [("corrected", i + 1, 10, 290 + i) for i in range(10)]
    expected += [("other", i + 1, other_rows, 300 + i) for i in range(other_rows)]
    assert_rows(
        series.rows.select(STATION, ROW_NO, SERIES_LENGTH, "update_id"), expected
    )
