"""Tests for feed readers, exports, and atomic, idempotent table writes."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loadloom.domain import EXTRAS, STATION
from loadloom.sources import workspace
from loadloom.sources.exports import read_station_csv, write_station_csv
from loadloom.sources.feeds import READINGS
from loadloom.sources.store import BY_STATION, COMPACTION_THRESHOLD, StoredTable
from tests.comparing import assert_rows
from tests.making import HOT, EDGE_CASE_IDS, TWIN

SCHEMA = f"{STATION} string, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_upsert_replaces_all_rows_with_matching_keys(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), [STATION])
    table.add(rows(("a", 1), ("a", 2), ("b", 3)))
    table.add(rows(("a", 4), ("c", 5)))
    table.add(rows(("c", 6), ("c", 7)))
    expected = [("a", 4), ("b", 3), ("c", 6), ("c", 7)]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(StoredTable(spark, str(tmp_path)).read(), expected)


def test_auto_compaction_merges_small_writes_and_preserves_labels(
    spark, rows, tmp_path
):
    table, concurrent_reader = (
        StoredTable(spark, str(tmp_path), [STATION], BY_STATION) for _ in range(2)
    )
    for batch_id in range(COMPACTION_THRESHOLD + 2):
        table.add(
            rows(("always", batch_id), (f"once {batch_id}", batch_id)).coalesce(1),
            f"batch-{batch_id}",
        )
        assert concurrent_reader.has(f"batch-{batch_id}")
    reopened = StoredTable(spark, str(tmp_path), [STATION], BY_STATION)
    assert_rows(
        reopened.add(rows(("always", -1)), "batch-3"), [("always", 3), ("once 3", 3)]
    )
    expected = [
        ("always", COMPACTION_THRESHOLD + 1),
        *(
            (f"once {batch_id}", batch_id)
            for batch_id in range(COMPACTION_THRESHOLD + 2)
        ),
    ]
    for reader in (
        table,
        concurrent_reader,
        reopened,
        StoredTable.found_at(spark, str(tmp_path)),
    ):
        assert_rows(reader.read(), expected)
    assert len(reopened.read().inputFiles()) == 3
    assert_rows(reopened.read(near=rows(("always", 0))), expected[:1])
    assert_rows(reopened.read(near=rows()), [])


def test_labelled_write_is_idempotent(spark, rows, tmp_path):
    StoredTable(spark, str(tmp_path)).add(rows(("a", 1)), "monday")
    reopened = StoredTable(spark, str(tmp_path))
    assert_rows(reopened.add(rows(("a", 2)), "monday"), [("a", 1)])
    assert_rows(reopened.read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), [STATION])
    table.add(rows(("a", 1)))
    failing_df = rows(("a", 2), ("b", 3)).selectExpr(
        STATION, "if(value = 3, raise_error('stopped'), value) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.add(failing_df, "tuesday")
    assert_rows(table.read(), [("a", 1)])
    table.add(rows(("a", 2)), "tuesday")
    assert_rows(table.read(), [("a", 2)])


def test_reading_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        StoredTable(spark, f"{tmp_path}/nothing").read()


def test_export_preserves_edge_case_ids_and_overwrites_only_written_partitions(
    spark, rows, tmp_path
):
    stations = [HOT, TWIN, *EDGE_CASE_IDS]
    export_dir = f"{tmp_path}/export"
    write_station_csv(rows(*((station, 1) for station in stations)), export_dir)
    write_station_csv(rows((HOT, 2)), export_dir)
    expected = [(station, 2 if station == HOT else 1) for station in stations]
    assert_rows(read_station_csv(spark, export_dir, rows().schema), expected)


def test_csv_is_read_by_header_with_string_ids(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text(
        f"windSpeed,note,total_active_power,{STATION},ts\n"
        f"3.5,x,10,{HOT},2024-03-10 02:15:00\n"
        f"calm,y,,{TWIN},2024-03-10T02:30:00\n"
    )
    df = READINGS.read(spark, str(path)).select(
        "reading_id", STATION, "ts", "total_active_power", "wind_speed"
    )
    expected = [
        (0, HOT, datetime(2024, 3, 10, 2, 15), 10.0, 3.5),
        (1, TWIN, datetime(2024, 3, 10, 2, 30), None, None),
    ]
    assert_rows(df, expected)


def test_extra_numeric_columns_are_included_on_request(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text(
        f"ts,{STATION},total_active_power,price (ct.),note,unwanted\n,a,1,2.5,7,1\n,a,1,,x,1\n"
    )
    assert EXTRAS not in READINGS.read(spark, str(path)).columns
    df = READINGS.read(spark, str(path), extras=lambda name: name != "unwanted").sort(
        "reading_id"
    )
    assert [row[EXTRAS].asDict() for row in df.collect()] == [
        {"price (ct.)": 2.5},
        {"price (ct.)": None},
    ]


def test_json_lines_are_read_with_string_ids(spark, tmp_path):
    path = tmp_path / "readings.json"
    path.write_text(
        json.dumps(
            {"ts": "2024-03-04T06:30:00", STATION: int(HOT), "total_active_power": 4}
        )
    )
    assert_rows(
        READINGS.read(spark, str(path)).select(STATION, "total_active_power", "temp"),
        [(HOT, 4.0, None)],
    )


def test_missing_required_columns_are_listed_in_error(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text(f"{STATION},temp\n1,2\n")
    with pytest.raises(ValueError, match="ts, total_active_power"):
        READINGS.read(spark, str(path))


def test_intermediate_tables_are_written_to_shared_directory(spark, rows):
    materialized_df = workspace.materialize(rows(("a", 1)), "example")
    shared_dir = (
        spark.conf.get(workspace.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [("a", 1)])


def test_materialized_result_is_readable_after_intermediate_table_cleanup(spark, rows):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(workspace.materialize(rows(("a", 1)), "step"))
        return intermediate_dfs[0]

    original_conf = spark.conf.getAll
    assert_rows(
        workspace.materialize_and_clean_up(spark, compute, "result"), [("a", 1)]
    )
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in intermediate_dfs[0].inputFiles()
    )
    assert spark.conf.getAll == original_conf
