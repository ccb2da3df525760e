"""Incrementally maintained tables match a full rebuild regardless of input order, batching and restarts."""

import os
import random

import pytest

from loadloom.domain import STEPS_PER_DAY, POWER, STATION, STEPS_PER_WEEK
from loadloom.plans import features_sql
from loadloom.plans.features import FeatureStore
from loadloom.sources.feeds import DEVICES, FORECASTS, METERS, READINGS, UPDATES, Feed
from loadloom.sources.store import StoredTable
from loadloom.streaming import meters, meters_sql, updates, updates_sql
from loadloom.streaming.runner import Pace
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.making import (
    END,
    STEP,
    as_updates,
    make_dataframe,
    with_sequential_ids,
    read_table,
    readings,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_batches(
    odd_dir: str, feed: Feed, n_batches: int = 3
) -> list[list[dict]]:
    rows = read_table(odd_dir, feed)
    random.Random(5).shuffle(rows)
    return [rows[part::n_batches] for part in range(n_batches)]


@pytest.fixture
def replay(odd_dir, tmp_path, monkeypatch):
    """Return a helper that streams three shuffled files per feed through a job, crashing after the second and restarting."""

    def run(feeds: list[Feed], job):
        for feed in feeds:
            for part, rows in enumerate(split_into_batches(odd_dir, feed)):
                write_table(tmp_path, feed, rows, part)
        paths = [feed.path_in(str(tmp_path)) for feed in feeds]
        original_add = StoredTable.add

        def add_and_crash(table, rows, label=""):
            stored_df = original_add(table, rows, label)
            if label == "batch-1" and STATION in table.key:
                raise InterruptedError("made-up crash")
            return stored_df

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(StoredTable, "add", add_and_crash)
            job(*paths, f"{tmp_path}/out", ONE_FILE_PER_BATCH)
        return job(*paths, f"{tmp_path}/out", ONE_FILE_PER_BATCH).read()

    return run


def test_merged_load_stream(spark, odd_dir, replay, tmp_path):
    merged_df = replay(
        [METERS, DEVICES], lambda *args: meters.maintain_merged_load(spark, *args)
    )
    assert_same_table(merged_df, run_sql(meters_sql.STREAM_MERGE_STATION_DATA, odd_dir))
    assert StoredTable(spark, f"{tmp_path}/out/quarantined_reports").read().count() == 4


def test_quarter_hour_stream(spark, odd_dir, replay):
    quarter_hours_df = replay(
        [METERS], lambda *args: meters.maintain_quarter_hours(spark, *args)
    )
    assert_same_table(
        quarter_hours_df, run_sql(meters_sql.STREAM_QUARTER_HOUR_LOAD, odd_dir)
    )


def test_current_readings_stream(spark, odd_dir, replay, tmp_path):
    current_df = replay(
        [UPDATES], lambda *args: updates.maintain_readings(spark, *args)
    )
    assert_same_table(current_df, run_sql(updates_sql.STREAM_UPSERT_READINGS, odd_dir))
    assert (
        StoredTable(spark, f"{tmp_path}/out/unkeyed_updates", ["update_id"])
        .read()
        .count()
        == 2
    )


def test_feature_stream(spark, odd_dir, replay):
    features_df = replay(
        [UPDATES], lambda *args: updates.maintain_features(spark, *args)
    )
    assert_same_table(
        features_df.drop("update_id"),
        run_sql(updates_sql.STREAM_ROLLING_FEATURES, odd_dir),
    )


def test_naive_forecast_stream(spark, odd_dir, replay):
    history_path = READINGS.path_in(odd_dir)
    forecasts_df = replay(
        [UPDATES],
        lambda *args: updates.maintain_naive_forecasts(spark, history_path, *args),
    )
    assert_same_table(
        forecasts_df, run_sql(updates_sql.STREAM_FORECAST_REFRESH, odd_dir)
    )


def test_null_update_before_last_week_falls_back_to_history(spark, tmp_path):
    rows = readings("a", STEPS_PER_WEEK + 10)
    rows[10][POWER] = None
    history_path = write_table(tmp_path, READINGS, with_sequential_ids(rows))
    updates_path = write_table(tmp_path, UPDATES, as_updates([rows[9] | {POWER: None}]))
    forecasts_df = updates.maintain_naive_forecasts(
        spark, history_path, updates_path, f"{tmp_path}/out"
    ).read()
    assert_rows(
        forecasts_df.where("step < 3").select("step", POWER),
        [(1, rows[8][POWER]), (2, rows[11][POWER])],
    )


def test_forecast_error_stream(spark, odd_dir, replay):
    forecasts_path = FORECASTS.path_in(odd_dir)
    errors_df = replay(
        [UPDATES],
        lambda *args: updates.maintain_forecast_errors(spark, forecasts_path, *args),
    )
    assert_same_table(
        errors_df.where("points > 0"),
        run_sql(updates_sql.STREAM_FORECAST_ERROR, odd_dir),
    )


def test_feature_refresh_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    batches = split_into_batches(odd_dir, UPDATES, 2)
    store.start_from(READINGS.load(spark, odd_dir))
    for batch in [*batches, batches[0]]:
        store.refresh(make_dataframe(spark, UPDATES, batch))
    expected = run_sql(features_sql.REFRESH_FEATURES_INCREMENTALLY, odd_dir)
    assert_same_table(store.table.read().drop("update_id"), expected)


def test_refresh_rewrites_only_updated_and_later_rows(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.start_from(
        make_dataframe(
            spark,
            READINGS,
            with_sequential_ids(
                [*readings("changed", 200), *readings("untouched", 200)]
            ),
        )
    )
    store.refresh(
        make_dataframe(
            spark,
            UPDATES,
            as_updates([{STATION: "changed", "ts": END - 4 * STEP, POWER: 1.0}]),
        )
    )
    all_writes_df = StoredTable(spark, store.table.path).read()
    assert_rows(
        all_writes_df.groupBy(STATION).count(), [("changed", 205), ("untouched", 200)]
    )


def test_micro_batch_scans_only_affected_days_as_history_grows(
    spark, tmp_path, monkeypatch
):
    # Parquet skips whole pages. Use small pages so their size relative to a day's rows matches that of a full fleet.
    spark = spark.newSession()
    spark.conf.set("parquet.page.row.count.limit", str(STEPS_PER_DAY // 2))
    spark.conf.set("parquet.page.size.row.check.min", "1")
    for day in range(10):
        rows = as_updates(
            readings("a", STEPS_PER_DAY, end=END + day * STEPS_PER_DAY * STEP)
        )
        path = write_table(tmp_path, UPDATES, rows, day)
        os.utime(f"{path}/part-{day}.parquet", (1e9 + day, 1e9 + day))
    reads, original_read = [], StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda table, near=None: reads.append(original_read(table, near)) or reads[-1],
    )
    table = updates.maintain_readings(
        spark, path, f"{tmp_path}/out", ONE_FILE_PER_BATCH
    )
    assert [count_scanned_rows(df) for df in reads] == [STEPS_PER_DAY] * 9
    assert table.read().count() == 10 * STEPS_PER_DAY
    assert len({file.split("/zones=")[0] for file in table.read().inputFiles()}) == 3


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scan, before Spark applies its own filters."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
