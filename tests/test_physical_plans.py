"""Check the physical plan properties that keep queries efficient on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.models.training_table import TrainingTable
from loadloom.operators.features import with_all_features
from loadloom.operators.groups import join_wide_group_stats, repartition_if_few_files
from loadloom.operators.merging import merge_feeds
from loadloom.operators.series import BLOCK
from loadloom.plans import evaluation, features, preparation
from loadloom.plans.training import TrainingJob
from loadloom.sources import requests
from loadloom.sources.feeds import DEVICES, METERS, REQUESTS
from tests.comparing import assert_same_table
from tests.making import HOT


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so plans don't depend on table size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_features_use_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_explain_output(features.build_feature_table(spark, data_dir))
    assert plan.count(f"Exchange hashpartitioning({STATION}") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_models_receive_all_feature_rows_without_extra_sort_or_shuffle(spark, odd_dir):
    job = TrainingJob.on_tables(spark, odd_dir)
    table = TrainingTable.of(job.series, job.holidays)
    counts_df = table.map(
        table.series.whole_or_cut(),
        lambda rows, *_: [{"count": len(rows.values)}],
        "count long",
    )
    plan = get_explain_output(counts_df)
    assert not re.search("Sort|Exchange", plan[: plan.index("Window")])
    assert_same_table(
        counts_df.drop(BLOCK),
        job.readings.where(f"{STATION} != 'powerless'").groupBy(STATION).count(),
    )


def test_merge_shuffles_each_feed_once(without_broadcasts, odd_dir):
    feeds = METERS.load(without_broadcasts, odd_dir), DEVICES.load(
        without_broadcasts, odd_dir
    )
    assert get_explain_output(merge_feeds(*feeds)).count("Exchange") == 2


def test_wide_stats_join_spreads_skewed_key_across_partitions(without_broadcasts):
    df = without_broadcasts.range(3000).selectExpr(
        "id", f"if(id < 2990, 'hot', 'other') AS {STATION}"
    )
    stats_df = without_broadcasts.createDataFrame(
        [("hot", 1), ("other", 2)], f"{STATION} string, fact int"
    )
    joined = (
        join_wide_group_stats(df, stats_df, "id")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined["id"]) == list(range(3000)) and joined["fact"].sum() == 3010
    assert joined["task"].value_counts(normalize=True).max() < 0.6


def test_request_body_is_parsed_once(spark, data_dir):
    assert (
        get_explain_output(
            requests.parse_requests(REQUESTS.load(spark, data_dir)), "formatted"
        ).count("parseJson")
        == 1
    )


def test_decomposition_adds_no_extra_window_operators(spark, data_dir):
    job = TrainingJob.on_tables(spark, data_dir)
    feature_series = with_all_features(job.series, job.holidays, decompose=True)
    assert (
        get_explain_output(feature_series.rows).count("Window [")
        == get_explain_output(job.series.rows).count("Window [") + 4
    )


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_explain_output(features.power_lag_features(spark, data_dir), "formatted")
    assert "humidity" not in plan and "ReadSchema" in plan


def test_station_filter_is_pushed_down(spark, odd_dir):
    plan = get_explain_output(
        preparation.load_station_history(
            spark, f"{odd_dir}/station_readings.parquet", HOT
        ),
        "formatted",
    )
    assert f"EqualTo({STATION},{HOT})" in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.align_forecast_actuals,
        evaluation.error_by_day_type,
        preparation.resample_quarter_hour,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cartesian_or_nested_loop_joins(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_explain_output(query(spark, data_dir))
    )


def test_skewed_station_is_spread_across_partitions(spark, odd_dir, block_rows):
    block_rows(200)
    rolling_df = features.rolling_mean_std(spark, odd_dir).withColumn(
        "task", F.spark_partition_id()
    )
    partition_shares = (
        rolling_df.toPandas()
        .query(f"{STATION} == @HOT")["task"]
        .value_counts(normalize=True)
    )
    assert partition_shares.max() < 0.6


def test_single_file_is_repartitioned_unless_spark_would_split_it(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "a folder with 100%")
    spark.range(1000, numPartitions=1).write.parquet(path)
    df = spark.read.parquet(path)
    assert "Exchange" in get_explain_output(repartition_if_few_files(df, "id"))
    monkeypatch.setattr("loadloom.operators.groups._SCAN_BYTES", 100)
    assert "Exchange" not in get_explain_output(repartition_if_few_files(df, "id"))


def test_training_table_is_built_without_exploding_arrays(spark, data_dir):
    assert not re.search(
        "Generate|arrays_zip",
        get_explain_output(features.prepare_training_table(spark, data_dir)),
    )
