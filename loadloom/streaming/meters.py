"""Streaming jobs for the live meter and device feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import NOT_USE_POWER, POWER, READING_KEY, STATION
from loadloom.functions.clock import slot_start
from loadloom.operators.merging import aggregate_device_power, uncontrollable_load
from loadloom.operators.readings import has_key, with_clean_power, nullify_non_finite
from loadloom.sources.feeds import DEVICES, METERS
from loadloom.sources.store import StoredTable, partition_by_day
from loadloom.sources.workspace import new_shared_path
from loadloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_and_load_history,
    run_stream,
    reading_key_scope,
)

_DEVICE_SUMS = ("device_rows", "send_sum", "use_sum")


def maintain_merged_load(
    spark: SparkSession,
    meter_path: str,
    device_path: str,
    out_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StoredTable:
    """Upsert total and uncontrollable load into ``merged_load``, recomputing timestamps that get late reports.

    Rows missing a station or timestamp go to ``quarantined_reports``.
    """
    quarantine = StoredTable(spark, f"{out_dir}/quarantined_reports")
    log = StoredTable(spark, f"{out_dir}/report_log", zoning=partition_by_day())
    merged_load = StoredTable(
        spark, f"{out_dir}/merged_load", READING_KEY, partition_by_day()
    )

    def process_batch(reports: DataFrame, label: str) -> None:
        quarantine.add(reports.where(~has_key()), label)
        meter_reports = nullify_non_finite(
            reports.where("is_meter").where(has_key()), [POWER]
        )
        log_entries = meter_reports.select(
            *READING_KEY, F.struct("received_at", POWER).alias("meter")
        ).unionByName(
            aggregate_device_power(reports.where("NOT is_meter")),
            allowMissingColumns=True,
        )
        history_df = append_and_load_history(
            log, log_entries, label, reading_key_scope()
        )
        aggregated_df = history_df.groupBy(*READING_KEY).agg(
            F.max("meter").alias("meter"),
            *(F.sum(name).alias(name) for name in _DEVICE_SUMS),
        )
        matched_df = aggregated_df.dropna(subset=["meter", "device_rows"]).withColumn(
            POWER, F.col(f"meter.{POWER}")
        )
        rounded_sums = (
            F.round(name, 6).alias(name) for name in ("send_sum", "use_sum")
        )
        uncontrollable_power = uncontrollable_load().alias(NOT_USE_POWER)
        merged_load.add(
            matched_df.select(
                *READING_KEY, POWER, "device_rows", *rounded_sums, uncontrollable_power
            ),
            label,
        )

    meters = METERS.stream(spark, meter_path, pace.files_per_batch).withColumn(
        "is_meter", F.lit(True)
    )
    devices = DEVICES.stream(spark, device_path, pace.files_per_batch).withColumn(
        "is_meter", F.lit(False)
    )
    run_stream(
        meters.unionByName(devices, allowMissingColumns=True),
        merged_load.path,
        pace,
        process_batch,
    )
    return merged_load


def maintain_quarter_hours(
    spark: SparkSession, meter_path: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> StoredTable:
    """Upsert each station's mean and peak load per 15-minute window into ``quarter_hours``."""
    log = StoredTable(spark, f"{out_dir}/meter_log", zoning=partition_by_day())
    quarter_hours = StoredTable(
        spark,
        f"{out_dir}/quarter_hours",
        [STATION, "slot_start"],
        partition_by_day("slot_start"),
    )

    def process_batch(reports: DataFrame, label: str) -> None:
        valid_df = reports.where(has_key()).select(*READING_KEY, POWER)
        history_df = append_and_load_history(
            log,
            valid_df,
            label,
            {STATION: F.col(STATION), "slot_start": slot_start("ts")},
        )
        agg_exprs = (
            F.count("*").alias("readings"),
            F.avg(POWER).alias("mean_power"),
            F.max(POWER).alias("max_power"),
        )
        quarter_hours.add(
            with_clean_power(history_df.distinct(), [POWER])
            .groupBy(*quarter_hours.key)
            .agg(*agg_exprs),
            label,
        )

    run_stream(
        METERS.stream(spark, meter_path, pace.files_per_batch),
        quarter_hours.path,
        pace,
        process_batch,
    )
    return quarter_hours


def stream_merge_station_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter and device feeds and return total and uncontrollable load."""
    paths = METERS.path_in(data_dir), DEVICES.path_in(data_dir)
    return maintain_merged_load(spark, *paths, new_shared_path(spark, "stream")).read()


def stream_quarter_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter feed and return 15-minute load aggregates, regardless of its sampling interval."""
    return maintain_quarter_hours(
        spark, METERS.path_in(data_dir), new_shared_path(spark, "stream")
    ).read()
