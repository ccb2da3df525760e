"""Derive the two target series from a station's main meter and its controllable devices.

The meter measures total load. Adding the power that devices feed in and subtracting the power they consume gives
the uncontrollable load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import NOT_USE_POWER, POWER, READING_KEY, STATION
from loadloom.functions.numbers import finite
from loadloom.operators.quality import SKETCH_ACCURACY
from loadloom.operators.readings import has_key, with_clean_power, nullify_non_finite

# A HyperLogLog sketch with 2^14 buckets is typically accurate to within 1%.
_SKETCH_BITS = 14


def aggregate_device_power(devices_df: DataFrame) -> DataFrame:
    """Count device reports and sum the power sent and used, per station and exact timestamp."""
    return (
        devices_df.where(has_key())
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("device_rows"),
            F.sum(F.coalesce(finite("power_send"), F.lit(0.0))).alias("send_sum"),
            F.sum(F.coalesce(finite("power_use"), F.lit(0.0))).alias("use_sum"),
        )
    )


def uncontrollable_load() -> Column:
    """Return metered power adjusted by the sums from :func:`aggregate_device_power`, rounded to six decimals."""
    return F.expr(f"round({POWER} + send_sum - use_sum, 6)")


def merge_feeds(meters_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Compute both targets for every meter row with a device report at the same station and timestamp."""
    meter_power_df = nullify_non_finite(meters_df.where(has_key()), [POWER])
    joined_df = meter_power_df.join(
        aggregate_device_power(devices_df), list(READING_KEY)
    )
    return joined_df.select(
        "ts", STATION, POWER, uncontrollable_load().alias(NOT_USE_POWER)
    )


def build_merged_targets(meters_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Build cleaned targets with one row per station and timestamp, averaging duplicate meter readings."""
    meter_power_df = (
        meters_df.where(has_key())
        .groupBy(*READING_KEY)
        .agg(F.avg(finite(POWER)).alias(POWER))
    )
    joined_df = meter_power_df.join(
        aggregate_device_power(devices_df), list(READING_KEY)
    )
    return with_clean_power(
        joined_df.select(
            *READING_KEY, POWER, uncontrollable_load().alias(NOT_USE_POWER)
        )
    )


def compute_merge_coverage(meters_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Count matched, meter-only and device-only timestamps per station and date."""
    reading_date = F.to_date("ts").alias("reading_date")
    reports_df = devices_df.where(has_key())
    feeds_df = meters_df.where(has_key()).selectExpr(*READING_KEY, "true AS is_meter")
    feeds_df = feeds_df.unionByName(
        reports_df.selectExpr(*READING_KEY, "false AS is_meter")
    )
    key_counts_df = feeds_df.groupBy(*READING_KEY).agg(
        F.expr("count_if(is_meter) AS meter_rows"),
        F.expr("count_if(NOT is_meter) AS device_rows"),
    )
    daily_counts_df = key_counts_df.groupBy(STATION, reading_date).agg(
        F.expr("sum(meter_rows) AS meter_rows"),
        F.expr("sum(device_rows) AS device_rows"),
        F.expr("count_if(meter_rows > 0 AND device_rows > 0) AS matched_times"),
        F.expr("count_if(device_rows = 0) AS meter_only_times"),
        F.expr("count_if(meter_rows = 0) AS device_only_times"),
    )
    device_counts_df = reports_df.groupBy(STATION, reading_date).agg(
        F.count_distinct("instance_id").alias("devices")
    )
    return daily_counts_df.join(
        device_counts_df, [STATION, "reading_date"], "left"
    ).selectExpr(
        *(
            STATION,
            "reading_date",
            "meter_rows",
            "device_rows",
            "coalesce(devices, 0) AS devices",
        ),
        *("matched_times", "meter_only_times", "device_only_times"),
    )


def profile_devices(devices_df: DataFrame) -> DataFrame:
    """Estimate each station's distinct device count and percentiles of net power consumption per report."""
    reports_df = nullify_non_finite(
        devices_df.where(F.col(STATION).isNotNull()), ["power_send", "power_use"]
    )
    net_power = F.expr("coalesce(power_use - power_send, power_use, 0 - power_send)")
    stats_df = reports_df.groupBy(STATION).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("instance_id", _SKETCH_BITS)).alias(
            "devices"
        ),
        F.count(net_power).alias("value_count"),
        F.percentile_approx(net_power, [0.01, 0.5, 0.99], SKETCH_ACCURACY // 4).alias(
            "found"
        ),
    )
    return stats_df.selectExpr(
        "* EXCEPT (found)",
        "found[0] AS net_p01",
        "found[1] AS net_p50",
        "found[2] AS net_p99",
    )
