"""Clean and prepare raw readings for feature engineering and modeling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import (
    STEPS_PER_DAY,
    MEASURES,
    NOT_USE_POWER,
    NOT_USE_SHARE,
    POWER,
    READING_KEY,
    READING_ORDER,
    STATION,
    TARGETS,
    UNKNOWN_CODE,
    WEATHER,
    WEATHER_DEFAULTS,
)
from loadloom.functions.clock import add_steps, start_of_day, slot_start
from loadloom.functions.numbers import clean_power, finite
from loadloom.operators.groups import join_group_stats, named
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.series import Series, build_series

# Measures that fall back to a default when a source never reports them.
COLUMNS_WITH_DEFAULTS = (NOT_USE_POWER, *WEATHER)


def has_key() -> Column:
    """Return whether both the station and the timestamp are non-null."""
    return F.col(STATION).isNotNull() & F.col("ts").isNotNull()


def nullify_non_finite(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def with_clean_power(df: DataFrame, columns: Sequence[str] = TARGETS) -> DataFrame:
    """Replace non-finite power with null and clip negative power to 0."""
    return df.withColumns({name: clean_power(name) for name in columns})


def build_target_series(readings_df: DataFrame) -> Series:
    """Build a time series of cleaned targets per station, keeping rows with duplicate timestamps."""
    return build_series(
        with_clean_power(readings_df.select(STATION, *READING_ORDER, *TARGETS)),
        READING_ORDER,
    )


def deduplicate_by_version(
    df: DataFrame, version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per station and timestamp, including its null values."""
    latest_values = (F.max_by(name, version_col).alias(name) for name in columns)
    return (
        df.where(has_key())
        .groupBy(*READING_KEY)
        .agg(F.max(version_col).alias(version_col), *latest_values)
    )


def filter_station(df: DataFrame, station_id: str | None) -> DataFrame:
    """Filter to one station, raising ``ValueError`` if it has no rows. Return all rows if ``station_id`` is None."""
    if station_id is None:
        return df
    station_df = df.where(F.col(STATION) == str(station_id))
    if station_df.isEmpty():
        raise ValueError(f"Station {station_id} has no rows")
    return station_df


def get_first_station_id(df: DataFrame) -> str | None:
    """Return the lowest station ID in code-point order, or None if ``df`` is empty."""
    return df.agg(F.min(STATION)).first()[0]


def measures_with_defaults(is_reported: Mapping[str, Column]) -> dict[str, Column]:
    """Return expressions for the six cleaned measures, using a default where the ``is_reported`` condition fails.

    Missing values in a column that the source does report stay null.
    """
    not_use_power = F.when(is_reported[NOT_USE_POWER], F.col(NOT_USE_POWER)).otherwise(
        F.col(POWER) * NOT_USE_SHARE
    )
    return {
        POWER: clean_power(POWER),
        NOT_USE_POWER: clean_power(not_use_power),
        **{
            name: F.when(is_reported[name], finite(name)).otherwise(
                WEATHER_DEFAULTS[name]
            )
            for name in WEATHER
        },
        "code": weather_code_or_default(),
    }


def weather_code_or_default() -> Column:
    """Return the weather code, or ``UNKNOWN_CODE`` if it is null."""
    return F.coalesce("code", F.lit(UNKNOWN_CODE))


def delivery_counts(readings_df: DataFrame) -> DataFrame:
    """Count the finite values of each optional measure per station."""
    return readings_df.groupBy(STATION).agg(*named(_value_counts()))


def defaulted_columns(counts_df: DataFrame) -> DataFrame:
    """Return one row per station and ``column_name`` that needs a default, based on :func:`delivery_counts`."""
    missing_cols = F.array(
        *(F.when(~is_reported, name) for name, is_reported in _has_values().items())
    )
    return counts_df.select(
        STATION, F.explode(F.array_compact(missing_cols)).alias("column_name")
    )


def apply_defaults(readings_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Clean the measures and apply defaults to those a station never reports, based on :func:`delivery_counts`."""
    joined_df = join_group_stats(readings_df, counts_df, "reading_id")
    return joined_df.withColumns(measures_with_defaults(_has_values())).select(
        *readings_df.columns
    )


def apply_series_defaults(series: Series) -> Series:
    """Like :func:`apply_defaults`, but reuse the series' existing partitioning to avoid the join."""
    count_exprs = _value_counts()
    measure_exprs = measures_with_defaults(_has_values())
    return series.with_totals(count_exprs, ROW_NO).map(
        lambda df: df.withColumns(measure_exprs).drop(*count_exprs)
    )


def resample(readings_df: DataFrame) -> DataFrame:
    """Resample both targets to 15-minute means, covering every slot from a station's first reading to its last."""
    latest_df = with_clean_power(
        deduplicate_by_version(readings_df, "reading_id", TARGETS)
    )
    slots_df = latest_df.groupBy(STATION, slot_start("ts").alias("slot_start")).agg(
        F.count("*").alias("readings"), *(F.avg(name).alias(name) for name in TARGETS)
    )
    time_ranges_df = readings_df.groupBy(STATION).agg(
        slot_start(F.min("ts")).alias("first_slot"),
        slot_start(F.max("ts")).alias("last_slot"),
    )
    # Repartition by day before exploding into slots, so that no single task generates a long time range.
    days_df = time_ranges_df.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.datediff("last_slot", "first_slot")))
    )
    steps_df = days_df.repartition(STATION, "day").withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(STEPS_PER_DAY - 1)))
    )
    grid_df = steps_df.withColumn(
        "slot_start",
        add_steps(
            start_of_day("first_slot"), F.col("day") * STEPS_PER_DAY + F.col("step")
        ),
    )
    grid_df = grid_df.where(
        F.col("slot_start").between(F.col("first_slot"), F.col("last_slot"))
    )
    return (
        grid_df.select(STATION, "slot_start")
        .join(slots_df, [STATION, "slot_start"], "left")
        .fillna({"readings": 0})
    )


def _value_counts() -> dict[str, Column]:
    return {f"{name}_values": F.count(finite(name)) for name in COLUMNS_WITH_DEFAULTS}


def _has_values() -> dict[str, Column]:
    return {name: F.col(f"{name}_values") > 0 for name in COLUMNS_WITH_DEFAULTS}
