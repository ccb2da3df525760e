"""Standard scaling and label encoding of stations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import scale_divisor, standardize
from loadloom.operators.quantiles import MEASURE
from loadloom.operators.ranking import with_global_running_totals

# Fleet-wide (mean, standard deviation) per column; both are None if the column has no non-null values.
FleetScaler = Mapping[str, tuple[float | None, float | None]]


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_templates: Mapping[str, str],
) -> DataFrame:
    """Aggregate to one row per group and column, with the column name in ``measure``.

    In each SQL template, ``{0}`` is the placeholder for the column. Only the aggregated result is unpivoted,
    never the input.
    """
    struct_exprs = (
        f"struct('{column}' AS {MEASURE}, "
        + ", ".join(
            f"{template.format(column)} AS {name}"
            for name, template in agg_templates.items()
        )
        + ")"
        for column in columns
    )
    aggregated_df = df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS summaries")
    )
    return aggregated_df.select(*keys, F.inline("summaries"))


def fit_scalers(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Compute the non-null count, mean, population standard deviation and scaling divisor per group and measure.

    Constant columns are detected by min = max, since floating-point error can leave their computed standard
    deviation above 0.
    """
    agg_templates = {
        "value_count": "count({0})",
        "mean": "if(min({0}) = max({0}), min({0}), avg({0}))",
        "std": "if(min({0}) = max({0}), 0d, stddev_pop({0}))",
    }
    return summarize_columns(df, keys, columns, agg_templates).withColumn(
        "divisor", scale_divisor(F.col("std"))
    )


def collect_fleet_scaler(scalers_df: DataFrame) -> FleetScaler:
    """Collect scalers fitted without grouping keys to the driver: one row per column, regardless of data size."""
    return {row[MEASURE]: (row["mean"], row["std"]) for row in scalers_df.collect()}


def apply_fleet_scaler(column: str, scaler: FleetScaler) -> Column:
    """Standardize a column with the fleet-wide scaler."""
    mean, std = (F.lit(value).cast("double") for value in scaler[column])
    return standardize(column, mean, std)


def station_codes(df: DataFrame) -> DataFrame:
    """Label-encode the distinct stations as ``station_enc``, starting from 0 in code-point order."""
    stations_df = df.select(STATION).distinct().withColumn("stations", F.lit(1))
    running_totals_df = with_global_running_totals(stations_df, [STATION], ["stations"])
    return running_totals_df.selectExpr(STATION, "int(stations_before) AS station_enc")
