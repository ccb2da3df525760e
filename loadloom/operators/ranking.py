"""Row numbers and running totals within groups of any size.

Rows are range-partitioned by group key and sort order, which splits even a single huge group evenly. Each partition
is processed independently and offset by the total of the preceding partitions. The partitioned rows are materialized
first because range boundaries are sampled and could change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.operators.groups import get_block_rows
from loadloom.sources.workspace import materialize

ROW_NO = "row_no"
SERIES_LENGTH = "series_length"

_SLICE = "slice"


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based row number within each group and the group's row count. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    stored_df = materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "slices",
    )
    sizes_df = stored_df.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = sizes_df.select(
        *keys,
        _SLICE,
        (
            _exclusive_cumsum("size", group_window.orderBy(_SLICE))
            - F.col("first_serial")
            + 1
        ).alias("shift"),
        F.sum("size").over(group_window).alias(SERIES_LENGTH),
    )
    joined_df = stored_df.join(materialize(offsets_df, "slice-shifts"), [*keys, _SLICE])
    return joined_df.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(ROW_NO), SERIES_LENGTH
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """For each count column ``c``, add ``c_before`` (the sum over the group's preceding rows) and ``c_total``."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    stored_df = materialize(partitioned_df, "slices")
    group_window = Window.partitionBy(*keys)
    subtotals_df = stored_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = subtotals_df.select(
        *keys,
        _SLICE,
        *(
            _exclusive_cumsum(name, group_window.orderBy(_SLICE)).alias(
                f"{name}_before"
            )
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    partition_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + _exclusive_cumsum(name, partition_window)
        for name in count_cols
    }
    return (
        stored_df.join(offsets_df, [*keys, _SLICE])
        .withColumns(running_totals)
        .drop(_SLICE)
    )


def with_global_running_totals(
    df: DataFrame, order_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`with_running_totals`, but over all rows. Counts them first and uses a single task if they fit."""
    df = materialize(df.withColumn("scope", F.lit(0)), "totals")
    if df.count() > get_block_rows(df.sparkSession):
        return with_running_totals(df, ["scope"], order_by, count_cols).drop("scope")
    global_window = Window.partitionBy("scope")
    running_totals = {
        f"{name}_before": _exclusive_cumsum(name, global_window.orderBy(*order_by))
        for name in count_cols
    }
    return df.withColumns(
        running_totals
        | {f"{name}_total": F.sum(name).over(global_window) for name in count_cols}
    ).drop("scope")


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
