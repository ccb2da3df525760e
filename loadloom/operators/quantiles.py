"""Exact, linearly interpolated quantiles within groups of any size.

Small groups are sorted in memory. Large groups are aggregated to counts per distinct value, and the cumulative
counts locate the values at the requested ranks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import interpolate, interpolate_at
from loadloom.operators.groups import AnyGroups, Groups, join_group_stats, spread
from loadloom.operators.ranking import with_running_totals
from loadloom.sources.workspace import materialize

MEASURE = "measure"

# With at least _MARGIN_ACCURACY values, the approximate _MARGIN quantiles fall safely between the _TAIL quantiles.
_TAIL = 0.001
_MARGIN = 0.006
_MARGIN_ACCURACY = 1000

# Maps a column's non-null count and null count to a zero-based rank among its sorted values.
RankFunction = Callable[[Column, Column], Column]


def quantile(fraction: float) -> RankFunction:
    """Return the rank function for a quantile of a column's non-null values."""
    return lambda value_count, null_count: fraction * (value_count - 1)


def quantile_after_median_fill(fraction: float) -> RankFunction:
    """Return the rank function for a quantile of a column after median imputation.

    Imputed values would all sort into the middle, so the quantile can be computed from the non-null values without
    a second pass over the imputed column.
    """

    def compute_rank(value_count: Column, null_count: Column) -> Column:
        midpoint = F.floor(value_count / 2)

        def to_non_null_rank(rank: Column) -> Column:
            return (
                F.when(rank < midpoint, rank)
                .when(rank >= midpoint + null_count, rank - null_count)
                .otherwise((value_count - 1) / 2)
            )

        imputed_rank = fraction * (value_count + null_count - 1)
        return interpolate(
            to_non_null_rank(F.floor(imputed_rank)),
            to_non_null_rank(F.ceil(imputed_rank)),
            imputed_rank,
        )

    return compute_rank


def compute_order_statistics(
    groups: Groups, columns: Sequence[str], rank_fns: Mapping[str, RankFunction]
) -> DataFrame:
    """Return one row per group and column (``measure``) with the value at each rank, or null if it has no values."""
    return groups.branch(
        lambda df: _order_stats_by_sorting(df, groups.keys, columns, rank_fns),
        lambda df: _order_stats_by_counting(df, groups.keys, columns, rank_fns),
    ).rows


def with_quantiles(
    groups: AnyGroups,
    columns: Sequence[str],
    fractions: Sequence[float],
    salt_by: str,
    within: Sequence[str] = (),
) -> AnyGroups:
    """Add a ``<column>_quantiles`` array to every row, computed per group and any extra keys in ``within``."""
    keys = (*groups.keys, *within)

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        fractions_sql = ", ".join(map(str, fractions))
        window_sql = f"PARTITION BY {', '.join(keys)}"
        return df.selectExpr(
            "*",
            *(
                f"percentile({name}, array({fractions_sql})) OVER ({window_sql}) AS {name}_quantiles"
                for name in columns
            ),
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        quantiles_df = pivot_measures(
            compute_quantiles_by_counting(df, keys, columns, fractions, salt_by),
            columns,
            keys,
        )
        return join_group_stats(
            df, materialize(quantiles_df, "quantiles"), salt_by, keys
        )

    return groups.branch(aggregate_with_window, aggregate_with_join)


def compute_quantiles_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Sequence[float],
    salt_by: str,
) -> DataFrame:
    """Compute a ``quantiles`` array per group and column (``measure``), for groups of any size."""
    rank_fns = {
        f"q{index}": quantile(fraction) for index, fraction in enumerate(fractions)
    }
    only_tails = all(not _TAIL < fraction < 1 - _TAIL for fraction in fractions)
    input_df = _collapse_middle_values(df, keys, columns, salt_by) if only_tails else df
    stats_df = _order_stats_by_counting(input_df, keys, columns, rank_fns)
    return stats_df.select(*keys, MEASURE, F.array(*rank_fns).alias("quantiles"))


def pivot_measures(
    stats_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Pivot on ``measure`` to produce one row per group, with columns named ``<measure>_<statistic>``."""
    stat_names = [name for name in stats_df.columns if name not in (*keys, MEASURE)]
    entries = F.collect_list(F.struct(MEASURE, F.struct(*stat_names)))
    stats_map_df = stats_df.groupBy(*keys).agg(F.map_from_entries(entries).alias("of"))
    pivot_exprs = (
        f"of['{column}'].{name} AS {column}_{name}"
        for column in columns
        for name in stat_names
    )
    return stats_map_df.selectExpr(*keys, *pivot_exprs)


def _order_stats_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_fns: Mapping[str, RankFunction],
) -> DataFrame:
    collected_df = (
        spread(df, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            *(F.expr(f"collect_list(double({name})) AS {name}") for name in columns),
        )
    )
    sorted_df = collected_df.unpivot(
        [*keys, "size"], list(columns), MEASURE, "values"
    ).withColumn("values", F.sort_array("values"))
    value_count = F.size("values")
    stat_exprs = (
        interpolate_at(
            "values", rank_fn(value_count, F.col("size") - value_count)
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    return sorted_df.select(*keys, MEASURE, *stat_exprs)


def _collapse_middle_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], salt_by: str
) -> DataFrame:
    """Collapse values between two approximate quantiles, leaving few distinct values to sort. The tails stay exact."""
    margin_exprs = (
        F.expr(
            f"if(count({name}) < {_MARGIN_ACCURACY}, null, "
            f"approx_percentile({name}, array({_MARGIN}, {1 - _MARGIN}), {_MARGIN_ACCURACY})) AS {name}_margins"
        )
        for name in columns
    )
    collapse_exprs = (
        f"if({c} > {c}_margins[0] AND {c} < {c}_margins[1], {c}_margins[0], {c}) AS {c}"
        for c in columns
    )
    margins_df = materialize(df.groupBy(*keys).agg(*margin_exprs), "margins")
    return join_group_stats(df, margins_df, salt_by, keys).selectExpr(
        *keys, *collapse_exprs
    )


def _order_stats_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_fns: Mapping[str, RankFunction],
) -> DataFrame:
    counts_df = (
        df.selectExpr(
            *keys,
            f"posexplode(CAST(array({', '.join(columns)}) AS array<double>)) AS (index, value)",
        )
        .groupBy(*keys, "index", "value")
        .agg(
            F.count("value").alias("values"),
            F.count_if(F.isnull("value")).alias("nulls"),
        )
    )
    ranked_df = with_running_totals(
        counts_df, [*keys, "index"], ["value"], ["values", "nulls"]
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("values_before") <= rank, F.col("value")))

    stat_exprs = []
    for name, rank_fn in rank_fns.items():
        target_rank = rank_fn(F.col("values_total"), F.col("nulls_total"))
        low = get_value_at_rank(F.floor(target_rank))
        high = get_value_at_rank(F.ceil(target_rank))
        stat_exprs.append(interpolate(low, high, F.max(target_rank)).alias(name))
    measure = F.get(F.lit(list(columns)), "index").alias(MEASURE)
    return (
        ranked_df.groupBy(*keys, "index")
        .agg(*stat_exprs)
        .select(*keys, measure, *rank_fns)
    )
