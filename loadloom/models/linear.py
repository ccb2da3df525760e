"""Per-station ridge regression that predicts total load from its one-week lag and calendar features.

The fit needs only sufficient statistics: the example count, means and co-moments. Spark aggregates these, and they
are mergeable, so incrementally updating a saved state with new readings gives the same result as a full retrain.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import POWER, STATION, STEPS_PER_WEEK
from loadloom.functions.clock import time_of_day_angle, is_weekday
from loadloom.operators.groups import join_group_stats, named
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.series import Series, build_series

INPUTS = ("week", "sin", "cos", "weekday")
COEFFICIENTS = ("intercept", *(f"coef_{name}" for name in INPUTS))
RIDGE_PENALTY = 1.0
MIN_EXAMPLES = STEPS_PER_WEEK

_VARIABLES = (*INPUTS, "load")
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))


def solve_linear_systems(
    df: DataFrame, system: Sequence[Sequence[str]], unknowns: Sequence[str]
) -> DataFrame:
    """Solve one small positive-definite linear system per row by Gauss-Jordan elimination using column expressions.

    ``system`` is the augmented matrix as SQL expressions: each equation's coefficients, then its right-hand side.
    """
    size = len(unknowns)
    cells = {
        f"cell_{i}_{j}": F.expr(sql)
        for i, equation in enumerate(system)
        for j, sql in enumerate(equation)
    }
    solved = df.withColumns(cells)
    for k in range(size):
        eliminated = {}
        for j in range(k + 1, size + 1):
            scaled = f"(cell_{k}_{j} / cell_{k}_{k})"
            for i in range(size):
                eliminated[f"cell_{i}_{j}"] = F.expr(
                    scaled if i == k else f"cell_{i}_{j} - cell_{i}_{k} * {scaled}"
                )
        solved = solved.withColumns(eliminated)
    return solved.selectExpr(
        *df.columns, *(f"cell_{i}_{size} AS {name}" for i, name in enumerate(unknowns))
    )


def compute_station_states(series: Series) -> DataFrame:
    """Compute each station's state: its sufficient statistics, last timestamp and last week of values."""
    lagged = series.windowed(
        lambda window: {"week": F.lag(POWER, STEPS_PER_WEEK).over(window)},
        before=STEPS_PER_WEEK,
    ).rows
    variables = {
        "week": F.col("week"),
        "sin": F.sin(time_of_day_angle("ts")),
        "cos": F.cos(time_of_day_angle("ts")),
        "weekday": is_weekday("ts").cast("double"),
        "load": F.col(POWER),
    }
    is_example = F.expr(f"week IS NOT NULL AND {POWER} IS NOT NULL")
    examples = lagged.withColumns(
        {name: F.when(is_example, value) for name, value in variables.items()}
    )
    last_week = f"collect_list(struct({ROW_NO}, {POWER})) FILTER (WHERE {ROW_NO} > {SERIES_LENGTH} - {STEPS_PER_WEEK})"
    return examples.groupBy(STATION).agg(
        F.expr("max(ts) AS last_ts"),
        F.expr(f"sort_array({last_week}).{POWER} AS last_week"),
        F.expr("count(load) AS examples"),
        *(F.expr(f"coalesce(avg({name}), 0) AS mean_{name}") for name in _VARIABLES),
        *(
            F.expr(
                f"coalesce(covar_pop({a}, {b}) * count(load), 0) AS {_moment_name(a, b)}"
            )
            for a, b in _PAIRS
        ),
    )


def extend(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the updated state and ``new_examples`` count for each station with readings after its last timestamp."""
    new_readings = join_group_stats(
        readings, states.select(STATION, "last_ts"), "ts", how="left"
    )
    new_readings = new_readings.where("last_ts IS NULL OR ts > last_ts").selectExpr(
        STATION, "ts", "0 AS place", POWER
    )
    affected_states = states.join(new_readings, STATION, "left_semi")
    lookback = affected_states.selectExpr(
        STATION, "last_ts AS ts", f"posexplode(last_week) AS (place, {POWER})"
    )
    batch_states = compute_station_states(
        build_series(lookback.unionByName(new_readings), ["ts", "place"])
    )

    def old_value(name: str) -> str:
        return f"coalesce(old.{name}, 0)"

    def mean_delta(name: str) -> str:
        return f"(new.mean_{name} - {old_value(f'mean_{name}')})"

    def merge_moment(a: str, b: str) -> str:
        return f"{old_value(_moment_name(a, b))} + new.{_moment_name(a, b)} + {mean_delta(a)} * {mean_delta(b)} * {old_value('examples')} * {new_fraction}"

    new_fraction = (
        f"(new.examples / greatest({old_value('examples')} + new.examples, 1))"
    )
    merge_exprs = {
        "examples": f"{old_value('examples')} + new.examples",
        **{
            f"mean_{name}": f"{old_value(f'mean_{name}')} + {mean_delta(name)} * {new_fraction}"
            for name in _VARIABLES
        },
        **{_moment_name(a, b): merge_moment(a, b) for a, b in _PAIRS},
        "new_examples": "new.examples",
    }
    joined = batch_states.alias("new").join(states.alias("old"), STATION, "left")
    return joined.select(
        STATION,
        "new.last_ts",
        "new.last_week",
        *named({name: F.expr(sql) for name, sql in merge_exprs.items()}),
    )


def with_coefficients(states: DataFrame) -> DataFrame:
    """Add ``COEFFICIENTS`` and the training ``rmse``. The intercept is not penalized."""
    system = [
        [f"{_moment_name(a, b)} + {RIDGE_PENALTY if a == b else 0}" for b in _VARIABLES]
        for a in INPUTS
    ]
    offsets = " + ".join(f"coef_{name} * mean_{name}" for name in INPUTS)
    explained = " + ".join(
        f"coef_{name} * ({_moment_name(name, 'load')} + {RIDGE_PENALTY} * coef_{name})"
        for name in INPUTS
    )
    return solve_linear_systems(states, system, COEFFICIENTS[1:]).selectExpr(
        "*",
        f"mean_load - ({offsets}) AS intercept",
        f"sqrt(try_divide(greatest({_moment_name('load', 'load')} - ({explained}), 0), examples)) AS rmse",
    )


def _moment_name(a: str, b: str) -> str:
    return "moment_" + "_".join(sorted((a, b)))
