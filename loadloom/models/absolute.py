"""Per-station linear week-ahead forecasts, fitted by day-weighted least absolute deviations (LAD).

The loss is minimized by iteratively reweighted least squares (IRLS). Each block of samples is first fitted locally,
which gives the final result for single-block stations. Multi-block stations start from the mean of their blocks'
coefficients and are refined by passes that aggregate over all their samples.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, DAY_WEIGHTS, POWER, STATION, STEPS_PER_WEEK
from loadloom.functions.losses import day_weights
from loadloom.models.kernels import Record, map_groups
from loadloom.models.linear import solve_linear_systems
from loadloom.operators.groups import join_group_stats, get_block_rows, spread
from loadloom.operators.samples import build_window_samples
from loadloom.operators.series import BLOCK, Series
from loadloom.sources.workspace import materialize

# Maps each coefficient to the SQL expression for its feature.
_TERMS = {"intercept": "1", "coef_week": "week", "coef_level": "level"}

# Iteration stops when the relative loss improvement of a pass falls below the tolerance.
_BLOCK_TOLERANCE = 1e-6
_PASS_TOLERANCE = 1e-4
_MAX_PASSES = 200

# Residuals below this fraction of the mean error get equal weight. Damping keeps collinear systems solvable.
_SMOOTHING = 1e-3
_DAMPING = 1e-12


def fit_lad_regression(series: Series) -> DataFrame:
    """Fit each station that has a sample and a total load, returning ``examples``, the coefficients and ``loss``.

    The forecast for a step is ``intercept + coef_week * (load one week earlier) + coef_level * (mean load over the
    last day of the sample's history)``. Samples use a stride of one day.
    """
    filled = series.fill([POWER]).where(F.col(POWER).isNotNull())
    samples_per_block = max(
        get_block_rows(series.small.sparkSession) // STEPS_PER_DAY, 1
    )
    samples = build_window_samples(
        filled, {POWER: "load"}, STEPS_PER_WEEK, STEPS_PER_WEEK, STEPS_PER_DAY
    ).selectExpr(
        STATION,
        f"(sample_no - 1) div {samples_per_block} AS {BLOCK}",
        "sample_no",
        "past_load",
        "future_load",
    )
    schema = ", ".join(
        ["examples long", *(f"{name} double" for name in (*_TERMS, "loss"))]
    )
    means = (F.avg(name).alias(name) for name in (*_TERMS, "loss"))
    block_fits = map_groups(
        samples, [STATION, BLOCK], "sample_no", _solve_block, schema
    )
    fits = block_fits.groupBy(STATION).agg(
        F.expr("sum(examples) AS examples"), *means, F.expr("count(*) = 1 AS is_done")
    )
    if series.large is None:
        return fits.drop("is_done")
    fits = materialize(fits, "block-fits")
    pending = fits.where("NOT is_done")
    pending_samples = materialize(
        spread(samples.join(pending, STATION, "left_semi"), STATION, "sample_no"),
        "samples",
    )
    return (
        fits.where("is_done")
        .drop("is_done")
        .unionByName(_refine_fits(pending_samples, pending))
    )


def _solve_block(block: Record) -> Iterator[Record]:
    scale = max(block["past_load"].max(), block["future_load"].max()) or 1.0
    past = block["past_load"] / scale
    actual = block["future_load"].ravel() / scale
    features = np.array(
        [
            np.ones(len(actual)),
            past.ravel(),
            np.repeat(past[:, -STEPS_PER_DAY:].mean(axis=1), STEPS_PER_WEEK),
        ]
    )
    loss_weights = np.resize(np.repeat(DAY_WEIGHTS, STEPS_PER_DAY), len(actual))
    best_coefficients = coefficients = np.array([np.median(actual), 0.0, 0.0])
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        residuals = actual - coefficients @ features
        loss = loss_weights @ np.abs(residuals) / len(actual)
        has_converged = not 0 < loss < best_loss * (1 - _BLOCK_TOLERANCE)
        if loss < best_loss:
            best_coefficients, best_loss = coefficients, loss
        if has_converged:
            break
        weighted = features * (
            loss_weights / np.maximum(np.abs(residuals), _SMOOTHING * loss)
        )
        gram_matrix = weighted @ features.T
        damping = np.diag(_DAMPING * np.diag(gram_matrix) + np.finfo(float).tiny)
        coefficients = coefficients + np.linalg.solve(
            gram_matrix + damping, weighted @ residuals
        )
    yield {
        "examples": len(actual),
        **dict(zip(_TERMS, best_coefficients * [scale, 1, 1])),
        "loss": best_loss * scale,
    }


def _refine_fits(samples: DataFrame, fits: DataFrame) -> DataFrame:
    """Run IRLS passes until no station's loss improves. Each pass evaluates the loss and computes the next update."""
    fits = fits.selectExpr(
        STATION, "examples", *_TERMS, "loss AS scale", "double('inf') AS earlier_loss"
    )
    for _ in range(_MAX_PASSES):
        step_df = materialize(_reweighted_step(samples, fits), "absolute-fits")
        if step_df.where(f"loss < earlier_loss * (1 - {_PASS_TOLERANCE})").isEmpty():
            break
        update_exprs = (f"{name} + step_{name} AS {name}" for name in _TERMS)
        fits = step_df.selectExpr(
            STATION, "examples", *update_exprs, "loss AS scale", "loss AS earlier_loss"
        )
    return step_df.select(STATION, "examples", *_TERMS, "loss")


def _reweighted_step(samples: DataFrame, fits: DataFrame) -> DataFrame:
    level = f"aggregate(slice(past_load, -{STEPS_PER_DAY}, {STEPS_PER_DAY}), 0d, (a, b) -> a + b) / {STEPS_PER_DAY} AS level"
    error = (
        f"actual - ({' + '.join(f'{name} * {term}' for name, term in _TERMS.items())})"
    )
    weight = f"importance / greatest(abs(error), {_SMOOTHING} * scale, 1e-30)"
    examples = (
        join_group_stats(samples.selectExpr("*", level), fits, "sample_no")
        .selectExpr("*", "posexplode(future_load) AS (index, actual)")
        .withColumns(
            {
                "week": F.expr("past_load[index]"),
                "importance": day_weights()[F.expr(f"int(index / {STEPS_PER_DAY})")],
            }
        )
        .selectExpr("*", f"{error} AS error", f"{weight} AS weight")
    )
    columns = [*_TERMS.values(), "error"]
    products = (
        F.expr(f"sum(weight * {a} * {b}) AS sum_{a}_{b}")
        for a in _TERMS.values()
        for b in columns
    )
    sums = examples.groupBy(*fits.columns).agg(
        F.expr("avg(importance * abs(error)) AS loss"), *products
    )
    normal_equations = [
        [
            f"sum_{a}_{b} * (1 + {_DAMPING}) + 1e-300" if a == b else f"sum_{a}_{b}"
            for b in columns
        ]
        for a in _TERMS.values()
    ]
    return solve_linear_systems(
        sums, normal_equations, [f"step_{name}" for name in _TERMS]
    )
