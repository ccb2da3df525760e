"""Backtests of two naive baselines that a trained model should outperform."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import HORIZON_DAYS, MAPE_FLOOR, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.functions.numbers import training_count
from loadloom.models.kernels import Record, horizon_errors, map_groups
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.samples import sample_count
from loadloom.operators.series import BLOCK, Series


def backtest(series: Series) -> DataFrame:
    """Compute the MAPE of the last-week and last-value baselines over each station's validation samples.

    A sample starts at every row, so each block compares array views to avoid exploding (sample, step) pairs into rows.
    """
    is_validation = F.col(ROW_NO) > training_count(
        sample_count(STEPS_PER_WEEK, STEPS_PER_WEEK)
    )
    blocks = (
        series.at_least(2 * STEPS_PER_WEEK)
        .fill(TARGETS)
        .where(is_validation)
        .blocks(after=2 * STEPS_PER_WEEK - 1)
    )
    schema = "method string, target string, horizon_day int, points long, relative_error double"
    errors = map_groups(
        blocks.select(STATION, BLOCK, ROW_NO, *TARGETS),
        [STATION, BLOCK],
        ROW_NO,
        _score_block,
        schema,
    )
    return errors.groupBy(STATION, "method", "target", "horizon_day").agg(
        F.expr("sum(points) AS points"),
        F.expr("try_divide(sum(relative_error), sum(points)) AS mape"),
    )


def _score_block(block: Record) -> Iterator[Record]:
    num_samples = len(block[ROW_NO]) - 2 * STEPS_PER_WEEK + 1
    if num_samples < 1:
        return
    ones = np.ones((num_samples, HORIZON_DAYS))
    for target in TARGETS:
        load = block[target]
        forecasts = {
            "last_week": (load[:-STEPS_PER_WEEK], ones),
            "last_value": (
                np.ones(len(load) - STEPS_PER_WEEK),
                ones * load[STEPS_PER_WEEK - 1 : -STEPS_PER_WEEK, None],
            ),
        }
        for method, (profile, levels) in forecasts.items():
            _, errors, point_counts = horizon_errors(
                load[STEPS_PER_WEEK:],
                profile,
                levels,
                load[STEPS_PER_WEEK:] > MAPE_FLOOR,
            )
            for day in range(HORIZON_DAYS):
                scores = {
                    "horizon_day": day + 1,
                    "points": int(point_counts[day]),
                    "relative_error": errors[day],
                }
                yield {"method": method, "target": target, **scores}
