"""Train, compare and fine-tune week-ahead models for all stations at once.

A station's *candidates* (tuning trials or fine-tuning epochs) are all derived from its single row of sufficient
statistics. Each validation chunk can therefore score many candidates in one pass. Spark aggregates the errors,
and only the best candidates are built into model rows for saving.

Each statistics row is hundreds of kilobytes, so joins use shuffle hash: a sort-merge join would spill to disk.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.domain import DAY_WEIGHTS, MAPE_FLOOR, PREFIXES, STATION, TARGETS, Horizon
from loadloom.functions.losses import day_weights
from loadloom.functions.numbers import finite
from loadloom.models.kernels import (
    Record,
    horizon_errors,
    map_records,
    sum_arrays,
    power_of_two_scales,
)
from loadloom.models.week_model import MODEL_FIELDS, Sums, WeekModel, loss_weights
from loadloom.models.week_samples import PACKED_PART, WeekSamples, unpack_validation
from loadloom.operators.groups import named, spread
from loadloom.sources.workspace import materialize, small_arrow_batches

# Hyperparameters and their SQL types. ``penalty`` regularizes the slopes of the day factors.
PARAMETERS = {
    "top_k": "int",
    "use_stl": "boolean",
    "power_weight": "double",
    "not_use_power_weight": "double",
    "penalty": "double",
}
PENALTIES = (100.0, 1000.0, 10000.0)

# ``loss`` is the mean absolute error on standardized targets, weighted by horizon day and by target.
SCORES = (
    "loss",
    *(
        f"{prefix}_mape{kind}"
        for kind in ("", "_by_day")
        for prefix in PREFIXES.values()
    ),
)

# Takes a station's row and sufficient statistics. Yields a pair per candidate: a record with its ``trial`` number
# and hyperparameters, and its model (None if fitting failed).
CandidateGenerator = Callable[[Record, Sums], Iterator[tuple[Record, WeekModel | None]]]


def score_trials(samples: WeekSamples) -> DataFrame:
    """Train and validate each entry (a ``trial`` number and ``PARAMETERS``) of each station's ``trials`` array.

    Returns one row per trial with its ``SCORES``. A failed trial gets null scores and does not stop the others.
    """
    return _validate(samples, _fit_trial_models)


def build_models(samples: WeekSamples, selected_trials: DataFrame) -> DataFrame:
    """Build model rows from one scored trial per station."""
    stations = _join_selected_trials(
        samples.training.drop(*PARAMETERS), selected_trials
    )
    trials = F.array(F.struct("trial", *PARAMETERS))
    return _build_model_rows(
        stations.withColumn("trials", trials), samples.horizon, _fit_trial_models
    )


def train(samples: WeekSamples) -> DataFrame:
    """Train one model per station with the ``PARAMETERS`` in its row, searching ``PENALTIES`` if penalty is null."""
    fixed_params = [name for name in PARAMETERS if name != "penalty"]
    penalties = F.when(F.isnull("penalty"), F.lit(list(PENALTIES))).otherwise(
        F.array("penalty")
    )
    trials = F.transform(
        penalties,
        lambda value, index: F.struct(
            index.alias("trial"), *fixed_params, value.alias("penalty")
        ),
    )
    return build_models(
        samples,
        select_best_trials(
            score_trials(samples.with_columns({"trials": trials})), "loss"
        ),
    )


def select_best_trials(scored_trials: DataFrame, score_col: str) -> DataFrame:
    """Return each station's lowest-scoring trial, ignoring null scores and breaking ties by earliest trial."""
    rank = F.row_number().over(Window.partitionBy(STATION).orderBy(score_col, "trial"))
    return (
        scored_trials.dropna(subset=score_col)
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank")
    )


def fine_tune(
    samples: WeekSamples,
    parents: DataFrame,
    focus_days: Column,
    epochs: int,
    rate: float,
    patience: int,
) -> DataFrame:
    """Fine-tune the parent models on new samples and return the best epoch of each as a model row.

    A station stops early after ``patience`` consecutive epochs without a lower validation loss. The parent is
    epoch 0, so the result never scores worse than the parent. ``focus_days`` may reference the parent's columns.
    """
    if not 0 < rate <= 1 or patience < 1:
        raise ValueError(
            "The learning rate must be above 0 and at most 1, and the patience at least 1"
        )
    provenance = {
        "fine_tuned_from": F.col("model_id"),
        "focus_days": focus_days,
        "fine_tuning_lr": F.lit(float(rate)),
    }
    weights = day_weights(focus_days).alias("day_weights")
    parents = materialize(
        parents.select(STATION, "params", *MODEL_FIELDS, weights, *named(provenance)),
        "parents",
    )
    stations = samples.training
    samples = samples.joined(parents.hint("shuffle_hash"))

    # An unsplit station (``is_whole``) computes its full loss locally, so it finishes in the first pass. Split
    # stations cannot stop in fewer than ``patience`` epochs, so each pass validates that many.
    history = None
    active_samples = samples
    first_epoch = 0
    for last_epoch in [*range(patience, epochs, patience), epochs]:
        batch = active_samples.with_columns(
            {
                "first_epoch": F.lit(first_epoch),
                "trial": F.expr(f"if(is_whole, {epochs}, {last_epoch})"),
            }
        )
        with small_arrow_batches(parents.sparkSession):
            epoch_scores = materialize(
                _validate(batch, _iter_epoch_models, patience), "epochs"
            )
        history = epoch_scores if history is None else history.union(epoch_scores)
        first_epoch = last_epoch + 1
        if last_epoch == epochs:
            break
        active_stations = (
            _apply_early_stopping(history, patience)
            .where("NOT has_stopped")
            .select(STATION)
        )
        remaining = (
            active_samples.without_whole()
            .joined(active_stations.hint("shuffle_hash"), "left_semi")
            .training
        )
        active_samples = replace(samples, training=materialize(remaining, "unfinished"))
        if active_samples.training.isEmpty():
            break
    best_epochs = parents.join(
        _apply_early_stopping(history, patience).hint("shuffle_hash"), STATION
    )
    selected = _join_selected_trials(stations, best_epochs).withColumn(
        "first_epoch", F.col("trial")
    )
    return _build_model_rows(
        selected,
        samples.horizon,
        _iter_epoch_models,
        *provenance,
        "fine_tuning_epochs",
        "parent_loss",
    )


def _apply_early_stopping(history: DataFrame, patience: int) -> DataFrame:
    """Return each station's best epoch up to its early stopping point. ``trial`` holds the epoch number."""
    station_window = Window.partitionBy(STATION)
    running_best_epoch = F.min(F.struct("loss", "trial")).over(
        station_window.orderBy("trial")
    )["trial"]
    with_wait_count = history.dropna(subset="loss").withColumn(
        "waited", F.col("trial") - running_best_epoch
    )
    stop_epoch = F.expr(f"min(if(waited >= {patience}, trial, null))").over(
        station_window
    )
    with_stop_status = with_wait_count.withColumns(
        {
            "has_stopped": stop_epoch.isNotNull(),
            "fine_tuning_epochs": F.coalesce(
                stop_epoch, F.max("trial").over(station_window)
            ),
            "parent_loss": F.min_by("loss", "trial").over(station_window),
        }
    )
    return select_best_trials(
        with_stop_status.where("trial <= fine_tuning_epochs"), "loss"
    )


def _join_selected_trials(stations: DataFrame, choices: DataFrame) -> DataFrame:
    """Join training rows to their selected trials, repartitioning across all cores in a single shuffle."""
    return spread(stations.drop(*PACKED_PART), STATION).join(
        choices.hint("shuffle_hash"), STATION
    )


def _unpack_stats(station: Record, horizon: Horizon) -> Sums:
    return Sums.over(station["names"], station["bounds"], horizon, station["sums"])


def _fit_trial_models(
    station: Record, sums: Sums
) -> Iterator[tuple[Record, WeekModel | None]]:
    for trial in station["trials"]:
        try:
            with np.errstate(divide="raise", invalid="raise", over="raise"):
                model = WeekModel.fit(sums, trial, station.get("ranking"))
        except (ArithmeticError, ValueError) as error:
            logging.getLogger("loadloom").warning(
                "Trial %s of %s failed: %s", trial, station[STATION], error
            )
            model = None
        yield trial, model


def _iter_epoch_models(
    station: Record, sums: Sums
) -> Iterator[tuple[Record, WeekModel]]:
    """Yield a fine-tuned candidate for each epoch from the row's ``first_epoch`` to its ``trial``, inclusive."""
    parent = WeekModel.from_record(station)
    epoch_models = parent.epochs(
        sums, station["params"], station["day_weights"], station["fine_tuning_lr"]
    )
    for epoch, model in islice(
        enumerate(epoch_models), station["first_epoch"], station["trial"] + 1
    ):
        yield {"trial": epoch, **station["params"]}, model


def _validate(
    samples: WeekSamples, candidates: CandidateGenerator, patience: float = math.inf
) -> DataFrame:
    """Return one row per station and candidate, with its ``SCORES`` over all validation samples.

    An unsplit station (``is_whole``) stops early after ``patience`` consecutive candidates without a lower loss.
    """
    horizon = samples.horizon
    num_outputs = len(TARGETS) * horizon.days

    def score_chunk(chunk: Record) -> Iterator[Record]:
        stats = _unpack_stats(chunk, horizon)
        scales = power_of_two_scales(stats.bounds)
        inputs, loads, cells = unpack_validation(chunk, scales)
        features = encoded = None
        best = math.inf, 0
        for trial, model in candidates(chunk, stats):
            errors = np.zeros(2 + 2 * num_outputs)
            if model is not None:
                if model.features != features:
                    features = model.features
                    encoded = model.encode(chunk["names"], inputs)
                weights = loss_weights(
                    trial, chunk.get("day_weights", DAY_WEIGHTS), horizon.days
                )
                errors = _error_sums(
                    model, encoded, loads, scales[: len(TARGETS)], cells, weights
                )
            yield {**trial, "sums": errors}
            if chunk["is_whole"] and model is not None and np.isfinite(errors[0]):
                best = min(best, (errors[0] / errors[1], trial["trial"]))
                if trial["trial"] - best[1] >= patience:
                    return

    group_keys = [STATION, "trial", *PARAMETERS]
    partial_sums = map_records(
        samples.parts(),
        score_chunk,
        f"trial int, {_to_ddl(PARAMETERS)}, sums array<double>",
        [STATION],
    )
    scores = {"loss": finite(F.expr("try_divide(sums[0], sums[1])"))}
    for target_index, prefix in enumerate(PREFIXES.values()):
        errors = [
            f"sums[{2 + target_index * horizon.days + day}]"
            for day in range(horizon.days)
        ]
        counts = [
            f"sums[{2 + num_outputs + target_index * horizon.days + day}]"
            for day in range(horizon.days)
        ]
        scores[f"{prefix}_mape"] = finite(
            F.expr(f"try_divide({' + '.join(errors)}, {' + '.join(counts)})")
        )
        daily_mape_sql = ", ".join(
            f"try_divide({error}, {count})" for error, count in zip(errors, counts)
        )
        scores[f"{prefix}_mape_by_day"] = F.transform(
            F.expr(f"array({daily_mape_sql})"), finite
        )
    return (
        partial_sums.groupBy(*group_keys)
        .agg(sum_arrays("sums").alias("sums"))
        .select(*group_keys, *named(scores))
    )


def _error_sums(
    model: WeekModel,
    encoded: np.ndarray,
    loads: np.ndarray,
    scales: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the loss sum and step count, then percentage error sums and counts per target and horizon day."""
    future = slice(model.past_steps, None)
    arrays = (
        loads[:, future],
        model.shapes[:, cells[future]],
        model.day_levels(encoded, loads, cells),
    )
    float32_arrays = (np.ascontiguousarray(array, np.float32) for array in arrays)
    target_errors = [
        horizon_errors(*args)
        for args in zip(
            *float32_arrays, loads[:, future] * scales[:, None] > MAPE_FLOOR
        )
    ]
    abs_errors, pct_errors, counts = np.stack(target_errors, axis=1)
    loss = (
        weights
        @ (
            abs_errors
            * (scales / np.where(model.target_stds > 0, model.target_stds, 1.0))[
                :, None
            ]
        ).ravel()
    )
    return np.concatenate(
        [[loss, len(encoded) * model.future_steps], pct_errors.ravel(), counts.ravel()]
    )


def _build_model_rows(
    stations: DataFrame,
    horizon: Horizon,
    candidates: CandidateGenerator,
    *extra_cols: str,
) -> DataFrame:
    """Build a model row from each station's last candidate."""
    passthrough_cols = [STATION, "data_points", *PARAMETERS, *SCORES, *extra_cols]

    def build_record(station: Record) -> Iterator[Record]:
        *_, (_, model) = candidates(station, _unpack_stats(station, horizon))
        yield model.to_record()

    models = map_records(
        stations, build_record, _to_ddl(MODEL_FIELDS), passthrough_cols
    )
    return models.withColumn("params", F.struct(*PARAMETERS)).drop(*PARAMETERS)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
