"""Per-station hyperparameter search. Features are built once and reused across all trials."""

import math
import random
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.losses import day_weights
from loadloom.models.week_samples import WeekSamples
from loadloom.models.week_training import (
    PARAMETERS,
    select_best_trials,
    build_models,
    score_trials,
)
from loadloom.operators.groups import named
from loadloom.plans.training import DEFAULT_SETTINGS, FineTuning, TrainingJob
from loadloom.sources.exports import write_station_csv
from loadloom.sources.workspace import small_arrow_batches

SearchSpace = Mapping[str, Sequence[object]]

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "top_k": (60, 70, 80, 90, 100),
    "use_stl": (True, False),
    "power_weight": (0.8, 1.0, 1.2, 1.5),
    "not_use_power_weight": (0.5, 0.7, 0.8, 1.0, 1.2),
    "penalty": (30.0, 100.0, 300.0, 1000.0, 10000.0),
}
FEATURE_GRID = {name: SEARCH_SPACE[name] for name in ("top_k", "use_stl")}

DEFAULT_TRIALS = 10
MAX_RANDOM_TRIALS = 100
SEED = 42

_UNSEARCHED = {**DEFAULT_SETTINGS, "penalty": 300.0}


def random_trials(
    space: SearchSpace = SEARCH_SPACE, count: int = DEFAULT_TRIALS, seed: int = SEED
) -> Column:
    """Return an array of independent, uniformly sampled trials per station, deterministic for a given seed."""

    def sample_value(trial: Column, name: str, values: Sequence[object]) -> Column:
        hash_value = F.xxhash64(F.lit(seed), STATION, trial, F.lit(name))
        return F.get(F.lit(list(values)), F.pmod(hash_value, len(values)).cast("int"))

    def sample_trial(trial: Column) -> Column:
        return _build_trial_struct(
            trial,
            {
                name: sample_value(trial, name, values)
                for name, values in _normalize_search_space(space).items()
            },
        )

    if count < 1:
        raise ValueError("A search needs at least one trial")
    return F.transform(
        F.sequence(F.lit(1), F.lit(min(count, MAX_RANDOM_TRIALS))), sample_trial
    )


def grid_trials(
    space: SearchSpace = FEATURE_GRID, limit: int = DEFAULT_TRIALS, seed: int = SEED
) -> Column:
    """Return an array of all grid combinations in order, or ``limit`` distinct random ones if the grid is larger."""
    if limit < 1:
        raise ValueError("A search needs at least one trial")
    space = _normalize_search_space(space)
    grid_shape = [len(values) for values in space.values()]
    flat_indices = range(math.prod(grid_shape))
    selected_indices = (
        random.Random(seed).sample(flat_indices, limit)
        if len(flat_indices) > limit
        else flat_indices
    )
    grid_points = zip(*np.unravel_index(selected_indices, grid_shape))
    combinations = (
        {name: F.lit(space[name][index]) for name, index in zip(space, point)}
        for point in grid_points
    )
    return F.array(
        *(
            _build_trial_struct(F.lit(number), values)
            for number, values in enumerate(combinations, 1)
        )
    )


def search(
    job: TrainingJob, trials: Column, samples: WeekSamples | None = None
) -> DataFrame:
    """Run the trials for every trainable station and register a final model from its best trial.

    Scores are logged to the ``trials`` table, so a restarted search skips completed trials, and exported as CSV to
    ``trial_reports``. Each station's best trial is saved to ``best_params``. Returns the trials with ``mape``
    and ``is_best``.
    """
    samples = samples or job.samples(job.series)
    trial_key = [STATION, "trial", *PARAMETERS]
    trial_log = job.table("trials", ())
    with small_arrow_batches(job.spark):
        if trial_log.exists():
            planned = samples.training.select(STATION, F.inline(trials))
            pending = trial_log.without_stored(planned, trial_key).groupBy(STATION)
            trial_log.add(
                score_trials(
                    samples.joined(
                        pending.agg(
                            F.collect_list(F.struct(*trial_key[1:])).alias("trials")
                        )
                    )
                )
            )
            scored = trial_log.read().join(planned, trial_key, "left_semi")
        else:
            scored = trial_log.add(
                score_trials(samples.with_columns({"trials": trials}))
            )

    best_trials = job.table("best_params").add(select_best_trials(scored, "power_mape"))
    job.registry.register(build_models(samples, best_trials))
    best_trial_numbers = best_trials.selectExpr(STATION, "trial AS best_trial")
    result_exprs = "power_mape AS mape", "trial <=> best_trial AS is_best"
    report = scored.join(best_trial_numbers, STATION, "left").selectExpr(
        *trial_key, *result_exprs
    )
    write_station_csv(report, f"{job.model_dir}/trial_reports", few_rows_each=True)
    return report


def search_and_fine_tune(
    job: TrainingJob, trials: Column, config: FineTuning
) -> DataFrame:
    """Run :func:`search`, fine-tune each best model on the same samples, and report scores before and after."""
    samples = job.samples(job.series)
    search_results = (
        search(job, trials, samples)
        .groupBy(STATION)
        .agg(
            F.expr("sort_array(collect_list((trial, mape))).mape AS trial_mapes"),
            F.expr("max(if(is_best, trial, null)) AS best_trial"),
        )
    )
    best_models = job.models().join(
        search_results.dropna(subset="best_trial"), STATION, "left_semi"
    )
    scores_before = best_models.selectExpr(
        STATION, "power_mape AS mape_before", "power_mape_by_day AS by_day_before"
    )
    tuned_models = job.registry.register(config.run(samples, best_models))
    scores_after = tuned_models.withColumn(
        "day_weights", day_weights(F.col("focus_days"))
    ).selectExpr(
        *(
            STATION,
            "focus_days",
            "day_weights",
            "fine_tuning_epochs AS epochs",
            "parent_loss AS loss_before",
        ),
        *(
            "loss AS loss_after",
            "power_mape AS mape_after",
            "power_mape_by_day AS by_day_after",
        ),
    )
    stations = samples.training.select(STATION, "data_points").join(
        search_results, STATION
    )
    return stations.join(scores_before, STATION, "left").join(
        scores_after, STATION, "left"
    )


def load_best_trials(job: TrainingJob) -> DataFrame | None:
    """Load the best trials from the job's directory in trial log format, or return None if no search has run."""
    table = job.table("best_params")
    if not table.exists():
        return None
    best_trials = table.read().withColumn("params", F.struct(*PARAMETERS))
    return best_trials.selectExpr(
        STATION, "bigint(trial) AS trial_id", "power_mape AS mape", "params"
    )


def tune_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten random trials per station. ``model_params`` holds the sampled model-specific parameters as JSON."""
    report = search(TrainingJob.on_tables(spark, data_dir), random_trials())
    model_params = F.to_json(F.struct("penalty")).alias("model_params")
    return report.select(
        STATION, "trial", *DEFAULT_SETTINGS, model_params, "mape", "is_best"
    )


def tune_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-station grid search over the feature count and whether to use seasonal decomposition."""
    report = search(TrainingJob.on_tables(spark, data_dir), grid_trials())
    return report.select(STATION, "trial", *FEATURE_GRID, "mape", "is_best")


def tune_then_finetune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten random trials per station, then fine-tune the best model on its high-error horizon days."""
    return search_and_fine_tune(
        TrainingJob.on_tables(spark, data_dir),
        random_trials(),
        FineTuning(focus_days=None),
    )


def _normalize_search_space(space: SearchSpace) -> dict[str, Sequence[object]]:
    unknown_params = sorted(space.keys() - PARAMETERS.keys())
    if unknown_params or not all(space.values()):
        raise ValueError(
            f"A search space gives values for some of {', '.join(PARAMETERS)}; got {dict(space)}"
        )
    fixed_params = {
        name: [value] for name, value in _UNSEARCHED.items() if name not in space
    }
    return {
        name: list(dict.fromkeys(values)) for name, values in space.items()
    } | fixed_params


def _build_trial_struct(number: Column, params: Mapping[str, Column]) -> Column:
    return F.struct(
        *named(
            {
                "trial": number,
                **{
                    name: params[name].cast(dtype) for name, dtype in PARAMETERS.items()
                },
            }
        )
    )
