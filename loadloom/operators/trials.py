"""Analysis of hyperparameter tuning trials: best parameters per station and performance per parameter value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import finite
from loadloom.operators.groups import join_group_stats

# Default hyperparameters for training and fine-tuning, used unless a trial overrides them.
DEFAULT_PARAMETERS = {
    "hidden_dim": 512,
    "num_layers": 1,
    "drop_rate": 0.4,
    "batch_size": 256,
    "lr": 0.0001,
    "top_k": 90,
    "use_stl": True,
    "power_weight": 1.0,
    "not_use_power_weight": 0.7,
}

# Fallback hyperparameters for the final model of a station with no successful trial.
PRESET_PARAMETERS = {
    "top_k": 90,
    "use_stl": True,
    "power_weight": 1.2,
    "not_use_power_weight": 0.7,
}


def best_trials(trials_df: DataFrame) -> DataFrame:
    """Return each station's trial counts and its best trial's id, MAPE and parameters (null if all failed)."""
    summary_df = (
        trials_df.withColumn("mape", finite("mape"))
        .groupBy(STATION)
        .agg(
            F.expr("count(*) AS trials"),
            F.expr("count_if(mape IS NULL) AS failed_trials"),
            F.expr(
                "min_by(struct(trial_id, mape, params), (mape, trial_id)) FILTER (WHERE mape IS NOT NULL) AS best"
            ),
        )
    )
    return summary_df.selectExpr(
        "* EXCEPT (best)", "best.trial_id", "best.mape AS best_mape", "best.params.*"
    )


def resolve_parameters(
    stations_df: DataFrame, trials_df: DataFrame, fallback_params: Mapping[str, object]
) -> DataFrame:
    """Return each station's best trial id and its values for the parameters named in ``fallback_params``.

    Stations with no successful trial use ``fallback_params``. A parameter that is null in the best trial resolves
    to the default that the trial ran with. ``penalty`` is null unless one was logged for the best trial.
    """
    best_df = best_trials(trials_df)

    def resolve_parameter(name: str) -> Column:
        tuned_value = F.coalesce(name, F.lit(DEFAULT_PARAMETERS[name]))
        return (
            F.when(F.isnull("trial_id"), F.lit(fallback_params[name]))
            .otherwise(tuned_value)
            .alias(name)
        )

    joined_df = stations_df.select(STATION).distinct().join(best_df, STATION, "left")
    penalty = F.expr(
        f"double({'penalty' if 'penalty' in best_df.columns else 'null'}) AS penalty"
    )
    return joined_df.select(
        STATION, "trial_id", *map(resolve_parameter, fallback_params), penalty
    )


def summarize_parameter_effects(trials_df: DataFrame) -> DataFrame:
    """Summarize each parameter value: trial counts, mean scores and how often it was in a station's best trial."""
    best_df = best_trials(trials_df).selectExpr(
        STATION, "trial_id AS best_trial_id", "best_mape"
    )
    scored_df = join_group_stats(
        trials_df.withColumn("mape", finite("mape")), best_df, "trial_id"
    )
    param_names = trials_df.schema["params"].dataType.names
    param_cols = [
        finite(F.expr(f"double(params.{name})")).alias(name) for name in param_names
    ]
    outcome_cols = ["trial_id", "mape", "best_trial_id", "best_mape"]
    unpivoted_df = scored_df.select(*outcome_cols, *param_cols).unpivot(
        outcome_cols, param_names, "parameter", "setting"
    )
    return (
        unpivoted_df.dropna(subset="setting")
        .groupBy("parameter", "setting")
        .agg(
            F.expr("count(*) AS trials"),
            F.expr("count(mape) AS scored_trials"),
            F.expr("count_if(trial_id = best_trial_id) AS wins"),
            F.expr("avg(mape) AS mean_mape"),
            F.expr("avg(mape - best_mape) AS mean_excess"),
        )
    )
