"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.catalog`."""

from loadloom.domain import WEATHER
from loadloom.plans.shared_sql import FINITE_OR_NULL, LATEST_MODELS, format_each
from loadloom.sources.feeds import TRIAL_PARAMETERS

_BEST_TRIALS = """(
SELECT station_ref_id, trial_id, mape AS best_mape, params FROM tuning_trials WHERE isfinite(mape)
QUALIFY row_number() OVER (PARTITION BY station_ref_id ORDER BY mape, trial_id) = 1)"""

LIST_STATION_MODELS = f"""
SELECT station_ref_id, versions, model_id, saved_at, data_points, training_samples, features_count,
       fine_tuned_from, focus_days, fine_tuned_from IS NOT NULL AS is_fine_tuned
FROM {LATEST_MODELS}
"""

FINETUNE_LINEAGE = """
WITH RECURSIVE walk AS (
    SELECT model_id, [model_id] AS path, fine_tuned_from AS parent, coalesce(fine_tuning_epochs, 0)::BIGINT AS epochs
    FROM saved_models
    UNION ALL
    SELECT walk.model_id, path || [m.model_id], m.fine_tuned_from, epochs + coalesce(m.fine_tuning_epochs, 0)
    FROM walk JOIN saved_models m ON m.model_id = parent WHERE NOT list_contains(path, parent)),
ends AS (SELECT * FROM walk ANTI JOIN saved_models m ON m.model_id = parent)
SELECT model_id, station_ref_id,
       CASE WHEN path IS NULL THEN 'cycle' WHEN parent IS NULL THEN 'complete' ELSE 'broken' END AS status,
       path[-1] AS root_model_id, (len(path) - 1)::INT AS depth, epochs AS total_epochs
FROM saved_models LEFT JOIN ends USING (model_id)
"""

CHECK_MODEL_FEATURES = f"""
WITH supply AS (
    SELECT station_ref_id, count(*) AS n, list(DISTINCT 'code_' || coalesce(code, 999)) AS codes
    FROM station_readings GROUP BY ALL),
listed AS (
    SELECT station_ref_id, model_id, coalesce([f.name FOR f IN features IF f.name IS NOT NULL], []) AS used,
           coalesce(n, 0) AS n, coalesce(codes, []) AS codes
    FROM {LATEST_MODELS} LEFT JOIN supply USING (station_ref_id))
SELECT station_ref_id, model_id, used AS encoder_features,
       [f FOR f IN used IF NOT regexp_matches(f, '^(not_use_)?power_')]
           || [f FOR f IN ['prev_power', 'prev_not_use_power'] IF NOT list_contains(used, f)] AS decoder_features,
       [f FOR f IN used IF starts_with(f, 'code_') AND NOT list_contains(codes, f)
                           OR f IN ('power_lag7d', 'not_use_power_lag7d') AND n <= 672
                           OR f IN ('power_lag14d', 'not_use_power_lag14d') AND n <= 1344] AS missing_features
FROM listed
"""

_SCALED = """[CASE WHEN isfinite({0}) AND isfinite(f.mean) AND isfinite(f.std)
    THEN ({0} - f.mean) / if(f.std = 0, 1, f.std) END FOR f IN features IF f.name = '{0}'][1] AS {0}_scaled"""

APPLY_SAVED_SCALERS = f"""
SELECT update_id, station_ref_id, ts, model_id, {format_each(_SCALED, WEATHER)}
FROM (SELECT DISTINCT ON (update_id) * FROM reading_updates WHERE ts IS NOT NULL)
JOIN {LATEST_MODELS} USING (station_ref_id)
"""

BEST_TRIAL_PER_STATION = f"""
SELECT station_ref_id, trials, failed_trials, trial_id, best_mape, {format_each("params.{0}", TRIAL_PARAMETERS)}
FROM (SELECT station_ref_id, count(*) AS trials, count(*) - count(*) FILTER (isfinite(mape)) AS failed_trials
      FROM tuning_trials GROUP BY ALL)
LEFT JOIN {_BEST_TRIALS} USING (station_ref_id)
"""

RESOLVE_STATION_PARAMS = f"""
SELECT station_ref_id, if(trial_id IS NULL, 'default', 'tuned') AS source,
       coalesce(params.hidden_dim, 512) AS hidden_dim, coalesce(params.num_layers, 1) AS num_layers,
       coalesce(params.drop_rate, 0.4) AS drop_rate, coalesce(params.batch_size, 256) AS batch_size,
       coalesce(params.lr, 0.0001) AS lr, coalesce(params.top_k, 90) AS top_k,
       coalesce(params.use_stl, true) AS use_stl, coalesce(params.power_weight, 1) AS power_weight,
       coalesce(params.not_use_power_weight, 0.7) AS not_use_power_weight
FROM (SELECT DISTINCT station_ref_id FROM saved_models) LEFT JOIN {_BEST_TRIALS} USING (station_ref_id)
"""

PARAMETER_EFFECT_REPORT = f"""
WITH scored AS (
    SELECT {FINITE_OR_NULL.format("mape")} AS mape, best_mape, t.trial_id = b.trial_id AS won,
           {format_each("t.params.{0}::DOUBLE AS {0}", TRIAL_PARAMETERS)}
    FROM tuning_trials t LEFT JOIN {_BEST_TRIALS} b USING (station_ref_id))
SELECT parameter, setting, count(*) AS trials, count(mape) AS scored_trials, count(*) FILTER (won) AS wins,
       avg(mape) AS mean_mape, avg(mape - best_mape) AS mean_excess
FROM scored UNPIVOT (setting FOR parameter IN ({", ".join(TRIAL_PARAMETERS)})) WHERE isfinite(setting) GROUP BY ALL
"""
