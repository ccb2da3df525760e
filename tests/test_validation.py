"""Stations with a single validation chunk are scored in place and fine-tuned in one pass."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, STATION, STEPS_PER_WEEK, Horizon
from loadloom.models import week_samples, week_training
from loadloom.models.registry import ModelRegistry
from loadloom.plans.training import FineTuning, TrainingJob, train_with_defaults
from tests.comparing import assert_same_table
from tests.test_physical_plans import get_explain_output
from tests.test_station_size import write_noisy_station


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    job = TrainingJob.on_tables(
        spark, write_noisy_station(tmp_path_factory.mktemp("noisy"), 5)
    )
    parent_models = job.registry.register(
        train_with_defaults(job.samples(job.series.without_last(2 * STEPS_PER_WEEK)))
    )
    return job, job.samples(job.series), parent_models


def test_single_validation_chunk_is_stored_with_training_aggregates(trained):
    _, samples, _ = trained
    assert (
        samples.validation.isEmpty()
        and samples.parts().where(F.length("inputs") > 0).count() == 1
    )


def test_early_stopping_matches_between_single_pass_and_chunked_validation(
    trained, monkeypatch
):
    job, samples, parent_models = trained
    validate_calls = []
    original_validate = week_training._validate
    config = FineTuning(epochs=6, learning_rate=0.5, patience=2)
    columns = [STATION, "fine_tuning_epochs", "parent_loss", "loss", "slopes"]
    monkeypatch.setattr(
        week_training,
        "_validate",
        lambda *args: validate_calls.append(1) or original_validate(*args),
    )
    single_pass_result = config.run(samples, parent_models).select(*columns).toArrow()
    assert (
        len(validate_calls) == 1
        and single_pass_result["fine_tuning_epochs"][0].as_py() > config.patience
    )
    monkeypatch.setattr(week_samples, "_SAMPLES_PER_PART", 128)
    assert_same_table(
        config.run(job.samples(job.series), parent_models).select(*columns),
        single_pass_result,
        tolerance=1e-6,
    )
    assert len(validate_calls) > 2


def test_training_skips_anti_join_when_saved_models_have_different_horizon(
    trained, monkeypatch
):
    job, samples, _ = trained
    short_horizon_job = replace(job, horizon=Horizon(5 * STEPS_PER_DAY, STEPS_PER_DAY))
    plans = []
    monkeypatch.setattr(
        TrainingJob,
        "samples",
        lambda _, series: plans.append(get_explain_output(series.rows)) or samples,
    )
    monkeypatch.setattr(type(job.registry), "register", lambda *_: None)
    job.train()
    short_horizon_job.train()
    assert ["LeftAnti" in plan for plan in plans] == [True, False]


def test_training_aggregates_join_best_candidate_with_shuffled_hash_join(trained):
    plan = get_explain_output(train_with_defaults(trained[1]))
    assert (
        next(line for line in plan.splitlines() if "Join" in line).count(
            "ShuffledHashJoin"
        )
        == 1
    )


def test_arrow_batch_size_is_limited_while_registering_models(spark, trained, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = spark.range(0, 100, 1, 1).selectExpr(
        "repeat(string(id % 10), 300000) AS sums"
    )
    max_batch_size_df = wide_df.mapInArrow(get_batch_sizes, "size long").agg(
        F.max("size").alias("data_points")
    )
    models = trained[2].drop("data_points").crossJoin(max_batch_size_df)
    assert (
        ModelRegistry(spark, str(tmp_path)).register(models).first()["data_points"]
        < 5 << 20
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
