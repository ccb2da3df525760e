"""Streaming job that serves forecast requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.plans.forecasting import RequestDesk
from loadloom.plans.training import TrainingJob
from loadloom.sources.feeds import REQUESTS
from loadloom.sources.store import StoredTable
from loadloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def answer_requests(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    holidays: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> StoredTable:
    """Write exactly one response per request. Each micro-batch uses the latest available models."""
    handler = RequestDesk(spark, model_dir, holidays)

    def process_batch(requests: DataFrame, label: str) -> None:
        if not handler.responses.has(label):
            handler.answer(requests, label)

    run_stream(
        REQUESTS.stream(spark, requests_path, pace.files_per_batch),
        handler.responses.path,
        pace,
        process_batch,
    )
    return handler.responses


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, stream all requests and return the response log."""
    job = TrainingJob.on_tables(spark, data_dir)
    job.train()
    return (
        answer_requests(spark, REQUESTS.path_in(data_dir), job.model_dir, job.holidays)
        .read()
        .drop("reason")
    )
