"""Command-line interface with one subcommand per job. Options are derived from each command's parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.domain import HORIZON_LENGTH_COLUMNS, STATION, STEPS_PER_WEEK, Horizon
from loadloom.models.registry import ModelRegistry
from loadloom.models.training_table import is_candidate
from loadloom.models.week_training import SCORES
from loadloom.operators.readings import filter_station
from loadloom.plans import (
    baselines,
    catalog,
    cycle,
    day_ahead,
    evaluation,
    features,
    forecasting,
    ingestion,
    preparation,
    sampling,
    training,
    tuning,
)
from loadloom.plans.day_ahead import DayAheadJob
from loadloom.plans.training import FineTuning, TrainingJob
from loadloom.session import build_session
from loadloom.sources.feeds import HOLIDAYS, READINGS, TRIALS, UPDATES
from loadloom.sources.workspace import temporary_tables
from loadloom.streaming import meters as meter_streams
from loadloom.streaming import requests as request_streams
from loadloom.streaming import updates as update_streams
from loadloom.streaming.runner import Pace

_OPTIONS = {
    "data": {"help": "folder with the standard tables"},
    "meters": {"help": "main-meter feed"},
    "devices": {"help": "device feed"},
    "uploads": {"help": "table of uploaded CSV files"},
    "readings": {"help": "readings as a stored table, Parquet, CSV or JSON lines"},
    "updates": {"help": "new and corrected readings"},
    "export": {"help": "the older load export"},
    "holidays": {"help": "table with a column holiday_date"},
    "requests": {"help": "table of forecast requests"},
    "forecasts": {
        "help": "table of issued forecasts, such as 'forecasts' in a model folder"
    },
    "trial_log": {
        "help": "log of earlier searches; by default, the searches run in the model folder"
    },
    "models": {"help": "folder of the models and everything stored beside them"},
    "out": {"help": "folder for the results"},
    "station": {"help": "work on this station only"},
    "name": {"help": "name of the query, or of the cycle"},
    "mode": {
        "choices": ("tune", "apply", "finetune"),
        "help": "search, train with the best found, or fine-tune",
    },
    "trials": {"type": int, "help": "trials per station; at most 100 random ones"},
    "grid": {
        "type": json.loads,
        "help": 'search these values, such as {"top_k": [60, 90]}, instead of at random',
    },
    "past_steps": {"type": int, "help": "rows that a model reads, in whole days of 96"},
    "future_steps": {
        "type": int,
        "help": "steps that a model forecasts, in whole days of 96",
    },
    "top_k": {"type": int, "help": "features to keep"},
    "epochs": {"type": int, "help": "the most epochs to run"},
    "learning_rate": {
        "type": float,
        "help": "share of a full Newton step that an epoch takes, at most 1",
    },
    "focus_days": {
        "type": int,
        "nargs": "+",
        "help": "horizon days whose weight is doubled",
    },
    "purge": {
        "action": "store_true",
        "help": "leave out training samples that overlap the validation weeks",
    },
    "then_finetune": {
        "action": "store_true",
        "help": "fine-tune each winner on its own weak horizon days",
    },
    "as_json": {
        "action": "store_true",
        "help": "write JSON documents instead of CSV rows",
    },
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; else stop once caught up"
    },
    "files_per_batch": {"type": int, "help": "the most input files that a batch takes"},
}

_QUERY_MODULES = (
    *(
        ingestion,
        preparation,
        features,
        sampling,
        baselines,
        training,
        tuning,
        forecasting,
        cycle,
        day_ahead,
    ),
    *(evaluation, catalog, meter_streams, update_streams, request_streams),
)

_COMMANDS: list[Callable[..., DataFrame]] = []


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a subcommand. It must take a SparkSession followed by parameters from ``_OPTIONS``."""
    _COMMANDS.append(function)
    return function


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@command
def query(spark, name, data, out=None):
    """Run a built-in query on a folder of the standard tables, and optionally save the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    if out is None:
        return result_df
    result_df.write.parquet(out)
    return spark.read.parquet(out)


@command
def merge(spark, meters, devices, out, station=None):
    """Derive both targets from the meter and device feeds and write them as CSV per station."""
    return ingestion.merge_to_csv(spark, meters, devices, out, station)


@command
def ingest(spark, uploads, out):
    """Load uploaded CSV files into a readings table, quarantining invalid files and lines."""
    return ingestion.ingest_uploads(spark, uploads, out)


@command
def upsert(spark, readings, updates, out):
    """Load the history once, then upsert updates to keep one current row per station and timestamp."""
    store = ingestion.ReadingStore(spark, out)
    store.start_from(READINGS.read(spark, readings))
    return store.upsert(UPDATES.read(spark, updates))


@command
def history(spark, readings, station=None):
    """Show one station's ordered history. Defaults to the station with the lowest id."""
    return preparation.load_station_history(spark, readings, station).orderBy("row_no")


@command
def build_features(spark, readings, out, holidays=None):
    """Write every reading with all its features."""
    return features.store_feature_table(spark, readings, holidays, out)


@command
def select_features(
    spark,
    readings,
    models,
    holidays=None,
    station=None,
    top_k=training.DEFAULT_SETTINGS["top_k"],
):
    """Rank features by boosted-tree gain; later training runs in the model folder use this ranking."""
    return TrainingJob(spark, readings, holidays, models, station).select_features(
        top_k
    )


@command
def train(
    spark,
    readings,
    models,
    holidays=None,
    station=None,
    purge=False,
    past_steps=STEPS_PER_WEEK,
    future_steps=STEPS_PER_WEEK,
):
    """Train a model for every station that has enough history and no model with this lookback and horizon yet."""
    job = TrainingJob(
        spark,
        readings,
        holidays,
        models,
        station,
        purge,
        Horizon(past_steps, future_steps),
    )
    job.train()
    return job.report()


@command
def tune(
    spark,
    readings,
    models,
    mode="tune",
    holidays=None,
    station=None,
    trials=tuning.DEFAULT_TRIALS,
    grid=None,
    trial_log=None,
    then_finetune=False,
):
    """Search hyperparameters per station, or train or fine-tune with the best ones from a previous search."""
    job = TrainingJob(spark, readings, holidays, models, station)
    if mode == "apply":
        return job.train_with_trials(_load_trials(job, trial_log))
    if mode == "finetune":
        return job.fine_tune(FineTuning(), _load_trials(job, trial_log))
    trial_configs = (
        tuning.random_trials(count=trials)
        if grid is None
        else tuning.grid_trials(grid, trials)
    )
    if then_finetune:
        return tuning.search_and_fine_tune(
            job, trial_configs, FineTuning(focus_days=None)
        )
    return tuning.search(job, trial_configs)


@command
def finetune(
    spark,
    readings,
    models,
    updates=None,
    holidays=None,
    station=None,
    trial_log=None,
    focus_days=FineTuning.focus_days,
    epochs=FineTuning.epochs,
    learning_rate=FineTuning.learning_rate,
):
    """Fine-tune the latest models and save the results as new versions."""
    job = TrainingJob(spark, readings, holidays, models, station)
    updates_df = (
        None if updates is None else UPDATES.read(spark, updates, extras=is_candidate)
    )
    return job.fine_tune(
        FineTuning(focus_days, epochs, learning_rate),
        _load_trials(job, trial_log),
        updates_df,
    )


@command
def forecast(spark, readings, models, holidays=None, station=None):
    """Publish a forecast for every station that has a model, over the horizon that model was trained for."""
    return forecasting.publish(TrainingJob(spark, readings, holidays, models, station))


@command
def serve(spark, requests, models, holidays=None):
    """Serve a table of forecast requests."""
    return forecasting.serve(spark, requests, models, HOLIDAYS.read(spark, holidays))


@command
def list_models(spark, models):
    """List the stations that have a model, with the details of the latest version."""
    return catalog.summarize_models(ModelRegistry(spark, models).table.read())


@command
def describe_model(spark, models, station):
    """Show the settings, feature lists and scores of a station's latest model."""
    latest_df = filter_station(ModelRegistry(spark, models).newest(), station)
    feature_exprs = "features.name AS features", "decoder_features"
    return latest_df.selectExpr(
        STATION, "version", *HORIZON_LENGTH_COLUMNS, "params.*", *feature_exprs, *SCORES
    )


@command
def run_cycle(spark, readings, updates, models, holidays=None, name="first"):
    """Train, ingest updates, refresh the models and publish; rerunning with the same name resumes the cycle."""
    return cycle.run_cycle(
        TrainingJob(spark, readings, holidays, models), updates, name
    )


@command
def score(spark, forecasts, readings, out):
    """Write the MAPE of issued forecasts by station, target and horizon day."""
    return evaluation.score_forecasts(spark, forecasts, readings, out)


@command
def export_forecasts(spark, forecasts, out, as_json=False):
    """Write issued forecasts as CSV rows or JSON documents, one folder per station."""
    return (evaluation.export_documents if as_json else evaluation.export_rows)(
        spark, forecasts, out
    )


@command
def train_day_ahead(spark, export, out, holidays=None, epochs=day_ahead.MAX_EPOCHS):
    """Train the shared day-ahead model and test it on every station's last day."""
    return DayAheadJob(spark, export, holidays, out).train_and_test(epochs)


@command
def forecast_day_ahead(spark, export, out, holidays=None):
    """Forecast the next day for every station using the shared model trained in the same folder."""
    return DayAheadJob(spark, export, holidays, out).forecast()


@command
def stream_merge(spark, meters, devices, out, files_per_batch=None, interval=None):
    """Incrementally update both targets from the meter and device streams."""
    return meter_streams.maintain_merged_load(
        spark, meters, devices, out, Pace(files_per_batch, interval)
    ).read()


@command
def stream_quarter_hours(spark, meters, out, files_per_batch=None, interval=None):
    """Incrementally update 15-minute load values from the meter stream."""
    return meter_streams.maintain_quarter_hours(
        spark, meters, out, Pace(files_per_batch, interval)
    ).read()


@command
def stream_readings(spark, updates, out, files_per_batch=None, interval=None):
    """Maintain the latest version of every reading."""
    return update_streams.maintain_readings(
        spark, updates, out, Pace(files_per_batch, interval)
    ).read()


@command
def stream_features(spark, updates, out, files_per_batch=None, interval=None):
    """Incrementally update lag and rolling features."""
    return update_streams.maintain_features(
        spark, updates, out, Pace(files_per_batch, interval)
    ).read()


@command
def stream_forecasts(
    spark, readings, updates, out, files_per_batch=None, interval=None
):
    """Incrementally update a weekly seasonal naive forecast for every station."""
    trigger = Pace(files_per_batch, interval)
    return update_streams.maintain_naive_forecasts(
        spark, readings, updates, out, trigger
    ).read()


@command
def stream_errors(spark, forecasts, updates, out, files_per_batch=None, interval=None):
    """Incrementally update the daily error of issued forecasts."""
    trigger = Pace(files_per_batch, interval)
    return update_streams.maintain_forecast_errors(
        spark, forecasts, updates, out, trigger
    ).read()


@command
def stream_requests(
    spark, requests, models, holidays=None, files_per_batch=None, interval=None
):
    """Serve forecast requests as they arrive."""
    trigger = Pace(files_per_batch, interval)
    return request_streams.answer_requests(
        spark, requests, models, HOLIDAYS.read(spark, holidays), trigger
    ).read()


def run(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Parse ``argv``, run the selected command and return its result."""
    options = vars(_build_parser().parse_args(argv))
    return options.pop("function")(spark or build_session(), **options)


def main() -> None:
    """Run a command and show the first rows of its result. Exit with a one-line message on invalid input."""
    options = vars(_build_parser().parse_args())
    spark = build_session()
    try:
        with temporary_tables(spark):
            options.pop("function")(spark, **options).show(truncate=40)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"loadloom: {error}") from error


def _load_trials(job: TrainingJob, trial_log: str | None) -> DataFrame:
    best_trials_df = tuning.load_best_trials(job) if trial_log is None else None
    return (
        TRIALS.read(job.spark, trial_log) if best_trials_df is None else best_trials_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadloom", description="Load forecasting for a fleet of stations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__),
            help=function.__doc__,
            description=function.__doc__,
        )
        subparser.set_defaults(function=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **kwargs, **_OPTIONS[name]
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
