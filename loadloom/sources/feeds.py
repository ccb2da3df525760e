"""Input feed schemas and readers for stored tables, Parquet, CSV, JSON Lines and streams."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from loadloom.domain import EXTRAS, POWER, STATION
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import is_file, glob_paths, materialize, no_rows

# Internal column names mapped to their CSV and JSON names, where they differ.
TEXT_NAMES = {"wind_speed": "windSpeed"}

_TIME = "timestamp_ntz"

# Metadata columns that this library's tables and exports add to the readings. They are not measurements.
_BOOKKEEPING = ("file_id", "line_no", "update_id", "versions", "device_rows", "station")


@dataclass(frozen=True)
class Feed:
    """An input table definition. ``row_id`` names the tie-breaker column for rows with equal timestamps."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    row_id: str | None = None

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path_in(self, data_dir: str) -> str:
        """Return the path of this feed's table under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the feed's standard Parquet table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.path_in(data_dir))

    def read(
        self,
        spark: SparkSession,
        path: str | None,
        extras: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the feed from a stored table or a Parquet, CSV or JSON Lines file or directory.

        Columns are matched by name. A missing required column raises an error; missing optional columns and
        values that cannot be cast to the declared type become null. If the row id column is absent, ids are
        generated in file order. Returns an empty DataFrame if ``path`` is None.

        Undeclared numeric columns whose names pass the ``extras`` predicate are kept as doubles in the
        ``extras`` struct.
        """
        if path is None:
            return no_rows(spark, self.schema)
        raw_df, is_text = self._open(spark, path)
        require_columns(raw_df, self.required)
        source_columns = set(raw_df.columns)
        columns = [
            F.expr(
                f"try_cast({name if name in source_columns else 'null'} AS {dtype}) AS {name}"
            )
            for name, dtype in self.columns.items()
        ]
        if numeric_columns := _find_numeric_columns(
            raw_df,
            list(filter(extras, self._undeclared(raw_df))) if extras else [],
            is_text,
        ):
            columns.append(
                F.struct(
                    *(
                        _quoted_col(name).try_cast("double").alias(name)
                        for name in numeric_columns
                    )
                ).alias(EXTRAS)
            )
        if not self.row_id or self.row_id in source_columns:
            return raw_df.select(*columns)
        ordered = (
            raw_df.orderBy("file_id", "line_no")
            if {"file_id", "line_no"} <= source_columns
            else raw_df
        )
        with_row_ids = ordered.select(*columns).withColumn(
            self.row_id, F.monotonically_increasing_id()
        )
        return materialize(with_row_ids, self.name)

    def undeclared_columns(self, spark: SparkSession, path: str) -> list[str]:
        """List the columns at ``path`` that are not in the declared schema, excluding metadata columns."""
        return self._undeclared(self._open(spark, path)[0])

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        if is_file(spark, path):
            # The streaming file source needs a directory or a glob, so build a glob that matches only this file.
            directory, separator, file_name = path.rpartition("/")
            path = f"{directory}{separator}{{{file_name}}}"
        reader = spark.readStream.schema(self.schema)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(path)

    def _undeclared(self, found: DataFrame) -> list[str]:
        return [
            name
            for name in found.columns
            if name.lower() not in (*self.columns, *_BOOKKEEPING)
        ]

    def _open(self, spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
        """Return the raw DataFrame at ``path`` and whether the source is an untyped text format."""
        if table := StoredTable.found_at(spark, path):
            df = table.read()
            if self.row_id and table.key:
                # Rows ingested as updates have no id. Their key is unique, so use its hash as a surrogate id.
                id_columns = [self.row_id] if self.row_id in df.columns else []
                df = df.withColumn(
                    self.row_id, F.coalesce(*id_columns, F.xxhash64(*table.key))
                )
            return df, False
        text_df = _read_text_source(spark, path)
        df = spark.read.parquet(path) if text_df is None else text_df
        return (
            df.withColumnsRenamed(
                {external_name: name for name, external_name in TEXT_NAMES.items()}
            ),
            text_df is not None,
        )


def to_external_name(column: str) -> str:
    """Return the name used for a column in CSV headers and JSON keys."""
    return TEXT_NAMES.get(column, column)


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ValueError listing any missing required columns."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _find_numeric_columns(
    rows: DataFrame, names: list[str], is_text: bool
) -> list[str]:
    """Return the numeric columns among ``names``. Text sources need a scan: every non-null value must be a number."""
    if not (is_text and names):
        return [
            name
            for name in names
            if isinstance(rows.schema[name].dataType, NumericType)
        ]
    columns = map(_quoted_col, names)
    numeric_flags = rows.agg(
        *(
            F.every(F.when(c.isNotNull(), c.try_cast("double").isNotNull()))
            for c in columns
        )
    ).first()
    return [name for name, is_numeric in zip(names, numeric_flags) if is_numeric]


def _read_text_source(spark: SparkSession, path: str) -> DataFrame | None:
    if _has_files_with_extension(spark, path, "csv"):
        # With enforceSchema off, a file whose header differs from the others fails instead of being misread.
        reader = spark.read.options(header=True, escape='"', enforceSchema=False)
        names = reader.csv(path).columns
        return reader.schema(
            StructType([StructField(name, StringType()) for name in names])
        ).csv(path)
    if _has_files_with_extension(spark, path, "json"):
        return spark.read.json(path, primitivesAsString=True)
    return None


def _has_files_with_extension(spark: SparkSession, path: str, extension: str) -> bool:
    extensions = path.rstrip("/").rpartition("/")[2].split(".")[1:]
    if "parquet" in extensions:
        return False
    if extension in extensions:
        return True
    return any(
        glob_paths(spark, f"{path}/{subdir}*.{extension}*") for subdir in ("", "*/")
    )


_MEASURES = {
    POWER: "double",
    "not_use_power": "double",
    "temp": "double",
    "humidity": "double",
    "wind_speed": "double",
    "code": "int",
}

# Hyperparameters logged for each tuning trial.
TRIAL_PARAMETERS = {
    "hidden_dim": "int",
    "num_layers": "int",
    "drop_rate": "double",
    "batch_size": "int",
    "lr": "double",
    "top_k": "int",
    "use_stl": "boolean",
    "power_weight": "double",
    "not_use_power_weight": "double",
}

METERS = Feed(
    "meter_power",
    {STATION: "string", "ts": _TIME, POWER: "double", "received_at": _TIME},
    required=("ts", STATION, POWER),
)
DEVICES = Feed(
    "instance_power",
    {
        STATION: "string",
        "ts": _TIME,
        "instance_id": "bigint",
        "power_send": "double",
        "power_use": "double",
        "received_at": _TIME,
    },
    required=("ts", STATION, "power_send", "power_use"),
)
READINGS = Feed(
    "station_readings",
    {"reading_id": "bigint", STATION: "string", "ts": _TIME, **_MEASURES},
    required=("ts", POWER, STATION),
    row_id="reading_id",
)
UPDATES = Feed(
    "reading_updates",
    {
        "update_id": "bigint",
        STATION: "string",
        "ts": _TIME,
        **_MEASURES,
        "received_at": _TIME,
    },
    required=("update_id", "ts", POWER, STATION),
)
LOAD_HISTORY = Feed(
    "load_history",
    {
        "load_id": "bigint",
        STATION: "string",
        "energy_date": _TIME,
        "load_discharge_delta": "string",
        "temp": "double",
        "humidity": "double",
        "wind_speed": "double",
    },
    required=(
        "energy_date",
        STATION,
        "load_discharge_delta",
        "temp",
        "humidity",
        "wind_speed",
    ),
    row_id="load_id",
)
UPLOADS = Feed(
    "reading_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": _TIME,
        "content": "string",
    },
    required=("file_id", "file_name", "content"),
)
REQUESTS = Feed(
    "forecast_requests",
    {"request_id": "bigint", STATION: "string", "received_at": _TIME, "body": "string"},
    required=("request_id", STATION, "body"),
)
FORECASTS = Feed(
    "past_forecasts",
    {
        "forecast_id": "bigint",
        STATION: "string",
        "model_id": "bigint",
        "origin_ts": _TIME,
        "predictions": "array<struct<total_active_power: double, not_use_power: double>>",
    },
    required=("forecast_id", STATION, "origin_ts", "predictions"),
)
SAVED_MODELS = Feed(
    "saved_models",
    {
        "model_id": "bigint",
        STATION: "string",
        "saved_at": _TIME,
        "data_points": "bigint",
        "training_samples": "bigint",
        "features_count": "int",
        "fine_tuned_from": "bigint",
        "focus_days": "array<int>",
        "fine_tuning_epochs": "int",
        "fine_tuning_lr": "double",
        "features": "array<struct<name: string, mean: double, std: double>>",
    },
    required=("model_id", STATION, "saved_at"),
)
TRIALS = Feed(
    "tuning_trials",
    {
        "trial_id": "bigint",
        STATION: "string",
        "trial": "int",
        "finished_at": _TIME,
        "mape": "double",
        "params": f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in TRIAL_PARAMETERS.items())}>",
    },
    required=("trial_id", STATION, "mape", "params"),
)
HOLIDAYS = Feed(
    "holiday_calendar", {"holiday_date": "date"}, required=("holiday_date",)
)
