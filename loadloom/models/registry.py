"""Registry of trained week-ahead models. The table is append-only, so older versions remain usable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import HORIZON_LENGTH_COLUMNS, STATION, Horizon
from loadloom.models.week_model import MODEL_FIELDS
from loadloom.models.week_training import SCORES
from loadloom.operators.features import future_feature_names
from loadloom.operators.groups import named
from loadloom.sources.store import BY_STATION, StoredTable
from loadloom.sources.workspace import small_arrow_batches

_FINE_TUNING_DETAILS = {
    "fine_tuned_from": "long",
    "focus_days": "array<int>",
    "fine_tuning_epochs": "int",
    "fine_tuning_lr": "double",
    "parent_loss": "double",
}


class ModelRegistry:
    """The ``models`` table under a directory. It has every column of the saved-models feed, so the same reports apply."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = StoredTable(spark, f"{base_dir}/models", zoning=BY_STATION)

    def newest(
        self, horizon: Horizon | None = None, stations: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version per station and horizon, optionally filtered by ``horizon`` and ``stations``."""
        models = self.table.read(near=stations)
        if stations is not None:
            models = models.join(
                stations.select(STATION).distinct(), STATION, "left_semi"
            )
        if horizon is not None:
            models = models.where(
                " AND ".join(
                    f"{name} = {getattr(horizon, name)}"
                    for name in HORIZON_LENGTH_COLUMNS
                )
            )
        latest_versions = models.groupBy(STATION, *HORIZON_LENGTH_COLUMNS).agg(
            F.max("version").alias("version")
        )
        return models.join(latest_versions, [STATION, "version"], "left_semi")

    def register(self, models: DataFrame, label: str = "") -> DataFrame:
        """Append ``models`` (one row per station) as each station's next version and return the saved rows."""
        if self.table.exists():
            latest_versions = (
                self.table.read()
                .groupBy(STATION)
                .agg(F.max("version").alias("earlier"))
            )
            models = models.join(latest_versions, STATION, "left").withColumn(
                "version", F.expr("coalesce(earlier, 0) + 1")
            )
        else:
            models = models.withColumn("version", F.lit(1))
        metadata = {
            "model_id": F.shiftrightunsigned(F.xxhash64(STATION, "version"), 1),
            "saved_at": F.localtimestamp(),
            "training_samples": F.expr("data_points - past_steps - future_steps + 1"),
            "features_count": F.size("features"),
            "decoder_features": future_feature_names(F.col("features.name")),
            **{
                name: F.expr(
                    f"CAST({name if name in models.columns else 'null'} AS {data_type})"
                )
                for name, data_type in _FINE_TUNING_DETAILS.items()
            },
        }
        new_versions = models.select(
            STATION,
            "version",
            "data_points",
            *named(metadata),
            "params",
            *SCORES,
            *MODEL_FIELDS,
        )
        with small_arrow_batches(self.table.spark):
            return self.table.add(new_versions, label)
