"""Training loop for a global model, with early stopping and a checkpointed history for resuming interrupted runs."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import no_rows

_ANDERSON_HISTORY_SIZE = 10


@dataclass(frozen=True)
class EpochResult:
    """The losses for the current weights, and the updated weights after one more epoch."""

    train_loss: float
    validation_loss: float
    next_weights: np.ndarray


def run_epochs(
    history: StoredTable,
    run_pass: Callable[[np.ndarray], EpochResult],
    initial_weights: np.ndarray,
    max_epochs: int,
    patience: int,
) -> np.ndarray:
    """Train for up to ``max_epochs`` and return the weights with the lowest validation loss.

    Stops early after ``patience`` consecutive epochs without improvement. Each epoch that improves is checkpointed
    immediately, along with any unsaved epochs before it.
    """
    epochs = (
        history.read().orderBy("epoch").toArrow().to_pylist()
        if history.exists()
        else []
    )
    num_saved = len(epochs)

    def get_best_epoch() -> dict:
        return min(epochs, key=lambda epoch: epoch["validation_loss"])

    def should_stop() -> bool:
        return bool(epochs) and (
            len(epochs) >= max_epochs
            or len(epochs) - get_best_epoch()["epoch"] >= patience
        )

    while not should_stop():
        weights = (
            _anderson_extrapolate(epochs[-_ANDERSON_HISTORY_SIZE:])
            if epochs
            else run_pass(initial_weights).next_weights
        )
        result = run_pass(weights)
        epochs.append(
            {
                "epoch": len(epochs) + 1,
                "train_loss": result.train_loss,
                "validation_loss": result.validation_loss,
                "weights": weights,
                "next_weights": result.next_weights,
            }
        )
        if get_best_epoch() is epochs[-1] or should_stop():
            history.add(
                history.spark.createDataFrame(
                    pa.Table.from_pylist(epochs[num_saved:])
                ).coalesce(1)
            )
            num_saved = len(epochs)
    return np.array(get_best_epoch()["weights"])


def loss_history(history: StoredTable) -> DataFrame:
    """Return the training and validation loss per epoch; ``is_best`` marks the last epoch that improved."""
    if not history.exists():
        schema = "epoch int, train_loss double, validation_loss double, is_best boolean"
        return no_rows(history.spark, schema)
    epochs = history.read().selectExpr(
        "int(epoch) AS epoch", "train_loss", "validation_loss"
    )
    best_epoch = epochs.agg(F.expr("min_by(epoch, (validation_loss, epoch))")).scalar()
    return epochs.withColumn("is_best", F.col("epoch") == best_epoch)


def _anderson_extrapolate(epochs: list[dict]) -> np.ndarray:
    """Apply Anderson acceleration (Anderson, 1965) while updates shrink; otherwise return the last proposed weights.

    Reweighted least squares converges slowly. Extrapolating from recent epochs takes a fraction of the passes.
    """
    weights, next_weights = (
        np.array([epoch[name] for epoch in epochs])
        for name in ("weights", "next_weights")
    )
    updates = next_weights - weights
    if len(updates) < 2 or np.linalg.norm(updates[-1]) >= np.linalg.norm(updates[-2]):
        return next_weights[-1]
    mixing_coefs = np.linalg.lstsq(np.diff(updates, axis=0).T, updates[-1])[0]
    return next_weights[-1] - mixing_coefs @ np.diff(next_weights, axis=0)
