"""Run streaming queries in micro-batches against stored tables.

Data can arrive days late and be corrected at any age, so any watermark would drop rows. State is therefore
stored in tables rather than in executor memory. Every write carries its batch label, which makes replaying
an interrupted batch idempotent.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import READING_KEY
from loadloom.operators.groups import named
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import temporary_tables


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings. Without an ``interval``, the query processes all available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    checkpoint_root: str,
    trigger_config: Pace,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch(df, label)`` for each micro-batch, resuming from the checkpoint under ``checkpoint_root``."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{checkpoint_root}/progress"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def reading_key_scope() -> dict[str, Column]:
    """Return the key expressions that match rows by station and exact timestamp."""
    return {name: F.col(name) for name in READING_KEY}


def append_and_load_history(
    log: StoredTable, df: DataFrame, label: str, key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Append a batch to its log and return it along with the earlier rows that match on ``key_exprs``.

    Results computed from these rows are complete for the keys in the batch, regardless of arrival order.
    Only the batch's daily partitions are read from the log, so no key may span more than one day.
    """
    is_first_batch = not log.exists()
    appended_df = log.add(df, label)
    if is_first_batch:
        return appended_df.withColumns(dict(key_exprs))
    affected_keys = appended_df.select(*named(key_exprs)).distinct()
    return (
        log.read(near=appended_df)
        .withColumns(dict(key_exprs))
        .join(affected_keys, list(key_exprs), "left_semi")
    )
