"""Apply vectorized functions to a task's rows in shards of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.llm.arrays import lengths_to_offsets, find_runs

# Bytes of text per shard. A worker needs about 30 times this much memory.
SHARD_BYTES_SETTING = "spark.loadloom.llm.shardBytes"
DEFAULT_SHARD_BYTES = 4 << 20

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 256

Columns = Sequence[pa.Array | np.ndarray | list]


def get_shard_bytes(spark: SparkSession) -> int:
    """Return the target shard size in bytes. This setting does not affect results."""
    return int(spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES)))


def shard_count(df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for the ``text`` column (at least one). Runs one Spark job over that column."""
    total_bytes = df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    return -(-(total_bytes or 1) // shard_bytes)


def iter_shards(
    batches: Iterable[pa.RecordBatch], column: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that ``column`` holds about ``shard_bytes`` bytes per shard. Rows are never split."""
    pending, current_shard_id, bytes_seen = [], 0, 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        shard_ids = offsets[:-1] // shard_bytes
        bytes_seen = offsets[-1]
        for start, length in zip(*find_runs(shard_ids)):
            if shard_ids[start] != current_shard_id:
                yield pa.concat_batches(pending)
                pending, current_shard_id = [], shard_ids[start]
            pending.append(batch.slice(start, length))
    if pending:
        yield pa.concat_batches(pending)


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard, sized by the ``text`` column. Each shard may produce any number of rows."""
    shard_bytes = get_shard_bytes(df.sparkSession)
    output_schema = parse_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(shard), output_schema)
            for shard in iter_shards(batches, "text", shard_bytes)
        )

    return df.mapInArrow(map_batches, schema)


def annotate(
    df: DataFrame,
    inputs: list[Column | str],
    func: Callable[..., Columns],
    new_columns_ddl: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``. Shards are sized by the first input column."""
    shard_bytes = get_shard_bytes(df.sparkSession)
    new_fields = StructType.fromDDL(new_columns_ddl)
    new_schema = parse_arrow_schema(new_columns_ddl)
    passthrough_fields = df.drop(*new_fields.names).schema
    columns = [
        *inputs,
        *(
            F.col("`" + name.replace("`", "``") + "`")
            for name in passthrough_fields.names
        ),
    ]
    positional_df = df.select(*columns).toDF(
        *(f"column_{idx}" for idx in range(len(columns)))
    )
    output_names = [*passthrough_fields.names, *new_fields.names]
    n_inputs = len(inputs)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "column_0", shard_bytes):
            computed_batch = to_record_batch(
                func(*shard.columns[:n_inputs]), new_schema
            )
            yield pa.record_batch(
                [*shard.columns[n_inputs:], *computed_batch.columns], output_names
            )

    return positional_df.mapInArrow(
        annotate_batches, StructType([*passthrough_fields, *new_fields])
    )
