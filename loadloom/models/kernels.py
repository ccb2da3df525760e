"""Shared helpers for running NumPy code on rows or groups of bounded size and aggregating the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.domain import STEPS_PER_DAY

Record = Mapping[str, Any]

# Samples are scored and input rows are processed in batches of this size to limit memory use.
_BATCH_SIZE = 64


class ColumnarResult(dict):
    """A multi-row result that maps each column name to an array of values."""


def map_records(
    df: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over rows (packed blocks or station sums), prepending ``passthrough_cols`` to the output.

    Numeric arrays are passed to ``func`` as NumPy arrays, with nulls as NaN.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source.slice(start, _BATCH_SIZE)
            for source in batches
            for start in range(0, len(source), _BATCH_SIZE)
        ):
            records = (
                {name: _to_python(batch[name][i]) for name in batch.schema.names}
                for i in range(len(batch))
            )
            results = [
                (i, result)
                for i, record in enumerate(records)
                for result in func(record)
            ]
            row_counts = [
                (
                    len(next(iter(result.values())))
                    if isinstance(result, ColumnarResult)
                    else 1
                )
                for _, result in results
            ]
            source_idx = np.array([i for i, _ in results], int).repeat(row_counts)
            result_table = _to_arrow_table(
                [result for _, result in results], arrow_schema
            )
            columns = [
                *(batch[name].take(source_idx) for name in passthrough_cols),
                *result_table.columns,
            ]
            yield from pa.table(
                columns, [*passthrough_cols, *result_table.column_names]
            ).to_batches()

    return df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over groups, prepending the group keys to the output. Groups must be of bounded size.

    Columns are passed to ``func`` as NumPy arrays sorted by ``order_col``, with nulls as NaN. An array column
    becomes a matrix of its non-null arrays, which must all have the same length.
    """
    full_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    return df.groupBy(*keys).applyInArrow(
        _make_group_udf(keys, order_col, func, schema), full_schema
    )


def map_adjacent_groups(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for groups whose rows are already contiguous within a partition.

    This avoids a sort, which for wide rows would starve the upstream window operators of task memory.
    """
    full_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    group_udf = _make_group_udf(keys, order_col, func, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_by_key(batch, keys))
        for _, group_chunks in groupby(
            chunks, key=lambda chunk: [chunk[name][0].as_py() for name in keys]
        ):
            yield from group_udf(pa.Table.from_batches(list(group_chunks))).to_batches()

    return df.mapInArrow(process_batches, full_schema)


def sum_arrays(column: str) -> Column:
    """Sum equal-length arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def pack_array(values: np.ndarray, dtype: type = np.float64) -> bytes:
    """Serialize an array to bytes, which Spark transfers and stores much faster than an array column."""
    return np.ascontiguousarray(values, dtype).tobytes()


def window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of each sliding window of ``width`` values, indexed by window start."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(values)])
    return prefix_sums[width:] - prefix_sums[:-width]


def power_of_two_scales(values: np.ndarray) -> np.ndarray:
    """Return a power of two near each column's largest magnitude, for exact scaling that keeps squares from overflowing."""
    return np.ldexp(0.5, np.frexp(np.abs(values).max(axis=0))[1])


def horizon_errors(
    actual: np.ndarray, profile: np.ndarray, levels: np.ndarray, mape_mask: np.ndarray
) -> np.ndarray:
    """Return the absolute error sum, percentage error sum and percentage error count per horizon day.

    The horizon of sample i starts at row i, and its forecast for row t on day d is ``levels[i, d] * profile[t]``.
    ``mape_mask`` selects the rows included in the percentage error.
    """
    num_days = levels.shape[1]
    actuals, profiles, reciprocals = (
        np.lib.stride_tricks.sliding_window_view(
            values, num_days * STEPS_PER_DAY
        ).reshape(-1, num_days, STEPS_PER_DAY)
        for values in (
            actual,
            profile,
            np.divide(1.0, actual, out=np.zeros_like(actual), where=mape_mask),
        )
    )
    abs_error_sums, pct_error_sums = np.zeros((2, num_days))
    for start in range(0, len(levels), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        errors = levels[batch, :, None] * profiles[batch]
        errors -= actuals[batch]
        np.abs(errors, out=errors)
        abs_error_sums += np.einsum("ids->d", errors)
        pct_error_sums += np.einsum("ids,ids->d", errors, reciprocals[batch])
    daily_counts = window_sums(mape_mask, STEPS_PER_DAY)
    point_counts = [
        daily_counts[start : start + len(levels)].sum()
        for start in range(0, num_days * STEPS_PER_DAY, STEPS_PER_DAY)
    ]
    return np.array([abs_error_sums, pct_error_sums, point_counts])


def _make_group_udf(
    keys: list[str],
    order_col: str,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
) -> Callable[[pa.Table], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        order_values = group[order_col].to_numpy()
        if not (order_values[1:] >= order_values[:-1]).all():
            group = group.sort_by(order_col)
        group_key = {name: group[name][0].as_py() for name in keys}
        columns = {
            name: _to_numpy(group[name])
            for name in group.column_names
            if name not in group_key
        }
        result_table = _to_arrow_table(list(func(group_key | columns)), arrow_schema)
        key_columns = (pa.repeat(group[name][0], len(result_table)) for name in keys)
        return pa.table(
            [*key_columns, *result_table.columns], [*keys, *result_table.column_names]
        )

    return process_group


def _to_arrow_table(results: list[Record], schema: pa.Schema) -> pa.Table:
    if results and isinstance(results[0], ColumnarResult):
        return pa.concat_tables(
            pa.Table.from_pydict(result, schema) for result in results
        )
    return pa.Table.from_pylist(results, schema)


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    key_changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in keys
    ]
    boundaries = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1), len(batch)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(boundaries)
        if end > start
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            pc.list_flatten(column)
            .to_numpy()
            .reshape(len(column) - column.null_count, -1)
        )
    return column.to_numpy()


def _to_python(value: pa.Scalar) -> Any:
    if (
        value.is_valid
        and pa.types.is_list(value.type)
        and pa.types.is_primitive(value.type.value_type)
    ):
        return value.values.to_numpy(zero_copy_only=False)
    return value.as_py()
