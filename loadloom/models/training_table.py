"""The one cleaned table that feature selection and all per-station models learn from.

Features are derived from the prepared readings. Then, per station, every target and feature is filled forward,
backward or else with 0, and limited to its 0.1% and 99.9% quantiles. Indicators of the weather codes come last.

For dozens of columns, arrays do this several times faster than as many window functions. So a station that fits a
task gets its window features, fills and bounds there, and a longer one gets the same from windows over its blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, EXTRAS, POWER, STATION, TARGETS
from loadloom.functions.clock import step_of_day
from loadloom.functions.numbers import finite
from loadloom.models.kernels import ColumnarResult, Record
from loadloom.models.stations import AllReduce, map_stations
from loadloom.operators.cleaning import WINSOR_QUANTILES
from loadloom.operators.decomposition import DECOMPOSITION_FEATURES
from loadloom.operators.features import (
    CALENDAR_FEATURES,
    CODE_PREFIX,
    FEATURES,
    HOLIDAY_FEATURES,
    ROW_FEATURES,
    row_feature_columns,
    with_all_features,
)
from loadloom.operators.groups import Groups
from loadloom.operators.holidays import with_holidays
from loadloom.operators.quantiles import MEASURE, compute_quantiles_by_counting
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.readings import apply_series_defaults
from loadloom.operators.scaling import fit_scalers
from loadloom.operators.series import Series
from loadloom.operators.window_arrays import calendar_features, window_features
from loadloom.sources.workspace import no_rows

# The candidate features of every station. Each adds its table's extra columns and its own weather codes.
COMMON_INPUTS = (*FEATURES, *DECOMPOSITION_FEATURES)

# The features that a task is given. It derives the others.
PRECOMPUTED_FEATURES = tuple(
    name for name in ROW_FEATURES if name not in CALENDAR_FEATURES
)

# Calendar cells run through the weekdays, from Monday, and then through a holiday.
HOLIDAY_DAY_TYPE = 7
NUM_CALENDAR_CELLS = (HOLIDAY_DAY_TYPE + 1) * STEPS_PER_DAY

# Weather codes have three digits. A column with more distinct values holds something else, and gets no indicators.
MAX_CODES = 1000

# Extra columns that give the answer away: these, and energy counters.
_LABELS = ("label", "load_discharge_delta")

_ROWS_PER_BUCKET = 32


class CleanedBlock(NamedTuple):
    """Rows of ``values`` whose columns are the targets and then the features ``names``, and their ``bounds``."""

    names: list[str]
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TrainingTable:
    """Series with each row's ``values``, ``raw_code`` and calendar ``cell``, and the long stations' ``facts``.

    A small station's ``values`` lack the features that are ``derived`` in its task.
    """

    series: Series
    names: list[str]
    facts: DataFrame | None
    derived: frozenset[str]

    @classmethod
    def of(
        cls,
        series: Series,
        holidays: DataFrame,
        *kept: str,
        features: Sequence[str] = COMMON_INPUTS,
    ) -> TrainingTable:
        """From series of raw readings, for the stations that have a total load. ``kept`` columns come along."""

        def prepared(raw: Series) -> Series:
            counted = raw.with_totals({"power_points": F.count(finite(POWER))}, ROW_NO)
            return apply_series_defaults(counted).where(F.col("power_points") > 0)

        # The totals come after the join, so that each station is in one task however the calendar was joined.
        featured = prepared(
            series.map(lambda rows: with_holidays(rows, holidays))
        ).with_columns(row_feature_columns())
        if series.large is not None:
            featured = replace(
                featured,
                large=with_all_features(
                    prepared(series), holidays, decompose=True
                ).large,
            )
        derived = frozenset(features).difference(PRECOMPUTED_FEATURES)
        return cls.of_columns(
            featured, features, [calendar_cell().alias("cell"), *kept], derived
        )

    @classmethod
    def of_columns(
        cls,
        series: Series,
        features: Sequence[str],
        kept: list[Column | str],
        derived: frozenset[str] = frozenset(),
    ) -> TrainingTable:
        """From series of prepared readings that have these features, the small ones all but the ``derived``."""
        inputs = [*TARGETS, *input_sql(series, features)]
        others = [F.col("code").alias("raw_code"), *kept]
        given = F.expr(
            f"array({', '.join(sql for sql in inputs if sql not in derived)})"
        )
        packed = replace(series, large=None).select(given.alias("values"), *others)
        names = [*features, *get_extra_columns(series)]
        if series.large is None:
            return cls(packed, names, None, derived)

        columns = {f"value_{number}": sql for number, sql in enumerate(inputs)}
        long = replace(series, small=series.large.limit(0))
        doubles = long.select(
            *(finite(f"double({sql})").alias(name) for name, sql in columns.items()),
            *others,
        )
        nullable = [
            name
            for name, sql in columns.items()
            if sql not in (*CALENDAR_FEATURES, *HOLIDAY_FEATURES)
        ]
        rows = (
            doubles.stored()
            .fill(nullable)
            .map(lambda rows: rows.fillna(0.0, nullable))
            .stored()
            .large
        )
        large = rows.withColumn("values", F.array(*columns)).select(
            *packed.small.columns
        )
        return cls(
            replace(packed, large=large),
            names,
            _compute_station_stats(rows, list(columns)),
            derived,
        )

    def map(
        self,
        blocks: Groups,
        computation: Callable[[CleanedBlock, Record, AllReduce], Iterable[Record]],
        schema: str,
    ) -> DataFrame:
        """``map_stations`` over blocks of these series, in which small stations must still have all their rows."""
        names, derived = self.names, self.derived

        def on_cleaned(block: Record, agree: AllReduce) -> Iterable[Record]:
            return computation(_clean_block(block, names, derived), block, agree)

        return map_stations(blocks, on_cleaned, schema, self.facts)

    def as_rows(self, names: Sequence[str]) -> DataFrame:
        """The cleaned targets and features as ordinary columns, the latter under these names."""
        order = {
            name: dict(self.series.small.dtypes)[name] for name in self.series.order
        }
        columns = order | dict.fromkeys((*TARGETS, *names), "double")

        def as_columns(
            cleaned: CleanedBlock, block: Record, agree: AllReduce
        ) -> Iterator[Record]:
            yield ColumnarResult(
                zip(columns, [*(block[name] for name in order), *cleaned.values.T])
            )

        schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
        return self.map(self.series.whole_or_cut(), as_columns, schema).select(
            STATION, *columns
        )


def fit_extra_scalers(series: Series) -> DataFrame:
    """For each station and extra ``feature`` of raw readings, the ``mean`` and ``std`` of all its cleaned rows."""
    columns = {
        f"extra_{number}": name for number, name in enumerate(get_extra_columns(series))
    }
    if not columns:
        return no_rows(
            series.small.sparkSession,
            f"{STATION} string, feature string, mean double, std double",
        )
    cleaned = TrainingTable.of_columns(apply_series_defaults(series), (), []).as_rows(
        list(columns)
    )
    scalers = fit_scalers(cleaned, list(columns)).replace(columns, subset=MEASURE)
    return scalers.select(STATION, F.col(MEASURE).alias("feature"), "mean", "std")


def is_candidate(name: str) -> bool:
    """Whether a further numeric column of this name may be a feature."""
    is_taken = name in COMMON_INPUTS or name.startswith(CODE_PREFIX)
    return not (is_taken or name in _LABELS or "energy" in name.lower())


def get_extra_columns(series: Series) -> list[str]:
    """The names of the extra columns that series of readings carry."""
    return (
        series.small.schema[EXTRAS].dataType.names
        if EXTRAS in series.small.columns
        else []
    )


def input_sql(series: Series, features: Sequence[str] = COMMON_INPUTS) -> list[str]:
    """SQL for these features and then for the extra columns of the series."""
    return [
        *features,
        *(
            f"{EXTRAS}.`{name.replace('`', '``')}`"
            for name in get_extra_columns(series)
        ),
    ]


def calendar_cell() -> Column:
    """The calendar cell of a row with ``ts`` and ``is_holiday``."""
    return F.expr(
        f"if(is_holiday = 1, {HOLIDAY_DAY_TYPE}, weekday(ts)) * {STEPS_PER_DAY}"
    ) + step_of_day("ts")


def _compute_station_stats(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per station, the lower and upper ``bounds`` of each column in turn, and its ``codes``, up to one too many."""
    quantiles = compute_quantiles_by_counting(
        rows, [STATION], columns, WINSOR_QUANTILES, ROW_NO
    )
    in_order = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(columns), F.col(MEASURE)), "quantiles")
        )
    )
    bounds = quantiles.groupBy(STATION).agg(
        F.flatten(in_order["quantiles"]).alias("bounds")
    )
    rank = F.row_number().over(Window.partitionBy(STATION).orderBy("raw_code"))
    seen = (
        rows.select(STATION, "raw_code")
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= MAX_CODES + 1)
    )
    return bounds.join(
        seen.groupBy(STATION).agg(F.collect_list("raw_code").alias("codes")), STATION
    )


def _clean_block(
    block: Record, names: list[str], derived: frozenset[str]
) -> CleanedBlock:
    codes = np.unique(block["codes" if "bounds" in block else "raw_code"])
    if len(codes) > MAX_CODES:
        logging.getLogger("loadloom").warning(
            "Station %s has too many weather codes to encode", block[STATION]
        )
        codes = codes[:0]
    table = np.empty((len(TARGETS) + len(names) + len(codes), len(block["values"])))
    columns, indicators = np.split(table, [len(table) - len(codes)])
    if "bounds" in block:
        columns[:], bounds = block["values"].T, block["bounds"].reshape(-1, 2).T
    else:
        np.stack(_add_derived_features(block, [*TARGETS, *names], derived), out=columns)
        _fill_missing(columns)
        bounds = _compute_winsor_bounds(columns)
    columns.clip(*bounds[:, :, None], out=columns)
    indicators[:] = block["raw_code"] == codes[:, None]
    return CleanedBlock(
        [*names, *(f"{CODE_PREFIX}{code}" for code in codes)],
        table.T,
        np.hstack([bounds, np.repeat([[0.0], [1.0]], len(codes), axis=1)]),
    )


def _add_derived_features(
    block: Record, names: list[str], derived: frozenset[str]
) -> list[np.ndarray]:
    """From rows that lack the derived features, all columns."""
    columns = dict(
        zip(
            (name for name in names if name not in derived),
            block["values"].T.copy(),
            strict=True,
        )
    )
    if derived:
        columns |= window_features(columns) | calendar_features(block["ts"])
    return [columns[name] for name in names]


def _fill_missing(columns: np.ndarray) -> None:
    """Give each run of holes the value before it, else the one after it, else 0."""
    holes = np.flatnonzero(~np.isfinite(columns))
    rows = columns.shape[1]
    firsts = np.flatnonzero(
        (np.diff(holes, prepend=-2) > 1) | (holes // rows * rows == holes)
    )
    starts = holes[firsts]
    lengths = np.diff(firsts, append=len(holes))
    neighbours = columns.take(
        np.where(starts % rows, starts - 1, starts + lengths), mode="clip"
    )
    columns.put(holes, np.where(lengths < rows, neighbours, 0.0).repeat(lengths))


def _compute_winsor_bounds(columns: np.ndarray) -> np.ndarray:
    """Each column's winsorizing quantiles."""
    rows, bounds = columns.shape[1], []
    for fraction in WINSOR_QUANTILES:
        below, share = divmod(fraction * (rows - 1), 1)
        if fraction < 0.5:
            neighbours = _select_extremes(columns, int(below) + 2, largest=False)[
                :, int(below) :
            ]
        else:
            neighbours = _select_extremes(columns, rows - int(below), largest=True)[
                :, :2
            ]
        # Halved values cannot overflow in the difference that interpolation takes.
        bounds.append(2 * np.quantile(neighbours / 2, share, axis=1))
    return np.array(bounds)


def _select_extremes(columns: np.ndarray, count: int, largest: bool) -> np.ndarray:
    """So many of each column's smallest or largest values, in ascending order.

    The rows are dealt onto piles. These values lie in the ``count`` piles that reach furthest, so no other is sorted.
    """
    n_piles = columns.shape[1] // _ROWS_PER_BUCKET
    if n_piles > count:
        dealt, rest = np.hsplit(columns, [n_piles * _ROWS_PER_BUCKET])
        piles = dealt.reshape(len(columns), _ROWS_PER_BUCKET, n_piles)
        furthest = np.argpartition(
            -piles.max(axis=1) if largest else piles.min(axis=1), count - 1
        )[:, :count]
        columns = np.hstack(
            [
                piles[np.arange(len(piles))[:, None], :, furthest].reshape(
                    len(piles), -1
                ),
                rest,
            ]
        )
    ascending = np.sort(columns)
    return ascending[:, -count:] if largest else ascending[:, :count]
