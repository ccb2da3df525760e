"""Skew-aware operations on groups of rows, usually stations, where one group may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.sources.workspace import file_size, materialize

# Maximum number of rows of one group processed together. The default is just over a year of 15-minute readings.
BLOCK_ROWS_SETTING = "spark.loadloom.blockRows"
DEFAULT_BLOCK_ROWS = 40_000

# Up to this many large stations go in an IN filter, which is pushed down to the scan. Beyond that, a join is used.
_MAX_COLLECTED_STATIONS = 100

# Spark's default maximum partition size for file scans.
_SCAN_BYTES = 128 << 20

# Readings compress to a few bytes each in a shuffle, so tasks sized by bytes would sort millions of rows.
_ROWS_PER_TASK = 1_000_000

_BLOCKS_PER_TASK = 256
_NUM_SALTS = 16
_ROWS_PER_SALT = 100

AnyGroups = TypeVar("AnyGroups", bound="Groups")

# Row count and first large station IDs, cached per live DataFrame and block size.
_group_size_cache: WeakKeyDictionary[DataFrame, dict[int, tuple[int, list[str]]]] = (
    WeakKeyDictionary()
)


def get_block_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    salt_by: Column | str,
    keys: Sequence[str] = (STATION,),
    how: str = "inner",
) -> DataFrame:
    """Join per-group statistics onto ``df``, salting the join key to avoid skew.

    Spark broadcasts the statistics if they are small enough. Otherwise a salt derived from ``salt_by`` distributes
    each group across tasks. The salt also forces a dedicated shuffle on both sides, which adaptive query execution
    (AQE) needs to split any partition that is still skewed.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    salted_stats_df = stats_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(salted_stats_df, [*keys, "salt"], how).drop("salt")


def join_wide_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    salt_by: Column | str,
    keys: Sequence[str] = (STATION,),
) -> DataFrame:
    """Like :func:`join_group_stats`, but scale the salt count with group size to limit replication of wide rows."""
    salts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / _ROWS_PER_SALT).alias("salts")
    )
    salted_df = join_group_stats(df, salts_df, salt_by, keys).withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), "salts")
    )
    salted_stats_df = stats_df.join(salts_df, list(keys)).withColumn(
        "salt", F.expr("explode(sequence(0, salts - 1))")
    )
    return salted_df.join(salted_stats_df, [*keys, "salts", "salt"]).drop(
        "salts", "salt"
    )


def spread(df: DataFrame, *columns: Column | str, n_rows: int = 0) -> DataFrame:
    """Hash-partition ``df`` ahead of work that is expensive relative to its size in bytes.

    AQE is allowed to coalesce partitions only if they outnumber the cores. It coalesces by bytes, which can leave
    cores idle, but many tiny tasks are worse because each has to set up the same wide plan.

    If the known row count ``n_rows`` is large, use a multiple of the core count that bounds the rows per task.
    """
    spark = df.sparkSession
    if (
        tasks_per_core := -(-n_rows // (_default_parallelism(df) * _ROWS_PER_TASK))
    ) > 1:
        return df.repartition(tasks_per_core * _default_parallelism(df), *columns)
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ) > _default_parallelism(df):
        return df.repartition(*columns)
    return df.repartition(_default_parallelism(df), *columns)


def repartition_if_few_files(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition across all cores, unless the input files are numerous or large enough for the scan to use them all."""
    files = df.inputFiles()
    cores = _default_parallelism(df)
    uses_all_cores = (
        len(files) >= cores
        or sum(file_size(df.sparkSession, file) for file in files)
        >= cores * _SCAN_BYTES
    )
    return df if uses_all_cores else df.repartition(cores, *columns)


@contextmanager
def kept_in_place(
    blocks: DataFrame, *keys: str, per_task: int = _BLOCKS_PER_TASK
) -> Iterator[DataFrame]:
    """Cache packed blocks, partitioned by key, for repeated passes. Materialize them first to survive executor loss."""
    stored_df = materialize(blocks, "blocks")
    cached_df = stored_df.repartition(
        max(_default_parallelism(stored_df), stored_df.count() // per_task), *keys
    ).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class Groups:
    """Rows split by group size, so that only large groups incur the cost of skew handling.

    No group in ``small`` exceeds :func:`get_block_rows` rows, so window functions and collecting aggregates over
    its key are safe. ``large`` holds the remaining groups, or is None if there are none. ``n_rows`` is an upper
    bound on the combined row count, or 0 if unknown.
    """

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None
    n_rows: int = field(default=0, kw_only=True)

    @property
    def rows(self) -> DataFrame:
        """The union of the small and large groups."""
        return self.small if self.large is None else self.small.unionByName(self.large)

    def branch(
        self: AnyGroups,
        small_fn: Callable[[DataFrame], DataFrame],
        large_fn: Callable[[DataFrame], DataFrame],
    ) -> AnyGroups:
        """Apply separate implementations of the same transformation to the small and large groups."""
        return replace(
            self,
            small=small_fn(self.small),
            large=None if self.large is None else large_fn(self.large),
        )

    def map(self: AnyGroups, transform: Callable[[DataFrame], DataFrame]) -> AnyGroups:
        """Apply a row-wise transformation."""
        return self.branch(transform, transform)

    def with_columns(self: AnyGroups, columns: Mapping[str, Column]) -> AnyGroups:
        """Add or replace columns."""
        return self.map(lambda df: df.withColumns(dict(columns)))

    def where(self: AnyGroups, condition: Column) -> AnyGroups:
        """Filter rows by a condition."""
        return self.map(lambda df: df.where(condition))

    def reduce(
        self: AnyGroups, aggregate: Callable[[DataFrame], DataFrame]
    ) -> AnyGroups:
        """Aggregate within groups. Small groups are repartitioned by key first so later windows reuse the shuffle."""
        return self.branch(
            lambda df: aggregate(spread(df, *self.keys, n_rows=self.n_rows)), aggregate
        )

    def stored(self: AnyGroups) -> AnyGroups:
        """Materialize the large groups to avoid recomputation, since totals, quantiles and fills read them twice."""
        return self.branch(lambda df: df, lambda df: materialize(df, "large-groups"))

    def all_small(self: AnyGroups) -> AnyGroups:
        """Merge ``large`` into ``small``. Use only when every group is known to fit in a single task."""
        return (
            self
            if self.large is None
            else replace(self, small=spread(self.rows, *self.keys), large=None)
        )

    def recounted(self: AnyGroups) -> AnyGroups:
        """Recount the large groups after a filter and apply :meth:`all_small` if none is still large."""
        stored = self.stored()
        return (
            stored
            if stored.large is None
            or split_by_group_size(stored.large).large is not None
            else stored.all_small()
        )

    def with_totals(
        self: AnyGroups, aggregates: Mapping[str, Column], salt_by: str
    ) -> AnyGroups:
        """Add group-level aggregates to every row."""

        def aggregate_with_window(df: DataFrame) -> DataFrame:
            group_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {
                    name: agg_expr.over(group_window)
                    for name, agg_expr in aggregates.items()
                }
            )

        def aggregate_with_join(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy(*self.keys).agg(*named(aggregates))
            return join_group_stats(df, totals_df, salt_by, self.keys)

        return self.branch(aggregate_with_window, aggregate_with_join)


def split_by_group_size(df: DataFrame, sizing_df: DataFrame | None = None) -> Groups:
    """Split stations into small and large groups by row count. Runs one job that reads only the station column.

    If ``df`` is expensive to compute, pass a cheaper ``sizing_df`` with at least as many rows per station.
    Calls that pass the same DataFrame share one cached count.
    """
    source_df = df if sizing_df is None else sizing_df
    threshold = get_block_rows(df.sparkSession)
    keyed_df = source_df.dropna(subset=STATION)
    exceeds_threshold = F.col("count") > threshold
    if threshold not in _group_size_cache.setdefault(source_df, {}):
        # The rollup's grand total has a null station, so it sorts first.
        sizes = (
            keyed_df.rollup(STATION)
            .count()
            .where(exceeds_threshold)
            .orderBy(STATION)
            .take(_MAX_COLLECTED_STATIONS + 2)
        )
        _group_size_cache[source_df][threshold] = (
            sizes[0]["count"] if sizes else threshold
        ), [row[STATION] for row in sizes[1:]]
    n_rows, large_ids = _group_size_cache[source_df][threshold]
    groups = Groups((STATION,), df, None, n_rows=n_rows)
    if not large_ids:
        return groups
    if len(large_ids) <= _MAX_COLLECTED_STATIONS:
        is_large = F.col(STATION).isin(large_ids)
        return replace(groups, small=df.where(~is_large), large=df.where(is_large))
    large_ids_df = materialize(
        keyed_df.groupBy(STATION).count().where(exceeds_threshold).select(STATION),
        "large-stations",
    )
    return replace(
        groups,
        small=df.join(large_ids_df, STATION, "left_anti"),
        large=df.join(large_ids_df, STATION, "left_semi"),
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
