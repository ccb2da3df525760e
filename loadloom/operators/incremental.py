"""Incremental processing of only the stored rows affected by a batch of updates.

Each stored row keeps its source ``update_id``, which is null for the original history. An update replaces only rows
with a lower ID, so duplicate, late and out-of-order updates are safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.domain import EXTRAS, MEASURES, READING_KEY, READING_ORDER, STATION
from loadloom.functions.numbers import finite
from loadloom.operators.groups import join_group_stats, split_by_group_size
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.readings import has_key
from loadloom.operators.series import Series, series_from_groups
from loadloom.sources.store import BY_STATION, StoredTable, partition_by_day
from loadloom.sources.workspace import materialize, temporary_tables

_KEY = list(READING_KEY)


def mark_as_history(readings_df: DataFrame) -> DataFrame:
    """Mark rows as original history by setting ``update_id`` to null."""
    return readings_df.withColumn("update_id", F.lit(None).cast("long"))


def union_versions(
    readings_df: DataFrame, updates_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union readings and updates with non-null keys, keeping each row's ``reading_id`` or ``update_id``."""
    history_df = readings_df.select(
        *_KEY, "reading_id", *columns, *{EXTRAS} & set(readings_df.columns)
    )
    changes_df = updates_df.select(
        *_KEY, "update_id", *columns, *{EXTRAS} & set(updates_df.columns)
    )
    return history_df.unionByName(changes_df, allowMissingColumns=True).where(has_key())


def build_latest_series(
    versions_df: DataFrame, sizing_df: DataFrame | None = None
) -> Series:
    """Build each station's series from the latest version per timestamp, by ``update_id`` and then ``reading_id``."""
    version_cols = [
        name for name in ("update_id", "reading_id") if name in versions_df.columns
    ]
    version_window = Window.partitionBy(*_KEY).orderBy(
        *map(F.desc_nulls_last, version_cols)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # Spark drops older versions map-side before the shuffle, so many versions of one key do not cause skew.
        return (
            df.withColumn("rank", F.row_number().over(version_window))
            .where("rank = 1")
            .drop("rank")
        )

    groups = split_by_group_size(versions_df.where(has_key()), sizing_df)
    large_df = None
    if groups.large is not None:
        # Stations that are no longer large after deduplication move to the small groups.
        deduplicated = split_by_group_size(
            materialize(deduplicate(groups.large), "current")
        )
        groups = replace(
            groups, small=groups.small.unionByName(deduplicated.small), large=None
        )
        large_df = deduplicated.large
    return series_from_groups(
        replace(groups.reduce(deduplicate), large=large_df), ["ts"]
    )


def filter_newer_updates(
    stored_df: DataFrame, latest_df: DataFrame, stored_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter the latest updates per key to those newer than any stored row, adding that row's ``stored_cols``."""
    matched_df = stored_df.join(latest_df, _KEY, "left_semi").select(
        *_KEY, *stored_cols, F.col("update_id").alias("stored_id")
    )
    return (
        latest_df.join(matched_df, _KEY, "left")
        .where("stored_id IS NULL OR update_id > stored_id")
        .drop("stored_id")
    )


def count_rows_by_day(df: DataFrame) -> DataFrame:
    """Return the row ``count`` per station and ``date``."""
    return df.groupBy(STATION, F.to_date("ts").alias("date")).count()


def select_recent_days(readings_df: DataFrame, min_rows: int) -> DataFrame:
    """Select enough of each station's latest days to cover ``min_rows`` readings, plus forward-fill seed rows.

    A seed row holds a measure's last finite value before those days. Including these rows makes missing-measure
    detection and forward filling behave as they would over the full history.
    """
    joined_df = join_group_stats(
        readings_df,
        find_cutoff_dates(count_rows_by_day(readings_df), min_rows),
        "ts",
        how="left",
    )
    row_struct = F.struct(*readings_df.columns)
    sort_key = F.struct(*READING_ORDER)
    last_finite_rows = F.array(
        *(
            F.max_by(row_struct, F.when(finite(name).isNotNull(), sort_key))
            for name in MEASURES
        )
    )
    seeds_df = (
        joined_df.where("to_date(ts) < first_date")
        .groupBy(STATION)
        .agg(last_finite_rows.alias("leads"))
    )
    recent_df = joined_df.where("first_date IS NULL OR to_date(ts) >= first_date").drop(
        "first_date"
    )
    return recent_df.unionByName(
        seeds_df.select(F.inline(F.array_distinct(F.array_compact("leads"))))
    )


def find_cutoff_dates(daily_counts_df: DataFrame, min_rows: int) -> DataFrame:
    """Find each station's latest ``first_date`` with at least ``min_rows`` rows on or after it.

    Takes the output of :func:`count_rows_by_day`. Stations with too few rows are omitted.
    """
    reverse_cumsum = F.sum("count").over(
        Window.partitionBy(STATION).orderBy(F.desc("date"))
    )
    candidates_df = daily_counts_df.withColumn("from_then_on", reverse_cumsum).where(
        F.col("from_then_on") >= min_rows
    )
    return candidates_df.groupBy(STATION).agg(F.max("date").alias("first_date"))


def select_tail_dependencies(
    series: Series, columns: Sequence[str], tail_rows: int
) -> DataFrame:
    """Select the last ``tail_rows`` rows of each series and the seed rows needed to forward-fill them.

    A seed row holds a column's last non-null value before the tail and is flagged with ``is_lead``.
    """
    is_before_tail = f"{ROW_NO} <= {SERIES_LENGTH} - {tail_rows}"
    seed_exprs = {
        f"lead_{name}": F.expr(
            f"max(if({is_before_tail} AND {name} IS NOT NULL, {ROW_NO}, 0))"
        )
        for name in columns
    }
    flagged_df = series.with_totals(seed_exprs, ROW_NO).rows.withColumn(
        "is_lead", F.expr(is_before_tail)
    )
    return flagged_df.where(
        f"NOT is_lead OR {ROW_NO} IN ({', '.join(seed_exprs)})"
    ).select(*_KEY, *columns, "is_lead")


class FeatureTable:
    """An incrementally updated feature table, keyed by station and timestamp, whose cost scales with the updates.

    ``add_features`` computes ``columns`` from a series, looking back at most ``lookback_rows`` rows. A small
    auxiliary table of row counts per station and day determines which days need to be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: list[str],
        add_features: Callable[[Series], Series],
        lookback_rows: int,
    ):
        self.table = StoredTable(spark, path, _KEY, partition_by_day())
        self.days = StoredTable(spark, f"{path}_days", [STATION, "date"], BY_STATION)
        self.columns = [*_KEY, "update_id", *columns]
        self.add_features = add_features
        self.reach = lookback_rows

    def take_in(self, updates_df: DataFrame, label: str = "") -> None:
        """Upsert a batch of updates, recomputing each affected station's features from its earliest update onward."""
        if self.days.has(label):
            return
        with temporary_tables(updates_df.sparkSession):
            if not self.table.exists():
                features_df = self.add_features(
                    build_latest_series(updates_df)
                ).rows.select(*self.columns)
                self.days.add(
                    count_rows_by_day(self.table.add(features_df, label)), label
                )
                return
            if not self.days.exists():
                self.days.add(count_rows_by_day(self.table.read()))
            written_df = self.table.add(
                self._revised(updates_df.where(has_key())), label
            )
            daily_counts_df = count_rows_by_day(self.table.read(near=written_df))
            self.days.add(
                daily_counts_df.join(
                    count_rows_by_day(written_df), self.days.key, "left_semi"
                ),
                label,
            )

    def _revised(self, updates_df: DataFrame) -> DataFrame:
        start_times_df = updates_df.groupBy(STATION).agg(F.min("ts").alias("since"))
        days_df = start_times_df.join(
            self.days.read(near=start_times_df), STATION, "left"
        )
        cutoffs_df = find_cutoff_dates(
            days_df.where("date < to_date(since)"), self.reach
        )
        days_df = days_df.join(cutoffs_df, STATION, "left").where(
            "first_date IS NULL OR date >= first_date"
        )
        days_df = materialize(days_df.withColumnRenamed("date", "ts"), "needed-days")
        stored_df = self.table.read(near=days_df)
        input_cols = [name for name in updates_df.columns if name in stored_df.columns]
        versions_df = stored_df.select(*input_cols).unionByName(
            updates_df, allowMissingColumns=True
        )
        input_df = join_group_stats(
            versions_df, days_df.select(STATION, "since", "first_date").distinct(), "ts"
        )
        input_df = input_df.where("first_date IS NULL OR to_date(ts) >= first_date")
        return (
            self.add_features(build_latest_series(input_df))
            .rows.where("ts >= since")
            .select(*self.columns)
        )
