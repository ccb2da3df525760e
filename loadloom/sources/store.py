"""Parquet tables with atomic commits, consistent reads during writes, and idempotent retries."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.domain import STATION
from loadloom.sources.workspace import glob_paths, read_text_file, write_text_atomic

# Number of commits merged at each compaction tier. Tiering keeps write amplification low.
COMPACTION_THRESHOLD = 8

_NUMBER = "write_number"
_ZONE = "stored_zone"
_FOLDER = "zones"
_COMMIT_MARKER = "_table.json"
_COMMIT_PATH_PATTERN = re.compile(
    rf"(.*/(\d{{9}})/(\d{{9}})\.([\w-]*)\.\w+)/{_COMMIT_MARKER}"
)


class PartitionSpec(NamedTuple):
    """A SQL expression for an integer partition ID, and the number of consecutive IDs stored per directory."""

    zone: str
    per_folder: int

    def of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs in ``df``. The collect is bounded by the number of days or buckets."""
        return sorted(
            row[0]
            for row in df.selectExpr(f"{self.zone} AS zone")
            .dropna()
            .distinct()
            .collect()
        )


BY_STATION = PartitionSpec(f"pmod(hash({STATION}), 1024)", 1024)


def partition_by_day(column: str = "ts") -> PartitionSpec:
    """Partition by the calendar day of a column, with about one month per directory."""
    return PartitionSpec(f"unix_date(date({column}))", 32)


class _Commit(NamedTuple):
    """A committed directory that supersedes all earlier commits numbered ``first`` or higher."""

    path: str
    number: int
    first: int
    label: str


class StoredTable:
    """A single-writer table stored as one Parquet directory per commit.

    A write becomes visible only once its commit marker exists, so an interrupted job leaves the table unchanged.
    Files are never overwritten or deleted. Writes with a ``label`` are idempotent, so restarted jobs and
    replayed micro-batches do not create duplicates.

    With a ``key``, each write replaces all earlier rows that have the same key. With a ``zoning`` partition spec,
    which must be a function of the key, reads can prune directories and row groups. Tables with either option
    compact their small commits automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        zoning: PartitionSpec | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.zoning = zoning
        self.compression = compression
        self._live: list[_Commit] = []
        self._labelled: dict[str, _Commit] = {}

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Open the table at ``path`` for reading, using its stored key. Return None if it does not exist."""
        table = cls(spark, path)
        if not table.exists():
            return None
        table.key = table._note(table._live[-1])["key"]
        return table

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live_writes())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.exists() and label in self._labelled

    def add(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows."""
        return self._write(df, label, replaces=False)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, label, replaces=True)

    def compact(self) -> None:
        """Compact all commits into one, including the first (usually the largest), so later reads are a plain scan."""
        self.replace(self.read())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions present in ``near``."""
        commits = self._live_writes()
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._current(
            commits, None if near is None else self.zoning.of(near)
        ).drop(_NUMBER, _ZONE)

    def written(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``, ignoring later commits."""
        if not self.has(label):
            raise FileNotFoundError(
                f"Nothing has been written to {self.path} as {label!r}"
            )
        return self._scan([self._labelled[label]]).drop(_NUMBER, _ZONE)

    def without_stored(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Anti-join ``df`` against the table on ``columns`` to keep only new rows."""
        if not self.exists():
            return df
        return df.join(self.read().select(*columns), list(columns), "left_anti").select(
            *df.columns
        )

    def _live_writes(self) -> list[_Commit]:
        """Return the commits that have not been superseded. Only the first call does a full directory listing."""
        while new_commits := self._listed(f"{self._next_number():09d}"):
            for commit in new_commits if self._live else self._listed("*"):
                self._remember(commit)
        return list(self._live)

    def _next_number(self) -> int:
        return self._live[-1].number + 1 if self._live else 1

    def _listed(self, number_glob: str) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_PATH_PATTERN.fullmatch,
                glob_paths(self.spark, f"{self.path}/{number_glob}/*/{_COMMIT_MARKER}"),
            ),
        )
        commits = (
            _Commit(match[1], int(match[2]), int(match[3]), match[4])
            for match in matches
        )
        return sorted(commits, key=lambda commit: (commit.number, -commit.first))

    def _remember(self, commit: _Commit) -> None:
        self._live = [
            *(previous for previous in self._live if previous.number < commit.first),
            commit,
        ]
        if commit.label:
            self._labelled[commit.label] = commit

    def _note(self, commit: _Commit) -> dict:
        return json.loads(read_text_file(self.spark, f"{commit.path}/{_COMMIT_MARKER}"))

    def _current(
        self, commits: Sequence[_Commit], partition_ids: list[int] | None = None
    ) -> DataFrame:
        df = self._scan(commits, partition_ids)
        if not self.key or len(commits) == 1:
            return df
        latest_versions = (
            self._scan(commits[1:], partition_ids)
            .groupBy(*self.key)
            .agg(F.max(_NUMBER).alias("newest"))
        )
        is_current = F.col("newest").isNull() | (F.col("newest") == F.col(_NUMBER))
        return (
            df.join(latest_versions, self.key, "left")
            .where(is_current)
            .select(*df.columns)
        )

    def _scan(
        self, commits: Sequence[_Commit], partition_ids: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._note(commits[-1])["schema"])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        if partition_ids is None:
            return reader.parquet(*(commit.path for commit in commits))
        selected_dirs = {
            f"{_FOLDER}={partition_id // self.zoning.per_folder}"
            for partition_id in partition_ids
        }
        partition_paths = (
            path
            for commit in commits
            for path in glob_paths(self.spark, f"{commit.path}/{_FOLDER}=*")
        )
        df = reader.parquet(
            *(
                path
                for path in partition_paths
                if path.rpartition("/")[2] in selected_dirs
            )
        )
        return df.where(f"{_ZONE} IN ({', '.join(map(str, partition_ids)) or 'null'})")

    def _write(self, df: DataFrame, label: str, replaces: bool) -> DataFrame:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if self.has(label):
            return self.written(label)
        commit_number = self._next_number()
        commit = self._save(
            df.withColumn(_NUMBER, F.lit(commit_number)),
            commit_number,
            0 if replaces else commit_number,
            label,
        )
        if self.key or self.zoning:
            self._merge_recent()
        return self._scan([commit]).drop(_NUMBER, _ZONE)

    def _merge_recent(self) -> None:
        """Run tiered compaction on the commits after the first, merging the largest tier that has just filled."""
        latest_number = self._live[-1].number
        delta_count = self._live[-1].number - self._live[0].number
        span = 1
        while delta_count and delta_count % (span * COMPACTION_THRESHOLD) == 0:
            span *= COMPACTION_THRESHOLD
        if span > 1:
            recent_commits = [
                commit for commit in self._live if commit.number > latest_number - span
            ]
            self._save(
                self._current(recent_commits).hint("rebalance"),
                latest_number,
                recent_commits[0].first,
                "",
            )

    def _save(self, df: DataFrame, number: int, first: int, label: str) -> _Commit:
        commit = _Commit(
            f"{self.path}/{number:09d}/{first:09d}.{label}.{uuid.uuid4().hex[:8]}",
            number,
            first,
            label,
        )
        writer = df.write
        if self.zoning:
            df = df.withColumn(_ZONE, F.expr(self.zoning.zone))
            partitioned_df = df.withColumn(
                _FOLDER, F.floor(F.col(_ZONE) / self.zoning.per_folder)
            )
            writer = partitioned_df.sortWithinPartitions(
                _FOLDER, _ZONE
            ).write.partitionBy(_FOLDER)
        writer.parquet(commit.path, compression=self.compression)
        metadata = {"key": self.key, "schema": df.schema.jsonValue()}
        write_text_atomic(
            self.spark, f"{commit.path}/{_COMMIT_MARKER}", json.dumps(metadata)
        )
        self._remember(commit)
        return commit
