"""Shared storage for intermediate tables, and file system helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 << 20

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/loadloom/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a staging directory under the shared directory and delete it on exit."""
    path = new_shared_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in this context. Save any results before then."""
    with staging_folder(spark, "temporary") as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, have Spark delete each write's shuffle files as soon as the write finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, cap Arrow batches sent to Python at a few megabytes, regardless of row width or count."""
    return _override_conf(spark, _BATCH_BYTES_SETTING, str(_SMALL_BATCH_BYTES))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    return _write_and_reload(df, _table_path(df.sparkSession, purpose))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate tables."""
    path = _table_path(spark, purpose)
    with temporary_tables(spark):
        return _write_and_reload(compute(), path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the planner knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename(spark, f"{path}.draft", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text_atomic`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the Spark part files in a directory so that their suffix matches their actual format."""
    for path in glob_paths(spark, f"{directory}/part-*{old_suffix}"):
        _rename(spark, path, path.removesuffix(old_suffix) + new_suffix)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="loadloom-")


def _table_path(spark: SparkSession, purpose: str) -> str:
    temp_dir = _temporary_folder.get()
    return (
        f"{temp_dir}/{purpose}-{uuid.uuid4().hex}"
        if temp_dir
        else new_shared_path(spark, purpose)
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path}")
