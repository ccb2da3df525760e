"""CSV and JSON exports partitioned by station. A rerun overwrites only the partitions present in its input."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.domain import STATION

_PARTITION_COLUMN = "station"

# These options let values round-trip through CSV unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_station_csv(df: DataFrame, path: str, few_rows_each: bool = False) -> None:
    """Write CSV files with a header, keeping the station id as a column so each file is self-contained.

    Set ``few_rows_each`` when stations have few rows. Directory creation then dominates the cost, so the write
    is spread across all cores.
    """
    timestamp_casts = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    _build_partitioned_writer(
        df.withColumns(timestamp_casts), df.columns, few_rows_each
    ).options(**_CSV_OPTIONS).csv(path)


def read_station_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by :func:`write_station_csv`."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(path).fillna({STATION: ""})


def write_station_documents(df: DataFrame, document: Column, path: str) -> None:
    """Write each row's ``document`` struct as JSON, one document per line."""
    _build_partitioned_writer(df, [F.inline(F.array(document))]).json(
        path, ignoreNullFields=False
    )


def _build_partitioned_writer(
    df: DataFrame, columns: list[Column | str], few_rows_each: bool = False
) -> DataFrameWriter:
    df, parallelism = (
        df.withColumn(_PARTITION_COLUMN, F.col(STATION)),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Rebalancing writes a small station to one file and splits a large one across tasks, but it sizes partitions
    # by bytes, so small outputs get little parallelism.
    repartitioned = (
        df.repartition(parallelism, _PARTITION_COLUMN)
        if few_rows_each
        else df.hint("rebalance", _PARTITION_COLUMN)
    )
    output = repartitioned.select(*columns, _PARTITION_COLUMN)
    return (
        output.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_PARTITION_COLUMN)
    )
