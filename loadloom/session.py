"""SparkSession setup and default configuration for loadloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The feature stage generates more classes than the default cache holds, so every task would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If omitted, ``master`` comes from spark-submit or the cluster defaults."""
    builder = SparkSession.builder.appName("loadloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
