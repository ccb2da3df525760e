"""Rank features by their correlation with a target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.domain import STATION

# A standard deviation below this threshold is rounding noise, so the column is treated as constant.
_MIN_STDDEV = 1e-9


def rank_by_correlation(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Return the non-null pair count, Pearson correlation and rank by absolute correlation per station and feature."""
    pairs = df.select(
        STATION, target, F.posexplode(F.array(*features)).alias("index", "value")
    )
    moments = pairs.groupBy(STATION, "index").agg(
        F.regr_count(target, "value").alias("pairs"),
        F.regr_sxx(target, "value").alias("feature_squares"),
        F.regr_syy(target, "value").alias("target_squares"),
        F.regr_sxy(target, "value").alias("products"),
    )
    has_variance = f"pairs > 1 AND sqrt(least(feature_squares, target_squares) / (pairs - 1)) >= {_MIN_STDDEV}"
    correlations = moments.select(
        STATION,
        F.get(F.lit(list(features)), "index").alias("feature"),
        "pairs",
        F.expr(
            f"if({has_variance}, products / sqrt(feature_squares) / sqrt(target_squares), null) AS correlation"
        ),
    )
    rank_window = Window.partitionBy(STATION).orderBy(
        F.round(F.abs("correlation"), 6).desc_nulls_last(), "feature"
    )
    return correlations.withColumn("feature_rank", F.row_number().over(rank_window))
