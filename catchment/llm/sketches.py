"""Quantile sketches stored as DataFrames: histograms of non-negative values with logarithmic buckets.

Based on Masson, Rim and Lee, "DDSketch" (2019). Sketches merge by summing counts, so results are
independent of partitioning, row order and task retries, and stored sketches can be merged incrementally.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log, when

RELATIVE_ERROR = 0.005

# Smaller values are treated as zero. With this cutoff, values up to a billion need about 4,000 buckets.
_MIN_INDEXABLE_VALUE = 1e-9
_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(_MIN_INDEXABLE_VALUE, _GROWTH_FACTOR))


def sketch(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a sketch per group, holding the `count` of non-null values in each `bucket`."""
    bucket = when(
        col(value) > _MIN_INDEXABLE_VALUE, ceil(log(_GROWTH_FACTOR, value))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(isnotnull(value)).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sketches by `keys`. The result is identical to sketching the underlying values directly."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one column per named quantile, accurate to within `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET,
        F.pow(_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR),
    ).otherwise(0.0)
    estimates = [
        F.min(when(col("_reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches_df.withColumn("_reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
