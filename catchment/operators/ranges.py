"""Operations on half-open integer ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges per key. Each key's ranges must fit in one task."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_df = ranges.withColumn(
        "opening", when(prev_end.isNull() | (col("start") > prev_end), col("start"))
    )
    grouped_df = starts_df.withColumn("start", F.max("opening").over(window))
    return grouped_df.groupBy(*keys, "start").agg(F.max("end").alias("end"))
