"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from catchment.session import session_settings
from catchment.storage.folders import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF, override=False):
        return materialize(df.select("*"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key(*columns: str) -> Column:
    """Build a composite key from `doc_id`, a text hash and `columns`, since ids may be duplicated or null."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
        *columns
    )


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to `results`, which must have a `key` column.

    Each row of `docs` is nested in a `document` struct to avoid column name collisions. The results
    grow with the corpus, so they use a sort-merge join and are never broadcast.
    """
    return docs.select(struct("*").alias("document"), key.alias("key")).join(
        results.hint("merge"), "key", how
    )


def pick_representative_document() -> Column:
    """Return an aggregate expression that deterministically selects one `document` per group."""
    return min_by("document", xxhash64(to_json("document"))).alias("document")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Column,
    span: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each `group`, ordered by `span` and then `order_by`.

    Each span's offset comes from a table of span totals, so only a span has to fit in a task,
    regardless of group size. `df` is scanned twice.
    """
    keyed = df.withColumn("_place", struct(group.alias("group"), span.alias("span")))
    totals = keyed.groupBy("_place").agg(F.sum(value).alias("total"))
    span_offset = F.sum("total").over(
        Window.partitionBy("_place.group").orderBy("_place.span")
    ) - col("total")
    window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = keyed.join(
        totals.select("_place", span_offset.alias("_earlier")), "_place"
    )
    return joined.withColumn(
        output_col, col("_earlier") + F.sum(value).over(window) - value
    ).drop("_place", "_earlier")
