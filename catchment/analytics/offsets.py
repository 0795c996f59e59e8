"""Audit topic partition offsets and the offsets committed by jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from catchment.operators.joins import lookup_join
from catchment.operators.ordered import OrderedGroups
from catchment.sources.topics import partition_name
from catchment.storage.folders import materialize_if_large


def audit_offsets(deliveries: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Report each partition's offset range, redeliveries, missing offsets, gaps and consumer lag.

    Offsets are packed into 64-bit bitmap words before the shuffle, and no sort is needed. A run of
    consecutive offsets starts at each set bit whose preceding bit is clear. Bit 0 is preceded by
    bit 63 of the previous word, so an offset on bit 63 also sets `carry` in the next word.
    """
    partition_key = ["topic", "partition_no"]
    bit_positions = deliveries.selectExpr(
        *partition_key,
        "shiftright(msg_offset, 6) AS word",
        "int(msg_offset & 63) AS bit",
        "explode(if(msg_offset & 63 = 63, array(0, 1), array(0))) AS carry",
    )
    bitmaps = bit_positions.groupBy(
        *partition_key, expr("(word + carry) * 64").alias("base")
    ).agg(
        expr("bit_or(shiftleft(1L - carry, bit)) AS bits"),
        expr("max(carry) AS carry"),
        expr("count_if(carry = 0) AS deliveries"),
        expr("min(if(carry = 0, bit, NULL)) AS lowest"),
        expr("max(if(carry = 0, bit, NULL)) AS highest"),
    )
    offsets = committed_offsets.selectExpr(
        "resource_name", "read_offset AS saved_offset"
    )
    unread_bits = """CASE WHEN saved_offset - base >= 64 THEN 0
        WHEN saved_offset > base THEN shiftrightunsigned(bits, int(saved_offset - base)) ELSE bits END"""
    return (
        lookup_join(
            bitmaps.withColumn("resource_name", partition_name()),
            offsets,
            ["resource_name"],
        )
        .groupBy(*partition_key)
        .agg(
            expr("min(base + lowest) AS first_offset"),
            expr("max(base + highest) AS last_offset"),
            expr("sum(bit_count(bits)) AS messages"),
            expr("sum(deliveries - bit_count(bits)) AS redelivered"),
            expr(
                "max(base + highest) - min(base + lowest) + 1 - sum(bit_count(bits)) AS missing"
            ),
            expr("sum(bit_count(bits & ~(shiftleft(bits, 1) | carry))) - 1 AS gaps"),
            expr("max(saved_offset) AS saved_offset"),
            expr(f"sum(bit_count({unread_bits})) AS backlog"),
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits with a lower offset than the previous commit for the same job and resource."""
    resource_key = ["job_name", "resource_name"]
    history = materialize_if_large(
        commits.select(*resource_key, "commit_id", "saved_at", "read_offset").distinct()
    )
    with_previous_offset = OrderedGroups(
        history, resource_key, ["commit_id"]
    ).with_previous("previous_offset", col("read_offset"))
    return with_previous_offset.filter("read_offset < previous_offset").withColumn(
        "rewound", expr("previous_offset - read_offset")
    )
