"""High-watermark reads on a non-decreasing, possibly non-unique value, such as a timestamp or order number.

Rows have a `_resource`, the value as the bigint `_mark`, and an `_identity` shared only by duplicates.
The ledger stores each resource's high watermark. Rows strictly between two saved watermarks are new. More
rows may still arrive at a saved watermark or with a null `_mark`, so the ledger counts those by identity.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_from_unix_date,
    expr,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from catchment.operators.joins import lookup_join
from catchment.storage.folders import materialize_if_large
from catchment.storage.ledger import build_count_plan, build_key_plan

_BY_IDENTITY = "by identity"
_IS_ON_BOUNDARY = "_mark IS NULL OR _mark IN (_from_mark, _last_mark)"


class WatermarkCodec(NamedTuple):
    """Conversions from column values to bigint watermarks (`mark`) and back (`value`)."""

    mark: Callable[[Column], Column]
    value: Callable[[Column], Column]


def get_watermark_codec(data_type: DataType) -> WatermarkCodec | None:
    """Return the codec for an integer, date or timestamp type, or None for any other type."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return WatermarkCodec(
                lambda value: value.try_cast("bigint"),
                lambda watermark: watermark.cast(data_type),
            )
        case DateType():
            return WatermarkCodec(
                lambda value: unix_date(value).cast("bigint"), date_from_unix_date
            )
        case TimestampType():
            return WatermarkCodec(unix_micros, timestamp_micros)
        case TimestampNTZType():
            epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            return WatermarkCodec(
                lambda value: timestamp_diff("microsecond", epoch, value),
                lambda watermark: timestamp_add("microsecond", watermark, epoch),
            )
    return None


def build_watermark_plan(df: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Build a key plan for the resources, combined with a count plan for their boundary rows."""
    key_plan = materialize_if_large(
        build_key_plan(
            df.groupBy("_resource").agg(count("*"), F.max("_mark")), saved_offsets
        )
    )
    count_plan = build_count_plan(
        _get_boundary_rows(df, key_plan), "_entry", saved_offsets
    ).filter("from_offset < read_offset")
    return key_plan.unionByName(
        count_plan.withColumn("note", lit(_BY_IDENTITY)), allowMissingColumns=True
    )


def get_planned_resources(plan: DataFrame) -> DataFrame:
    """Return one plan row per resource, excluding the per-identity counts."""
    return plan.filter(~col("note").eqNullSafe(_BY_IDENTITY))


def filter_by_watermark_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows covered by a plan from `build_watermark_plan`. Only boundary rows are shuffled."""
    key_plan = get_planned_resources(plan)
    interior_df = _with_watermarks(df, key_plan).filter(
        "ifnull(_mark > _from_mark, true) AND _mark < _last_mark"
    )
    count_plan = plan.filter(col("note") == _BY_IDENTITY)
    new_counts_df = count_plan.selectExpr(
        "resource_name AS _entry", "read_offset - from_offset AS _copies"
    )
    distinct_df = _get_boundary_rows(df, key_plan).dropDuplicates(["_entry"])
    boundary_df = lookup_join(
        distinct_df, new_counts_df, ["_entry"], "inner"
    ).withColumn("_copy", expr("explode(sequence(1, _copies))"))
    return interior_df.unionByName(boundary_df.drop("_entry", "_copies", "_copy")).drop(
        "_resource", "_mark", "_identity", "_from_mark", "_last_mark"
    )


def _with_watermarks(df: DataFrame, key_plan: DataFrame) -> DataFrame:
    watermarks_df = key_plan.select("resource_name", "from_key", "last_key").toDF(
        "_resource", "_from_mark", "_last_mark"
    )
    return lookup_join(df, watermarks_df, ["_resource"], "inner")


def _get_boundary_rows(df: DataFrame, key_plan: DataFrame) -> DataFrame:
    ledger_key = concat_ws("/", "_resource", "_identity")
    return (
        _with_watermarks(df, key_plan)
        .filter(_IS_ON_BOUNDARY)
        .withColumn("_entry", ledger_key)
    )
