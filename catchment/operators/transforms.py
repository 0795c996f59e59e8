"""Row-level transforms on enveloped records. They are projections, so they support both batch and streaming."""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, ifnull, lit, max_by, struct

from catchment.errors import SettingError
from catchment.functions.text import WHITE_SPACE, matches
from catchment.operators.envelope import (
    DISCARDED,
    add_labels,
    has_string_column,
    get_labels,
    reject,
)
from catchment.operators.joins import lookup_join

Stage = Callable[[DataFrame], DataFrame]

DEVICE_DETAIL_COLUMNS = (
    "vendor",
    "dev_type",
    "product",
    "eqpt_name",
    "eqpt_device_type",
)


def apply_stages(records: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    return reduce(lambda df, stage: stage(df), stages, records)


def tag_matches(records: DataFrame, regex: str, negate: bool = False) -> DataFrame:
    """Set `expmatch` to whether the message contains a match for `regex`. Structured messages are left unchanged."""
    if not has_string_column(records):
        return records
    fallback = col("expmatch") if "expmatch" in records.columns else lit(True)
    return records.withColumn(
        "expmatch", ifnull(_matches_regex(regex, negate), fallback)
    )


def discard_matches(records: DataFrame, regex: str, negate: bool = False) -> DataFrame:
    """Reject messages that contain a match for `regex`, or those that do not if `negate` is set."""
    return (
        reject(records, _matches_regex(regex, negate), DISCARDED)
        if has_string_column(records)
        else records
    )


def _matches_regex(regex: str, negate: bool) -> Column:
    is_match = matches("message", regex)
    return ~is_match if negate else is_match


def label(records: DataFrame, key: str, value: str) -> DataFrame:
    """Split `key` on dots and whitespace and set each resulting label to `value`, overwriting existing values."""
    names = filter(None, re.split(f"[.{WHITE_SPACE}]", key))
    return add_labels(records, dict.fromkeys(names, value))


def parse_labels(pairs: Iterable[str]) -> dict[str, str]:
    """Parse static labels from 'name value' strings. Extra tokens are ignored."""
    labels = {}
    for pair in pairs:
        tokens = pair.split()
        if len(tokens) < 2:
            raise SettingError(f"the label {pair!r} needs a name and a value")
        if tokens[0] in labels:
            raise SettingError(f"the label {tokens[0]!r} is given twice")
        labels[tokens[0]] = tokens[1]
    return labels


def format_labels(records: DataFrame) -> Column:
    """Return the records' labels as a `labels` column containing a sorted array of 'name=value' strings."""
    pairs = sorted(f"{name}={value}" for name, value in get_labels(records).items())
    return lit(pairs).cast("array<string>").alias("labels")


def get_latest_devices(devices: DataFrame) -> DataFrame:
    """Return the latest device details for each IP address, with its entry count in `list_entries`."""
    return (
        devices.filter("eqpt_ip IS NOT NULL")
        .groupBy("eqpt_ip")
        .agg(
            max_by(struct(*DEVICE_DETAIL_COLUMNS), "entry_no").alias("entry"),
            count("*").alias("list_entries"),
        )
        .select("eqpt_ip", "entry.*", "list_entries")
    )


def add_device_details(
    records: DataFrame,
    devices: DataFrame,
    details: Sequence[str] = DEVICE_DETAIL_COLUMNS,
) -> DataFrame:
    """Enrich records with device details by joining on `eqpt_ip`. No rows are added or removed."""
    return lookup_join(
        records.drop(*details),
        get_latest_devices(devices).select("eqpt_ip", *details),
        ["eqpt_ip"],
    )
