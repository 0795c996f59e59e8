"""UTC timestamp truncation, formatting and parsing, independent of the session time zone and locale."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    get,
    instr,
    length,
    lit,
    pmod,
    regexp_replace,
    rlike,
    split,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trim,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from catchment.errors import SettingError
from catchment.functions.columns import ColumnOrName, as_column, bind_once

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

_LAYOUT_PARTS = {
    "YYYY": r"(?<year>(?!0000)\d{4})",
    "YY": r"(?<year>\d\d)",
    "MM": r"(?<month>\d\d)",
    "Mon": rf"(?<month>{_MONTHS})",
    "DD": r"(?<day>\d\d)",
    "_D": r"(?<day>[ \d]\d)",
    "hh": r"(?<hour>\d\d)",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?:(?<second>[0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)",
    "zh": r"(?<sign>[+-])(?<zoneHours>[01]\d|2[0-3])",
    "zm": r"(?<zoneMinutes>[0-5]\d)",
    "ZONE": "[A-Z]+",
    "Www": "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)",
    "Weekday": "(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day",
}

# Timestamp formats used by sources. Formats without a year are ambiguous and therefore omitted.
TIME_LAYOUTS = (
    r"{YYYY}(?<mark>[-/]){MM}\k<mark>{DD}(?: {hh}:{mm}:{ss})?(?: {zh}{zm}(?: {ZONE})?)?",
    "{YYYY}-{MM}-{DD}T{hh}:{mm}:{ss}(?:Z|{zh}:{zm})",
    "{YYYY}{MM}{DD}T{hh}{mm}{ss}{zh}",
    "{DD}/{Mon}/{YYYY}:{hh}:{mm}:{ss} {zh}{zm}",
    "{DD}/{MM}/{YYYY}--{hh}:{mm}:{ss}",
    "{DD} {Mon} {YY} {hh}:{mm}(?: {ZONE}| {zh}{zm})?",
    "{Www} {Mon} {_D} {hh}:{mm}:{ss}(?: {ZONE}| {zh}{zm})? {YYYY}",
    "{Weekday}, {DD}-{Mon}-{YY} {hh}:{mm}:{ss} {ZONE}",
    "{Www}, {DD} {Mon} {YYYY} {hh}:{mm}:{ss} (?:{ZONE}|{zh}{zm})",
)

_TIME_FIELDS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "sign",
    "zoneHours",
    "zoneMinutes",
)

# (1-based position, length) of each strftime code within 'YYYY-MM-DD hh:mm:ss'.
_STRFTIME_CODES = {
    "%Y": (1, 4),
    "%y": (3, 2),
    "%m": (6, 2),
    "%d": (9, 2),
    "%F": (1, 10),
    "%H": (12, 2),
    "%M": (15, 2),
    "%S": (18, 2),
}


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window of length `seconds`."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(seconds)))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'YYYY-MM-DD hh:mm:ss' in UTC, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_timestamp_ntz(local_time: ColumnOrName) -> Column:
    """Format a timestamp without time zone as 'YYYY-MM-DD hh:mm:ss', truncating fractional seconds."""
    return substring_index(as_column(local_time).cast("string"), ".", 1)


def strftime(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC. The pattern supports `%Y %y %m %d %F %H %M %S` and literal text."""
    text = format_utc_timestamp(timestamp)
    parts = []
    for token in re.findall(r"%.?|[^%]+", pattern):
        if token in _STRFTIME_CODES:
            parts.append(substring(text, *_STRFTIME_CODES[token]))
        elif token.startswith("%") and token != "%%":
            raise SettingError(
                f"unknown code {token!r} in the time pattern {pattern!r}"
            )
        else:
            parts.append(lit(token.replace("%%", "%")))
    return concat(*parts)


def hour_key(timestamp: ColumnOrName) -> Column:
    """Format the UTC hour as a ten-digit YYYYMMDDhh string."""
    return translate(substring_index(format_utc_timestamp(timestamp), ":", 1), "- ", "")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the exact format 'YYYY-MM-DD hh:mm:ss'. Return null for any other input."""
    matches_format = rlike(text, lit(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"))
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp"))


def parse_any_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in one of the `TIME_LAYOUTS` formats. Return null for any other input.

    Numeric UTC offsets are applied. Zone names are ambiguous and ignored, so a timestamp without an
    offset is treated as UTC. Precision is truncated to microseconds, and two-digit years 69-99 map to 19xx.
    """
    candidates = []
    for layout in TIME_LAYOUTS:
        regex = rf"\A{layout.format(**_LAYOUT_PARTS)}\z"
        replacement = ",".join(
            f"${{{name}}}" if f"?<{name}>" in regex else "" for name in _TIME_FIELDS
        )
        candidates.append(
            when(rlike(text, lit(regex)), regexp_replace(text, regex, replacement))
        )
    return bind_once(split(coalesce(*candidates), ","), _timestamp_from_fields)


def _timestamp_from_fields(fields: Column) -> Column:
    parts = {name: get(fields, index) for index, name in enumerate(_TIME_FIELDS)}

    def parse_field(name: str, data_type: str = "int") -> Column:
        return concat(lit("0"), trim(parts[name])).try_cast(data_type)

    century = (
        when(length(parts["year"]) == 4, 0)
        .when(parse_field("year") >= 69, 1900)
        .otherwise(2000)
    )
    name_position = instr(lit(_MONTHS), parts["month"])
    month = when(name_position > 0, ((name_position + 3) / 4).cast("int")).otherwise(
        parse_field("month")
    )
    local_time = try_make_timestamp(
        century + parse_field("year"),
        month,
        parse_field("day"),
        parse_field("hour"),
        parse_field("minute"),
        parse_field("second", "decimal(8,6)"),
        lit("UTC"),
    )
    shift_sign = when(parts["sign"] == "-", 1).otherwise(-1)
    shift_minutes = (
        parse_field("zoneHours", "bigint") * 60 + parse_field("zoneMinutes")
    ) * shift_sign
    return timestamp_micros(unix_micros(local_time) + shift_minutes * 60_000_000)
