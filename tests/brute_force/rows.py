"""Expected results of the jobs that parse or serialize source rows."""

import re
from datetime import UTC, datetime

_CLOCK = r"\d\d:\d\d:\d\d"
_ZONE = r"(?: (?P<offset>[+-]\d{4})| [A-Z]+)"

# Maps each timestamp regex to its strptime format, excluding fractional seconds, time zone and weekday.
_LAYOUTS = {
    rf"(\d{{4}}-\d\d-\d\dT{_CLOCK})(?P<fraction>\.\d+)?(?:Z|(?P<offset>[+-]\d\d:\d\d))": "%Y-%m-%dT%H:%M:%S",
    r"(\d{8}T\d{6})(?P<fraction>\.\d+)?(?P<offset>[+-]\d\d)": "%Y%m%dT%H%M%S",
    **{
        rf"(\d{{4}}{sep}\d\d{sep}\d\d{time_regex}(?: (?P<offset>[+-]\d{{4}})(?: [A-Z]+)?)?": f"%Y{sep}%m{sep}%d{time_format}"
        for sep in "-/"
        for time_regex, time_format in (
            (")", ""),
            (rf" {_CLOCK})(?P<fraction>\.\d+)?", " %H:%M:%S"),
        )
    },
    rf"(\d\d/[A-Z][a-z]{{2}}/\d{{4}}:{_CLOCK})(?P<fraction>\.\d+)? (?P<offset>[+-]\d{{4}})": "%d/%b/%Y:%H:%M:%S",
    rf"(\d\d/\d\d/\d{{4}}--{_CLOCK})(?P<fraction>\.\d+)?": "%d/%m/%Y--%H:%M:%S",
    rf"(\d\d [A-Z][a-z]{{2}} \d\d \d\d:\d\d){_ZONE}?": "%d %b %y %H:%M",
    rf"[A-Z][a-z]{{2}} ([A-Z][a-z]{{2}} [ \d]\d {_CLOCK})(?P<fraction>\.\d+)?{_ZONE}?(?P<year> \d{{4}})": (
        "%b %d %H:%M:%S %Y"
    ),
    rf"[A-Z][a-z]+day, (\d\d-[A-Z][a-z]{{2}}-\d\d {_CLOCK})(?P<fraction>\.\d+)? [A-Z]+": "%d-%b-%y %H:%M:%S",
    rf"[A-Z][a-z]{{2}}, (\d\d [A-Z][a-z]{{2}} \d{{4}} {_CLOCK})(?P<fraction>\.\d+)?{_ZONE}": "%d %b %Y %H:%M:%S",
}


def _parse_timestamp(text):
    for pattern, timestamp_format in _LAYOUTS.items():
        if match := re.fullmatch(pattern, text, re.ASCII):
            parts = {"fraction": ".", "offset": "+00", "year": ""} | {
                k: v for k, v in match.groupdict().items() if v
            }
            offset = parts["offset"].replace(":", "").ljust(5, "0")
            try:
                timestamp = datetime.strptime(
                    match[1] + parts["year"] + offset, timestamp_format + "%z"
                )
            except ValueError:
                return None
            return timestamp.replace(
                microsecond=int(parts["fraction"][1:7].ljust(6, "0"))
            ).astimezone(UTC)
    return None


def any_layout_timestamps(data):
    for row in data.rows("source_rows"):
        timestamp = _parse_timestamp(row.happened_at or "")
        yield row.tbl_name, row.row_id, timestamp, (
            "ok" if timestamp else "unparsed" if row.happened_at else "empty"
        )


def serialize_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f'"{name}":{serialize_json(value[name])}' for name in sorted(value)
            )
            + "}"
        )
    if not isinstance(value, str):
        return "null" if value is None else str(value).lower()
    escapes = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    return (
        '"'
        + "".join(
            escapes.get(c)
            or (f"\\u{ord(c):04x}" if c < " " or c in "\u2028\u2029" else c)
            for c in value
        )
        + '"'
    )


def row_json_records(data):
    for row in data.rows("source_rows"):
        record = {
            "collect_ip": "192.0.2.11",
            "expmatch": True,
            "message": serialize_json(vars(row)),
        }
        yield row.tbl_name, row.row_id, serialize_json(record)
