"""Shared DuckDB SQL fragments for the jobs' expected-result queries."""

_WHITESPACE = r"\t\n\v\f\r\x{85}\p{Z}"


def is_not_blank(expr: str) -> str:
    """Return a SQL predicate that is true if `expr` contains any character other than Unicode whitespace."""
    return f"coalesce(regexp_matches({expr}, '[^{_WHITESPACE}]'), false)"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def host(address: str) -> str:
    return f"string_split({address}, ':')[1]"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts `timestamp` to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def saves(job_name: str) -> str:
    """Return a subquery that selects the job's latest committed offset for each resource."""
    return f"""(SELECT * FROM offset_ledger WHERE job_name = '{job_name}'
        QUALIFY row_number() OVER (PARTITION BY resource_name ORDER BY commit_id DESC) = 1)"""


DEVICES = "(SELECT * FROM devices QUALIFY row_number() OVER (PARTITION BY eqpt_ip ORDER BY entry_no DESC) = 1)"

LINES = f"""(SELECT * FROM (
    SELECT * EXCLUDE (piece), {trim_whitespace("piece")} AS message, {host("peer")} AS eqpt_ip FROM (
        SELECT * EXCLUDE (body), unnest(string_split(body, chr(10))) AS piece,
               generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
        FROM socket_messages))
    WHERE message <> '')"""
