"""Binlog change data capture (CDC): normalized records, column-level changes and latest row states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, ifnull, isnull, lit, struct

from catchment.functions.json_text import to_compact_json
from catchment.functions.text import matches
from catchment.operators.envelope import reject
from catchment.operators.joins import lookup_join

# Event names, indexed by their zero-based event code.
EVENT_NAMES = (
    "EVENTTYPECOMPATIBLEPROTO2",
    "INSERT",
    "UPDATE",
    "DELETE",
    "CREATE",
    "ALTER",
    "ERASE",
    "QUERY",
    "TRUNCATE",
    "RENAME",
    "CINDEX",
    "DINDEX",
    "GTID",
    "XACOMMIT",
    "XAROLLBACK",
    "MHEARTBEAT",
)
INSERT, UPDATE, DELETE, ERASE, TRUNCATE = map(
    EVENT_NAMES.index, ("INSERT", "UPDATE", "DELETE", "ERASE", "TRUNCATE")
)
UNDECODABLE = "undecodable"

ENTRY_KEY = ["db_host", "log_file", "log_offset"]
TABLE_KEY = ["db_host", "db_name", "tbl_name"]
LOG_ORDER_COLUMNS = ["log_file", "log_offset", "change_no"]

ROW_STATE_SCHEMA = (
    "db_host string, db_name string, tbl_name string, row_key string, log_file string, log_offset bigint, "
    "change_no int, deleted boolean, col_names array<string>, col_values array<string>"
)

_IS_CHANGE = "entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate replayed entries by host and log position."""
    return entries.dropDuplicates(ENTRY_KEY)


def filter_subscribed_changes(
    entries: DataFrame, subscription: str = ".*"
) -> DataFrame:
    """Keep entries for tables that match `subscription`, excluding transaction markers.

    `subscription` is a comma-separated list of regexes, one of which must fully match 'database.table'.
    """
    combined_pattern = "|".join(
        f"(?:{pattern.strip()})" for pattern in subscription.split(",")
    )
    is_subscribed = matches(
        expr("concat(db_name, '.', tbl_name)"), rf"\A(?:{combined_pattern})\z"
    )
    return entries.filter(_IS_CHANGE).filter(is_subscribed)


def change_records(changes: DataFrame) -> DataFrame:
    """Convert each entry to a raw record, rejecting entries with a null event code."""
    message = struct(
        *ENTRY_KEY,
        "db_name",
        "tbl_name",
        expr(f"ifnull(get(array{EVENT_NAMES}, event_code), 'unknown')").alias(
            "event_type"
        ),
        expr("ifnull(array_size(row_changes), 0)").alias("row_count"),
        ifnull(to_compact_json("row_changes"), lit("[]")).alias("row_json"),
    )
    return reject(changes, isnull("event_code"), UNDECODABLE).select(
        expr("db_host AS origin"),
        expr("executed_at AS received_at"),
        message.alias("message"),
        "error",
    )


def explode_column_changes(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per column of each row image.

    Inserts use the after image, deletes use the before image, and other events use both.
    """
    columns = [*ENTRY_KEY, "db_name", "tbl_name", "event_code"]
    decodable = entries.filter(
        f"{_IS_CHANGE} AND event_code IS NOT NULL AND size(row_changes) > 0"
    )
    changes = deduplicate_entries(decodable.select(*columns, "row_changes")).selectExpr(
        *columns, "posexplode(row_changes)"
    )
    images = changes.selectExpr(
        *columns,
        "pos + 1 AS change_no",
        f"""stack(2, 'before', if(event_code = {INSERT}, NULL, col.before_cols),
                     'after', if(event_code = {DELETE}, NULL, col.after_cols)) AS (side, image)""",
    )
    return images.selectExpr("* EXCEPT (image)", "posexplode(image)").selectExpr(
        *ENTRY_KEY,
        "change_no",
        "side",
        "pos + 1 AS col_no",
        *columns[3:],
        "col.col_name",
        "col.col_value",
        "col.updated",
    )


def filter_table_entries(entries: DataFrame, *event_codes: int) -> DataFrame:
    """Keep ROWDATA entries that have one of `event_codes` and non-null database and table names."""
    table_entries = entries.filter(
        "entry_type = 'ROWDATA' AND db_name IS NOT NULL AND tbl_name IS NOT NULL"
    )
    return table_entries.filter(f"event_code IN ({', '.join(map(str, event_codes))})")


def extract_keyed_changes(entries: DataFrame) -> DataFrame:
    """Explode `filter_table_entries` output into row changes with `change_no`, `old_key`, `new_key` and `image`.

    A key is the image's key column values joined with '|'. `old_key` is null for inserts, `new_key` for deletes.
    """

    def build_key_sql(image_col: str, excluded_code: int) -> str:
        key_cols = f"filter({image_col}, cell -> cell.is_key)"
        return f"if(event_code <> {excluded_code} AND size({key_cols}) > 0, array_join({key_cols}.col_value, '|', ''), NULL)"

    return entries.selectExpr(
        "* EXCEPT (row_changes)", "posexplode(row_changes)"
    ).selectExpr(
        "* EXCEPT (pos, col)",
        "pos + 1 AS change_no",
        f"{build_key_sql('col.before_cols', INSERT)} AS old_key",
        f"{build_key_sql('col.after_cols', DELETE)} AS new_key",
        "col.after_cols AS image",
    )


def to_row_events(entries: DataFrame) -> DataFrame:
    """Convert inserts, updates and deletes to upsert and delete events by `row_key`. A key change emits both."""
    changes = extract_keyed_changes(
        filter_table_entries(entries, INSERT, UPDATE, DELETE)
    )
    events = changes.selectExpr(
        "*",
        "stack(2, new_key, false, if(old_key <=> new_key, NULL, old_key), true) AS (row_key, deleted)",
    )
    return events.filter("row_key IS NOT NULL").selectExpr(
        *TABLE_KEY,
        "row_key",
        *LOG_ORDER_COLUMNS,
        "executed_at",
        "event_code",
        "deleted",
        "if(deleted, NULL, image.col_name) AS col_names",
        "if(deleted, NULL, image.col_value) AS col_values",
    )


def extract_truncate_events(entries: DataFrame) -> DataFrame:
    """Convert ERASE and TRUNCATE entries to table-level delete events with no `row_key`."""
    return filter_table_entries(entries, ERASE, TRUNCATE).selectExpr(
        *TABLE_KEY,
        "log_file",
        "log_offset",
        "0 AS change_no",
        "executed_at",
        "true AS deleted",
    )


def latest_row_states(events: DataFrame) -> DataFrame:
    """Return the latest event per key by log position, with schema `ROW_STATE_SCHEMA`.

    Deletes are kept as tombstones, so merging events is idempotent and order-independent.
    """
    latest = F.max(
        struct(*LOG_ORDER_COLUMNS, "deleted", "col_names", "col_values")
    ).alias("latest")
    return (
        events.groupBy(*TABLE_KEY, "row_key")
        .agg(latest)
        .select(*TABLE_KEY, "row_key", "latest.*")
    )


def filter_live_rows(states: DataFrame) -> DataFrame:
    """Filter `latest_row_states` output to rows that were neither deleted nor written before a truncation."""
    truncations = states.filter("row_key IS NULL").selectExpr(
        *TABLE_KEY, "struct(log_file, log_offset) AS emptied_at"
    )
    joined = lookup_join(states.filter("NOT deleted"), truncations, TABLE_KEY)
    return joined.filter(
        "emptied_at IS NULL OR struct(log_file, log_offset) > emptied_at"
    ).drop("emptied_at", "deleted")
