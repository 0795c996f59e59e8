"""Change data capture (CDC) reports: row history, transactions and key lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when

from catchment.operators.binlog import (
    ENTRY_KEY,
    LOG_ORDER_COLUMNS,
    TABLE_KEY,
    UPDATE,
    deduplicate_entries,
    extract_keyed_changes,
    to_row_events,
    filter_table_entries,
    extract_truncate_events,
)
from catchment.operators.graphs import find_chain_roots
from catchment.operators.ordered import OrderedGroups
from catchment.storage.folders import materialize_if_large


def build_row_history(entries: DataFrame) -> DataFrame:
    """Return every version of each row with its validity interval and end reason (SCD Type 2).

    A version is 'replaced', 'rekeyed' or 'deleted' by the next event on its key, unless its table is
    'truncated' first.
    """
    all_events = (
        to_row_events(entries)
        .drop("col_names")
        .unionByName(extract_truncate_events(entries), allowMissingColumns=True)
    )
    events = materialize_if_large(
        all_events.dropDuplicates(["db_host", *LOG_ORDER_COLUMNS, "deleted"])
    )
    end_reason = f"""CASE WHEN row_key IS NULL THEN 'truncated' WHEN NOT deleted THEN 'replaced'
        WHEN event_code = {UPDATE} THEN 'rekeyed' ELSE 'deleted' END"""
    end_event = struct(
        *LOG_ORDER_COLUMNS, "executed_at", expr(end_reason).alias("reason")
    )
    with_next_truncate = OrderedGroups(events, TABLE_KEY, LOG_ORDER_COLUMNS).with_next(
        "emptied", when(isnull("row_key"), end_event)
    )
    row_events = materialize_if_large(with_next_truncate.filter("row_key IS NOT NULL"))
    with_next_change = OrderedGroups(
        row_events, [*TABLE_KEY, "row_key"], LOG_ORDER_COLUMNS
    ).with_next("touched", end_event)
    return with_next_change.filter("NOT deleted").selectExpr(
        *ENTRY_KEY,
        "change_no",
        "db_name",
        "tbl_name",
        "row_key",
        "col_values",
        "executed_at AS valid_from",
        "least(touched, emptied).executed_at AS valid_to",
        "least(touched, emptied).reason AS ended_by",
    )


def summarize_transactions(entries: DataFrame) -> DataFrame:
    """Aggregate the row changes between each transaction's begin marker and the host's next begin or end marker."""
    txn_entries = entries.filter(
        "entry_type IN ('TRANSACTIONBEGIN', 'ROWDATA', 'TRANSACTIONEND')"
    ).selectExpr(
        *ENTRY_KEY,
        "executed_at",
        "entry_type = 'TRANSACTIONBEGIN' AS begins",
        "entry_type = 'ROWDATA' AS is_data",
        "if(is_data, db_name, NULL) AS data_db",
        "tbl_name",
        "if(is_data, ifnull(array_size(row_changes), 0), 0) AS changed_rows",
    )
    ordered_entries = OrderedGroups(
        materialize_if_large(deduplicate_entries(txn_entries)),
        ["db_host"],
        ["log_file", "log_offset"],
    )
    marker = "struct(log_file, log_offset, executed_at, begins)"
    with_previous_marker = ordered_entries.with_previous(
        "last_mark", expr(f"if(is_data, NULL, {marker})")
    )
    assigned_entries = with_previous_marker.withColumn(
        "owner", expr(f"if(begins, {marker}, last_mark)")
    ).filter("owner.begins")
    return assigned_entries.groupBy(
        "db_host", "owner.log_file", "owner.log_offset"
    ).agg(
        expr("max(owner.executed_at) AS began_at"),
        expr("max(if(begins OR is_data, NULL, executed_at)) AS ended_at"),
        expr("bool_or(NOT (begins OR is_data)) AS committed"),
        expr("count_if(is_data) AS entries"),
        expr("sum(changed_rows) AS changed_rows"),
        expr("count(DISTINCT data_db, tbl_name) AS table_count"),
    )


def trace_key_lineage(entries: DataFrame) -> DataFrame:
    """Return each key-changing update with the original key (`first_key`) and its depth in the chain (`hops`)."""
    key_updates = extract_keyed_changes(filter_table_entries(entries, UPDATE)).filter(
        "old_key <> new_key"
    )
    changes = materialize_if_large(
        key_updates.select(
            *TABLE_KEY, *LOG_ORDER_COLUMNS, "old_key", "new_key"
        ).distinct()
    )
    # Unpivot each change into an old-key and a new-key row. Its parent is the last change that assigned its old key.
    key_events = changes.selectExpr(
        "*",
        "to_json(array(db_host, log_file, string(log_offset), string(change_no))) AS node",
        "stack(2, old_key, false, new_key, true) AS (key, arrives)",
    )
    with_parent = OrderedGroups(
        key_events, [*TABLE_KEY, "key"], LOG_ORDER_COLUMNS
    ).with_previous("parent", expr("if(arrives, node, NULL)"))
    edges = with_parent.filter("NOT arrives").selectExpr(
        "* EXCEPT (key, arrives)", "old_key AS origin"
    )
    return find_chain_roots(edges, [*TABLE_KEY, *LOG_ORDER_COLUMNS]).selectExpr(
        *ENTRY_KEY,
        "change_no",
        "db_name",
        "tbl_name",
        "old_key",
        "new_key",
        "origin AS first_key",
        "int(hops) AS hops",
    )
