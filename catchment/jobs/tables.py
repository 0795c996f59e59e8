"""Ingestion jobs for relational tables. Unless `source` is given, `source_rows` is used in place of a database."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from catchment.functions.times import parse_any_timestamp
from catchment.jobs.site import (
    AS_OF,
    COLLECTOR_IP,
    read_saved_offsets,
    resolve_secret_key,
    wrap_database_rows,
)
from catchment.operators import masking, transforms
from catchment.operators.coercion import apply_hints, parse_hints
from catchment.operators.envelope import (
    filter_valid_records,
    nest_message,
    wrap_records,
)
from catchment.operators.joins import lookup_join
from catchment.operators.slices import key_ranges, paginate_unread_rows
from catchment.plans.job import Job
from catchment.sinks.base import Sink
from catchment.sinks.folders import FolderSink
from catchment.sinks.remote import ConnectorSink, build_database_sink
from catchment.sinks.rendering import delimited_line, json_records, map_to_target
from catchment.sinks.warehouse import TableSink, Warehouse
from catchment.sources.base import PullSource
from catchment.sources.connections import Database
from catchment.sources.dated import (
    CompletedPeriodTables,
    DatedTableFamily,
    get_expected_tables,
    utc_today,
)
from catchment.sources.landing import Landing
from catchment.sources.table_sets import (
    DatabaseTables,
    LandedTables,
    StackedTables,
    TableSet,
)
from catchment.sources.tables import (
    KeylessRows,
    RowsAfterCount,
    RowsAfterKey,
    get_table_statuses,
)
from catchment.storage.folders import Folder, job_folder

AUDIT_TABLES = ("access_audit", "vpn_sessions", "badge_swipes")
REQUESTED_TABLES = (*AUDIT_TABLES, "print_jobs")
DAILY_LOGINS = DatedTableFamily("login_", "YYYYMMDD", "2024-02-25")

SYNC_MAPPING = {
    "tbl_name": "src_table",
    "row_id": "src_id",
    "account": "user_name",
    "eqpt_ip": "device_ip",
    "remark": "note",
    "collect_ip": "collected_by",
    "badge_no": "badge",
}
KEY_SYNC_MAPPING = {
    "row_id": "id",
    "eqpt_ip": "device_ip",
    "account": "user_name",
    "amount": "amount",
    "remark": "note",
}
KEY_SYNC_TARGET = "id bigint, device_ip string, spare string, user_name string, amount string, note string"
ORDER_MAPPING = {
    "o_orderkey": "order_id",
    "o_custkey": "customer_id",
    "o_orderstatus": "status",
    "o_totalprice": "total",
    "o_orderdate": "ordered_at",
}

COLLECTED_FAMILIES = (
    DatedTableFamily("login_", "YYYYMMDD", "2024-02-26"),
    DatedTableFamily("billing_", "YYYY_MM", "2023-12"),
    DatedTableFamily("archive_", "YYYY", "2021"),
)
KNOWN_FAMILIES = (
    DAILY_LOGINS,
    DatedTableFamily("login_", "YYYY-MM-DD", "2024-02-25", step=2),
    DatedTableFamily("login_", "YYYY_MM_DD", "2024-02-27", step=7),
    DatedTableFamily("billing_", "YYYY_MM", "2023-11"),
    DatedTableFamily("billing_", "YYYYMM", "2023-10", step=2),
    DatedTableFamily("billing_", "YYYY-MM", "2024-01"),
    DatedTableFamily("archive_", "YYYY", "2021"),
)


def table_sync_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tables: Sequence[str] = REQUESTED_TABLES,
    key: str = "row_id",
    mapping: Mapping[str, str] = SYNC_MAPPING,
    source: Database | None = None,
    target: Database | None = None,
    target_table: str = "synced_rows",
) -> DataFrame:
    """Incrementally copy new rows from several tables into one target table using a column mapping.

    Source columns take precedence over envelope fields. Returns the target table.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "table_sync_incremental", work_dir)
    row_source = RowsAfterCount(_resolve_tables(landing, source), tables, key)
    map_columns = partial(map_to_target, mapping=mapping)
    sink = _create_relational_sink(folder, target, target_table, map_columns)
    _run_collection_job("table_sync", landing, folder, row_source, sink)
    return sink.read(map_columns(wrap_database_rows(row_source.all_records())).schema)


def table_sync_by_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tables: Sequence[str] = AUDIT_TABLES,
    key: str = "row_id",
    mapping: Mapping[str, str] = KEY_SYNC_MAPPING,
    separator: str = "|",
    source: Database | None = None,
    warehouse: Warehouse | None = None,
    target_table: str = "keyed_rows",
) -> DataFrame:
    """Load rows after each table's last checkpointed key into a warehouse table, in target column order.

    Envelope fields take precedence over source columns. The same rows are also stored and returned as
    delimited lines for bulk loading.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "table_sync_by_key", work_dir)
    warehouse = warehouse or Warehouse.inside(folder)
    warehouse.create_table(target_table, KEY_SYNC_TARGET)
    table_sink = warehouse.mapped_table(target_table, mapping)

    def build_load_lines(records: DataFrame) -> DataFrame:
        keyed_df = records.withColumn(
            "_row", struct("tbl_name", col(key).cast("bigint").alias("row_id"))
        )
        mapped_df = map_to_target(
            keyed_df, mapping, table_sink.schema.names, "envelope", beside=["_row"]
        )
        return mapped_df.select(
            "_row.*",
            delimited_line(table_sink.schema.names, separator).alias("load_line"),
        )

    line_sink = FolderSink(folder / "load_lines", build_load_lines)
    _run_collection_job(
        "key_sync",
        landing,
        folder,
        RowsAfterKey(_resolve_tables(landing, source), tables, key),
        table_sink,
        line_sink,
    )
    return line_sink.read("tbl_name string, row_id bigint, load_line string")


def dated_tables_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    families: Sequence[DatedTableFamily] = COLLECTED_FAMILIES,
    source: Database | None = None,
) -> DataFrame:
    """Load date-suffixed tables for completed periods into one table, partitioned by family and period."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "dated_tables_to_warehouse", work_dir)
    expected_df = get_expected_tables(spark, families, as_of)

    def add_partition_columns(records: DataFrame) -> DataFrame:
        return lookup_join(
            records.select("tbl_name", "message.*"), expected_df, ["tbl_name"]
        )

    schema = "tbl_name string, row_id bigint, family string, period_start date, account string, amount string"
    sink = Warehouse.inside(folder).table(
        "dated_rows", schema, add_partition_columns, ["family", "period_start"]
    )
    table_names = [row.tbl_name for row in expected_df.collect()]
    _run_collection_job(
        "table_sync",
        landing,
        folder,
        RowsAfterCount(_resolve_tables(landing, source), table_names, "row_id"),
        sink,
    )
    return sink.read().select(
        "tbl_name", "row_id", "family", "period_start", "account", "amount"
    )


def build_table_polling_job(
    folder: Folder,
    database: TableSet,
    tables: Sequence[str] = REQUESTED_TABLES,
    families: Sequence[DatedTableFamily] = (DAILY_LOGINS,),
    today: Callable[[], date] = utc_today,
) -> tuple[Job, TableSink]:
    """Build a job that polls a live database, and return it with its table sink.

    Each poll rechecks the date and which tables exist, reports any expected tables that are missing,
    and appends new rows tagged with the pass number. Run it with an interval to poll continuously.
    """
    source = RowsAfterKey(
        database, CompletedPeriodTables(folder.spark, families, today, tables), "row_id"
    )
    job = Job("follow", folder, source, [], [wrap_database_rows])

    def select_target_columns(records: DataFrame) -> DataFrame:
        message_cols = [
            col("message")[name].alias(name) for name in ("account", "amount", "remark")
        ]
        return records.select(
            "tbl_name",
            "row_id",
            job.ledger.next_commit().alias("pass_no"),
            *message_cols,
        )

    schema = "tbl_name string, row_id bigint, pass_no int, account string, amount string, remark string"
    job.sinks.append(
        Warehouse.inside(folder).table("followed_rows", schema, select_target_columns)
    )
    return job, job.sinks[0]


def query_template_copy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    template: str = "SELECT * FROM $TABLE$ WHERE o_orderstatus <> 'P'",
    tables: Sequence[str] = ("orders",),
    key: str = "o_orderkey",
    mapping: Mapping[str, str] = ORDER_MAPPING,
    source: Database | None = None,
    target: Database | None = None,
    target_table: str = "copied_orders",
) -> DataFrame:
    """Run a query template on each table and copy the results into a target table using a column mapping.

    Without connections, it reads from the landing area and writes to a folder. Returns the target table.
    """
    folder = job_folder(spark, "query_template_copy", work_dir)
    table_set = (
        DatabaseTables(spark, source, template)
        if source
        else LandedTables(Landing(spark, data_dir), template)
    )
    row_source = RowsAfterKey(table_set, tables, key)
    map_columns = partial(map_to_target, mapping=mapping)
    sink = _create_relational_sink(folder, target, target_table, map_columns)
    Job("template_copy", folder, row_source, [sink], [wrap_database_rows]).run()
    return sink.read(map_columns(wrap_database_rows(row_source.all_records())).schema)


def keyless_table_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "lineitem",
    order_by: Sequence[str] = ("l_orderkey",),
) -> DataFrame:
    """Incrementally ingest a table with no unique key using a non-decreasing column, preserving duplicate rows."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "keyless_table_collect", work_dir)
    sink = FolderSink(folder / table, lambda records: records.select("message.*"))
    _run_collection_job(
        "keyless_sync",
        landing,
        folder,
        KeylessRows(LandedTables(landing), [table], order_by),
        sink,
    )
    return sink.read(landing.read(table).schema)


def collection_work_list(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = REQUESTED_TABLES
) -> DataFrame:
    """Report pending work by comparing source tables and row counts with the requested tables and saved offsets."""
    landing = Landing(spark, data_dir)
    return get_table_statuses(
        landing.read("source_rows"), tables, read_saved_offsets(landing, "table_sync")
    )


def row_number_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate the unread rows of each source table for OFFSET/LIMIT reads."""
    landing = Landing(spark, data_dir)
    return paginate_unread_rows(
        landing.read("source_rows"),
        read_saved_offsets(landing, "table_sync"),
        "tbl_name",
        "row_id",
        page_size,
    )


def key_range_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    key: str = "l_orderkey",
    width: int = 100,
) -> DataFrame:
    """Split a large table into half-open key ranges that can be ingested independently."""
    return key_ranges(Landing(spark, data_dir).read(table), key, width)


def dated_table_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    families: Sequence[DatedTableFamily] = KNOWN_FAMILIES,
) -> DataFrame:
    """List the expected tables for each dated table family and report which ones exist."""
    counts_df = Landing(spark, data_dir).read("source_rows").groupBy("tbl_name").count()
    return lookup_join(
        get_expected_tables(spark, families, as_of), counts_df, ["tbl_name"]
    ).selectExpr(
        "tbl_name",
        "period_start",
        "count IS NOT NULL AS found",
        "ifnull(count, 0) AS row_count",
    )


def schema_hint_coercion(
    spark: SparkSession,
    data_dir: str,
    *,
    hints: Sequence[str] = ("attempts long", "amount F", "account s"),
    keep_nulls: bool = False,
) -> DataFrame:
    """Cast string columns to the types in the schema hints, dropping only the values that fail to cast."""
    types = parse_hints(hints)
    df = apply_hints(Landing(spark, data_dir).read("source_rows"), types, keep_nulls)
    return df.select(
        "tbl_name",
        "row_id",
        *(name for name in types if name in df.columns),
        "bad_fields",
    )


def any_layout_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format timestamp strings in source rows into UTC timestamps."""
    df = (
        Landing(spark, data_dir)
        .read("source_rows")
        .withColumn("parsed_at", parse_any_timestamp("happened_at"))
    )
    status = "CASE WHEN ifnull(happened_at, '') = '' THEN 'empty' WHEN parsed_at IS NULL THEN 'unparsed' ELSE 'ok' END"
    return df.selectExpr("tbl_name", "row_id", "parsed_at", f"{status} AS status")


def mask_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("account", "phone", "badge_no"),
    key: str | bytes | None = None,
) -> DataFrame:
    """Encrypt the sensitive fields of source rows, leaving other fields unchanged."""
    df = Landing(spark, data_dir).read("source_rows")
    non_null_count = sum(
        (isnotnull(name).cast("int") for name in df.columns if name in fields), lit(0)
    )
    masked_df = masking.mask_fields(
        df.withColumn("masked_count", non_null_count),
        fields,
        resolve_secret_key(spark, key),
    )
    return masked_df.select(
        "tbl_name", "row_id", "account", "phone", "masked_count", "amount", "remark"
    )


def row_json_records(
    spark: SparkSession, data_dir: str, *, regex: str = "denied"
) -> DataFrame:
    """Serialize source rows as the JSON records that topic and index sinks write, with each row as a JSON string."""
    df = nest_message(
        Landing(spark, data_dir).read("source_rows"),
        tbl_name="tbl_name",
        row_id="row_id",
    )
    records = transforms.tag_matches(
        wrap_records(df, fields=["collect_ip"], collector=COLLECTOR_IP), regex
    )
    return json_records(
        filter_valid_records(records), beside=["tbl_name", "row_id"]
    ).withColumnRenamed("value", "record_json")


def _resolve_tables(landing: Landing, source: Database | None) -> TableSet:
    return (
        DatabaseTables(landing.spark, source)
        if source
        else StackedTables(landing.read("source_rows"))
    )


def _run_collection_job(
    name: str, landing: Landing, folder: Folder, source: PullSource, *sinks: Sink
) -> None:
    Job(
        name, folder, source, sinks, [wrap_database_rows], landing.read("offset_ledger")
    ).run()


def _create_relational_sink(
    folder: Folder, database: Database | None, table: str, transform: transforms.Stage
) -> ConnectorSink | FolderSink:
    return (
        build_database_sink(folder / table, database, table, transform)
        if database
        else FolderSink(folder / table, transform)
    )
