"""Tests for table and store sources. JDBC tests use an embedded Derby database in the Spark JVM."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

import pytest

from catchment.errors import SettingError
from catchment.jobs import stores, tables
from catchment.operators.coercion import apply_hints, flatten_columns, parse_hints
from catchment.operators.slices import key_ranges, slice_by_key
from catchment.plans.job import Job
from catchment.session import create_local_df
from catchment.sinks.folders import FolderSink, JsonLinesSink, Quarantine
from catchment.sources.connections import DIALECTS, Database, Dialect, DocumentStore
from catchment.sources.dated import (
    CompletedPeriodTables,
    DatedTableFamily,
    get_expected_tables,
)
from catchment.sources.stores import IndexTimeRange, documents_to_entries
from catchment.sources.table_sets import DatabaseTables
from catchment.sources.tables import KeylessRows, RowsAfterCount
from catchment.storage.ledger import OffsetLedger
from catchment.storage.run_log import RunLog
from tests.support import EPOCH, assert_same_rows, collect_sorted_column, rows_of

DERBY_DIALECT = Dialect(
    "",
    0,
    "org.apache.derby.jdbc.EmbeddedDriver",
    '""',
    "SELECT tablename FROM sys.systables",
)


@pytest.fixture
def database():
    return Database(
        DERBY_DIALECT, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def execute(spark, database):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    yield connection.createStatement().execute
    connection.close()


def test_query_template_copies_between_jdbc_tables(
    spark, database, execute, area, folder
):
    execute('CREATE TABLE "orders" ("id" BIGINT, "status" VARCHAR(1), "total" DOUBLE)')
    execute(
        """INSERT INTO "orders" VALUES (1, 'O', 1.5), (50, 'P', 2), (70, NULL, 3), (99, 'F', NULL)"""
    )
    settings = {
        "template": """SELECT * FROM $TABLE$ WHERE "status" <> 'P'""",
        "tables": ["orders", "gone"],
        "key": "id",
        "mapping": {"id": "order_id", "total": "total"},
        "source": database,
        "target": replace(database, connections=1),
    }
    assert_same_rows(
        tables.query_template_copy(spark, area.path, folder.path, **settings),
        [(1, 1.5), (99, None)],
    )
    execute("""INSERT INTO "orders" VALUES (1000, 'O', 4)""")
    assert collect_sorted_column(
        tables.query_template_copy(spark, area.path, folder.path, **settings),
        "order_id",
    ) == [1, 99, 1000]
    assert (
        DatabaseTables(spark, database).rows(["orders"], "id")[0].rdd.getNumPartitions()
        == 3
    )


def test_keyless_table_preserves_duplicate_rows(
    spark, database, execute, folder, as_if_large
):
    execute('CREATE TABLE "notes" ("day" INT, "text" VARCHAR(9))')
    sink = FolderSink(folder / "out", lambda df: df.select("message.*"))
    job = Job(
        "j",
        folder,
        KeylessRows(DatabaseTables(spark, database), ["notes"], ["day"]),
        [sink],
    )
    for values in (["(1, 'b')"] * 60, ["(2, 'a')", *["(1, 'b')"] * 30]):
        execute(f'INSERT INTO "notes" VALUES {", ".join(values)}')
        assert job.run().delivered == len(values)
    assert collect_sorted_column(sink.read("text string"), "text") == ["a", *["b"] * 90]


@pytest.mark.parametrize("order", [["day"], ["seen"], ["text"], []])
def test_keyless_table_ingests_new_rows_regardless_of_sort_order(
    spark, database, execute, folder, order
):
    execute('CREATE TABLE "notes" ("day" INT, "seen" TIMESTAMP, "text" VARCHAR(9))')
    sink = FolderSink(folder / "out", lambda df: df.select("message.*"))
    job = Job(
        "j",
        folder,
        KeylessRows(DatabaseTables(spark, database), ["notes"], order),
        [sink],
    )
    batches = [
        [(1, "a"), (5, "b"), (9, "z")],
        [(9, "new"), (None, "undated")],
        [(9, "z"), (10, "c"), (11, "d")],
    ]
    for rows in batches:
        values = (
            (
                f"({day}, '2024-03-{day:02} 00:00:00', '{t}')"
                if day
                else f"(NULL, NULL, '{t}')"
            )
            for day, t in rows
        )
        execute(f'INSERT INTO "notes" VALUES {", ".join(values)}')
        assert job.run().delivered == len(rows)
    assert_same_rows(sink.read("day int, text string"), sum(batches, []))


def test_polling_job_discovers_new_tables_and_dates(spark, database, execute, folder):
    def insert_row(table, row_id):
        if table not in source.names():
            column_defs = ", ".join(
                f'"{name}" VARCHAR(9)' for name in ("account", "amount", "remark")
            )
            execute(f'CREATE TABLE "{table}" ("row_id" INT, {column_defs})')
        execute(f"""INSERT INTO "{table}" VALUES ({row_id}, '', NULL, 'r')""")

    source = DatabaseTables(spark, database)
    run_dates = [date(2024, 2, 26)]
    job, target = tables.build_table_polling_job(
        folder, source, ["audit", "late"], today=lambda: run_dates[-1]
    )
    for table in ("audit", "login_20240226"):
        insert_row(table, 1)
    job.run()
    for table in ("audit", "late"):
        insert_row(table, 2)
    run_dates.append(date(2024, 2, 27))
    job.run()
    expected = [
        ("audit", 1, 1),
        ("login_20240226", 1, 2),
        ("audit", 2, 2),
        ("late", 2, 2),
    ]
    assert_same_rows(target.read(), [(*row, "", None, "r") for row in expected])
    missing_tables = [
        text.split()[2]
        for text in collect_sorted_column(
            job.log.read().filter("is_warning"), "log_text"
        )
    ]
    assert missing_tables == [
        "late",
        "login_20240225",
        "login_20240225",
    ] and "late" in list(source)


def test_tables_with_different_schemas_keep_their_own_fields(
    spark, database, execute, folder
):
    execute('CREATE TABLE "a" ("id" INT, "code" INT)')
    execute('CREATE TABLE "b" ("id" BIGINT, "code" VARCHAR(9), "note" VARCHAR(9))')
    execute('INSERT INTO "a" VALUES (1, 7)')
    execute("""INSERT INTO "b" VALUES (1, 'seven', NULL)""")
    sink = JsonLinesSink(folder / "out")
    Job(
        "j",
        folder,
        RowsAfterCount(DatabaseTables(spark, database), ["a", "b"], "id"),
        [sink],
    ).run()
    messages = collect_sorted_column(sink.read("message string"), "message")
    assert messages == [
        '{"code":"7","id":"1"}',
        '{"code":"seven","id":"1","note":null}',
    ]


def test_connection_presets():
    assert set(DIALECTS) == {"mysql", "oracle", "mssql", "postgre", "dm", "doris"}
    # These are dummy credentials for the test.
    mssql = Database.preset("mssql", "db.example", "sales", user="ann", password="pw")
    assert (
        mssql.options()["url"] == "jdbc:sqlserver://db.example:1433;databaseName=sales"
    )
    assert mssql.quote("a]b") == "[a]]b]" and "pw" not in repr(mssql)
    with pytest.raises(SettingError):
        Database.preset("sqlite", "db.example", "sales")


def test_document_store_builds_connector_options():
    options = DocumentStore("mongodb", "mongodb://db.example", "helpdesk").options(
        "tickets"
    )
    assert (options["format"], options["database"], options["collection"]) == (
        "mongodb",
        "helpdesk",
        "tickets",
    )
    assert (
        DocumentStore("elastic", "search.example").options("alerts")["es.resource"]
        == "alerts"
    )


def test_failure_before_offset_commit_does_not_duplicate_rows(
    spark, area, folder, monkeypatch
):
    def add_source_rows(*ids):
        area.add(
            "source_rows", [{"tbl_name": "vpn_sessions", "row_id": n} for n in ids]
        ).add("offset_ledger", [])

    add_source_rows(-4, 10)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OffsetLedger, "commit", lambda *_: 1 / 0)
        tables.table_sync_incremental(spark, area.path, folder.path)
    add_source_rows(500)
    for _ in range(2):
        assert collect_sorted_column(
            tables.table_sync_incremental(spark, area.path, folder.path), "src_id"
        ) == [-4, 10, 500]
    assert "the table print_jobs is missing or empty" in collect_sorted_column(
        RunLog(folder / "runs", "").read(), "log_text"
    )


def test_key_range_slicing(spark):
    keys_df = create_local_df(
        spark, [(n,) for n in (-101, -100, -1, 0, 0, 100)], "k bigint"
    )
    expected = [
        (-200, -100, 1, -101, -101, 0),
        (-100, 0, 2, -100, -1, 1),
        (0, 100, 2, 0, 0, 2),
        (100, 200, 1, 100, 100, 1),
    ]
    assert_same_rows(key_ranges(keys_df, "k", 100), expected)
    assert collect_sorted_column(slice_by_key(keys_df, "k", 0, 100), "k") == [0, 0]
    assert collect_sorted_column(
        slice_by_key(keys_df, "k", 0, 100, include_end=True), "k"
    ) == [0, 0, 100]


def test_expected_tables_include_only_completed_periods(spark):
    families = [
        DatedTableFamily("m", "yyyy_mm", "20231130", 3),
        DatedTableFamily("y", "YYYY", "2024"),
        DatedTableFamily("d", "YYYYMMDD", "2030"),
    ]
    assert collect_sorted_column(
        get_expected_tables(spark, families, date(2024, 5, 31)), "tbl_name"
    ) == ["m2023_11", "m2024_02"]
    monthly = [DatedTableFamily("d", "YYYYMMDD", "20240315", unit="month")]
    assert collect_sorted_column(
        get_expected_tables(spark, monthly, date(2024, 5, 15)), "tbl_name"
    ) == ["d20240315", "d20240415"]
    last_year = str(datetime.now(UTC).year - 1)
    assert list(
        CompletedPeriodTables(spark, [DatedTableFamily("t", "YYYY", last_year)])
    ) == [f"t{last_year}"]
    with pytest.raises(SettingError):
        DatedTableFamily("t", "DDMM", "2024")


def test_schema_hints_nullify_invalid_values_without_dropping_rows(spark):
    rows = [
        ("+4", ".5"),
        ("2.0", "7.E1"),
        (None, None),
        (str(2**63), "1e999"),
        (" 1", "NaN"),
        ("007", "1d"),
    ]
    df = create_local_df(spark, rows, "n string, x string")
    hints = parse_hints(["n L", "x Float", "absent s"])
    expected = [
        (4, 0.5, ()),
        (None, 70.0, ("n",)),
        (None, None, ("n", "x")),
        (None, None, ("n", "x")),
        (7, None, ("x",)),
    ]
    assert_same_rows(apply_hints(df, hints), [*expected, (0, 0.0, ())])
    assert_same_rows(
        apply_hints(df, hints, keep_nulls=True), [*expected, (None, None, ())]
    )


@pytest.mark.parametrize("hint", ["amount", "amount date", "a long b"])
def test_malformed_hint_is_rejected_before_reading(spark, area, hint):
    with pytest.raises(SettingError):
        tables.schema_hint_coercion(spark, area.path, hints=[hint])


def test_typed_documents_serialize_nested_fields_as_json(spark):
    documents_df = spark.sql(
        "SELECT 1 AS n, array(1, NULL) AS list, struct('<' AS a) AS object, 1.50 AS exact"
    )
    assert rows_of(documents_df.select(flatten_columns(documents_df))) == [
        (1, "[1,null]", '{"a":"<"}', "1.50")
    ]
    expected = ("1", "things", "document", r'{"n":1,"object":"{\"a\":\"<\"}"}')
    assert rows_of(
        documents_to_entries(documents_df.select("n", "object"), "things", "n").drop(
            "document"
        )
    ) == [expected]


def documents(area, container, texts, start_id=0):
    entries = [
        {
            "entry_key": f"d{n}",
            "container": container,
            "entry_type": "document",
            "text_value": text,
        }
        for n, text in enumerate(texts, start_id)
    ]
    return area.add("store_entries", entries).add("offset_ledger", []).path


def test_document_field_types_are_inferred_from_json_literals(spark, area, folder):
    text = '{"a":1,"a":"1}","b":2.0,"c":9223372036854775808,"d":{"$date":-1},"e":{"z":[], "$date":1},"f":null,"g":true}'
    fields_df = stores.document_store_collect(
        spark, documents(area, "tickets", [text, "[]", '{"a":NaN}', None]), folder.path
    )
    values = {
        name: (kind, *filter(lambda value: value is not None, rest))
        for _, name, kind, *rest in rows_of(fields_df)
    }
    assert values == {
        "a": ("string", "1}"),
        "b": ("double", 2.0),
        "c": ("double", 2.0**63),
        "d": ("date", EPOCH - timedelta(milliseconds=1)),
        "e": ("other", '{"z":[],"$date":1}'),
        "f": ("other", "null"),
        "g": ("boolean", True),
    }
    (message,) = collect_sorted_column(
        JsonLinesSink(folder / "documents").read("message string"), "message"
    )
    assert message.startswith('{"a":"1}","b":2.0,') and message.endswith(
        '"f":"null","g":true}'
    )


def test_nested_numbers_preserve_original_formatting(spark, area):
    path = documents(
        area,
        "tickets",
        [' { "a" : [1.50, 1e3,1e999,0.12345678901234567890, " x, "] } ', "{}"],
    )
    values = collect_sorted_column(
        stores.document_store_collect(spark, path), "string_value"
    )
    assert values == ['[1.50,1e3,1e999,0.12345678901234567890," x, "]']


@pytest.mark.parametrize(
    "field, kind",
    [
        ("timestamp_seconds(id * 86400)", "date"),
        ("date_from_unix_date(int(id))", "date"),
        ("id * 86400", "epoch_seconds"),
    ],
)
def test_range_filter_on_typed_field_is_pushed_down(spark, folder, field, kind):
    spark.range(5).selectExpr("id", f"{field} AS ts").write.parquet(
        (folder / "index").path
    )
    entries_df = documents_to_entries(
        spark.read.parquet((folder / "index").path), "alerts", "id"
    )
    source = IndexTimeRange(
        entries_df,
        ["alerts"],
        "ts",
        kind,
        EPOCH + timedelta(days=1),
        EPOCH + timedelta(days=3),
    )
    sink = JsonLinesSink(folder / "out")
    Job("j", folder, source, [sink]).run()
    assert collect_sorted_column(sink.read("entry_key string"), "entry_key") == [
        "1",
        "2",
        "3",
    ]
    assert (
        "GreaterThanOrEqual(ts,"
        in source._hits()._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_offset_keys_are_allowed_and_null_keys_are_quarantined_once(
    spark, area, folder
):
    for start_id, epochs in [(5, [1, 7, None]), (0, [7]), (8, [7, 8, None])]:
        path = documents(
            area, "alerts", [json.dumps({"epoch": epoch}) for epoch in epochs], start_id
        )
        delivered_df = stores.search_index_key_collect(spark, path, folder.path)
    assert collect_sorted_column(delivered_df, "entry_key") == [
        "d0",
        "d5",
        "d6",
        "d8",
        "d9",
    ]
    assert collect_sorted_column(
        Quarantine(folder / "quarantine").read("entry_key string"), "entry_key"
    ) == ["d10", "d7"]


def test_time_range_supports_epoch_seconds(spark, area):
    path = documents(
        area,
        "alerts",
        ['{"t":10}', '{"t":20}', '{"t":21}', '{"t":"15"}', '{"t":15', "{}"],
    )
    bounds = {
        "start": EPOCH + timedelta(seconds=10),
        "end": EPOCH + timedelta(seconds=20),
    }
    hits_df = stores.search_index_time_range_collect(
        spark, path, time_field="t", time_kind="epoch_seconds", **bounds
    )
    assert_same_rows(
        hits_df.select("entry_key", "hit_no", "range_total"),
        [("d0", 1, 2), ("d1", 2, 2)],
    )


def test_incremental_read_resumes_from_offset_while_full_scan_restarts(
    spark, area, folder
):
    for epoch in (1, 2):
        path = documents(area, "alerts", [f'{{"epoch":{epoch}}}'], epoch)
        incremental_df = stores.search_index_key_collect(
            spark, path, (folder / "key").path
        )
        full_scan_df = stores.search_index_rescan(spark, path, (folder / "scan").path)
    assert collect_sorted_column(incremental_df, "entry_key") == ["d1", "d2"]
    assert collect_sorted_column(full_scan_df, "entry_key") == ["d1", "d1", "d2"]


def test_key_value_entries_are_serialized_by_type(spark, area, folder):
    members = [("b", "y", 1.0), ("a", "x", 2.5), ("a", "x", 0.5)]
    entry_types = ("hash", "list", "set", "string", "zset", "stream")
    entries = [
        {
            "entry_key": entry_type,
            "container": "cache",
            "entry_type": entry_type,
            "text_value": "v",
            "members": members,
        }
        for entry_type in entry_types
    ]
    stores.key_value_snapshot_collect(
        spark,
        area.add("store_entries", entries).add("offset_ledger", []).path,
        folder.path,
        pattern="*",
    )
    assert collect_sorted_column(
        JsonLinesSink(folder / "keys").read("message string"), "message"
    ) == [
        '{"hash":{"a":"x","b":"y"}}',
        '{"list":["y","x","x"]}',
        '{"set":["x","y"]}',
        '{"string":"v"}',
        '{"zset":[{"score":0.5,"item":"x"},{"score":1.0,"item":"y"},{"score":2.5,"item":"x"}]}',
    ]
