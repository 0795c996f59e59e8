"""Jobs that ingest from the NoSQL stores in `store_entries`."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, map_values, size

from catchment.functions.json_text import JSON_OPTIONS
from catchment.jobs.site import wrap_collected
from catchment.operators.documents import DOCUMENT_FIELD_SCHEMA, explode_typed_fields
from catchment.plans.job import Job
from catchment.sinks.base import Sink
from catchment.sinks.folders import FolderSink, JsonLinesSink
from catchment.sinks.remote import SearchIndex
from catchment.sources.landing import Landing
from catchment.sources.stores import (
    KeyValues,
    NewDocuments,
    StoreSource,
    UnseenRows,
    build_index_source,
)
from catchment.storage.folders import Folder, job_folder


def document_store_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    collection: str = "tickets",
) -> DataFrame:
    """Ingest a collection's new documents as flat JSON records and as a table of typed fields.

    Scalar fields keep their type and all others are converted to strings. Returns the table of fields.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "document_store_collect", work_dir)
    json_sink = JsonLinesSink(folder / "documents")
    fields_sink = FolderSink(
        folder / "fields", lambda df: explode_typed_fields(df, "_fields", "entry_key")
    )
    _run_collection_job(
        "doc_sync",
        landing,
        folder,
        NewDocuments(landing.read("store_entries"), [collection]),
        json_sink,
        fields_sink,
    )
    return fields_sink.read(f"entry_key string, {DOCUMENT_FIELD_SCHEMA}")


def search_index_time_range_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    index: str = "alerts",
    time_field: str = "ts",
    time_kind: str = "date",
    start: datetime | None = datetime(2024, 2, 27, 12, tzinfo=UTC),
    end: datetime | None = datetime(2024, 3, 4, 12, tzinfo=UTC),
    target: SearchIndex = SearchIndex(
        "alerts_copy", id_columns=("container", "entry_key")
    ),
) -> DataFrame:
    """Copy an index's documents within a time range to another index, resuming from the last committed offset."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "search_index_time_range_collect", work_dir)
    entries = landing.read("store_entries")
    sink = target.sink(folder)
    source = build_index_source(
        entries,
        [index],
        time_field=time_field,
        time_kind=time_kind,
        start=start,
        end=end,
    )
    _run_collection_job("index_sync", landing, folder, source, sink)
    return sink.read(
        "entry_key string, hit_no bigint, doc_time timestamp, message string, range_total bigint"
    )


def search_index_key_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    index: str = "alerts",
    offset_key: str = "epoch",
) -> DataFrame:
    """Incrementally ingest an index by an increasing integer field, quarantining documents that lack the field."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "search_index_key_collect", work_dir)
    sink = JsonLinesSink(folder / "documents")
    source = build_index_source(
        landing.read("store_entries"), [index], offset_key=offset_key
    )
    _run_collection_job("index_key_sync", landing, folder, source, sink)
    return sink.read("entry_key string, doc_key bigint, message string")


def search_index_rescan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    indexes: Sequence[str] = ("alerts", "tickets"),
) -> DataFrame:
    """Fully reload indexes that have no time field or offset key whenever their document count increases."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "search_index_rescan", work_dir)
    sink = JsonLinesSink(folder / "documents")
    _run_collection_job(
        "index_rescan",
        landing,
        folder,
        build_index_source(landing.read("store_entries"), indexes),
        sink,
    )
    return sink.read(
        "container string, entry_key string, message string, doc_count bigint"
    )


def wide_column_unseen_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "profiles",
) -> DataFrame:
    """Ingest rows from a wide-column table, skipping row keys that have already been delivered."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "wide_column_unseen_collect", work_dir)
    sink = JsonLinesSink(folder / "rows")
    _run_collection_job(
        "profile_scan",
        landing,
        folder,
        UnseenRows(landing.read("store_entries"), [table]),
        sink,
    )
    cells = map_values(from_json("message", "map<string,array<string>>", JSON_OPTIONS))[
        0
    ]
    df = sink.read("entry_key string, message string").select(
        "entry_key", cells.alias("cells")
    )
    return df.withColumn("cell_count", size("cells"))


def key_value_snapshot_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store: str = "cache",
    pattern: str = "session:*",
) -> DataFrame:
    """Ingest each matching key of a key-value store once, writing a JSON record and a snapshot table row."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "key_value_snapshot_collect", work_dir)
    array_exprs = (
        "if(entry_type = 'hash', _fields.member, NULL) AS fields",
        "_fields.value AS items",
        "if(entry_type = 'zset', _fields.score, NULL) AS scores",
    )
    snapshot_sink = FolderSink(
        folder / "snapshot",
        lambda df: df.selectExpr("entry_key", "entry_type", *array_exprs),
    )
    source = KeyValues(landing.read("store_entries"), [store], pattern)
    _run_collection_job(
        "cache_scan",
        landing,
        folder,
        source,
        JsonLinesSink(folder / "keys"),
        snapshot_sink,
    )
    return snapshot_sink.read(
        "entry_key string, entry_type string, fields array<string>, items array<string>, scores array<double>"
    )


def _run_collection_job(
    job_name: str, landing: Landing, folder: Folder, source: StoreSource, *sinks: Sink
) -> None:
    Job(
        job_name, folder, source, sinks, [wrap_collected], landing.read("offset_ledger")
    ).run()
