"""Jobs that ingest the datagrams in `socket_messages` and the HTTP responses in `pages`."""

from collections.abc import Collection, Iterator, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, json_tuple, lit, regexp_extract

from catchment.functions.text import byte_size, is_blank
from catchment.functions.times import to_utc_date
from catchment.jobs.site import ALERT_REGEX, AS_OF, wrap_collected
from catchment.operators.batching import (
    assign_batches_with_size,
    compute_batch_boundaries,
)
from catchment.operators.envelope import (
    BLANK,
    MAX_RECORD_BYTES,
    OVERSIZE,
    add_labels,
    select_output_fields,
    filter_valid_records,
    reject_oversize,
    wrap_records,
)
from catchment.operators.framing import frame_datagrams, responses_to_records
from catchment.operators.joins import lookup_join
from catchment.operators.transforms import (
    add_device_details,
    discard_matches,
    label,
    parse_labels,
    tag_matches,
)
from catchment.plans.job import Job
from catchment.session import create_local_df, ensure_parallelism
from catchment.sinks.base import Sink, deliver
from catchment.sinks.compaction import PartitionCompactor
from catchment.sinks.folders import (
    ROLL_BYTES,
    FolderSink,
    JsonLinesSink,
    TextFileSink,
    Quarantine,
    TimePartitionedBatchSink,
)
from catchment.sinks.remote import Topic
from catchment.sinks.rendering import COLLECTION_FIELDS, collection_lines
from catchment.sinks.warehouse import Warehouse
from catchment.sources.base import Feed
from catchment.sources.landing import DEFAULT_BATCH_BYTES, SCHEMAS, Landing
from catchment.storage.folders import Folder, job_folder
from catchment.storage.run_log import RunLog


def socket_to_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    topic: Topic = Topic("device_logs"),
    regex: str = ALERT_REGEX,
    interval: float | None = None,
) -> DataFrame:
    """Stream device log lines to a topic, tagging regex matches and enriching them with device details.

    Returns the records in the topic.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "socket_to_topic", work_dir)
    sink = topic.sink(folder)
    lines = Feed(frame_datagrams(landing.stream("socket_messages"), split_lines=True))
    stages = [
        wrap_records,
        partial(tag_matches, regex=regex),
        partial(add_device_details, devices=landing.read("devices")),
    ]
    Job("socket_to_topic", folder, lines, [sink], stages).run(interval)
    return sink.read(
        "msg_id bigint, line_no int, collect_time bigint, collect_ip string, eqpt_ip string, expmatch boolean, "
        "message string, vendor string, dev_type string, product string, eqpt_name string, eqpt_device_type string"
    )


def socket_to_warehouse_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    interval: float | None = None,
) -> DataFrame:
    """Stream whole datagrams into the collection table, tagging all except heartbeats.

    Blank datagrams are quarantined. Returns the table.
    """
    folder = job_folder(spark, "socket_to_warehouse_table", work_dir)
    table = Warehouse.inside(folder).collection_table("device_logs")
    datagrams = Feed(
        frame_datagrams(Landing(spark, data_dir).stream("socket_messages"))
    )
    stages = [wrap_records, partial(tag_matches, regex="heartbeat", negate=True)]
    Job("socket_to_warehouse_table", folder, datagrams, [table], stages).run(interval)
    return table.read().select("collect_day", *COLLECTION_FIELDS)


class _FailOnceSink(Sink):
    """A sink wrapper that fails on its first write to simulate a lost connection."""

    REASON = "planned interruption"

    def __init__(self, sink: Sink):
        self.sink = sink
        self.kind = sink.kind
        self.has_failed = False

    def write(self, records: DataFrame, delivery_id: str) -> None:
        if not self.has_failed:
            self.has_failed = True
            raise ConnectionError(self.REASON)
        self.sink.write(records, delivery_id)


def fan_out_with_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Simulate failure recovery: fan out one stream to three sinks, fail mid-batch, and restart.

    The first batch is written to two JSON sinks but fails before the warehouse write. Returns final totals
    per sink and job, which show that the restart caused no data loss or duplicates.
    """
    folder = job_folder(spark, "fan_out_with_restart", work_dir)
    schema = "msg_id bigint, job_name string, message string"
    archive = JsonLinesSink(folder / "archive")
    mirror = JsonLinesSink(folder / "mirror")
    table = Warehouse.inside(folder).table("messages", schema)
    datagrams = Feed(
        frame_datagrams(Landing(spark, data_dir).stream("socket_messages", batch_bytes))
    )
    job = Job("fan_out", folder, datagrams, [archive, mirror, _FailOnceSink(table)])
    try:
        job.run()
    except StreamingQueryException as exc:
        if _FailOnceSink.REASON not in str(exc):
            raise
        job.run()
    sink_dfs = {
        "archive": archive.read(schema),
        "mirror": mirror.read(schema),
        "warehouse": table.read(),
    }
    combined = reduce(
        DataFrame.union,
        [df.withColumn("sink", lit(name)) for name, df in sink_dfs.items()],
    )
    return combined.groupBy("sink", "job_name").agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT msg_id) AS distinct_ids"),
        expr("sum(octet_length(message)) AS body_bytes"),
    )


def envelope_prefix_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "raw_",
    fields: Collection[str] = ("collect_time", "eqpt_ip"),
    static_labels: Sequence[str] = ("env prod", "team netops east"),
    label_key: str = "zone.tier env",
    label_value: str = "dmz",
) -> DataFrame:
    """Wrap datagrams in an envelope with a key prefix and the selected fields, then add labels.

    The `label_key`/`label_value` label is applied last and overwrites static labels of the same name.
    """
    labels = parse_labels(static_labels)
    wrapped = filter_valid_records(
        wrap_records(_read_datagrams(spark, data_dir), prefix=prefix, fields=fields)
    )
    return select_output_fields(
        label(
            add_labels(wrapped.drop("job_name", "line_no"), labels),
            label_key,
            label_value,
        )
    )


def error_split_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store syslog datagrams, quarantine blank and non-syslog ones, and return each reject with its job's totals."""
    folder = job_folder(spark, "error_split_report", work_dir)
    valid_sink = FolderSink(folder / "good")
    quarantine = Quarantine(folder / "bad")
    for datagrams, load_id in _iter_new_datagrams(data_dir, folder):
        deliver(
            discard_matches(wrap_records(datagrams), "^<[0-9]{1,3}>", negate=True),
            [valid_sink],
            quarantine,
            load_id,
        )
    rejected = quarantine.read(
        "msg_id bigint, job_name string, error string, message string"
    )
    totals = (
        valid_sink.read("job_name string")
        .unionByName(rejected.select("job_name", "error"), allowMissingColumns=True)
        .groupBy("job_name")
        .agg(
            expr("count_if(error IS NULL) AS job_good"), expr("count(error) AS job_bad")
        )
    )
    return lookup_join(rejected, totals, ["job_name"]).selectExpr(
        "msg_id", "job_name", "error", "message AS body", "job_good", "job_bad"
    )


def batch_assignment(
    spark: SparkSession, data_dir: str, *, batch_len: int = 1000
) -> DataFrame:
    """Assign each datagram a batch number and an index within that batch, per job and in arrival order."""
    messages = (
        Landing(spark, data_dir)
        .read("socket_messages")
        .select("msg_id", "job_name", "received_at")
    )
    batches = assign_batches_with_size(
        messages, ["job_name"], ["received_at", "msg_id"], batch_len
    )
    return batches.select("msg_id", "job_name", "batch_no", "batch_index", "batch_rows")


def batch_close_by_size(
    spark: SparkSession,
    data_dir: str,
    *,
    max_records: int = 200,
    max_bytes: int = 20_000,
) -> DataFrame:
    """Split each job's daily datagrams into batches by a record count or byte size threshold."""
    messages = Landing(spark, data_dir).read("socket_messages")
    with_size = messages.withColumns(
        {"collect_day": to_utc_date("received_at"), "size": byte_size("body")}
    )
    group_keys = ["job_name", "collect_day"]
    return compute_batch_boundaries(
        with_size, group_keys, ["received_at", "msg_id"], "size", max_records, max_bytes
    ).withColumnsRenamed(
        {"bytes": "body_bytes", "first": "first_msg_id", "last": "last_msg_id"}
    )


def json_batches_to_timed_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    path_pattern: str = "%Y/%m/%d",
    batch_len: int = 1000,
) -> DataFrame:
    """Append each batch of datagrams to time-partitioned files as a single-line JSON array.

    Incremental runs add files to the existing partitions. Returns every written line joined to its index entry.
    """
    folder = job_folder(spark, "json_batches_to_timed_files", work_dir)
    sink = TimePartitionedBatchSink(
        folder / "batches",
        path_pattern,
        batch_len,
        group_by=["job_name"],
        order_by=["arrived", "msg_id"],
        leave_out=["arrived", "collect_ip", "expmatch", "line_no"],
    )
    for datagrams, load_id in _iter_new_datagrams(data_dir, folder):
        records = wrap_records(
            datagrams.withColumn("arrived", col("received_at")), fields=["collect_time"]
        )
        sink.write(filter_valid_records(records), load_id)
    index = sink.index.read(
        "folder string, job_name string, batch_no bigint, records bigint, "
        "first struct<msg_id: bigint>, last struct<msg_id: bigint>"
    ).selectExpr(
        "* EXCEPT (first, last)",
        "first.msg_id AS first_msg_id",
        "last.msg_id AS last_msg_id",
    )
    # Quotes inside a message are escaped, so the first unescaped "msg_id" key belongs to the first record.
    first_id = regexp_extract("json_line", r',"msg_id":(-?\d+)\}', 1).cast("bigint")
    lines = sink.read_lines().withColumn("first_msg_id", first_id)
    return lookup_join(lines, index, ["first_msg_id"]).select(
        *index.columns, "json_line"
    )


def delimited_collection_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    separator: str = "|",
) -> DataFrame:
    """Write five-field delimited lines for a warehouse bulk load, and return them.

    Lines that a loader would split incorrectly are written to a separate `unsafe=true` partition.
    """
    folder = job_folder(spark, "delimited_collection_load", work_dir)
    sink = TextFileSink(
        folder / "load",
        partial(collection_lines, separator=separator),
        partition_by=["unsafe"],
    )
    for datagrams, load_id in _iter_new_datagrams(data_dir, folder):
        sink.write(_tag_alerts(datagrams), load_id)
    return collection_lines(
        _tag_alerts(_read_datagrams(spark, data_dir)), separator, beside=["msg_id"]
    )


def json_collection_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load datagrams into a single-column warehouse table of JSON objects, and return the parsed fields."""
    folder = job_folder(spark, "json_collection_table", work_dir)
    table = Warehouse.inside(folder).json_table("device_logs_json")
    for datagrams, load_id in _iter_new_datagrams(data_dir, folder):
        table.write(_tag_alerts(datagrams), load_id)
    return table.read().select(
        json_tuple("line", *COLLECTION_FIELDS).alias(*COLLECTION_FIELDS)
    )


def collection_table_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    file_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Load new datagrams into a date-partitioned table and compact the partitions before `as_of`.

    The load writes separate files for each job. Returns each partition's totals after compaction and its
    file counts before and after. `PartitionCompactor` works on any such table.
    """
    folder = job_folder(spark, "collection_table_compaction", work_dir)
    schema = f"{SCHEMAS['socket_messages']}, collect_day date"
    table = Warehouse.inside(folder).table(
        "datagrams", schema, partition_by=["collect_day"], files_by="job_name"
    )
    for messages, load_id in Landing(spark, data_dir).loads("socket_messages", folder):
        table.write(
            messages.filter(~is_blank("body")).withColumn(
                "collect_day", to_utc_date("received_at")
            ),
            load_id,
        )
    compactor = PartitionCompactor(spark, table.table, file_bytes)
    file_counts_before = create_local_df(
        spark,
        compactor.files().select("day", "files").collect(),
        "day date, files_before bigint",
    )
    compactor.run(as_of)
    daily_totals = (
        table.read()
        .groupBy(col("collect_day").alias("day"))
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT msg_id) AS distinct_ids"),
            expr("sum(octet_length(body)) AS body_bytes"),
        )
    )
    return (
        daily_totals.join(file_counts_before, "day")
        .join(compactor.files(), "day")
        .select(
            col("day").alias("collect_day"),
            (col("day") < as_of).alias("finished"),
            *("records", "distinct_ids", "body_bytes", "files_before"),
            col("files").alias("files_after"),
            "stored_bytes",
        )
    )


def deliver_responses(
    responses: DataFrame,
    folder: Folder,
    load_id: str,
    max_bytes: int = MAX_RECORD_BYTES,
) -> None:
    """Write response bodies as JSON records under `folder`, adding a run log warning for each oversized body."""
    records = _validate_responses(responses, max_bytes)
    counts = deliver(
        records,
        [JsonLinesSink(folder / "bodies")],
        Quarantine(folder / "quarantine"),
        load_id,
    )
    run_log = RunLog(folder / "runs", "http_bodies")
    warning_expr = f"format_string('%s sent %d bytes, over the limit of {max_bytes}', url, octet_length(message))"
    run_log.warn_each(records.filter(col("error") == OVERSIZE).selectExpr(warning_expr))
    run_log.counts(counts.read, counts.parsed, [(JsonLinesSink.kind, counts.delivered)])
    run_log.close("success")


def http_bodies_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    max_bytes: int = 8192,
) -> DataFrame:
    """Ingest HTTP response bodies within a size limit, and return the outcome for each response."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "http_bodies_collect", work_dir)
    for responses, load_id in landing.loads("pages", folder):
        deliver_responses(responses, folder, load_id, max_bytes)
    outcome_expr = f"CASE error WHEN '{OVERSIZE}' THEN 'oversize' WHEN '{BLANK}' THEN 'blank' ELSE 'delivered' END"
    return _validate_responses(landing.read("pages"), max_bytes).select(
        "page_id",
        "url",
        byte_size("message").alias("body_bytes"),
        expr(outcome_expr).alias("outcome"),
        expr("if(error IS NULL, message, NULL) AS message"),
    )


def _read_datagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_datagrams(Landing(spark, data_dir).read("socket_messages"))


def _iter_new_datagrams(
    data_dir: str, folder: Folder
) -> Iterator[tuple[DataFrame, str]]:
    for messages, load_id in Landing(folder.spark, data_dir).loads(
        "socket_messages", folder
    ):
        yield frame_datagrams(ensure_parallelism(messages)), load_id


def _tag_alerts(datagrams: DataFrame) -> DataFrame:
    return tag_matches(filter_valid_records(wrap_records(datagrams)), ALERT_REGEX)


def _validate_responses(responses: DataFrame, max_bytes: int) -> DataFrame:
    return wrap_collected(reject_oversize(responses_to_records(responses), max_bytes))
