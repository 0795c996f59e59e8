"""Reports over the run log (`run_reports`). Duplicate reports are always counted once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from catchment.functions.times import hour_key
from catchment.operators.joins import lookup_join
from catchment.session import in_parallel
from catchment.storage.folders import Folder, materialize_if_large
from catchment.storage.seen import SeenRangeStore
from catchment.storage.state_table import StateTable

# Status codes used to report a run's outcome to operations.
STATUS_CODES = {"success": 4, "failure": 5}


def deduplicate_reports(reports: DataFrame, kind: str | None = None) -> DataFrame:
    filtered = reports.filter(col("report_kind") == kind) if kind else reports
    return filtered.dropDuplicates(["report_id"])


def aggregate_hourly_output(reports: DataFrame) -> DataFrame:
    """Sum the records delivered per job, sink type and UTC hour."""
    sent_counts = deduplicate_reports(reports, "counts").selectExpr(
        "job_name", "reported_at", "inline(sender_cnts)"
    )
    return (
        sent_counts.filter("sink_type IS NOT NULL AND sent > 0")
        .groupBy("job_name", "sink_type", hour_key("reported_at").alias("hour_key"))
        .agg(F.sum("sent").alias("records_out"))
    )


def summarize_run_status(reports: DataFrame) -> DataFrame:
    """Return each run's time span, log entry and warning counts, last warning, last outcome and status code."""
    is_warning = "report_kind = 'log' AND is_warning"
    sort_key = "struct(reported_at, report_id)"
    status_cases = " ".join(
        f"WHEN '{outcome}' THEN {code}" for outcome, code in STATUS_CODES.items()
    )
    runs = deduplicate_reports(reports.filter("instance_id IS NOT NULL")).groupBy(
        "job_name", "instance_id"
    )
    return runs.agg(
        expr("min(reported_at) AS first_at"),
        expr("max(reported_at) AS last_at"),
        expr("count_if(report_kind = 'log') AS log_entries"),
        expr(f"count_if({is_warning}) AS warnings"),
        expr(
            f"max_by(log_text, {sort_key}) FILTER (WHERE {is_warning}) AS last_warning"
        ),
        expr(
            f"max_by(outcome, {sort_key}) FILTER (WHERE report_kind = 'close') AS outcome"
        ),
    ).withColumn("status", expr(f"CASE outcome {status_cases} END"))


def reconcile_deliveries(reports: DataFrame, sender_types: DataFrame) -> DataFrame:
    """Reconcile records read against records sent, per run and sink type.

    `sender_types` maps each job_name to the list of its configured sender `types`. Every sender should
    receive every record, so two senders of the same type should send twice the read count in total.
    """
    run_key = ["job_name", "instance_id"]
    counts = materialize_if_large(
        deduplicate_reports(reports.filter("instance_id IS NOT NULL"), "counts").select(
            *run_key, "reader_cnt", "sender_cnts"
        )
    )
    read_totals = counts.groupBy(*run_key).agg(
        expr("ifnull(sum(reader_cnt), 0) AS records_read")
    )
    configured_senders = lookup_join(
        read_totals, sender_types, ["job_name"]
    ).selectExpr(*run_key, "explode(types) AS sink_type", "1 AS senders")
    sent_totals = (
        counts.selectExpr(*run_key, "inline(sender_cnts)")
        .unionByName(configured_senders, allowMissingColumns=True)
        .filter("sink_type IS NOT NULL")
        .groupBy(*run_key, "sink_type")
        .agg(
            expr("int(count(senders)) AS senders"),
            expr("ifnull(sum(sent), 0) AS records_sent"),
        )
    )
    verdict = """CASE WHEN senders = 0 THEN 'unconfigured' WHEN shortfall > 0 THEN 'short'
        WHEN shortfall = 0 THEN 'even' ELSE 'surplus' END"""
    return lookup_join(sent_totals, read_totals, run_key).selectExpr(
        *run_key,
        "sink_type",
        "senders",
        "records_read",
        "records_sent",
        "records_read * senders - records_sent AS shortfall",
        f"{verdict} AS verdict",
    )


class RunTotals:
    """Running totals per job, merged from the count reports of all hosts.

    Processed report IDs are stored alongside the totals, so a report redelivered in a later batch is
    never double-counted. An interrupted batch must be retried before any other batch is merged.
    """

    def __init__(self, folder: Folder):
        schema = "job_name string, measure string, name string, total bigint, last_at timestamp"
        self._table = StateTable(folder, schema, self._combine)
        self._taken = SeenRangeStore(folder / "reports", "report_id bigint")

    def merge(self, reports: DataFrame, batch_id: str) -> None:
        new_reports = self._taken.unseen(
            reports.filter("report_kind = 'counts'"), batch_id
        )
        measures = """concat(
            array(('reader' AS measure, '' AS name, reader_cnt AS total),
                  ('parser' AS measure, '' AS name, parser_cnt AS total),
                  ('host' AS measure, service_host AS name, 0L AS total)),
            transform(ifnull(sender_cnts, array()),
                      s -> ('sender' AS measure, s.sink_type AS name, s.sent AS total)))"""
        increments = new_reports.selectExpr(
            "job_name", f"inline({measures})", "reported_at AS last_at"
        )
        merge_totals = partial(
            self._table.merge, increments.filter("name IS NOT NULL"), batch_id
        )
        in_parallel(
            reports.sparkSession,
            [merge_totals, partial(self._taken.add, reports, batch_id)],
        )

    def read(self) -> DataFrame:
        sender_total = "if(measure = 'sender', concat(name, '=', total), NULL)"
        return (
            self._table.read()
            .groupBy("job_name")
            .agg(
                expr("sum(if(measure = 'reader', total, 0)) AS reader_total"),
                expr("sum(if(measure = 'parser', total, 0)) AS parser_total"),
                expr(f"sort_array(collect_list({sender_total})) AS sender_totals"),
                expr(
                    "sort_array(collect_list(if(measure = 'host', name, NULL))) AS hosts"
                ),
                expr("max(last_at) AS last_reported_at"),
            )
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("job_name", "measure", "name").agg(
            expr("ifnull(sum(total), 0) AS total"), expr("max(last_at) AS last_at")
        )
