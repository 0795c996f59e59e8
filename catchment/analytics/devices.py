"""Reports on the devices that send logs. They take raw records with `origin`, `received_at` and `message`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ifnull, isnull, lead, percentile_approx

from catchment.functions.text import extract_host
from catchment.functions.times import (
    HOUR_SECONDS,
    floor_time,
    to_utc_date,
    whole_seconds_between,
)
from catchment.operators.joins import lookup_join
from catchment.operators.transforms import add_device_details, get_latest_devices
from catchment.storage.folders import materialize_if_large

STATUS_COUNT_COLUMNS = {
    "socket": "message_count",
    "flow": "packet_count",
    "snmp": "pdu_count",
}
STATUS_SCHEMA = (
    "eqpt_ip string, message_count bigint, packet_count bigint, pdu_count bigint, first_seen timestamp, "
    "last_seen timestamp, last_source string"
)

# The highest syslog priority: facility 23, severity 7.
_MAX_PRIORITY = 191


def coverage(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Every address that sends or is listed, as 'active', 'silent' (only listed) or 'unlisted'."""
    heard = records.selectExpr("origin AS eqpt_ip", "received_at")
    listed = get_latest_devices(devices).select("eqpt_ip", "list_entries", "eqpt_name")
    senders = heard.groupBy("eqpt_ip").agg(
        expr("count(*) AS messages"), expr("max(received_at) AS last_seen")
    )
    return (
        senders.join(listed, "eqpt_ip", "full")
        .filter("eqpt_ip <> ''")
        .selectExpr(
            "eqpt_ip",
            "if(messages IS NULL, 'silent', if(list_entries IS NULL, 'unlisted', 'active')) AS status",
            "ifnull(messages, 0) AS messages",
            "last_seen",
            "ifnull(list_entries, 0) AS list_entries",
            "eqpt_name",
        )
    )


def find_inactivity_gaps(
    records: DataFrame, longer_than_seconds: int = 6 * HOUR_SECONDS
) -> DataFrame:
    """The long pauses of each sender, including one still `ongoing` at the latest time in `records`.

    No such pause fits inside a time slot of that length, so only the first and last message of each
    slot matter. That leaves a few rows per sender and day, however much it sends.
    """
    slots = materialize_if_large(
        records.groupBy(
            col("origin").alias("eqpt_ip"),
            floor_time("received_at", longer_than_seconds).alias("slot"),
        ).agg(
            expr("min(received_at) AS first_at"),
            expr("max(received_at) AS silent_from"),
        )
    )
    latest = slots.agg(F.max("silent_from")).scalar()
    resumed = lead("first_at").over(Window.partitionBy("eqpt_ip").orderBy("slot"))
    pauses = slots.filter("eqpt_ip <> ''").withColumn("resumed", resumed)
    pauses = pauses.withColumn("silent_to", ifnull("resumed", latest))
    is_long = f"unix_micros(silent_to) - unix_micros(silent_from) > {longer_than_seconds * 1_000_000}L"
    return pauses.filter(is_long).select(
        "eqpt_ip",
        "silent_from",
        "silent_to",
        whole_seconds_between("silent_from", "silent_to").alias("silent_seconds"),
        isnull("resumed").alias("ongoing"),
    )


def count_severity_by_vendor(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Tagged log lines counted per day, vendor, device type and syslog severity, -1 without a priority.

    Lines are counted per sender first, so the device list is joined to the counts and not to the lines.
    """
    priority = r"try_cast(regexp_extract(message, r'\A<(\d{1,3})>') AS int)"
    severity = expr(f"if({priority} <= {_MAX_PRIORITY}, {priority} & 7, -1)")
    per_sender = lines.groupBy(
        to_utc_date("received_at").alias("collect_day"),
        col("origin").alias("eqpt_ip"),
        severity.alias("severity"),
    ).agg(expr("count(*) AS line_count"), expr("count_if(expmatch) AS tagged"))
    described = add_device_details(per_sender, devices, ["vendor", "dev_type"]).fillna(
        "unknown", ["vendor", "dev_type"]
    )
    return described.groupBy("collect_day", "vendor", "dev_type", "severity").agg(
        expr("sum(line_count) AS line_count"),
        expr("sum(tagged) AS tagged"),
        expr("count_if(eqpt_ip <> '') AS senders"),
    )


def find_noisy_senders(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The senders with at least `min_share` of a day's messages.

    Partial counts shrink a flood to one row per task, so the exact answer costs no more than a sketch.
    """
    counts = materialize_if_large(
        records.filter("origin <> ''")
        .groupBy(
            to_utc_date("received_at").alias("collect_day"),
            col("origin").alias("eqpt_ip"),
        )
        .agg(expr("count(*) AS messages"))
    )
    totals = counts.groupBy("collect_day").agg(expr("sum(messages) AS day_total"))
    return lookup_join(counts, totals, ["collect_day"]).filter(
        f"messages / day_total >= {min_share}D"
    )


def compute_size_quantiles(
    records: DataFrame, percents: Sequence[int] = (50, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Per job, the exact count and maximum of message sizes, and percentiles within a rank of 1/accuracy."""
    sizes = records.filter("message IS NOT NULL").selectExpr(
        "job_name", "bigint(octet_length(message)) AS size"
    )
    quantiles = percentile_approx(
        "size", [percent / 100 for percent in percents], accuracy
    )
    totals = sizes.groupBy("job_name").agg(
        expr("count(*) AS messages"),
        expr("max(size) AS max_bytes"),
        quantiles.alias("q"),
    )
    return totals.selectExpr(
        "* EXCEPT (q)",
        *(f"q[{n}] AS p{percent}_bytes" for n, percent in enumerate(percents)),
    )


def to_status_rows(rows: DataFrame, address: str, source: str) -> DataFrame:
    """Each row of one of the `STATUS_COUNTS` sources as a status of its own, ready for `merge_status`."""
    seen = rows.withColumn("eqpt_ip", extract_host(address)).filter("eqpt_ip <> ''")
    return seen.selectExpr(
        "eqpt_ip",
        *(
            f"{int(name == source)}L AS {count}"
            for name, count in STATUS_COUNT_COLUMNS.items()
        ),
        "received_at AS first_seen",
        "received_at AS last_seen",
        f"'{source}' AS last_source",
    )


def merge_status(statuses: DataFrame) -> DataFrame:
    """One status per device. Of several sources at the last moment, the alphabetically first is named."""
    sources = f"array{tuple(sorted(STATUS_COUNT_COLUMNS, reverse=True))}"
    # Time and source are packed into one number, which keeps the aggregation in a hash table.
    latest = f"max(unix_micros(last_seen) * 4 + array_position({sources}, last_source))"
    return statuses.groupBy("eqpt_ip").agg(
        *(expr(f"sum({count}) AS {count}") for count in STATUS_COUNT_COLUMNS.values()),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr(f"element_at({sources}, int({latest} & 3)) AS last_source"),
    )
