"""Landing zone: Parquet tables of raw data written by listeners, pollers and exports."""

import re
import time
from collections.abc import Iterator
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from catchment.session import create_local_df
from catchment.storage.folders import Folder

_CELLS = "array<struct<col_name: string, col_value: string, is_key: boolean, updated: boolean>>"

SCHEMAS = {
    "socket_messages": (
        "msg_id bigint, job_name string, collect_ip string, peer string, received_at timestamp, body string"
    ),
    "topic_messages": "topic string, partition_no int, msg_offset bigint, produced_at timestamp, payload binary",
    "flow_packets": "packet_id bigint, exporter string, received_at timestamp, payload binary",
    "snmp_pdus": (
        "pdu_id bigint, pdu_kind string, agent string, community string, snmp_version string, "
        "received_at timestamp, "
        "varbinds array<struct<oid: string, asn_type: string, num_value: bigint, bytes_value: binary>>"
    ),
    "binlog_entries": (
        "db_host string, log_file string, log_offset bigint, executed_at timestamp, entry_type string, "
        "db_name string, tbl_name string, event_code int, "
        f"row_changes array<struct<before_cols: {_CELLS}, after_cols: {_CELLS}>>"
    ),
    "landed_files": "file_path string, modified_at timestamp, file_bytes binary",
    "pages": "page_id bigint, url string, html string",
    "source_rows": (
        "row_id bigint, tbl_name string, account string, phone string, eqpt_ip string, amount string, "
        "attempts string, happened_at string, remark string"
    ),
    "store_entries": (
        "entry_key string, container string, entry_type string, text_value string, "
        "members array<struct<field_name: string, item: string, score: double>>"
    ),
    "offset_ledger": (
        "commit_id bigint, job_name string, resource_name string, read_offset bigint, last_key bigint, "
        "saved_at timestamp"
    ),
    "run_reports": (
        "report_id bigint, job_name string, instance_id string, service_host string, reported_at timestamp, "
        "report_kind string, reader_cnt bigint, parser_cnt bigint, "
        "sender_cnts array<struct<sink_type: string, sent: bigint>>, is_warning boolean, log_text string, "
        "outcome string"
    ),
    "devices": (
        "entry_no bigint, eqpt_ip string, vendor string, dev_type string, product string, eqpt_name string, "
        "eqpt_device_type string"
    ),
    "job_configs": "job_name string, config_json string",
    "pull_configs": "job_name string, config_json string",
    "file_snapshots": "file_path string, pass_no int, modified_at timestamp, file_bytes binary",
}

# Approximate micro-batch size, in bytes on disk, when a stream processes a backlog.
DEFAULT_BATCH_BYTES = 256 * 1024**3


class Landing:
    """A directory of tables, each stored as a Parquet file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, table_name: str) -> DataFrame:
        """Read a full table, using its declared schema if it is listed in `SCHEMAS`."""
        reader = (
            self.spark.read.schema(SCHEMAS[table_name])
            if table_name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.data_dir}/{table_name}.parquet")

    def loads(
        self, table_name: str, job_folder: Folder
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield (DataFrame, load ID) pairs for the table's files that a batch job has not processed yet.

        A load is committed when the caller advances the iterator. An interrupted load is replayed first, with
        the same files and ID. Unlike micro-batches, loads are plain scans that support predicate pushdown.
        """
        manifests = job_folder / f"loads/{table_name}"
        last_load_ids = manifests.names("[0-9]*")[-1:]
        for load_id in last_load_ids:
            if not (manifests / f"finished/{load_id}").exists():
                yield self._files_of(
                    table_name, manifests.get(load_id).decode().splitlines()
                ), load_id
                (manifests / f"finished/{load_id}").create()
        table_df = self.read(table_name)
        files = table_df.inputFiles()
        if last_load_ids:
            processed_files_df = self.spark.read.text(
                f"{escape_glob(manifests.path)}/[0-9]*"
            )
            current_files_df = create_local_df(self.spark, zip(files), "value string")
            files = (
                current_files_df.join(processed_files_df, "value", "left_anti")
                .toArrow()["value"]
                .to_pylist()
            )
        if files:
            load_id = f"{time.time_ns()}.{uuid4().hex}"
            manifests.put(load_id, "\n".join(files).encode())
            yield (
                self._files_of(table_name, files) if last_load_ids else table_df
            ), load_id
            (manifests / f"finished/{load_id}").create()

    def _files_of(self, table_name: str, file_uris: list[str]) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[table_name]).option(
            "basePath", self.data_dir
        )
        return reader.parquet(*(escape_glob(unquote(uri)) for uri in file_uris))

    def stream(
        self, table_name: str, batch_bytes: int | None = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Read a table as a file stream. If `batch_bytes` is None, each micro-batch reads all pending files."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # A file stream requires a plain path to be a directory, but a glob can also match a single file.
        return reader.parquet(f"{escape_glob(self.data_dir)}/{{{table_name}.parquet}}")


def escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
