"""Sinks for tables in the Spark session catalog."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from catchment.functions.columns import quoted
from catchment.functions.times import to_utc_date
from catchment.operators.transforms import Stage
from catchment.sinks.base import Sink
from catchment.sinks.publishing import publish_files
from catchment.sinks.rendering import (
    COLLECTION_FIELDS,
    validate_separator,
    collection_json,
    collection_rows,
    escaped_collection_text,
    map_to_target,
)
from catchment.storage.folders import Folder

# Tables in these formats are plain directories, so staged files can be moved directly into them.
_FOLDER_FORMATS = ("parquet", "orc", "json", "text", "csv")

_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_VERBATIM_TEXT_OPTIONS = {**_NO_TRIM_OPTIONS, "emptyValue": ""}


class TableStorage(NamedTuple):
    """Storage metadata for a catalog table."""

    format: str
    location: str
    partition_by: list[str]
    options: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "TableStorage":
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        layout = metadata.get("partition_columns", []), metadata.get(
            "storage_properties", {}
        )
        return cls(metadata.get("provider", "").lower(), metadata["location"], *layout)


class Warehouse:
    """A catalog database, created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")

    @classmethod
    def inside(cls, folder: Folder) -> "Warehouse":
        """Return a job-specific database stored under `folder` and named using a hash of its path."""
        name = f"catchment_{sha256(folder.path.encode()).hexdigest()[:16]}"
        return cls(folder.spark, name, (folder / "warehouse").path)

    def qualified(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"

    def create_table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Create the table if it does not exist, preserving any data files from a previous session."""
        table = self.qualified(name)
        if self.spark.catalog.tableExists(table):
            return
        location = (
            Folder(
                self.spark, self.spark.catalog.getDatabase(self.database).locationUri
            )
            / name
        )
        has_data = location.exists()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        options_sql = ", ".join(
            f"{_sql_string_literal(key)} {_sql_string_literal(value)}"
            for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {file_format} "
            f"{f'OPTIONS ({options_sql})' if options else ''} {partition_clause} "
            f"LOCATION {_sql_string_literal(location.create().path)}"
        )
        if has_data and partition_by:
            self.spark.catalog.recoverPartitions(table)

    def table(
        self,
        name: str,
        schema: str,
        transform: Stage | None = None,
        partition_by: Sequence[str] = (),
        files_by: str | None = None,
    ) -> "TableSink":
        """Return a sink for the table `name`, creating the table with `schema` if it does not exist."""
        self.create_table(name, schema, partition_by)
        return TableSink(self.spark, self.qualified(name), transform, files_by)

    def collection_table(self, name: str) -> "TableSink":
        """Return a sink for the five-column collection table, partitioned by collection date."""
        schema = (
            "collect_time timestamp, collect_ip string, eqpt_ip string, expmatch boolean, message string, "
            "collect_day date"
        )

        def transform(records: DataFrame) -> DataFrame:
            return collection_rows(records).withColumn(
                "collect_day", to_utc_date("collect_time")
            )

        return self.table(name, schema, transform, ["collect_day"])

    def json_table(self, name: str) -> "TableSink":
        """Return a sink for a single-column text table with the five collection fields as one JSON object per line."""
        self.create_table(name, "line string", file_format="text")
        return TableSink(self.spark, self.qualified(name), collection_json)

    def delimited_table(self, name: str, separator: str = "|") -> "TableSink":
        """Return a sink for a delimited table of the five collection fields, with the message as a JSON string."""
        validate_separator(separator)
        schema = ", ".join(f"{field} string" for field in COLLECTION_FIELDS)
        self.create_table(
            name,
            schema,
            file_format="csv",
            sep=separator,
            quote="",
            **_VERBATIM_TEXT_OPTIONS,
        )
        return TableSink(
            self.spark,
            self.qualified(name),
            partial(escaped_collection_text, separator=separator),
        )

    def mapped_table(
        self, name: str, mapping: Mapping[str, str], separator: str | None = None
    ) -> "TableSink":
        """Return a sink that maps fields to columns in table order, preferring the envelope over the payload.

        A missing table is created with the mapped columns as strings. It is stored as Parquet, or as quoted CSV
        if `separator` is set.
        """
        storage_options = (
            {
                "file_format": "csv",
                "sep": separator,
                "multiLine": "true",
                **_NO_TRIM_OPTIONS,
            }
            if separator
            else {}
        )
        target_columns = dict.fromkeys(mapping.values())
        self.create_table(
            name,
            ", ".join(f"{quoted(column)} string" for column in target_columns),
            **storage_options,
        )
        columns = self.spark.table(self.qualified(name)).columns
        return TableSink(
            self.spark,
            self.qualified(name),
            lambda records: map_to_target(records, mapping, columns, "envelope"),
        )


class TableSink(Sink):
    """Appends to a catalog table, matching columns by name.

    Writes to plain file-based tables are exactly-once. Other tables use their own writer and are
    at-least-once: a delivery can be duplicated if the job stops between the append and its commit marker.
    If `files_by` is set, each file contains only one value of that column.
    """

    kind = "table"

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        transform: Stage | None = None,
        files_by: str | None = None,
    ):
        self.spark = spark
        self.table = table
        self.files_by = files_by
        self.shape = transform or (lambda records: records)
        self.schema = spark.table(table).schema
        self.storage = TableStorage.of(spark, table)

    def write(self, records: DataFrame, delivery: str) -> None:
        df = self.shape(records).select(
            *(col(quoted(field.name)).cast(field.dataType) for field in self.schema)
        )
        file_format, location, partition_by, options = self.storage
        folder = Folder(self.spark, location)
        if file_format not in _FOLDER_FORMATS:
            folder.do_once(
                f"_deliveries/{delivery}", lambda: df.write.insertInto(self.table)
            )
            return
        group_cols = {"file_group": md5(quoted(self.files_by))} if self.files_by else {}
        writer = df.withColumns(group_cols).write.format(file_format).options(**options)
        save = writer.partitionBy(*partition_by, *group_cols).save
        if partitions := publish_files(
            folder, delivery, save, len(partition_by), grouped=bool(group_cols)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(map(_partition_sql, partitions))}"
            )
        self.spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)


def _partition_sql(path: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_sql_string_literal(value)}' for name, value in pairs)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
