"""Compaction of the small files that frequent writes leave in a table's past date partitions."""

import time
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, regexp_extract

from catchment.errors import SettingError
from catchment.session import in_parallel
from catchment.sinks.folders import ROLL_BYTES
from catchment.sinks.publishing import move_files
from catchment.sinks.warehouse import TableStorage
from catchment.storage.folders import Folder


class PartitionCompactor:
    """Compacts a Parquet or ORC table partitioned by a single date column, without changing any records.

    Each partition is compacted into a staging directory, along with a manifest of its input files. Two renames
    then swap in the compacted directory, and any files written concurrently are moved back. Every step is
    idempotent, and each run first completes any interrupted swaps. Readers do not see the partition between
    the two renames. Nothing is deleted: replaced files remain in the table's `_compaction` directory.
    """

    def __init__(self, spark: SparkSession, table: str, file_bytes: int = ROLL_BYTES):
        self.spark = spark
        self.table = table
        self.file_bytes = file_bytes
        storage = TableStorage.of(spark, table)
        dtypes = dict(spark.table(table).dtypes)
        if storage.format not in ("parquet", "orc") or [
            dtypes[name] for name in storage.partition_by
        ] != ["date"]:
            raise SettingError(
                f"{table} is no Parquet or ORC table that is partitioned by one date"
            )
        self._format, (self._day,) = storage.format, storage.partition_by
        self._schema = spark.table(table).drop(self._day).schema
        self._folder = Folder(spark, storage.location)

    def files(self) -> DataFrame:
        """Return the data file count (`files`) and total size (`stored_bytes`) for each `day`."""
        return (
            self._listing()
            .groupBy("day")
            .agg(count("*").alias("files"), F.sum("length").alias("stored_bytes"))
        )

    def run(self, as_of: date) -> list[date]:
        """Compact partitions before `as_of` that have more files than their size requires, and return their dates."""
        for compaction_id in (self._folder / "_compaction/open").names("*=*/[0-9]*"):
            self._swap(compaction_id)
        has_new_files = bool_or(~col("path").rlike("/merged-[^/]*$"))
        by_day = self._listing().filter(col("day") < as_of).groupBy("day")
        stats_df = by_day.agg(
            count("*").alias("files"),
            F.sum("length").alias("size"),
            has_new_files.alias("changed"),
        )
        eligible = stats_df.filter(
            col("changed") & (col("files") > ceil(col("size") / self.file_bytes))
        ).collect()
        try:
            in_parallel(
                self.spark,
                [partial(self._compact, row.day, row.size) for row in eligible],
            )
        finally:
            self.spark.catalog.refreshTable(self.table)
        return sorted(row.day for row in eligible)

    def _listing(self) -> DataFrame:
        day = regexp_extract("path", "=([^/]*)/[^/]*$", 1).try_cast("date")
        return (
            self.spark.read.format("binaryFile")
            .load(self._folder.path)
            .select("path", "length", day.alias("day"))
        )

    def _compact(self, day: date, size_bytes: int) -> None:
        partition = f"{self._day}={day.isoformat()}"
        compaction_id = f"{partition}/{time.time_ns()}"
        (self._folder / "_compaction/open").write_once(
            compaction_id, partial(self._merge, self._folder / partition, size_bytes)
        )
        self._swap(compaction_id)

    def _merge(self, partition_dir: Folder, size_bytes: int, staging_path: str) -> None:
        df = self._read(partition_dir)
        staging_dir = Folder(self.spark, staging_path).create()
        staging_dir.put(
            "inputs",
            "\n".join(
                unquote(file.rpartition("/")[2]) for file in df.inputFiles()
            ).encode(),
        )
        merged_dir = self._write(df, staging_dir / "first", size_bytes)
        # Small files are mostly overhead, so their total size can greatly overestimate the output file count.
        while (len(merged_dir.names("part-*")) - 1) * self.file_bytes // 2 >= (
            size_bytes := merged_dir.size("part-*")
        ):
            merged_dir = self._write(
                self._read(merged_dir), staging_dir / f"again-{size_bytes}", size_bytes
            )
        move_files(
            merged_dir,
            staging_dir / "merged",
            {name: f"merged-{name}" for name in merged_dir.names("part-*")},
        )

    def _swap(self, compaction_id: str) -> None:
        staging_dir = self._folder / f"_compaction/open/{compaction_id}"
        partition_dir = self._folder / compaction_id.partition("/")[0]
        merged_dir = staging_dir / "merged"
        backup_dir = staging_dir / "replaced"
        if not backup_dir.exists():
            partition_dir.move_to(backup_dir)
        if not partition_dir.exists():
            merged_dir.move_to(partition_dir)
        input_files = set(staging_dir.get("inputs").decode().split("\n"))
        # If a concurrent write recreated the partition just before the rename, the merged directory is nested in it.
        for folder in (merged_dir, partition_dir / "merged", backup_dir):
            move_files(
                folder,
                partition_dir,
                {
                    file: file
                    for file in folder.names("[!_.]*")
                    if file not in input_files
                },
            )
        staging_dir.move_to(self._folder / f"_compaction/done/{compaction_id}")

    def _read(self, folder: Folder) -> DataFrame:
        return (
            self.spark.read.format(self._format).schema(self._schema).load(folder.path)
        )

    def _write(self, df: DataFrame, target: Folder, size_bytes: int) -> Folder:
        df.coalesce(max(1, round(size_bytes / self.file_bytes))).write.format(
            self._format
        ).save(target.path)
        return target
