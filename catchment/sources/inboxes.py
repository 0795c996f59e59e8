"""Partition landed datagrams by job so that each job avoids a full scan."""

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catchment.sinks.folders import FolderSink
from catchment.sources.landing import SCHEMAS, Landing, escape_glob
from catchment.storage.folders import Folder


@dataclass(frozen=True)
class Inboxes:
    """Stores `socket_messages` partitioned by the CRC32 checksum of the job name.

    Job names are arbitrary strings, whereas a number is path-safe and fast to sort.
    Jobs whose checksums collide share a partition.
    """

    folder: Folder

    def fill(self, landing: Landing) -> None:
        """Partition the messages landed since the last call, in a single scan."""
        sink = FolderSink(
            self.folder,
            lambda df: df.withColumn("inbox", F.crc32("job_name")),
            ["inbox"],
        )
        for messages_df, load in landing.loads(
            "socket_messages", self.folder / "_sorted"
        ):
            sink.write(messages_df, load)

    def stream(self, job_name: str, batch_bytes: int) -> DataFrame:
        partition_dir = (self.folder / f"inbox={crc32(job_name.encode())}").create()
        reader = self.folder.spark.readStream.schema(SCHEMAS["socket_messages"])
        reader = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        )
        return reader.parquet(escape_glob(partition_dir.path)).filter(
            col("job_name") == job_name
        )
