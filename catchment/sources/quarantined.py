"""Replay a job's quarantine so that records rejected by a faulty rule can still be delivered."""

from collections.abc import Collection

from pyspark.sql.functions import col

from catchment.sources.base import Feed
from catchment.sources.landing import DEFAULT_BATCH_BYTES, escape_glob
from catchment.storage.folders import Folder


def build_quarantine_feed(
    quarantine: Folder,
    schema: str,
    reasons: Collection[str],
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Feed:
    """Build a feed of the records quarantined for any of `reasons`, with only the columns in `schema`.

    The quarantine is not modified, and its job may keep appending to it. A job reading this feed processes each
    record once and writes repeat failures to its own quarantine. Changing `reasons` requires a new job folder.

    Records retain their envelope and masking, so the stages should not wrap or mask
    them again. Labels and the key prefix are not stored and must be supplied again.
    """
    reader = quarantine.spark.readStream.schema(
        f"{schema}, error string, delivery string"
    )
    quarantined_df = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        escape_glob(quarantine.create().path)
    )
    return Feed(
        quarantined_df.filter(col("error").isin(list(reasons))).drop(
            "error", "delivery"
        )
    )
