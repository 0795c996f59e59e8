"""Helpers for running a function on each micro-batch with an available-now or processing-time trigger."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchment.session import session_settings
from catchment.storage.folders import Folder

_POLL_SECONDS = 10

# Without Hadoop's native library, the default checkpoint file manager spawns several processes per local rename.
_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Use RocksDB on a cluster so that state, such as deduplication keys, is not limited by executor heap size.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: Folder,
    handler: Callable[[DataFrame, str], None],
    interval: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` every `interval` seconds or, if None, on the currently available data.

    The handler receives each batch and a unique ID. A batch replayed after a restart has the same rows and ID.
    IDs are otherwise never reused, even under a new checkpoint, so they can serve as idempotency keys.
    """
    stream_name = _stream_name(checkpoint)
    progress_dir = checkpoint / "progress"
    last_started_epoch_id = _get_last_batch_id(progress_dir / "offsets")

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id == last_started_epoch_id:
            # Force evaluation: `handler` may skip a replayed batch, but state is only saved when a batch is computed.
            batch_df.write.format("noop").mode("append").save()
        handler(batch_df, f"{stream_name}.{epoch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{int(interval * 1000)} milliseconds"}
    )
    with session_settings(
        stream_df.sparkSession, _stream_defaults(checkpoint), override=False
    ):
        return writer.trigger(**trigger).start(
            outputMode=output_mode, checkpointLocation=progress_dir.path
        )


def has_open_batch(checkpoint: Folder) -> bool:
    """Return whether the checkpoint has an uncommitted batch that will be replayed on restart."""
    return _get_last_batch_id(checkpoint / "progress/offsets") != _get_last_batch_id(
        checkpoint / "progress/commits"
    )


def iter_late_row_counts(query: StreamingQuery) -> Iterator[int]:
    """Poll a query until it terminates, yielding each batch's count of rows dropped by the watermark, if any."""
    last_reported_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and progress.batchId > last_reported_id:
                last_reported_id = progress.batchId
                yield dropped_count


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, so that Spark's trigger can schedule polling of a pull-based source."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def _stream_defaults(checkpoint: Folder) -> dict[str, str]:
    """Return the default streaming settings for local or cluster mode."""
    spark = checkpoint.spark
    defaults = dict(_LOCAL_CHECKPOINTS) if checkpoint.scheme == "file" else {}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= _STATE_ON_DISK
    return defaults


def _get_last_batch_id(log: Folder) -> int | None:
    """Return the highest batch ID in a checkpoint log, or None. That batch is replayed only if it was not committed."""
    return max((int(name) for name in log.names() if name.isdigit()), default=None)


def _stream_name(checkpoint: Folder) -> str:
    name_dir = checkpoint / "name"
    name = next(iter(name_dir.names()), uuid4().hex)
    (name_dir / name).create()
    return name
