"""Tests for delivering streaming micro-batches to jobs and sinks."""

from zlib import crc32

import pytest

from catchment.operators.framing import frame_datagrams
from catchment.plans.job import Job
from catchment.sinks.base import Counts
from catchment.sinks.folders import FolderSink
from catchment.sources.base import Feed
from catchment.sources.inboxes import Inboxes
from catchment.sources.landing import DEFAULT_BATCH_BYTES, Landing
from catchment.storage import folders
from tests.support import collect_sorted_column


def test_jobs_sharing_an_inbox_receive_only_their_own_messages(spark, area, folder):
    job_names = ["plumless", "buckeroo", "a/b=*é"]
    assert crc32(job_names[0].encode()) == crc32(job_names[1].encode())
    area.add(
        "socket_messages",
        [
            {"msg_id": n, "job_name": job_name}
            for n, job_name in enumerate([*job_names, None])
        ],
    )
    inboxes = Inboxes(folder / "inboxes")
    inboxes.fill(Landing(spark, area.path))
    for n, job_name in enumerate(job_names):
        sink = FolderSink(folder / f"{n}/out")
        Job(
            job_name,
            folder / str(n),
            Feed(inboxes.stream(job_name, DEFAULT_BATCH_BYTES)),
            [sink],
            [],
        ).run()
        assert collect_sorted_column(sink.read("msg_id bigint"), "msg_id") == [n]


def test_batch_using_all_cores_writes_one_file_per_day_partition(spark, folder):
    n_days = spark.sparkContext.defaultParallelism
    input_dir = folder / "in"
    sink = FolderSink(folder / "out", None, ["day"])
    df = spark.range(0, 10_000 * n_days, 1, n_days).selectExpr(
        "id", "id DIV 10000 AS day", "md5(string(id)) AS message"
    )
    df.write.parquet(input_dir.path, compression="none")
    Job(
        "j",
        folder,
        Feed(spark.readStream.schema(df.schema).parquet(input_dir.path)),
        [sink],
    ).run()
    assert len(sink.read("id bigint, day bigint").inputFiles()) == n_days


@pytest.mark.parametrize(
    "bodies, counts", [(["a", " ", None, "b"], Counts(4, 2, 2)), ([], Counts())]
)
def test_counts_are_correct_when_batch_is_too_large_to_cache(
    spark, area, folder, monkeypatch, bodies, counts
):
    monkeypatch.setattr(folders, "CACHE_BYTES_PER_CORE", -1)
    area.add("socket_messages", [{"body": body} for body in bodies])
    feed = Feed(frame_datagrams(Landing(spark, area.path).stream("socket_messages")))
    sink = FolderSink(folder / "out")
    assert Job("j", folder, feed, [sink]).run() == counts
    assert sink.read("message string").count() == counts.delivered
