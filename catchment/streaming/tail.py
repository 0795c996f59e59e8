"""Tailing log files as they grow and rotate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catchment.operators.transforms import Stage
from catchment.plans.job import Job
from catchment.sinks.folders import FolderSink
from catchment.sources.file_sets import FileSet
from catchment.sources.files import LOG_NAME_PATTERN
from catchment.sources.followed_logs import FollowedLogs
from catchment.storage.folders import Folder

TAILED_LINES_SCHEMA = "file_path string, start_offset bigint, to_offset bigint, line_bytes binary, is_whole boolean"


class TailJob(Job):
    """A job that appends every line from `FollowedLogs` to a folder as raw bytes, exactly once.

    Each trigger lists the files, compares them with the offset ledger and reads the new data. Offsets are stored
    in the ledger rather than in the streaming checkpoint, so the number of files is not limited by the driver.
    """

    def __init__(
        self,
        folder: Folder,
        files: FileSet,
        pattern: str = LOG_NAME_PATTERN,
        stages: Sequence[Stage] = (),
    ):
        self.output = FolderSink(folder / "lines")
        super().__init__(
            "tail",
            folder,
            FollowedLogs(files, pattern, encoding=None),
            [self.output],
            stages,
        )

    def lines(self) -> DataFrame:
        """Return the lines ingested so far. `to_offset` is the file size at the time the line was discovered."""
        return self.output.read(TAILED_LINES_SCHEMA)
