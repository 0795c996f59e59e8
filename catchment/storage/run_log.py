"""The run log, which records each run's counts, warnings and final status using the `run_reports` schema."""

import logging
import re
import secrets
import socket
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from io import BytesIO
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from catchment.session import to_arrow_table, create_local_df
from catchment.sources.landing import SCHEMAS
from catchment.storage.folders import Folder

FLUSH_SECONDS = 60

_SCHEMA = SCHEMAS["run_reports"]
_DETAIL_COLUMNS = (
    "reader_cnt",
    "parser_cnt",
    "sender_cnts",
    "is_warning",
    "log_text",
    "outcome",
)
_logger = logging.getLogger("catchment")


class RunLog:
    """Buffers a job's run reports and appends them to a table at most once a minute and when a run closes."""

    def __init__(self, folder: Folder, job: str):
        self.folder = folder
        self.job = job
        self._instance = uuid4().hex
        self._pending: list[tuple] = []
        self._flushed_at = time.monotonic()

    def counts(
        self, read_count: int, parsed_count: int, sent_counts: Sequence[tuple[str, int]]
    ) -> None:
        self._add(
            "counts",
            reader_cnt=read_count,
            parser_cnt=parsed_count,
            sender_cnts=list(sent_counts),
        )

    def warn(self, message: str) -> None:
        _logger.warning("%s: %s", self.job, message)
        self._add("log", is_warning=True, log_text=message)

    def warn_each(self, messages: DataFrame) -> None:
        """Append one warning per row of a single-column DataFrame, without collecting it to the driver."""
        template_df = create_local_df(
            messages.sparkSession, [self._report("log", is_warning=True)], _SCHEMA
        )
        reports = messages.toDF("text").withColumn(
            "report", template_df.selectExpr("struct(*)").scalar()
        )
        overrides = {
            "report_id": xxhash64("report_id", monotonically_increasing_id()),
            "log_text": col("text"),
        }
        reports.select("report.*", "text").withColumns(overrides).drop(
            "text"
        ).write.mode("append").parquet(self.folder.path)

    def close(self, outcome: str) -> None:
        """End the run as 'success', 'failure' or 'stopped'. Later reports belong to a new run."""
        self._add("close", outcome=outcome)
        self._flush()
        self._instance = uuid4().hex

    @contextmanager
    def closing(self, outcome: str) -> Iterator[None]:
        """Close the run on exit with `outcome`, or with 'failure' on an error and 'stopped' on an interrupt."""
        try:
            yield
        except Exception as error:
            outcome = "failure"
            self.warn(_summarize_error(error))
            raise
        except KeyboardInterrupt:
            outcome = "stopped"
            raise
        finally:
            self.close(outcome)

    def read(self) -> DataFrame:
        return self.read_all(self.folder.spark, [self.folder.create().path])

    @staticmethod
    def read_all(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(_SCHEMA).parquet(*paths)

    def _report(self, kind: str, **details) -> tuple:
        header = (
            secrets.randbits(63),
            self.job,
            self._instance,
            socket.gethostname(),
            datetime.now(UTC),
            kind,
        )
        return (*header, *map(details.get, _DETAIL_COLUMNS))

    def _add(self, kind: str, **details) -> None:
        self._pending.append(self._report(kind, **details))
        if time.monotonic() - self._flushed_at > FLUSH_SECONDS:
            self._flush()

    def _flush(self) -> None:
        """Write the few buffered reports without a Spark job, so that cluster failures can still be logged."""
        if self._pending:
            buffer = BytesIO()
            pq.write_table(to_arrow_table(self._pending, _SCHEMA), buffer)
            self.folder.put(f"part-{uuid4().hex}.parquet", buffer.getvalue())
        self._pending, self._flushed_at = [], time.monotonic()


def _summarize_error(error: Exception) -> str:
    """Return an error's first line, preferring the batch error that a streaming query embeds in its message."""
    message = f"{type(error).__name__}: {error}"
    cause_match = re.search(r"\n([\w.]+(?:Error|Exception): .*)", message)
    return cause_match[1] if cause_match else message.splitlines()[0]
