"""Directories on the cluster's shared file system.

Writes go to a temporary path and are then renamed into place, so readers never see partial output
and existing data is never overwritten.
"""

import tempfile
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from catchment.errors import SettingError
from catchment.session import cached, estimate_input_bytes, is_small

CACHE_BYTES_PER_CORE = 256 * 1024 * 1024

# Observed metrics arrive via Spark's listener bus, which drops events under load. Recompute them after this timeout.
OBSERVATION_SECONDS = 10

_scratch_tables: ContextVar[list | None] = ContextVar("scratch_tables", default=None)


class Folder:
    """A path on any Hadoop file system that supports atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._file_system.getUri().getScheme()

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The unescaped path, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if the folder does not exist."""
        depth = pattern.count("/") + 1
        jvm = self.spark._jvm
        if not (statuses := self._file_system.globStatus((self / pattern)._location)):
            return []
        # Join the paths in the JVM to avoid several Py4J calls per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files matching a glob. Intended for a small number of files."""
        return sum(
            status.getLen()
            for status in self._file_system.globStatus((self / pattern)._location) or []
        )

    def move_to(self, target: "Folder") -> None:
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> "Folder":
        """Return the subfolder `name`, creating it atomically with `write_fn(path)` if it does not exist."""
        target = self / name
        if not target.exists():
            staging_dir = self / f"_attempts/{uuid4().hex}"
            write_fn(staging_dir.path)
            staging_dir.move_to(target)
        return target

    def put(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        temp_file = self / f"_{name}"
        with closing(self._file_system.create(temp_file._location, False)) as stream:
            stream.write(content)
        temp_file.move_to(self / name)

    def get(self, name: str) -> bytes:
        """Read the contents of a small file."""
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def do_once(self, name: str, action: Callable[[], None]) -> None:
        """Run `action` and then create the marker subfolder `name`. Do nothing if the marker already exists."""
        marker = self / name
        if not marker.exists():
            action()
            marker.create()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise SettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="catchment-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def job_folder(spark: SparkSession, name: str, work_dir: str | None = None) -> Folder:
    """Return the folder for a job's output and state: `work_dir` if given (to resume), else a new shared folder."""
    return (
        Folder(spark, work_dir)
        if work_dir
        else get_shared_folder(spark) / f"catchment/{name}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing a scratch table to shared storage, which survives executor loss."""
    scratch_dir = job_folder(rows.sparkSession, "scratch")
    rows.write.mode("errorifexists").parquet(scratch_dir.path)
    if (scratch_dirs := _scratch_tables.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def own_scratch() -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` wrote inside the block.

    Without this cleanup, a long-running job would leak scratch tables on every batch.
    """
    scratch_dirs: list[Folder] = []
    token = _scratch_tables.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir._file_system.delete(scratch_dir._location, True)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse in the block: cached if the input fits the cache limit, otherwise materialized."""
    if _exceeds_cache_limit(rows):
        yield materialize(rows)
    else:
        with cached(rows) as cached_df:
            yield cached_df


@contextmanager
def held_with_totals(
    rows: DataFrame, *totals: Column
) -> Iterator[tuple[DataFrame, list]]:
    """Like `held`, but also yield the `totals` aggregates, computed in the pass that caches or writes the rows."""
    if _exceeds_cache_limit(rows):
        observation = Observation()
        written_df = materialize(rows.observe(observation, *totals))
        yield written_df, list(
            observation.get.values()
            if _wait_for_observation(observation)
            else written_df.agg(*totals).first()
        )
    else:
        with cached(rows) as cached_df:
            yield cached_df, list(cached_df.agg(*totals).first())


def _exceeds_cache_limit(rows: DataFrame) -> bool:
    return (
        estimate_input_bytes(rows)
        > rows.sparkSession.sparkContext.defaultParallelism * CACHE_BYTES_PER_CORE
    )


def _wait_for_observation(observation: Observation) -> bool:
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return True
        time.sleep(0.01)
    return False


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless the input is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)
