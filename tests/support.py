"""Test helpers for reading sample tables without Spark, building small tables and comparing results."""

import codecs
import inspect
import io
import math
import tarfile
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.cli import discover_builtin_jobs
from catchment.sources.landing import SCHEMAS

JOBS = discover_builtin_jobs()
RESUMABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if "work_dir" in inspect.signature(job).parameters
]

# Publicly known example key used to encrypt the sample files.
EXAMPLE_KEY = "0123456789abcdef"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Exclude the four information separators, which str.isspace accepts but Unicode does not define as whitespace.
SPACES = "".join(filter(str.isspace, map(chr, range(0x3001)))).replace(
    "\x1c\x1d\x1e\x1f", ""
)

codecs.register_error("each_byte", lambda error: ("\ufffd", error.start + 1))


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def is_non_blank(text: str | None) -> bool:
    return bool(text and text.strip(SPACES))


def decode_or_none(content: bytes | None, encoding: str = "utf-8") -> str | None:
    try:
        return None if content is None else content.decode(encoding)
    except UnicodeDecodeError:
        return None


def make_landed_file_rows(files: Mapping[str, bytes]) -> list[dict]:
    """Build `landed_files` rows from a mapping of file paths to contents."""
    return [
        {"file_path": path, "modified_at": NOON, "file_bytes": content}
        for path, content in files.items()
    ]


def make_tar_gz(members: Iterable[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


class SampleData:
    """Exposes the tables in a landing area as Python rows and DuckDB views."""

    def __init__(self, path: Path):
        self.path = str(path)

    def rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        ]

    def saves(self, job_name: str) -> dict[str, SimpleNamespace]:
        commits = sorted(
            self.rows("offset_ledger"), key=lambda commit: commit.commit_id
        )
        return {
            commit.resource_name: commit
            for commit in commits
            if commit.job_name == job_name
        }

    def offsets(self, job_name: str) -> Counter:
        return Counter(
            {
                resource_name: commit.read_offset
                for resource_name, commit in self.saves(job_name).items()
            }
        )

    def sql(self, query: str) -> pa.Table:
        connection = duckdb.connect()
        for table in Path(self.path).glob("*.parquet"):
            parquet_glob = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        return pa.table(connection.sql(query))

    def add(self, table: str, rows: Iterable[Mapping]) -> "SampleData":
        """Append rows to the table as a new Parquet file. Missing columns are set to null."""
        table_dir = Path(self.path) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_landed_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet"
        )
        return self


class SampleJobRunner:
    """Runs built-in jobs on sample data, reusing each job's work directory across runs."""

    def __init__(self, spark: SparkSession, data: SampleData, root: Path):
        self.spark = spark
        self.data = data
        self.root = root
        self.first = cache(self.run)

    def run(self, job_name: str) -> pa.Table:
        job_kwargs = (
            {"work_dir": str(self.root / job_name)}
            if job_name in RESUMABLE_JOBS
            else {}
        )
        return JOBS[job_name](self.spark, self.data.path, **job_kwargs).toArrow()


def _to_landed_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_landed_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows using the landing table's schema."""
    return spark.createDataFrame(_to_landed_arrow_table(table, rows))


def plain(value):
    """Normalize a value to a hashable form that can be compared across engines."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, Mapping):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def rows_of(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        plain(row)
        for row in (table.to_pylist() if isinstance(table, pa.Table) else table)
    ]


def collect_sorted_column(result: DataFrame, column_name: str) -> list:
    """Collect a column's values in ascending order, with nulls first."""
    return [
        value for (value,) in rows_of(result.select(column_name).orderBy(column_name))
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(rows_of(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        previews = [repr(sorted(rows, key=repr)[:2])[:600] for rows in (extra, missing)]
        raise AssertionError(
            f"{len(extra)} unexpected rows: {previews[0]}\n{len(missing)} missing rows: {previews[1]}"
        )
