"""A common interface for listing and reading files stored in a table or a directory tree."""

import os
import re
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index

from catchment.functions.text import BYTE_CHARSET, matches
from catchment.operators.expand import flat_map_rows
from catchment.operators.joins import lookup_join
from catchment.session import create_local_df
from catchment.sources.connections import FileRoot
from catchment.sources.file_stores import FileEntry, FileStore, create_file_store
from catchment.storage.folders import Folder, materialize

BLOCK_BYTES = 32 * 1024 * 1024
WALK_ENTRIES = 20_000

# Number of leading bytes used as a fingerprint to identify a log file after a rename.
HEAD_BYTES = 1024
ROTATION_NUMBER = r"\.[0-9]+$"

_FILE_SYSTEM = "^[^/:]+:(//[^/]*)?"
_LISTING = "file_path string, file_size bigint, modified_at timestamp"
_BLOCK = "modified_at timestamp, block_start bigint, block_bytes binary"


def name_matches(pattern: str, path: Column | str = "file_path") -> Column:
    """Return whether the regex matches anywhere in the path's base name."""
    return matches(substring_index(path, "/", -1), pattern)


class FileSet(ABC):
    """Interface for listing and reading files. `ranges_df` has file_path, from_offset and to_offset columns."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return file_path, file_size and modified_at for every file."""

    def log_listing(self) -> DataFrame:
        """Return the `listing`. If the root is a single log, include its rotated files even if the log is missing."""
        return self.listing()

    @abstractmethod
    def contents(self, ranges_df: DataFrame, pattern: str) -> DataFrame:
        """Add modified_at and the full file_bytes to `ranges_df`. All requested file names must match `pattern`."""

    @abstractmethod
    def byte_blocks(
        self, ranges_df: DataFrame, pattern: str, alignment: int
    ) -> DataFrame:
        """Read each byte range as blocks (block_start, block_bytes), split at multiples of `alignment` bytes."""

    @abstractmethod
    def line_blocks(
        self, ranges_df: DataFrame, pattern: str, max_line_bytes: int, rewind: bool
    ) -> DataFrame:
        """Read each byte range as line-aligned blocks, adding modified_at, block_start and block_bytes.

        With `rewind`, a range that starts mid-line is extended back to the start of that line,
        or until the line is known to exceed `max_line_bytes`.
        """

    @abstractmethod
    def ends(self, paths_df: DataFrame, max_line_bytes: int) -> DataFrame:
        """List the given files with their leading bytes (`head`) and the bytes after their last newline (`rest`).

        `rest` is capped at `max_line_bytes + 1` bytes.
        """


@dataclass(frozen=True)
class FileTable(FileSet):
    """Files stored as rows of file_path, modified_at and file_bytes."""

    rows: DataFrame

    def under(self, path: str) -> "FileTable":
        """Filter to the file at `path`, or the files at any depth under it."""
        is_under_path = col("file_path").startswith(f"{path.rstrip('/')}/")
        return FileTable(self.rows.filter(is_under_path | (col("file_path") == path)))

    def listing(self) -> DataFrame:
        return self.rows.selectExpr(
            "file_path", "bigint(length(file_bytes)) AS file_size", "modified_at"
        )

    def contents(self, ranges_df: DataFrame, pattern: str) -> DataFrame:
        return lookup_join(
            self.rows.filter(name_matches(pattern)), ranges_df, ["file_path"], "inner"
        )

    def byte_blocks(
        self, ranges_df: DataFrame, pattern: str, alignment: int
    ) -> DataFrame:
        return self.line_blocks(ranges_df, pattern, 0, rewind=False)

    def line_blocks(
        self, ranges_df: DataFrame, pattern: str, max_line_bytes: int, rewind: bool
    ) -> DataFrame:
        start_sql = (
            f"from_offset - length({_partial_line_before_sql('from_offset', max_line_bytes)})"
            if rewind
            else "from_offset"
        )
        contents_df = self.contents(ranges_df.drop("head"), pattern).withColumn(
            "block_start", expr(start_sql)
        )
        block_sql = (
            "substring(file_bytes, int(block_start) + 1, int(to_offset - block_start))"
        )
        return contents_df.selectExpr(
            "* EXCEPT (file_bytes)", f"{block_sql} AS block_bytes"
        )

    def ends(self, paths_df: DataFrame, max_line_bytes: int) -> DataFrame:
        return self.contents(paths_df, "").selectExpr(
            "file_path",
            "bigint(length(file_bytes)) AS file_size",
            "modified_at",
            f"substring(file_bytes, 1, {HEAD_BYTES}) AS head",
            f"{_partial_line_before_sql('file_size', max_line_bytes)} AS rest",
        )


class FolderTree(FileSet):
    """The files at any depth under a root: a mounted directory, or an HDFS, FTP, SFTP or object store URI.

    Executors list the files and fetch only the requested ranges, in blocks of `block_bytes`, so neither
    the file count nor the size of a log is limited by a single node. A root without a scheme resolves
    against the cluster's default file system. Files deleted between listing and reading are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: FileRoot | str | os.PathLike,
        block_bytes: int = BLOCK_BYTES,
    ):
        root = root if isinstance(root, FileRoot) else FileRoot(os.fspath(root))
        if not re.match(_FILE_SYSTEM, root.address):
            root = replace(root, address=Folder(spark, root.address or "/").qualified)
        self.spark = spark
        self.block_bytes = block_bytes
        self.store = create_file_store(root)
        self.path = re.sub(_FILE_SYSTEM, "", root.address) or "/"

    def listing(self) -> DataFrame:
        return self._listing(_require_entry)

    def log_listing(self) -> DataFrame:
        return self._listing(_resolve_folder_or_log)

    def _listing(self, top: Callable[[FileStore, str], list[FileEntry]]) -> DataFrame:
        """List files in rounds. Each task walks a limited number of entries and defers unvisited directories."""
        pending_df = create_local_df(self.spark, [(self.path,)], "file_path string")
        listing_dfs = []
        while not (listing_dfs and pending_df.isEmpty()):
            roots_df = (
                self._on_all_cores(pending_df, "file_path")
                if listing_dfs
                else pending_df
            )
            walk_fn = partial(
                _walk,
                self.store,
                WALK_ENTRIES,
                type(self.store).entries if listing_dfs else top,
            )
            listing_dfs.append(
                materialize(flat_map_rows(roots_df, walk_fn, ["file_path"], _LISTING))
            )
            pending_df = listing_dfs[-1].filter("file_size IS NULL").select("file_path")
        return reduce(DataFrame.union, listing_dfs).filter("file_size IS NOT NULL")

    def contents(self, ranges_df: DataFrame, pattern: str) -> DataFrame:
        full_ranges_df = ranges_df.selectExpr("*", "0L AS _start", "to_offset AS _end")
        return (
            self._read(full_ranges_df, _read_bytes)
            .drop("block_start")
            .withColumnRenamed("block_bytes", "file_bytes")
        )

    def byte_blocks(
        self, ranges_df: DataFrame, pattern: str, alignment: int
    ) -> DataFrame:
        return self._read(
            _split_byte_ranges(
                ranges_df, max(1, self.block_bytes // alignment) * alignment
            ),
            _read_bytes,
        )

    def line_blocks(
        self, ranges_df: DataFrame, pattern: str, max_line_bytes: int, rewind: bool
    ) -> DataFrame:
        """Read line-aligned blocks, using the `head` column, if present, to locate files rotated since listing."""
        extra_columns = {
            "_floor": "0L" if rewind else "from_offset",
            "_size": "to_offset",
            "_head": "head" if "head" in ranges_df.columns else "X''",
        }
        splits_df = _split_byte_ranges(ranges_df, self.block_bytes).withColumns(
            {name: expr(sql) for name, sql in extra_columns.items()}
        )
        return self._read(
            splits_df.drop("head"),
            partial(_read_lines, reach=max_line_bytes + 1),
            *extra_columns,
        )

    def ends(self, paths_df: DataFrame, max_line_bytes: int) -> DataFrame:
        read_fn = partial(_read_head_and_tail, self.store, max_line_bytes + 1)
        output_schema = f"{_LISTING}, head binary, rest binary"
        return flat_map_rows(
            self._on_all_cores(paths_df, "file_path"),
            read_fn,
            ["file_path"],
            output_schema,
            batch_rows=64,
        )

    def _read(
        self, splits_df: DataFrame, read_fn: Callable, *extra_columns: str
    ) -> DataFrame:
        repartitioned_df = self._on_all_cores(
            splits_df, "file_path", "_start"
        ).withColumn("_path", col("file_path"))
        return flat_map_rows(
            repartitioned_df,
            partial(read_fn, self.store),
            ["_path", "_start", "_end", *extra_columns],
            _BLOCK,
            batch_rows=8,
        )

    def _on_all_cores(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition across all cores. Rows are small but costly to process, so avoid coalescing by size."""
        return df.repartition(self.spark.sparkContext.defaultParallelism, *columns)


def _partial_line_before_sql(offset: str, max_line_bytes: int) -> str:
    """Build SQL for the `file_bytes` between the preceding newline and `offset`, capped at `max_line_bytes + 1`."""
    lookback_sql = f"least({offset}, {max_line_bytes + 1})"
    preceding_text_sql = f"decode(substring(file_bytes, int({offset} - {lookback_sql}) + 1, int({lookback_sql})), '{BYTE_CHARSET}')"
    return rf"encode(substring_index({preceding_text_sql}, '\n', -1), '{BYTE_CHARSET}')"


def _split_byte_ranges(ranges_df: DataFrame, size: int) -> DataFrame:
    starts_df = ranges_df.selectExpr(
        "*", f"explode(sequence(from_offset, to_offset - 1, {size})) AS _start"
    )
    return starts_df.selectExpr("*", f"least(_start + {size}, to_offset) AS _end")


def _require_entry(store: FileStore, path: str) -> list[FileEntry]:
    if not (entry := store.entry(path)):
        raise FileNotFoundError(path)
    return [entry]


def _resolve_folder_or_log(store: FileStore, path: str) -> list[FileEntry]:
    entry = store.entry(path)
    return [entry] if entry and entry.size is None else _list_log_files(store, path)


def _list_log_files(store: FileStore, path: str) -> list[FileEntry]:
    base_path = re.sub(ROTATION_NUMBER, "", path)
    siblings = store.entries(os.path.dirname(path))
    return [
        file for file in siblings if re.sub(ROTATION_NUMBER, "", file.path) == base_path
    ]


def _walk(
    store: FileStore,
    allowance: int,
    top: Callable[[FileStore, str], list[FileEntry]],
    path: str,
) -> Iterator[FileEntry]:
    """Yield files breadth-first, starting from the entries returned by `top(store, path)`.

    Once the entry budget `allowance` is exhausted, yield the unvisited directories and stop.
    """
    entries, pending_dirs = top(store, path), deque()
    while True:
        yield from (entry for entry in entries if entry.size is not None)
        pending_dirs.extend(entry for entry in entries if entry.size is None)
        if not pending_dirs or allowance <= 0:
            break
        entries = store.entries(pending_dirs.popleft().path)
        allowance -= len(entries) + 1
    yield from pending_dirs


def _read_bytes(store: FileStore, path: str, start: int, end: int) -> Iterator[tuple]:
    with suppress(FileNotFoundError):
        yield _stat_file(store, path).modified_at, start, store.read(
            path, start, end - start
        )


def _read_lines(
    store: FileStore,
    path: str,
    start: int,
    end: int,
    floor: int,
    size: int,
    head: bytes,
    reach: int,
) -> Iterator[tuple]:
    """Read the lines that end between `start` and `end`. The first may begin earlier, but not before `floor`."""
    with suppress(FileNotFoundError):
        file = (
            _locate_rotated_file(store, path, head, size)
            if head
            else _stat_file(store, path)
        )
        content = store.read(file.path, start, end - start)
        if end < size:
            content = content[: content.rfind(b"\n") + 1]
        line_prefix = (
            _read_partial_line_before(
                store, file.path, start, max(floor, start - reach)
            )
            if content
            else b""
        )
        yield file.modified_at, start - len(line_prefix), line_prefix + content


def _read_head_and_tail(store: FileStore, reach: int, path: str) -> Iterator[tuple]:
    with suppress(FileNotFoundError):
        file = _stat_file(store, path)
        head = store.read(path, 0, min(file.size, HEAD_BYTES))
        yield *file, head, _read_partial_line_before(
            store, path, file.size, max(0, file.size - reach)
        )


def _read_partial_line_before(
    store: FileStore, path: str, end: int, min_offset: int
) -> bytes:
    """Read the bytes between the preceding newline and `end`, scanning back no further than `min_offset`."""
    partial_line, buffer_size = b"", 4096
    while end > min_offset:
        size = min(buffer_size, end - min_offset)
        _, newline, chunk = store.read(path, end - size, size).rpartition(b"\n")
        end = end - len(chunk)
        partial_line = chunk + partial_line
        buffer_size = buffer_size * 8
        if newline or not chunk:
            break
    return partial_line


def _stat_file(store: FileStore, path: str) -> FileEntry:
    if not (file := store.entry(path)) or file.size is None:
        raise FileNotFoundError(path)
    return file


def _locate_rotated_file(
    store: FileStore, path: str, head: bytes, size: int
) -> FileEntry:
    """Find the file that starts with `head` and has at least `size` bytes, trying `path` before its rotated files."""

    def iter_candidates() -> Iterator[FileEntry | None]:
        yield store.entry(path)
        yield from _list_log_files(store, path)

    for file in iter_candidates():
        if (
            file
            and (file.size or 0) >= size
            and store.read(file.path, 0, len(head)) == head
        ):
            return file
    raise FileNotFoundError(path)
