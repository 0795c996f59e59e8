"""Exactly-once file publishing: a delivery's files are staged and committed before moving to their final paths."""

import re
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem

from catchment.session import create_local_df
from catchment.storage.folders import Folder

# Renaming up to this many files on the driver is faster than starting a Spark job.
MAX_DRIVER_MOVE_FILES = 100

_GROUP_PATTERN = re.compile(r"[^/=]+=([^/]*)/part-")


def publish(
    folder: Folder,
    delivery: str,
    write: Callable[[str], None],
    depth: int = 0,
    place: Callable[[str], str] = str,
) -> None:
    """Publish the output of `write(path)` to `folder`, as a `delivery=<id>` subdirectory of each partition.

    This takes one rename per partition, regardless of file count. A retry skips the committed write and
    completes any pending moves. `depth` is the number of partition levels, and `place` maps each relative
    partition path to its final path.
    """
    if not depth:
        folder.write_once(f"delivery={delivery}", write)
        return
    staging_dir = folder.write_once(f"_deliveries/{delivery}", write)
    for partition in _list_partitions(staging_dir, depth):
        (staging_dir / partition).move_to(
            folder / f"{place(partition)}/delivery={delivery}"
        )


def publish_files(
    folder: Folder,
    delivery: str,
    write: Callable[[str], None],
    depth: int = 0,
    grouped: bool = False,
) -> list[str]:
    """Like `publish`, but move files directly into their partition directories, as catalog tables require.

    If `grouped`, files are staged with an extra partition level whose value becomes part of the file name.
    Returns the relative partition paths.
    """
    staging_dir = folder.write_once(f"_deliveries/{delivery}", write)
    paths = staging_dir.names("*/" * (depth + grouped) + "part-*")
    move_files(
        staging_dir,
        folder,
        {
            path: _GROUP_PATTERN.sub(r"part-\1-", path) if grouped else path
            for path in paths
        },
    )
    return _list_partitions(staging_dir, depth) if depth else []


def move_files(source: Folder, target: Folder, moves: Mapping[str, str]) -> None:
    """Move files given a mapping of old to new relative paths. Large sets are moved on executors where possible."""
    if len(moves) > MAX_DRIVER_MOVE_FILES:
        moves = _move_on_executors(source, target, moves)
    for old_path, new_path in moves.items():
        (source / old_path).move_to(target / new_path)


def _move_on_executors(
    source: Folder, target: Folder, moves: Mapping[str, str]
) -> dict[str, str]:
    """Move files on executors and return any moves skipped because Arrow has no client for the file system."""
    uris = source.address, target.address

    def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            (fs, source_root), (_, target_root) = map(FileSystem.from_uri, uris)
        except (OSError, pa.ArrowInvalid):
            yield from batches
            return
        for move in (move for batch in batches for move in batch.to_pylist()):
            source_path = f"{source_root}/{move['old']}"
            target_path = f"{target_root}/{move['new']}"
            if fs.get_file_info(source_path).is_file:
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(source_path, target_path)

    moves_df = create_local_df(source.spark, moves.items(), "old string, new string")
    return dict(moves_df.mapInArrow(apply_moves, moves_df.schema).collect())


def _list_partitions(staging_dir: Folder, depth: int) -> list[str]:
    return staging_dir.names("/".join(["*=*"] * depth))
