"""Extract files from gzip-compressed tar archives."""

import gzip
import io
import re
import tarfile
import zlib
from collections.abc import Iterator

BROKEN_ARCHIVE = "broken_archive"
MAX_BUFFERED_BYTES = 256 * 1024 * 1024


class CorruptArchiveError(Exception):
    """An archive cannot be fully extracted."""


def unpack_validated(
    content: bytes, member_pattern: str
) -> Iterator[tuple[str, bytes]]:
    """Like `unpack`, but raise on a corrupt archive before yielding any member.

    Members are buffered in memory until the whole archive has been read. If their total size exceeds
    `MAX_BUFFERED_BYTES`, the archive is unpacked a second time instead.
    """
    members, total_bytes = [], 0
    for member in unpack(content, member_pattern):
        total_bytes += len(member[1])
        if total_bytes <= MAX_BUFFERED_BYTES:
            members.append(member)
    return (
        iter(members)
        if total_bytes <= MAX_BUFFERED_BYTES
        else unpack(content, member_pattern)
    )


def unpack(content: bytes, member_pattern: str) -> Iterator[tuple[str, bytes]]:
    """Yield (name, content) for each non-empty file whose name matches, keeping the first of any duplicate names."""
    seen_names = set()
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
            with tarfile.open(
                fileobj=stream, mode="r|", encoding="utf-8", errors="replace"
            ) as archive:
                for entry in archive:
                    is_match = (
                        entry.isfile()
                        and entry.size
                        and re.search(member_pattern, entry.name)
                    )
                    if is_match and entry.name not in seen_names:
                        seen_names.add(entry.name)
                        yield entry.name, archive.extractfile(entry).read()
            # Drain the stream, since gzip only verifies the checksum at EOF.
            while stream.read(io.DEFAULT_BUFFER_SIZE):
                pass
    except (tarfile.TarError, zlib.error, EOFError, OSError, ValueError) as error:
        raise CorruptArchiveError from error
