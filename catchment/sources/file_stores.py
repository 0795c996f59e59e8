"""A minimal interface for listing directories and reading byte ranges across storage backends.

Stores are serialized to tasks without a connection. Each task opens its own on first use.
"""

import ftplib
import posixpath
import stat
from abc import ABC, abstractmethod
from contextlib import suppress
from datetime import UTC, datetime
from functools import cached_property
from importlib import import_module
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs

from catchment.sources.connections import FileRoot

TIMEOUT_SECONDS = 120


class FileEntry(NamedTuple):
    """Metadata for a file or directory. `size` is None for directories."""

    path: str
    size: int | None = None
    modified_at: datetime | None = None


class FileStore(ABC):
    """A client for the server or file system that hosts `root`."""

    def __init__(self, root: FileRoot):
        self.root = root
        self.address = urlsplit(root.address)

    @abstractmethod
    def entry(self, path: str) -> FileEntry | None:
        """Return the entry at `path`, or None if it does not exist."""

    @abstractmethod
    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory non-recursively. Return an empty list if it does not exist."""

    @abstractmethod
    def read(self, path: str, start: int, size: int) -> bytes:
        """Read up to `size` bytes from offset `start`. Raise `FileNotFoundError` if the file does not exist."""


class ArrowStore(FileStore):
    """A file store for mounted directories, HDFS (via Hadoop's libhdfs) and object stores supported by Arrow."""

    @cached_property
    def _files(self) -> fs.FileSystem:
        if hadoop_conf := self.root.hadoop_settings():
            return fs.HadoopFileSystem(
                self.address.hostname or "default",
                self.address.port or 0,
                extra_conf=hadoop_conf,
            )
        return fs.FileSystem.from_uri(
            f"{self.address.scheme.replace('s3a', 's3')}://{self.address.netloc}/"
        )[0]

    @cached_property
    def _bucket(self) -> str:
        """The bucket prefix, which Arrow expects as part of object store paths."""
        return self.address.netloc if self._files.type_name in ("s3", "gcs") else ""

    def entry(self, path: str) -> FileEntry | None:
        return self._entry_of(self._files.get_file_info(self._bucket + path))

    def entries(self, directory: str) -> list[FileEntry]:
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._bucket + directory, allow_not_found=True)
        )
        return [entry for info in file_infos if (entry := self._entry_of(info))]

    def read(self, path: str, start: int, size: int) -> bytes:
        with self._files.open_input_file(self._bucket + path) as file:
            return file.read_at(size, start) if start < file.size() else b""

    def _entry_of(self, info: fs.FileInfo) -> FileEntry | None:
        path = info.path.removeprefix(self._bucket)
        if info.is_file:
            return FileEntry(path, info.size, info.mtime)
        return FileEntry(path) if info.type == fs.FileType.Directory else None


class FtpStore(FileStore):
    """An FTP file store. The server must support the RFC 3659 extensions SIZE, MDTM and REST."""

    @cached_property
    def _client(self) -> ftplib.FTP:
        client = ftplib.FTP(timeout=TIMEOUT_SECONDS)
        client.connect(self.address.hostname, self.address.port or ftplib.FTP_PORT)
        client.login(self.root.user, self.root.password or "")
        return client

    def entry(self, path: str) -> FileEntry | None:
        self._client.voidcmd("TYPE I")
        with suppress(ftplib.error_perm):
            return FileEntry(
                path,
                self._client.size(path),
                _parse_ftp_time(self._client.voidcmd(f"MDTM {path}")[4:]),
            )
        with suppress(ftplib.error_perm):
            self._client.cwd(path)
            return FileEntry(path)
        return None

    def entries(self, directory: str) -> list[FileEntry]:
        if not self.entry(directory):
            return []
        try:
            listing = [
                (posixpath.join(directory, name), facts)
                for name, facts in self._client.mlsd(directory)
            ]
        except ftplib.error_perm:
            return self._entries_by_name(directory)
        subdirs = [FileEntry(path) for path, facts in listing if facts["type"] == "dir"]
        files = [(path, facts) for path, facts in listing if facts["type"] == "file"]
        return subdirs + [
            FileEntry(path, int(facts["size"]), _parse_ftp_time(facts["modify"]))
            for path, facts in files
        ]

    def read(self, path: str, start: int, size: int) -> bytes:
        self._client.voidcmd("TYPE I")
        try:
            connection = self._client.transfercmd(f"RETR {path}", rest=start)
        except ftplib.error_perm as error:
            if self.entry(path):
                raise
            raise FileNotFoundError(path) from error
        with connection, connection.makefile("rb") as stream:
            content = stream.read(size)
        try:
            self._client.voidresp()
        except ftplib.error_temp:
            # Servers report an aborted transfer if we close before EOF. Ignore it if all requested bytes arrived.
            if len(content) < size:
                raise
        return content

    def _entries_by_name(self, directory: str) -> list[FileEntry]:
        """List a directory with NLST, as a fallback for servers that do not support MLSD."""
        self._client.cwd(directory)
        names = sorted(set(self._client.nlst("-a")) - {".", ".."})
        return [
            entry
            for name in names
            if (entry := self.entry(posixpath.join(directory, name)))
        ]


class SftpStore(FileStore):
    """An SFTP file store. Executors must have `paramiko` installed and the server in their known hosts."""

    @cached_property
    def _client(self):
        self._session = import_module("paramiko").SSHClient()
        self._session.load_system_host_keys()
        host = self.address.hostname
        port = self.address.port or 22
        self._session.connect(
            host, port, self.root.user, self.root.password, timeout=TIMEOUT_SECONDS
        )
        return self._session.open_sftp()

    def entry(self, path: str) -> FileEntry | None:
        with suppress(FileNotFoundError):
            return self._entry_of(path, self._client.stat(path))
        return None

    def entries(self, directory: str) -> list[FileEntry]:
        with suppress(FileNotFoundError):
            attrs_by_path = {
                posixpath.join(directory, attrs.filename): attrs
                for attrs in self._client.listdir_attr(directory)
            }
            return [
                entry
                for path, attrs in attrs_by_path.items()
                if (entry := self._entry_of(path, attrs))
            ]
        return []

    def read(self, path: str, start: int, size: int) -> bytes:
        with self._client.open(path, "rb") as file:
            file.seek(start)
            return file.read(size)

    def _entry_of(self, path: str, attrs) -> FileEntry | None:
        if stat.S_ISLNK(attrs.st_mode):
            return self.entry(path)
        if stat.S_ISREG(attrs.st_mode):
            return FileEntry(
                path, attrs.st_size, datetime.fromtimestamp(attrs.st_mtime, UTC)
            )
        return FileEntry(path) if stat.S_ISDIR(attrs.st_mode) else None


def create_file_store(root: FileRoot) -> FileStore:
    """Create the file store for `root`, whose address must include a URI scheme."""
    return {"ftp": FtpStore, "sftp": SftpStore}.get(
        urlsplit(root.address).scheme, ArrowStore
    )(root)


def _parse_ftp_time(text: str) -> datetime:
    return datetime.strptime(text[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
