"""Tests that all file stores list and read files consistently, using fake clients backed by a local directory."""

import ftplib
import os
import time
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from catchment.errors import SettingError
from catchment.sources.connections import FileRoot, KerberosCredentials
from catchment.sources.file_sets import _require_entry, _read_lines, _walk
from catchment.sources.file_stores import create_file_store


def format_mtime(path):
    return time.strftime("%Y%m%d%H%M%S", time.gmtime(os.path.getmtime(path)))


class FakeFtpClient:
    def voidcmd(self, command):
        return (
            f"213 {format_mtime(command[5:])}" if command.startswith("MDTM") else "200"
        )

    def voidresp(self):
        return "226"

    def size(self, path):
        if not os.path.isfile(path):
            raise ftplib.error_perm("550")
        return os.path.getsize(path)

    def cwd(self, path):
        if not os.path.isdir(path):
            raise ftplib.error_perm("550")
        self.folder = path

    def mlsd(self, directory):
        yield ".", {"type": "cdir"}
        for path in Path(directory).iterdir():
            entry_type = "dir" if path.is_dir() else "file"
            yield path.name, {
                "type": entry_type,
                "size": str(path.stat().st_size),
                "modify": format_mtime(path),
            }

    def transfercmd(self, command, rest):
        self.size(command[5:])
        connection = nullcontext()
        stream = open(command[5:], "rb")
        stream.seek(rest)
        connection.makefile = lambda _: stream
        return connection


class FakeBasicFtpClient(FakeFtpClient):
    def mlsd(self, directory):
        raise ftplib.error_perm("500")

    def nlst(self, _):
        return [".", "..", *os.listdir(self.folder)]


class FakeSftpClient:
    open, stat = staticmethod(open), staticmethod(os.stat)

    def listdir_attr(self, directory):
        for entry in os.scandir(directory):
            attributes = {
                name: getattr(entry.stat(), name)
                for name in ("st_mode", "st_size", "st_mtime")
            }
            yield SimpleNamespace(filename=entry.name, **attributes)


@pytest.mark.parametrize(
    "system, client",
    [
        ("file://", None),
        ("ftp://h", FakeFtpClient()),
        ("ftp://h", FakeBasicFtpClient()),
        ("sftp://h", FakeSftpClient()),
    ],
)
def test_stores_list_hidden_and_empty_files_and_read_from_offset(
    tmp_path, system, client
):
    contents = {
        "a.log": b"one\ntwo\nthree\n",
        "_old/.b.log": b"b",
        "_old/deep/empty.log": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, 86_400))
    store = create_file_store(FileRoot(f"{system}{tmp_path}", "ann"))
    store._client = client
    entries = _walk(store, 99, _require_entry, str(tmp_path))
    listing = [
        (entry.path, entry.size, entry.modified_at.timestamp()) for entry in entries
    ]
    assert sorted(listing) == sorted(
        (f"{tmp_path}/{name}", len(content), 86_400)
        for name, content in contents.items()
    )
    ((_, start_offset, block),) = _read_lines(
        store, f"{tmp_path}/a.log", 6, 14, floor=0, size=14, head=b"one", reach=99
    )
    assert (start_offset, block) == (4, b"two\nthree\n")
    assert (
        store.entry(f"{tmp_path}/gone") is None
        and store.entries(f"{tmp_path}/gone") == []
    )
    with pytest.raises(FileNotFoundError):
        store.read(f"{tmp_path}/gone", 0, 1)


def test_credentials_are_configured_separately_from_url():
    # These are dummy credentials.
    assert "pw" not in repr(FileRoot("ftp://files.example/logs", "ann", "pw"))
    hdfs = FileRoot(
        "hdfs://name.example/logs",
        kerberos=KerberosCredentials("ann", "EXAMPLE", "/ann.keytab", "nn"),
    )
    assert (
        hdfs.hadoop_settings()["dfs.namenode.kerberos.principal"] == "nn/_HOST@EXAMPLE"
    )
    for url in ("ftp://files.example/logs", "ftp://ann:pw@files.example/logs"):
        with pytest.raises(SettingError):
            FileRoot(url)
