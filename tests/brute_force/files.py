"""Expected results of the file jobs."""

import gzip
import io
import re
import tarfile
import zipfile
import zlib
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import is_non_blank, decode_or_none

LIMIT = 2 * 1024 * 1024


def split_lines_from(content, offset=0):
    """Yield (start offset, line, size including the newline) for each line from `offset` onward."""
    for match in re.finditer(rb"[^\n]*\n|[^\n]+", content[offset:]):
        yield offset + match.start(), match[0].removesuffix(b"\n"), len(match[0])


def _files(data, *suffixes):
    return [
        file for file in data.rows("landed_files") if file.file_path.endswith(suffixes)
    ]


def _new_files(data, suffix, job):
    offsets = data.offsets(job)
    return [
        file
        for file in _files(data, suffix)
        if len(file.file_bytes) > offsets[file.file_path]
    ]


def _is_sendable(line):
    return len(line) <= LIMIT and is_non_blank(decode_or_none(line))


def log_folder_to_rolled_files(data):
    offsets = data.offsets("log_files")
    for file in _files(data, ".log", ".txt"):
        for start, line, _ in split_lines_from(
            file.file_bytes, offsets[file.file_path]
        ):
            if _is_sendable(line):
                yield file.file_path, start, file.modified_at.date(), line.decode()


def remote_logs_to_topic(data):
    checkpoints = data.saves("log_files")
    for file in _files(data, ".log", ".txt"):
        checkpoint = checkpoints.get(file.file_path)
        offset = checkpoint.read_offset if checkpoint else 0
        if offset < len(file.file_bytes) and (
            not checkpoint or file.modified_at > checkpoint.saved_at
        ):
            lines = [line for _, line, _ in split_lines_from(file.file_bytes, offset)]
            yield file.file_path, offset, len(file.file_bytes), len(lines), sum(
                map(_is_sendable, lines)
            )


def oversize_guard(data):
    for file in _files(data, ".log", ".txt"):
        lines = [
            (len(line), size) for _, line, size in split_lines_from(file.file_bytes)
        ]
        accepted = [size for length, size in lines if length <= LIMIT]
        oversized = [size for length, size in lines if length > LIMIT]
        yield file.file_path, len(accepted), len(oversized), sum(accepted), sum(
            oversized
        ), max(lines, default=[0])[0]


def _document(content):
    try:
        return minidom.parseString(content)
    except ExpatError:
        return None


def _child_elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _direct_text(element):
    text = ""
    for child in element.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            text += child.data
    return text


def _find_elements_by_parent(document, name):
    return [
        node
        for node in document.getElementsByTagName("*")
        if node.parentNode.localName == name
    ]


def _sorted_fields(pairs):
    fields = dict(pairs)
    names = sorted(fields, key=str.encode)
    return names, [fields[name] for name in names]


def xml_files_to_table(data, job="xml_files", root="inventory"):
    for file in _new_files(data, ".xml", job):
        document = _document(file.file_bytes)
        if document and document.documentElement.localName == root:
            assets = [
                node
                for node in _child_elements(document.documentElement)
                if node.localName == "asset"
            ]
            for record_no, asset in enumerate(assets, 1):
                yield file.file_path, record_no, *_sorted_fields(
                    (n.localName, _direct_text(n)) for n in _child_elements(asset)
                )


def soap_responses_collect(data):
    for file in _files(data, ".soap"):
        if document := _document(file.file_bytes):
            for field_no, node in enumerate(
                _find_elements_by_parent(document, "Result"), 1
            ):
                yield file.file_path, field_no, node.localName, _direct_text(node)


def archive_members_collect(data):
    checkpoints = data.saves("archives")
    for file in _files(data, ".tar.gz"):
        try:
            with tarfile.open(
                fileobj=io.BytesIO(gzip.decompress(file.file_bytes)), mode="r:"
            ) as archive:
                members = [
                    (m.name, archive.extractfile(m).read())
                    for m in archive.getmembers()
                    if m.isfile()
                ]
        except (OSError, EOFError, zlib.error, tarfile.TarError):
            continue
        for name, content in {
            name: content for name, content in reversed(members) if content
        }.items():
            if f"{file.file_path}/{name}" in checkpoints or not is_non_blank(
                decode_or_none(content)
            ):
                continue
            if name.endswith((".log", ".txt")):
                yield file.file_path, name, len(content), content.decode(), None, None
            elif name.endswith(".xml") and (document := _document(content)):
                nodes = _find_elements_by_parent(document, "report")
                yield file.file_path, name, len(content), None, [
                    n.localName for n in nodes
                ], [*map(_direct_text, nodes)]


def _workbook_sheets(content):
    package = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, name):
        return minidom.parseString(package.read(part)).getElementsByTagName(name)

    def extract_text(node):
        return "".join(
            _direct_text(t)
            for t in node.getElementsByTagName("t")
            if t.parentNode.tagName != "rPh"
        )

    has_shared = "xl/sharedStrings.xml" in package.namelist()
    shared_strings = (
        [extract_text(item) for item in read_elements("xl/sharedStrings.xml", "si")]
        if has_shared
        else []
    )
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        rows = {}
        for cell in read_elements(
            "xl/" + parts[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            raw = "".join(map(_direct_text, cell.getElementsByTagName("v")))
            kind = cell.getAttribute("t")
            if text := (
                shared_strings[int(raw)]
                if kind == "s"
                else extract_text(cell) if kind == "inlineStr" else raw
            ):
                letters, row_no = re.fullmatch(
                    r"([A-Z]+)(\d+)", cell.getAttribute("r")
                ).groups()
                column_no = sum(
                    26**power * (ord(letter) - 64)
                    for power, letter in enumerate(reversed(letters))
                )
                rows.setdefault(int(row_no), {})[column_no] = text
        yield sheet.getAttribute("name"), rows


def workbook_files_to_table(data):
    for file in _new_files(data, ".xlsx", "workbooks"):
        try:
            sheets = list(_workbook_sheets(file.file_bytes))
        except (zipfile.BadZipFile, zlib.error, KeyError, ExpatError):
            continue
        for sheet_name, rows in sheets:
            header = rows.pop(1, {})
            for row_no, cells in rows.items():
                if max(cells) == max(header, default=0):
                    pairs = (
                        (header.get(n, ""), cells.get(n, ""))
                        for n in range(1, max(cells) + 1)
                    )
                    yield file.file_path, sheet_name, row_no, *_sorted_fields(pairs)


def expected_followed_lines(snapshots):
    """Yield (path, pass number, start offset, line, is_complete), given one {path: content} snapshot per pass."""

    def get_base_path(path):
        return (match := re.fullmatch(r"(.*\.log)(\.\d+)?", path)) and match[1]

    def get_rotations(snapshot, path):
        return [
            content
            for other, content in snapshot.items()
            if get_base_path(other) == get_base_path(path)
        ]

    snapshots = [
        {path: content for path, content in snapshot.items() if get_base_path(path)}
        for snapshot in snapshots
    ]
    for pass_no, (previous, current, following) in enumerate(
        zip([{}, *snapshots], snapshots, [*snapshots[1:], snapshots[-1]]), 1
    ):
        for path, content in current.items():
            read_offset = max(
                (
                    len(old)
                    for old in get_rotations(previous, path)
                    if content.startswith(old)
                ),
                default=0,
            )
            is_continued = any(
                later.startswith(content) for later in get_rotations(following, path)
            )
            for start, line, size in split_lines_from(content):
                is_complete = size > len(line)
                if len(line) <= LIMIT and (
                    start + size > read_offset if is_complete else not is_continued
                ):
                    yield path, pass_no, start, line, is_complete
