"""Read the cells of an Office Open XML workbook (.xlsx) as strings."""

import io
import posixpath
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree.ElementTree import Element, ParseError, iterparse
from zipfile import BadZipFile, ZipFile

from catchment.formats.xml_nodes import local_name

UNREADABLE_WORKBOOK = "unreadable_workbook"
WRONG_WIDTH = "wrong_width"

_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)
_MAX_COLUMNS = 16_384


def workbook_rows(content: bytes, header_row: int, first_data_row: int) -> list[tuple]:
    """Return (sheet, row number, fields, error) per non-empty data row, or one error row for an unreadable file.

    Fields are keyed by header name; for duplicate headers, the rightmost column is kept. A row whose
    column count differs from the header's is flagged as an error and keyed by column number.
    """
    records = []
    try:
        for sheet, rows in _read_sheets(content):
            header = rows.get(header_row, [])
            for row_no, cells in rows.items():
                if row_no >= first_data_row and len(cells) == len(header):
                    records.append(
                        (sheet, row_no, sorted(dict(zip(header, cells)).items()), None)
                    )
                elif row_no >= first_data_row:
                    records.append(
                        (
                            sheet,
                            row_no,
                            [(str(n), cell) for n, cell in enumerate(cells, 1)],
                            WRONG_WIDTH,
                        )
                    )
    except _CORRUPT_WORKBOOK_ERRORS:
        return [(None, None, None, UNREADABLE_WORKBOOK)]
    return records


def _read_sheets(content: bytes) -> Iterator[tuple[str, dict[int, list[str]]]]:
    """Yield each sheet's name and its non-empty rows, keyed by row number."""
    with ZipFile(io.BytesIO(content)) as package:
        parts, shared_strings = {}, []
        for relationship in _iter_elements(
            package, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts[relationship.attrib["Id"]] = part
            if (
                relationship.get("Type", "").endswith("/sharedStrings")
                and part in package.namelist()
            ):
                shared_strings = [
                    _extract_text(item) for item in _iter_elements(package, part, "si")
                ]
        for sheet in _iter_elements(package, "xl/workbook.xml", "sheet"):
            attributes = {local_name(name): value for name, value in sheet.items()}
            rows, row_no = {}, 0
            for row in _iter_elements(package, parts[attributes["id"]], "row"):
                row_no = int(row.get("r", row_no + 1))
                if cells := _read_cells(row, shared_strings):
                    rows[row_no] = cells
            yield attributes["name"], rows


def _iter_elements(package: ZipFile, part: str, name: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(name) and local_name(element.tag) == name:
                yield element
                element.clear()


def _read_cells(row: Element, shared_strings: list[str]) -> list[str]:
    """Return a row's cell values, omitting trailing empty cells."""
    values, column = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789").upper()
        column = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
            or column + 1
        )
        if column > _MAX_COLUMNS:
            raise ValueError("column out of range")
        for child in cell:
            tag = local_name(child.tag)
            text = (
                _extract_text(child)
                if tag == "is"
                else child.text if tag == "v" else None
            )
            if text := (
                shared_strings[int(text)] if text and cell.get("t") == "s" else text
            ):
                values[column] = text
    return [
        values.get(position, "") for position in range(1, max(values, default=0) + 1)
    ]


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, skipping phonetic hints."""
    nodes = (
        node
        for child in item
        if local_name(child.tag) != "rPh"
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if local_name(node.tag) == "t")
