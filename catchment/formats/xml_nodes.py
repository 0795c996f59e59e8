"""Extract elements from XML documents.

Namespaces are stripped, attributes are ignored, and a name filter of None matches any element.
"""

from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MALFORMED_XML = "malformed_xml"
WRONG_ROOT = "wrong_root"


def parse_xml(content: bytes | str | None) -> Element | None:
    """Return the root element, or None if the document is malformed."""
    try:
        return ElementTree.fromstring(content or b"")
    except (ElementTree.ParseError, ValueError, LookupError):
        return None


def local_name(name: str) -> str:
    return name.rpartition("}")[2]


def record_rows(
    content: bytes, root_name: str | None, record_name: str | None
) -> Iterator[tuple]:
    """Yield (row number, fields, error) per record directly under the root. Duplicate fields keep the last value."""
    root = parse_xml(content)
    if root is None or not _matches_name(root, root_name):
        yield None, None, MALFORMED_XML if root is None else WRONG_ROOT
        return
    records = (element for element in root if _matches_name(element, record_name))
    for row_no, record in enumerate(records, 1):
        yield row_no, sorted(dict(map(_get_name_and_text, record)).items()), None


def children_of(
    content: bytes | str | None, parent_name: str | None
) -> list[tuple[str, str]] | None:
    """Return (name, text) for the children of all `parent_name` elements in document order, or None if malformed."""
    root = parse_xml(content)
    if root is None:
        return None
    children = {
        child
        for element in root.iter()
        if _matches_name(element, parent_name)
        for child in element
    }
    return [
        _get_name_and_text(element) for element in root.iter() if element in children
    ]


def _matches_name(element: Element, name: str | None) -> bool:
    return name is None or local_name(element.tag) == name


def _get_name_and_text(element: Element) -> tuple[str, str]:
    """Return an element's local name and the text before its first child element."""
    return local_name(element.tag), element.text or ""
