"""Split JSON documents into their top-level fields without re-serializing the values."""

import json
import re

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRING_OR_WHITESPACE = re.compile(r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+')


def top_level_fields(text: str) -> list[tuple[str, str, bool]] | None:
    """Return (name, value, is_string) for each field, or None if `text` is not a JSON object.

    String values are decoded. Other values keep their source text, minus whitespace between tokens,
    so numbers lose no precision. For duplicate keys, the last value is kept.
    """
    # `int` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_float=len, parse_int=len, parse_constant=int)
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None

    def skip_whitespace(position: int) -> int:
        return _WHITESPACE.match(text, position).end()

    fields, cursor = {}, skip_whitespace(0)
    while text[cursor] != "}" and text[start := skip_whitespace(cursor + 1)] != "}":
        name, end = decoder.raw_decode(text, start)
        value, end = decoder.raw_decode(
            text, start := skip_whitespace(skip_whitespace(end) + 1)
        )
        is_string = isinstance(value, str)
        content = (
            _replace_unpaired_surrogates(value)
            if is_string
            else _STRING_OR_WHITESPACE.sub(r"\1", text[start:end])
        )
        fields[_replace_unpaired_surrogates(name)], cursor = (
            content,
            is_string,
        ), skip_whitespace(end)
    return [(name, *value) for name, value in fields.items()]


def _replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode, with U+FFFD."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    )
