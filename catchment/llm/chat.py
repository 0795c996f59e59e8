"""Render canonical turns as training text with a loss mask, and parse it back, using only DataFrame functions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from catchment.errors import SettingError
from catchment.functions.columns import bind_once
from catchment.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

TRAINED_ROLE = "assistant"

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`.

    Within roles and text, backslashes and the three delimiters are escaped as a backslash plus a digit.
    This prevents content from opening or closing a turn and keeps the escaping reversible.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        delimiters = self._controls[1:]
        is_tag = [
            delim[:1] + delim[-1:] == "<>" and not set(delim[1:-1]) & set("<>\\")
            for delim in delimiters
        ]
        if not all(is_tag) or len(set(delimiters)) < len(delimiters):
            raise SettingError(
                "a template needs three different marks of the form <name>"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        for code, token in enumerate(self._controls):
            text = replace(text, lit(token), lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        for code, token in reversed(list(enumerate(self._controls))):
            text = replace(text, lit(f"{_ESCAPE}{code}"), lit(token))
        return text


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Return the `layout`, `formatted` text and `loss_mask` for each row of `conv_id` and `record` (a JSON string).

    The mask lists the assistant text spans (zero-based start and length, in UTF-8 bytes). Records that
    `normalize_turns` cannot convert are kept with null outputs. Text data is never shuffled.
    """

    def render_turn(turn: Column) -> Column:
        head = concat(
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.separator),
        )
        is_trained = turn["role"] == TRAINED_ROLE
        return struct(
            head.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("is_trained"),
        )

    parts_df = normalize_turns(records, layouts).select(
        "conv_id", "layout", transform("turns", render_turn).alias("parts")
    )
    texts = transform(
        "parts", lambda part: concat(part["head"], part["body"], lit(template.closing))
    )
    mask = _build_loss_mask(col("parts"), len(template.closing.encode()))
    return parts_df.select(
        "conv_id",
        "layout",
        array_join(texts, "").alias("formatted"),
        mask.alias("loss_mask"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""

    def parse_turn(segment: Column) -> Column:
        content = substring_index(segment, template.closing, 1)
        role, text = (
            template.unescape(substring_index(content, template.separator, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        F.filter(
            split(formatted, rf"\Q{template.opening}\E"), lambda segment: segment != ""
        ),
        parse_turn,
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text spans selected by the loss mask."""

    def extract_spans(content: Column) -> Column:
        byte_slices = transform(
            loss_mask,
            lambda span: substring(content, span["start"] + 1, span["length"]),
        )
        return transform(
            byte_slices, lambda text: template.unescape(text.cast("string"))
        )

    return bind_once(formatted.cast("binary"), extract_spans)


def _build_loss_mask(parts: Column, closing_bytes: int) -> Column:
    """Compute the byte span of each `is_trained` part's body within the concatenated text."""

    def count_body_bytes(part: Column) -> Column:
        return octet_length(part["body"]).cast("bigint")

    def build_span(part: Column, end: Column) -> Column:
        start = end - closing_bytes - count_body_bytes(part)
        return when(
            part["is_trained"],
            struct(start.alias("start"), count_body_bytes(part).alias("length")),
        )

    sizes = transform(
        parts,
        lambda part: octet_length(part["head"])
        + count_body_bytes(part)
        + closing_bytes,
    )
    return array_compact(zip_with(parts, _compute_prefix_sums(sizes), build_span))


def _compute_prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan (1986). Appending each sum would copy the array every time."""

    def apply_scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda total, index: total + zeroifnull(get(sums, index - stride))
        )

    levels = sequence(lit(0), length(F.bin(size(values))) - 1)
    return aggregate(levels, values, apply_scan_step)
