"""Normalize chat records with different layouts into canonical turns, using only DataFrame functions.

A record's schema fingerprint is a hash of its nested field paths, such as `messages[].role`.
A corpus has far fewer fingerprints than records, so each fingerprint is matched once against the
declared layouts. Every record is then converted using the layout matched to its fingerprint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from catchment.operators.joins import lookup_join

# Expand an array of (path, value) nodes into their direct children: object fields and array elements.
_CHILDREN = """
    flatten(transform(nodes, node -> coalesce(
        transform(map_entries(try_cast(node.value AS map<string, variant>)), field ->
            named_struct('path', concat_ws('.', node.path, field.key), 'value', field.value)),
        transform(try_cast(node.value AS array<variant>), element ->
            named_struct('path', concat(ifnull(node.path, ''), '[]'), 'value', element)),
        array())))
"""


@dataclass(frozen=True)
class Turn:
    """Maps the `text` field to a turn for `role`, appending a non-empty `context` field after a blank line.

    An `optional` turn is omitted when its text is missing or empty.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    @property
    def paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        parts = [
            nullif(_extract_text_at_path(record, path), lit(""))
            for path in (self.text, self.context)
            if path
        ]
        turns = array(
            struct(
                lit(self.role).alias("role"), concat_ws("\n\n", *parts).alias("text")
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array `at` to a turn. If the `text` path contains an array, its parts are concatenated.

    `renamed` maps layout-specific roles to canonical names. Other roles are left unchanged.
    """

    at: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [f"{self.at}[].{self.role}", f"{self.at}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def build_turn(message: Column) -> Column:
            raw_role = _extract_text_at_path(message, self.role)
            role = coalesce(
                *(
                    when(raw_role == alias, name)
                    for alias, name in self.renamed.items()
                ),
                raw_role,
                lit(""),
            )
            return struct(
                role.alias("role"),
                coalesce(_extract_text_at_path(message, self.text), lit("")).alias(
                    "text"
                ),
            )

        return transform(
            try_variant_get(record, f"$.{self.at}", "array<variant>"), build_turn
        )


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", "system", optional=True)

# Order matters: a schema matches the first layout whose required paths it contains.
LAYOUTS: Mapping[str, Layout] = {
    "message_parts": (_SYSTEM, Messages("messages", "role", "content[].text")),
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        _SYSTEM,
        Messages("contents", "role", "parts[].text", {"model": "assistant"}),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", context="input"),
        Turn("assistant", "output"),
    ),
    "instruction_response": (
        _SYSTEM,
        Turn("user", "instruction", context="context"),
        Turn("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ),
    "prompt_response": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")),
    "question_answer": (_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")),
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return `schema_id`, `layout` and `turns` (role, text) for each row of `conv_id` and `record` (a JSON string).

    Fields not used by any layout are ignored, and a null role or text becomes an empty string. Null records,
    invalid JSON and unknown layouts produce a null layout and null turns. Rows with null or duplicate IDs
    are still converted. Other columns are ignored, and empty input produces empty output.
    """
    fingerprinted_df = _add_schema_fingerprint(records, layouts).drop("paths")
    joined_df = lookup_join(
        fingerprinted_df,
        profile_schemas(records, layouts).select("schema_id", "layout"),
        ["schema_id"],
    )
    turn_exprs = [
        when(
            col("layout") == name,
            concat(*(part.turns(col("parsed")) for part in layout)),
        )
        for name, layout in layouts.items()
    ]
    return joined_df.select(
        "conv_id", "schema_id", "layout", coalesce(*turn_exprs).alias("turns")
    )


def aggregate_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `turns` and a JSON `record` per conversation.

    Each conversation becomes one training text, so it must fit in one row. Turns are sorted by number (nulls last),
    then role and text. Duplicates are kept, a null role or text becomes an empty string, and null IDs form one group.
    """
    turn = expr(
        "struct(turn IS NULL AS unplaced, turn, ifnull(role, '') AS role, ifnull(text, '') AS text)"
    )
    grouped_df = df.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return grouped_df.selectExpr(
        "conv_id",
        "transform(turns, turn -> (turn.role, turn.text)) AS turns",
        "to_json(named_struct('messages', transform(turns, turn -> (turn.role, turn.text AS content)))) AS record",
    )


def profile_schemas(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return each `schema_id` with its `paths`, `records` count and matching `layout` (null if none matches)."""
    schemas_df = (
        _add_schema_fingerprint(records, layouts)
        .groupBy("schema_id", "paths")
        .agg(count("*").alias("records"))
    )
    match_exprs = [
        when(
            size(
                array_except(
                    lit([path for part in layout for path in part.paths]), "paths"
                )
            )
            == 0,
            name,
        )
        for name, layout in layouts.items()
    ]
    return schemas_df.withColumn("layout", coalesce(*match_exprs))


def _add_schema_fingerprint(
    records: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Add the sorted distinct field paths, up to the maximum depth any layout requires, and their hash."""
    required_paths = [
        path for layout in layouts.values() for part in layout for path in part.paths
    ]
    max_depth = max(1 + path.count(".") + path.count("[]") for path in required_paths)
    root = "array(named_struct('path', string(NULL), 'value', parsed))"
    df = records.select("conv_id", try_parse_json("record").alias("parsed")).withColumn(
        "nodes", expr(root)
    )
    df = df.withColumn("paths", array().cast("array<string>"))
    for _ in range(max_depth):
        df = df.withColumn("nodes", expr(_CHILDREN))
        df = df.withColumn("paths", array_union("paths", "nodes.path"))
    sorted_paths_df = df.select("conv_id", "parsed", sort_array("paths").alias("paths"))
    return sorted_paths_df.withColumn("schema_id", xxhash64("paths"))


def _extract_text_at_path(value: Column, path: str) -> Column:
    """Extract the text at a path. If the path expects an array of parts but finds a string, return it unchanged."""
    outer_path, array_marker, inner_path = path.partition("[].")
    plain_text = try_variant_get(value, f"$.{outer_path}", "string")
    if not array_marker:
        return plain_text
    parts = try_variant_get(value, f"$.{outer_path}", "array<variant>")
    return coalesce(
        array_join(
            transform(parts, lambda part: _extract_text_at_path(part, inner_path)), ""
        ),
        plain_text,
    )
