"""Decode structured payloads: Avro records and XML responses."""

from functools import partial
from io import BytesIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when
from pyspark.sql.types import DataType

from catchment.formats.avro import compile_schema
from catchment.formats.xml_nodes import MALFORMED_XML, children_of
from catchment.functions.columns import ColumnOrName, as_column
from catchment.functions.json_text import to_compact_json
from catchment.functions.text import encode_base64, try_decode_utf8
from catchment.operators.envelope import FIELDS_TYPE, reject
from catchment.operators.expand import parse_values


def decode_avro_record(content_col: ColumnOrName, schema_json: str) -> Column:
    """Decode the first record of a headerless Avro payload as a struct, or return null on failure."""
    data_type, read_record = compile_schema(schema_json)

    def decode(payload: bytes) -> tuple | None:
        try:
            return read_record(BytesIO(payload))
        except ValueError:
            return None

    return parse_values(decode, data_type, as_column(content_col).cast("binary"))


def decode_avro(records: DataFrame, schema_json: str) -> DataFrame:
    """Convert each Avro message to a JSON string and flag success in `decoded`.

    Messages that fail to decode are kept: unchanged if they are valid UTF-8, otherwise base64-encoded.
    """
    parsed_df = records.withColumn(
        "_record", decode_avro_record("message", schema_json)
    )
    message = coalesce(
        to_compact_json("_record"), try_decode_utf8("message"), encode_base64("message")
    )
    return parsed_df.withColumns(
        {"message": message, "decoded": isnotnull("_record")}
    ).drop("_record")


def nodes_to_objects(nodes_col: str) -> Column:
    """Convert a `FIELDS_TYPE` column to an array of single-entry maps, preserving order and repeated tags."""
    return expr(f"transform({nodes_col}, node -> map(node.name, node.value))")


def extract_xml_nodes(
    responses_df: DataFrame, content_col: str, parent_name: str
) -> DataFrame:
    """Replace `content_col` with a `message` listing the children of every `parent_name` element.

    Malformed responses are rejected, and responses with no matching children are dropped.
    """
    nodes = parse_values(
        partial(children_of, parent_name=parent_name),
        DataType.fromDDL(FIELDS_TYPE),
        col(content_col),
    )
    parsed_df = responses_df.withColumn("_nodes", nodes).filter(
        "_nodes IS NULL OR size(_nodes) > 0"
    )
    is_malformed = isnull("_nodes")
    records = parsed_df.withColumns(
        {
            "message": nodes_to_objects("_nodes"),
            "rejected_bytes": when(is_malformed, col(content_col).cast("binary")),
        }
    )
    return reject(records, is_malformed, MALFORMED_XML).drop(content_col, "_nodes")
