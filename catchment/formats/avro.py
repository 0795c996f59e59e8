"""Decoder for individual Avro binary values, following the Avro specification."""

import json
import struct
from collections.abc import Callable
from io import BytesIO
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from catchment.errors import SettingError


class Decoder(NamedTuple):
    """A Spark data type and the function that decodes its values. Invalid input raises ValueError."""

    data_type: DataType
    read: Callable[[BytesIO], Any]


def compile_schema(schema_json: str) -> Decoder:
    """Compile a record schema into a decoder. Recursive types have no Spark equivalent and are rejected."""
    try:
        decoder = _compile(json.loads(schema_json), {})
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise SettingError(f"invalid Avro schema: {error!r}") from error
    if not isinstance(decoder.data_type, StructType):
        raise SettingError("the Avro schema must describe a record")
    return decoder


def _compile(schema: str | list | dict, named_types: dict[str, Decoder]) -> Decoder:
    if isinstance(schema, str):
        return _PRIMITIVE_DECODERS.get(schema) or named_types[schema.rpartition(".")[2]]
    if isinstance(schema, list):
        return _build_union_decoder(
            [_compile(branch, named_types) for branch in schema]
        )
    match schema["type"]:
        case "array":
            item = _compile(schema["items"], named_types)
            return Decoder(
                ArrayType(item.data_type), lambda data: _read_blocks(data, item.read)
            )
        case "map":
            value = _compile(schema["values"], named_types)
            return Decoder(
                MapType(StringType(), value.data_type),
                lambda data: dict(
                    _read_blocks(
                        data, lambda data: (_read_string(data), value.read(data))
                    )
                ),
            )
        case "record":
            decoder = _record(
                [
                    (field["name"], _compile(field["type"], named_types))
                    for field in schema["fields"]
                ]
            )
        case "enum":
            symbols = list(schema["symbols"])
            decoder = Decoder(StringType(), lambda data: _read_choice(data, symbols))
        case "fixed":
            size = int(schema["size"])
            decoder = Decoder(BinaryType(), lambda data: _read_exact(data, size))
        case other:
            return _compile(other, named_types)
    named_types[schema["name"].rpartition(".")[2]] = decoder
    return decoder


def _record(fields: list[tuple[str, Decoder]]) -> Decoder:
    if not fields or len(dict(fields)) < len(fields):
        raise ValueError("a record needs fields with distinct names")
    readers = [decoder.read for _, decoder in fields]
    schema = StructType(
        [StructField(name, decoder.data_type) for name, decoder in fields]
    )
    return Decoder(schema, lambda data: tuple([read(data) for read in readers]))


def _build_union_decoder(branches: list[Decoder]) -> Decoder:
    """Map a union to its only non-null type or, if it has several, to a struct with one member set."""
    non_null = [
        branch for branch in branches if branch is not _PRIMITIVE_DECODERS["null"]
    ]
    if len(non_null) < 2:
        (decoder,) = non_null or branches
        return Decoder(
            decoder.data_type, lambda data: _read_choice(data, branches).read(data)
        )

    def read(data: BytesIO) -> tuple | None:
        selected = _read_choice(data, branches)
        return (
            tuple(
                branch.read(data) if branch is selected else None for branch in non_null
            )
            if selected in non_null
            else None
        )

    members = [
        StructField(f"member{index}", branch.data_type)
        for index, branch in enumerate(non_null)
    ]
    return Decoder(StructType(members), read)


def _read_exact(data: BytesIO, size: int) -> bytes:
    content = data.read(size)
    if len(content) != size:
        raise ValueError("value is cut short")
    return content


def _read_integer(data: BytesIO, bits: int = 64) -> int:
    number = 0
    for shift in range(0, bits, 7):
        (byte,) = data.read(1)
        number |= (byte & 0x7F) << shift
        if byte < 0x80 and not number >> bits:
            return (number >> 1) ^ -(number & 1)
    raise ValueError("number is too long")


def _read_string(data: BytesIO) -> str:
    return _read_exact(data, _read_integer(data)).decode()


def _read_boolean(data: BytesIO) -> bool:
    return bool(b"\0\1".index(_read_exact(data, 1)))


def _read_choice(data: BytesIO, options: list):
    index = _read_integer(data)
    if not 0 <= index < len(options):
        raise ValueError("index is out of range")
    return options[index]


def _read_blocks(data: BytesIO, read_item: Callable[[BytesIO], Any]) -> list:
    """Read count-prefixed blocks of items until a count of 0. A negative count is followed by a byte size."""
    items = []
    while count := _read_integer(data):
        if count < 0:
            _read_integer(data)
        if abs(count) > len(data.getvalue()):
            raise ValueError("more items than bytes")
        items += [read_item(data) for _ in range(abs(count))]
    return items


_PRIMITIVE_DECODERS = {
    "null": Decoder(StringType(), lambda data: None),
    "boolean": Decoder(BooleanType(), _read_boolean),
    "int": Decoder(IntegerType(), lambda data: _read_integer(data, 32)),
    "long": Decoder(LongType(), _read_integer),
    "float": Decoder(
        FloatType(), lambda data: struct.unpack("<f", _read_exact(data, 4))[0]
    ),
    "double": Decoder(
        DoubleType(), lambda data: struct.unpack("<d", _read_exact(data, 8))[0]
    ),
    "bytes": Decoder(BinaryType(), lambda data: _read_exact(data, _read_integer(data))),
    "string": Decoder(StringType(), _read_string),
}
