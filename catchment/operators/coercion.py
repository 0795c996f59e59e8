"""Type coercion of source columns based on user-provided hints."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from catchment.errors import SettingError
from catchment.functions.columns import quoted
from catchment.functions.values import as_text


class HintType(NamedTuple):
    """A target Spark type, an optional regex for valid input strings, and the default value for nulls."""

    data_type: str
    syntax: str | None
    zero: object


_STRING = HintType("string", None, "")
_FLOAT = HintType("double", r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z", 0.0)
_LONG = HintType("bigint", r"\A[+-]?\d++\z", 0)
HINT_TYPES = {
    "string": _STRING,
    "s": _STRING,
    "float": _FLOAT,
    "f": _FLOAT,
    "long": _LONG,
    "l": _LONG,
}

_SCALAR_TYPES = (
    BooleanType,
    IntegralType,
    FloatType,
    DoubleType,
    StringType,
    DateType,
    TimestampType,
)


def parse_hints(hints: Iterable[str]) -> dict[str, HintType]:
    """Parse hints of the form 'column type', where the type is a case-insensitive key of `HINT_TYPES`."""
    parsed = {}
    for hint in hints:
        parts = hint.split()
        if len(parts) != 2 or parts[1].lower() not in HINT_TYPES:
            raise SettingError(
                f"the hint {hint!r} is not a column name followed by string, float or long"
            )
        parsed[parts[0]] = HINT_TYPES[parts[1].lower()]
    return parsed


def apply_hints(
    df: DataFrame, hints: Mapping[str, HintType], keep_nulls: bool = False
) -> DataFrame:
    """Cast the hinted columns present in `df`, without trimming or rounding values.

    If a cast fails, the row is kept, the value becomes null and the column is listed in `bad_fields`.
    Null inputs are replaced with the type's zero value unless `keep_nulls` is set.
    """
    converted, bad_fields = {}, []
    for name in sorted(set(hints) & set(df.columns)):
        column, hint = col(quoted(name)), hints[name]
        value = _cast_to_hint(column, df.schema[name].dataType, hint)
        converted[name] = (
            value if keep_nulls else when(column.isNull(), hint.zero).otherwise(value)
        )
        bad_fields.append(when(column.isNotNull() & value.isNull(), name))
    return df.withColumns(
        {
            **converted,
            "bad_fields": array_compact(array(*bad_fields).cast("array<string>")),
        }
    )


def _cast_to_hint(column: Column, source_type: DataType, hint: HintType) -> Column:
    if hint.syntax is None or isinstance(source_type, NumericType):
        return column.try_cast(hint.data_type)
    text = column.cast("string")
    number = when(text.rlike(hint.syntax), text).try_cast(hint.data_type)
    return when(F.abs(number) < float("inf"), number) if hint is _FLOAT else number


def flatten_columns(documents: DataFrame) -> list[Column]:
    """Return the columns of `documents`, keeping `_SCALAR_TYPES` unchanged and converting all others to strings."""

    def flatten_column(column: Column, data_type: DataType) -> Column:
        return (
            column
            if isinstance(data_type, _SCALAR_TYPES)
            else as_text(column, data_type)
        )

    return [
        flatten_column(col(quoted(field.name)), field.dataType).alias(field.name)
        for field in documents.schema
    ]
