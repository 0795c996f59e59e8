"""Helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so dots and spaces in user-supplied field names are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return get(transform(array(value), func), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that the optimizer does not inline it into downstream expressions.

    This stops filters from re-evaluating an expensive expression and preserves constant join and window keys.
    """
    return explode(array(value))
