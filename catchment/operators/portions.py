"""Split a table into consecutive batches to process a backlog incrementally."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampType


def split_loads(
    loads: Iterable[tuple[DataFrame, str]], column: str, num_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Split each load into named batches by file name hash, or by ranges of `column` if it has too few files."""
    for df, load_name in loads:
        if len(df.inputFiles()) >= num_batches:
            bucket = pmod(xxhash64("_metadata.file_name"), lit(num_batches))
            batches = [df.filter(bucket == index) for index in range(num_batches)]
        else:
            batches = split_by_range(df, column, num_batches)
        for index, batch_df in enumerate(batches, 1):
            yield batch_df, f"{load_name}.{index}"


def split_by_range(df: DataFrame, column: str, num_batches: int) -> Iterator[DataFrame]:
    """Split `df` into ascending ranges of a non-null timestamp or integer column, using predicate pushdown."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_value = unix_micros(column) if is_timestamp else col(column)
    min_value, max_value = df.select(
        zeroifnull(F.min(numeric_value)), zeroifnull(F.max(numeric_value))
    ).first()
    remaining_df = df
    for index in range(1, num_batches):
        boundary = lit(min_value + (max_value - min_value + 1) * index // num_batches)
        boundary = timestamp_micros(boundary) if is_timestamp else boundary
        yield remaining_df.filter(col(column) < boundary)
        remaining_df = df.filter(col(column) >= boundary)
    yield remaining_df
