"""Apply a payload parser to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType


def flat_map_rows(
    df: DataFrame,
    parse: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    output_ddl: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call `parse` on each row's `input_columns` and emit one row per tuple it yields.

    `input_columns` are replaced by the columns declared in `output_ddl`; all other columns are repeated
    without leaving Arrow. Results are streamed in batches of at most `batch_rows` rows, with no shuffle.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    parsed_schema = StructType.fromDDL(output_ddl)
    parsed_types = to_arrow_schema(parsed_schema).types
    output_names = passthrough_names + parsed_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = zip(*(batch.column(name).to_pylist() for name in input_columns))
            parsed = (
                (row_index, *row)
                for row_index, values in enumerate(arguments)
                for row in parse(*values)
            )
            while chunk := list(islice(parsed, batch_rows)):
                row_indices, *columns = zip(*chunk)
                take_indices = pa.array(row_indices, pa.int32())
                arrays = [
                    batch.column(name).take(take_indices) for name in passthrough_names
                ]
                arrays += [
                    pa.array(values, data_type)
                    for values, data_type in zip(columns, parsed_types)
                ]
                yield from pa.table(arrays, names=output_names).to_batches()

    return df.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )


def parse_values(parse: Callable, return_type: DataType, *columns: Column) -> Column:
    """Apply `parse` to `columns` row by row in an Arrow UDF. Returns null where the first column is null."""
    arrow_type = to_arrow_type(return_type)

    def parse_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if row[0] is None else parse(*row) for row in rows], arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse everything twice.
    return arrow_udf(parse_batch, return_type).asNondeterministic()(*columns)
