"""Tracking of processed sequence numbers, to deduplicate messages no matter how late a duplicate arrives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, shiftright
from pyspark.sql.types import StructType

from catchment.operators.ranges import merge_ranges
from catchment.storage.folders import Folder
from catchment.storage.state_table import StateTable

# Ranges are split at multiples of 2**BLOCK_BITS, which caps the sequence numbers per window partition or join key.
BLOCK_BITS = 14


class SeenRangeStore:
    """Stores sequence number ranges per key. `id_schema` is the DDL of the key columns, then the sequence column.

    Consecutive numbers share a row, so table size depends mostly on the number of gaps, not of messages.
    State is kept in files rather than in memory, and each batch reads only the part within its own min/max bounds.
    """

    def __init__(self, folder: Folder, id_schema: str):
        *key_fields, sequence_field = StructType.fromDDL(id_schema)
        self._number = sequence_field.name
        self._identity = [*(field.name for field in key_fields), sequence_field.name]
        self._block = [*(field.name for field in key_fields), "_block"]
        schema = StructType(
            key_fields + StructType.fromDDL("_block bigint, start int, end int").fields
        )
        self.ranges = StateTable(
            folder, schema, partial(merge_ranges, keys=self._block)
        )

    def unseen(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate `df` and drop rows seen in earlier batches. The result is the same before and after `add`."""
        deduped_df = df.dropDuplicates(self._identity)
        if self.ranges.is_empty(before=batch_id):
            return deduped_df
        bounds = (
            self._placed(df)
            .select(*(array(F.min(name), F.max(name)) for name in self._block))
            .first()
        )
        seen_ranges = self.ranges.read(before=batch_id)
        for name, (low, high) in zip(self._block, bounds):
            seen_ranges = seen_ranges.filter(col(name).between(low, high))
        indexed_df = self._placed(deduped_df)
        join_conditions = [
            indexed_df[name] == seen_ranges[name] for name in self._block
        ]
        join_conditions += [
            indexed_df["_place"] >= seen_ranges["start"],
            indexed_df["_place"] < seen_ranges["end"],
        ]
        return indexed_df.join(seen_ranges, join_conditions, "left_anti").drop(
            "_block", "_place"
        )

    def add(self, df: DataFrame, batch_id: str) -> None:
        indexed_df = self._placed(df.select(self._identity).distinct())
        self.ranges.merge(
            indexed_df.selectExpr(*self._block, "_place AS start", "_place + 1 AS end"),
            batch_id,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        block_offset = col(self._number).bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
        return df.withColumns(
            {"_block": shiftright(self._number, BLOCK_BITS), "_place": block_offset}
        )
