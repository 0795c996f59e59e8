"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from catchment.session import is_small
from catchment.storage.folders import materialize


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` with few rows per join key.

    The table is broadcast only if it is known to be small. When the plan's size estimate is inconclusive,
    as for an aggregate of a large input, the table is materialized first and its actual size is used. A table
    that is still too large uses a shuffle join. Because it is then a plain scan, adaptive query execution
    can split skewed partitions, which it cannot do when an aggregate feeds the join directly.
    """
    can_broadcast = is_small(table)
    if not can_broadcast:
        table = materialize(table)
        can_broadcast = is_small(table)
    return df.join(broadcast(table) if can_broadcast else table, list(keys), how)
