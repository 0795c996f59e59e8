"""Compute connected components and chain roots, with exact results for paths of any length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from catchment.operators.joins import lookup_join
from catchment.storage.folders import materialize

# Each task applies path compression to blocks of this many rows before Spark shuffles the result.
BLOCK_ROWS = 1_000_000


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each linked `node` and its `component`, identified by the component's minimum node ID.

    `edges` must have two bigint columns.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never add edges and need few iterations even on long paths.
    High-degree nodes are safe: their neighbours are only aggregated and joined, never collected into a list.
    """

    def compress_edges(pairs: DataFrame) -> DataFrame:
        def compress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(batches, block_rows):
                yield compute_star_edges(
                    block["high"].to_numpy(), block["low"].to_numpy()
                )

        return materialize(
            pairs.filter("high <> low")
            .distinct()
            .mapInArrow(compress_partition, "high bigint, low bigint")
        )

    pairs = compress_edges(
        edges.toDF("a", "b").selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(pairs):
        pairs = compress_edges(_small_star(compress_edges(_large_star(pairs))))
    roots = pairs.select("low").distinct().selectExpr("low AS high", "low")
    return pairs.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "ifnull(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter("points_down = 1 AND degree > 1").isEmpty()


def compute_star_edges(high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each node directly to the minimum node of its component within this block."""
    nodes, endpoints = np.unique(np.concatenate([high, low]), return_inverse=True)
    parent = np.arange(len(nodes))
    left = endpoints[: len(high)]
    right = endpoints[len(high) :]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})


def find_chain_roots(
    links: DataFrame, sort_columns: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Follow `parent` from every row to the root of its chain.

    `node` and `parent` are string columns, and `parent` is null for a root. In the result, `origin` holds
    the root's `origin`, and `hops` counts the rows from the root to the current row, inclusive.

    Rows that are close when sorted by `sort_columns` are resolved within their partition. Remaining links are
    resolved by pointer doubling, which takes a number of joins logarithmic in the length of the longest chain.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_rows):
            yield from _compress_paths(block).to_batches()

    sorted_links = links.withColumn("hops", lit(1).cast("bigint")).sort(*sort_columns)
    current = materialize(
        sorted_links.mapInArrow(compress_partition, sorted_links.schema.toNullable())
    )
    resolved = current.filter("parent IS NULL")
    while not (unresolved := current.filter("parent IS NOT NULL")).isEmpty():
        parents = resolved.unionByName(unresolved).selectExpr(
            "node AS parent", "struct(parent, origin, hops) AS up"
        )
        updated = unresolved.join(parents, "parent", "left").withColumns(
            {
                "parent": col("up.parent"),
                "origin": expr("if(up IS NULL, origin, up.origin)"),
                "hops": expr("hops + ifnull(up.hops, 0)"),
            }
        )
        current = materialize(updated.drop("up"))
        resolved = resolved.unionByName(current.filter("parent IS NULL"))
    return resolved.drop("node", "parent")


def _compress_paths(block: pa.Table) -> pa.Table:
    """Advance each row's `parent` past all its ancestors in this block, updating `origin` and `hops`."""
    row_idx = np.arange(block.num_rows)
    parent_idx = pc.fill_null(
        pc.index_in(block["parent"], block["node"]), -1
    ).to_numpy()
    root_idx = np.where(parent_idx < 0, row_idx, parent_idx)
    depth = (root_idx != row_idx).astype(np.int64)
    while not np.array_equal(root_idx, next_idx := root_idx[root_idx]):
        depth = depth + depth[root_idx]
        root_idx = next_idx
    updates = {
        "parent": block["parent"].take(root_idx),
        "origin": block["origin"].take(root_idx),
        "hops": depth + 1,
    }
    return pa.table(
        {name: updates.get(name, block[name]) for name in block.column_names}
    )


def _rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of at most `block_rows` rows."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= block_rows:
            yield buffer.slice(0, block_rows)
            buffer = buffer.slice(block_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer
