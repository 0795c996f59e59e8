"""Near-duplicate detection using SimHash and pivot distance tables.

Fingerprints follow Charikar (2002). By the triangle inequality, the difference between two
fingerprints' distances to any pivot is a lower bound on their Hamming distance. Distances to many
pivots are precomputed, candidate pairs are pruned by the largest lower bound, and only the remaining
pairs are compared (Micó, Oncina and Vidal, 1994).

Searching one table for the whole corpus would take quadratic time, so a table is built per size-bounded
bucket. Fingerprints within k bits match on at least one of any k + 1 disjoint bit masks, so bucketing
by mask has no false negatives. Oversized buckets are split recursively on the bits that vary within them.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    transform,
)

from catchment.llm.tables import (
    pick_representative_document,
    document_key,
    staged,
    join_document_results,
)
from catchment.llm.texts import (
    Texts,
    Words,
    lengths_to_bounds,
    map_texts,
    ranges,
    iter_row_slices,
)
from catchment.operators.graphs import connected_components, compute_star_edges
from catchment.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32
BUCKET_SIZE = 1024

_SEARCH_BATCH_SIZE = 1 << 14
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words hashes to 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `fingerprint`, `component_id` (the lowest ID in the component), `key` and `leader`
    per row. `leader` is the key of the group's first row, or null for a singleton.

    Fingerprints within Hamming distance `max_distance` are connected. They are deduplicated before
    the search, so exact duplicates cost no more than a single document.

    Null and empty texts have fingerprint 0. A row with a null ID can join a group, but is its leader only
    if all IDs in the group are null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = staged(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    min_key = expr("min_by(key, struct(key.doc_id IS NULL, key)) AS key")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(min_key, count("*").alias("rows"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, bucket_size
        )
    )
    members_df = lookup_join(
        distinct_df, components_df.toDF("fingerprint", "component"), ["fingerprint"]
    )
    members_df = members_df.filter("rows > 1 OR component IS NOT NULL")
    members_df = staged(
        members_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    with_leader_df = lookup_join(
        members_df,
        members_df.groupBy("component").agg(min_key).toDF("component", "leader"),
        ["component"],
    )
    return lookup_join(
        fingerprints_df, with_leader_df.select("fingerprint", "leader"), ["fingerprint"]
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "ifnull(leader, key).doc_id AS component_id",
        "key",
        "leader",
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first row of each group from `find_near_duplicate_groups`, unchanged.

    Each such row is returned once, even if it is duplicated in `docs`.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "leader IS NOT NULL"
    )
    key_counts_df = groups_df.groupBy("key", expr("key = leader AS leads")).count()
    duplicates_df = staged(key_counts_df.filter("NOT leads OR count > 1"))
    unique_df = join_document_results(docs, document_key(), duplicates_df, "left_anti")
    duplicate_leaders_df = join_document_results(
        docs, document_key(), duplicates_df.filter("leads"), "left_semi"
    )
    return unique_df.unionByName(
        duplicate_leaders_df.groupBy("key").agg(pick_representative_document())
    ).select("document.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within `max_distance`.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = lengths_to_bounds(batch["members"].value_lengths().to_numpy())
            fingerprints = batch["members"].flatten().to_numpy()
            for _, offsets in iter_row_slices(bounds, _SEARCH_BATCH_SIZE):
                yield _search_buckets(
                    fingerprints[offsets[0] : offsets[-1]],
                    np.diff(offsets),
                    max_distance,
                )

    buckets = _assign_bounded_buckets(
        fingerprints_df, max_distance + 1, bucket_size
    ).groupBy("bucket")
    members_df = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return members_df.select("members").mapInArrow(
        search_batches, "high bigint, low bigint"
    )


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, num_masks: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets so that any two differing in fewer than `num_masks` bits share a bucket."""
    initial_masks = [
        sum(1 << bit for bit in range(mask_idx, 64, num_masks))
        for mask_idx in range(num_masks)
    ]
    masks = lit(np.array(initial_masks, np.uint64).view(np.int64))
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).alias("bucket"), masks.alias("masks")
    )
    bounded_dfs = []
    while True:
        bucketed_df = pending_df.select(
            "fingerprint", "bucket", explode("masks").alias("mask")
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_df = bucket_stats_df.filter(
            (col("size") > bucket_size) & (bit_count("varying") >= num_masks)
        )
        oversized_df = staged(
            oversized_df.select(
                "bucket", _split_bitmask(col("varying"), num_masks).alias("masks")
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, bucketed_df)
        bounded_dfs.append(
            lookup_join(bucketed_df, oversized_df, ["bucket"], "left_anti")
        )
        pending_df = staged(lookup_join(bucketed_df, oversized_df, ["bucket"], "inner"))


def _split_bitmask(mask: Column, num_masks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `num_masks` disjoint masks."""
    all_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_submask(mask_idx: Column) -> Column:
        submask_bits = F.filter(
            set_bits, lambda _, index: index % num_masks == mask_idx
        )
        return aggregate(
            submask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(num_masks))), build_submask)


def _search_buckets(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning edges for the near-duplicates in each bucket. Buckets are contiguous in `fingerprints`."""
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, NUM_PIVOTS, np.uint64)
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints.view(np.uint64)).view(
        np.int8
    )
    # Sort each bucket by distance to the first pivot so that a row's candidates directly follow it.
    sort_keys = (
        np.repeat(np.arange(len(bucket_sizes)), bucket_sizes) * 256 + distances[0]
    )
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    distances = distances.take(order, 1)
    sort_keys = sort_keys[order]
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    edges = np.empty((2, 0), np.int64)
    rows = np.arange(len(sort_keys))
    for offset in range(1, candidate_counts.max() + 1):
        rows = rows[candidate_counts[rows] >= offset]
        candidates = rows[
            np.abs(distances.take(rows, 1) - distances.take(rows + offset, 1)).max(
                axis=0
            )
            <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        edges = np.hstack(
            [
                edges,
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ],
            ]
        )
        if edges.shape[1] > 4 * len(fingerprints):
            edges = np.stack(compute_star_edges(*edges).columns)
    return compute_star_edges(*edges)


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = Words(texts)
    offsets = lengths_to_bounds(words.ends - words.starts)
    normalized = (
        np.insert(texts.data[words.inside], offsets[1:], ord(" ")).tobytes().lower()
    )
    offsets += np.arange(len(offsets))
    widths = np.minimum(words.lengths, shingle_words)
    shingle_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    shingle_starts = ranges(words.bounds[:-1], shingle_counts)
    shingles = zip(
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(normalized[start:end], HASH_SEED)
            for start, end in shingles
        ],
        "<u8",
    )
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
