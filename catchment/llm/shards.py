"""Shard a corpus so that all occurrences of a window of symbols are co-located in one index.

Indexing arbitrary partitions would miss duplicates across partitions, and querying every index for
every document is quadratic. Instead, each window is keyed by its *anchor*, the minimum hash of its
shorter substrings (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors.

1. Each block of documents emits its distinct anchors as six-byte records.
2. Anchors found in only one document cannot belong to a duplicate and are dropped. The rest get a
   *route*: a partition key for the text segment that first reported the anchor. Adjacent windows of
   duplicated text therefore share a route and are shuffled as one *passage*.
3. Routes are hash-partitioned into shards, and each shard's index finds the exact duplicate windows.
4. A skewed route that exceeds the shard size is salted across several shards. The first occurrences
   within each salted partition are reprocessed, with the whole window as the anchor, until no route
   is oversized.

Hashes only determine where text is compared. A collision adds a little work but never changes the result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from catchment.errors import SettingError
from catchment.llm.tables import document_key, staged
from catchment.llm.texts import Texts, Words, ranges, to_utf8_bytes
from catchment.operators.joins import lookup_join
from catchment.operators.ranges import merge_ranges

BLOCK_BYTES = 4 * 1024 * 1024

_BLOCKS_PER_TASK = 6
_ORIGIN = ("doc_id", "text_key", "start")
_PASSAGES = (
    "doc_id bigint, text_key bigint, route bigint, content binary, starts array<bigint>"
)
_VERDICTS = "doc_id bigint, text_key bigint, starts array<bigint>, low bigint, high bigint, content binary"
_LETTERS = "receiver bigint, sender bigint, records binary"
_ANNOUNCEMENT = np.dtype([("tag", "<u4"), ("stretch", "<u2")])
_ANSWER = np.dtype([("tag", "<u4"), ("route", "<i8")])

# The top bit of the `stretch` field flags an anchor that occurs in multiple documents of the block.
_SHARED = 1 << 15
_HASHED_AT_ONCE = 1 << 15
_ODD_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a duplicate search, including the function that searches each shard.

    `find(passages, owners, window)` returns a per-symbol mask that is true where the window starting
    there also occurs in a passage with a lower owner ID. `window`, `anchor` and `stretch` (the segment
    length) are measured in symbols.
    """

    split: Callable[[Texts], Texts | Words]
    find: Callable[[Texts | Words, np.ndarray, int], np.ndarray]
    window: int
    anchor: int
    stretch: int
    shard_bytes: int
    seed: int = 0


def find_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return `key` and sorted maximal `spans` for each document that duplicates text from one with a lower ID."""
    if search.window < 2:
        raise SettingError("a window needs at least two symbols")
    keyed_df = _prepare_search_input(docs).select(
        document_key().alias("key"), to_utf8_bytes("text").alias("content")
    )
    pieces = keyed_df.select("key.*", lit(0).cast("bigint").alias("start"), "content")
    match_dfs = []
    while True:
        results_df, is_complete = _search_shards(
            staged(_shared_passages(pieces, search)), search
        )
        match_dfs.append(results_df.filter("content IS NULL"))
        if is_complete:
            return _aggregate_spans_by_document(reduce(DataFrame.union, match_dfs))
        pieces = results_df.filter("content IS NOT NULL").drop("end")
        # Shorter segments mean fewer distinct windows per route, so its salted partitions overlap more.
        search = replace(
            search,
            anchor=search.window,
            stretch=max(1, search.stretch // 4),
            seed=search.seed + 1,
        )


def _prepare_search_input(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate rows, since all copies of a row would land in the same block.

    The deduplication shuffle is skipped when IDs are already unique.
    """
    valid_df = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")
    return (
        valid_df
        if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty()
        else valid_df.distinct()
    )


def _estimate_num_groups(df: DataFrame, size: int | None, group_bytes: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, (size or 0) // group_bytes + 1
    )


def _group_round_robin(
    df: DataFrame, name: str, number: Column, num_tasks: int
) -> GroupedData:
    """Assign numbered groups to tasks round-robin. Hash partitioning would skew the load across tasks."""
    return (
        df.withColumn(name, number.cast("int"))
        .repartitionById(num_tasks, name)
        .groupBy(name)
    )


def _shared_passages(pieces: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return passages whose anchors occur in multiple documents, with their `route` and document offsets (`starts`)."""
    total_bytes = pieces.agg(F.sum(length("content"))).first()[0]
    num_blocks, num_tasks = (
        _estimate_num_groups(pieces, total_bytes, count * BLOCK_BYTES)
        for count in (1, _BLOCKS_PER_TASK)
    )

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _AnchoredBlock(block, search, num_blocks).announcements()

    def extract_passages(block: pa.Table, route_messages: pa.Table) -> pa.Table:
        return _AnchoredBlock(block, search, num_blocks).passages(route_messages)

    def group_by_block() -> GroupedData:
        return _group_round_robin(
            pieces, "block", pmod(xxhash64(*_ORIGIN), lit(num_blocks)), num_tasks
        )

    def group_by_receiver(letters: DataFrame) -> GroupedData:
        return _group_round_robin(letters, "receiver", col("receiver"), num_tasks)

    routes_df = group_by_receiver(
        group_by_block().applyInArrow(emit_anchors, _LETTERS)
    ).applyInArrow(_assign_routes, _LETTERS)
    passages = (
        group_by_block()
        .cogroup(group_by_receiver(routes_df))
        .applyInArrow(extract_passages, _PASSAGES)
    )
    return passages.withColumn("bytes", length("content"))


def _search_shards(passages: DataFrame, search: RepeatSearch) -> tuple[DataFrame, bool]:
    """Search each shard and return the resulting ranges and whether the search is complete.

    Confirmed duplicates have null `content`; unresolved ranges keep it for the next pass. The search
    is complete when no route was salted, since no range can then be unresolved.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        symbols = search.split(Texts.of(shard["content"]))
        is_duplicate = search.find(
            symbols,
            np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1],
            search.window,
        )
        is_salted = np.repeat(shard["parts"].is_valid().to_numpy(), symbols.lengths)
        is_unresolved = is_salted & ~is_duplicate & (symbols.room() >= search.window)
        duplicates = _build_match_ranges(
            shard, symbols, is_duplicate, search.window, with_content=False
        )
        return pa.concat_tables(
            [
                duplicates,
                _build_match_ranges(
                    shard, symbols, is_unresolved, search.window, with_content=True
                ),
            ]
        )

    route_sizes_df = passages.groupBy("route").agg(F.sum("bytes").alias("bytes"))
    total_bytes, max_route_bytes = route_sizes_df.agg(
        F.sum("bytes"), F.max("bytes")
    ).first()
    if is_complete := (max_route_bytes or 0) <= search.shard_bytes:
        salted_df = passages.withColumn("parts", lit(None).cast("bigint"))
    else:
        salt_counts_df = route_sizes_df.select(
            "route", ceil(col("bytes") / search.shard_bytes).alias("parts")
        )
        salted_df = lookup_join(passages, salt_counts_df.filter("parts > 1"), ["route"])
    salt = pmod(xxhash64("doc_id", "text_key", "starts", lit(search.seed)), "parts")
    num_shards = _estimate_num_groups(passages, total_bytes, search.shard_bytes)
    shard_id = pmod(xxhash64("route", salt), lit(num_shards))
    ranges_df = _group_round_robin(
        salted_df.drop("bytes"), "shard", shard_id, num_shards
    ).applyInArrow(search_shard, _VERDICTS)
    results_df = ranges_df.withColumn("at", explode("starts")).selectExpr(
        "doc_id", "text_key", "at + low AS start", "at + high AS end", "content"
    )
    return (results_df if is_complete else staged(results_df)), is_complete


def _aggregate_spans_by_document(matches_df: DataFrame) -> DataFrame:
    merged_df = merge_ranges(matches_df, ["doc_id", "text_key"])
    spans_df = merged_df.groupBy("doc_id", "text_key").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    return staged(spans_df.select(struct("doc_id", "text_key").alias("key"), "spans"))


class _AnchoredBlock:
    """A block of document fragments, split into runs of consecutive windows with the same anchor.

    The high 32 bits of an anchor hold its receiver group ID, and the low 32 bits hold its tag.
    """

    def __init__(self, block: pa.Table, search: RepeatSearch, num_receivers: int):
        # Routes encode offsets in the block, so row order must be deterministic across task retries.
        self.rows = block.sort_by([(name, "ascending") for name in _ORIGIN])
        self.search = search
        self.symbols = search.split(Texts.of(self.rows["content"]))
        bounds = self.symbols.bounds
        starts, hashes = _find_anchor_changes(self.symbols, search)
        row_idx = self.symbols.rows_at(starts)
        ends = np.minimum(
            np.append(starts[1:], bounds[-1]), bounds[row_idx + 1] - search.window + 1
        )
        is_valid = ends > starts
        self.starts, self.ends, self.doc_ids = (
            starts[is_valid],
            ends[is_valid],
            self.rows["doc_id"].to_numpy()[row_idx[is_valid]],
        )
        hashes = _mix_hashes(hashes[is_valid])
        self.anchors = (
            (hashes >> 32) * num_receivers >> 32 << 32 | hashes & 0xFFFFFFFF
        ).astype(np.int64)

    def announcements(self) -> pa.Table:
        order = np.argsort(self.anchors)
        group_starts = _group_starts(self.anchors[order])
        anchors = self.anchors[order[group_starts]]
        doc_ids = self.doc_ids[order]
        is_shared = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
            doc_ids, group_starts
        )
        segments = (
            np.minimum.reduceat(self.starts[order], group_starts)
            // self.search.stretch
            % _SHARED
        )
        records = np.rec.fromarrays(
            [anchors & 0xFFFFFFFF, segments + is_shared * _SHARED], _ANNOUNCEMENT
        )
        return _pack_messages(self.rows["block"][0].as_py(), anchors >> 32, records)

    def passages(self, route_messages: pa.Table) -> pa.Table:
        senders, records = _unpack_messages(route_messages, _ANSWER)
        shared_anchors = np.append(
            senders << 32 | records["tag"], np.iinfo(np.int64).max
        )
        positions = np.searchsorted(shared_anchors, self.anchors)
        is_shared = shared_anchors[positions] == self.anchors
        starts = self.starts[is_shared]
        ends = self.ends[is_shared]
        routes = records["route"][positions[is_shared]]
        group_starts = np.flatnonzero(
            (starts != np.roll(ends, 1)) | (routes != np.roll(routes, 1))
        )
        starts = starts[group_starts]
        ends = np.maximum.reduceat(ends, group_starts)
        routes = routes[group_starts]
        # Only repetitive text has long runs on one route. Chunk them so identical chunks are shuffled once.
        chunk_size = 2 * self.search.stretch
        chunk_counts = -((starts - ends) // chunk_size)
        starts = (
            np.repeat(starts, chunk_counts)
            + ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
        )
        ends = (
            np.minimum(np.repeat(ends, chunk_counts), starts + chunk_size)
            + self.search.window
            - 1
        )
        row_idx = self.symbols.rows_at(starts)
        columns = {
            name: self.rows[name].take(row_idx) for name in ("doc_id", "text_key")
        }
        columns |= {
            "route": np.repeat(routes, chunk_counts),
            "content": self.symbols.excerpts(starts, ends),
        }
        chunks = pa.table(
            columns
            | {
                "start": starts
                - self.symbols.bounds[row_idx]
                + self.rows["start"].to_numpy()[row_idx]
            }
        )
        distinct_chunks = chunks.group_by([*columns], use_threads=False).aggregate(
            [("start", "list")]
        )
        return distinct_chunks.rename_columns([*columns, "starts"])


def _assign_routes(letters: pa.Table) -> pa.Table:
    """Assign routes to anchors found in multiple documents and return them to each block, sorted by tag."""
    block_ids, records = _unpack_messages(letters, _ANNOUNCEMENT)
    indexed_tags = np.sort(
        records["tag"].astype(np.uint64) << 32
        | np.arange(len(records), dtype=np.uint64)
    )
    tags = indexed_tags >> 32
    order = (indexed_tags & 0xFFFFFFFF).astype(np.int64)
    group_starts = _group_starts(tags)
    block_counts = np.diff(group_starts, append=len(tags))
    segments = records["stretch"][order[group_starts]]
    routes = np.where(
        (block_counts > 1) | (segments >= _SHARED),
        block_ids[order[group_starts]] * _SHARED + segments % _SHARED,
        -1,
    )
    record_routes = np.empty(len(order), np.int64)
    record_routes[order] = np.repeat(routes, block_counts)
    has_route = record_routes >= 0
    assignments = np.rec.fromarrays(
        [records["tag"][has_route], record_routes[has_route]], _ANSWER
    )
    return _pack_messages(
        letters["receiver"][0].as_py(), block_ids[has_route], assignments
    )


def _pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack `records` into one row per receiver. `receivers` must be sorted.

    One row per record would take several times as much space.
    """
    group_starts = _group_starts(receivers)
    packed = Texts(
        np.frombuffer(records.tobytes(), np.uint8),
        np.append(group_starts, len(records)) * records.itemsize,
    )
    senders = np.full(len(group_starts), sender)
    return pa.table(
        {
            "receiver": receivers[group_starts],
            "sender": senders,
            "records": packed.to_arrow().cast(pa.binary()),
        }
    )


def _unpack_messages(
    letters: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders and records, sorted by sender."""
    letters = letters.sort_by("sender")
    packed = Texts.of(letters["records"])
    return np.repeat(
        letters["sender"].to_numpy(), packed.lengths // dtype.itemsize
    ), packed.data.view(dtype)


def _find_anchor_changes(
    symbols: Texts | Words, search: RepeatSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where a row starts or the minimum hash changes, and the hash at each."""
    symbol_hashes = symbols.hashes()
    is_row_start = np.zeros(len(symbol_hashes) + 1, bool)
    is_row_start[symbols.bounds] = True
    starts = [np.empty(0, np.int64)]
    min_hashes = [np.empty(0, np.uint64)]
    for offset in range(0, len(symbol_hashes) - search.window + 1, _HASHED_AT_ONCE):
        hashes = symbol_hashes[
            offset : offset + _HASHED_AT_ONCE + search.window - 1
        ].astype(np.uint64)
        for shift in _doubling_shifts(search.anchor):
            hashes = (
                hashes[:-shift]
                * np.uint64(pow(_ODD_FACTOR + 2 * search.seed, shift, 2**64))
                + hashes[shift:]
            )
        hashes *= np.uint64(_ODD_FACTOR)
        for shift in _doubling_shifts(search.window - search.anchor + 1):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        changes = np.flatnonzero(
            np.append(True, hashes[1:] != hashes[:-1])
            | is_row_start[offset : offset + len(hashes)]
        )
        starts.append(offset + changes)
        min_hashes.append(hashes[changes])
    return np.concatenate(starts), np.concatenate(min_hashes)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that combine per-symbol values into rolling aggregates over `width` symbols."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Remix minimum hashes, which are biased toward small values, to restore a uniform distribution."""
    hashes = (hashes ^ hashes >> 32) * np.uint64(_ODD_FACTOR)
    return hashes ^ hashes >> 32


def _group_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def _build_match_ranges(
    shard: pa.Table,
    symbols: Texts | Words,
    mask: np.ndarray,
    window: int,
    with_content: bool,
) -> pa.Table:
    """Return the passage and passage-relative symbol range for each run of windows selected by `mask`."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + window - 1
    row_idx = symbols.rows_at(starts)
    content = (
        symbols.excerpts(starts, ends)
        if with_content
        else pa.nulls(len(row_idx), pa.binary())
    )
    passages = {
        name: shard[name].take(row_idx) for name in ("doc_id", "text_key", "starts")
    }
    relative_offsets = {
        "low": starts - symbols.bounds[row_idx],
        "high": ends - symbols.bounds[row_idx],
    }
    return pa.table(passages | relative_offsets | {"content": content})
