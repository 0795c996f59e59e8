"""Sequence packing for tokenized documents. Documents that fit in one training sequence are never split."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from catchment.llm.packing_plan import PackingPattern, plan_packing
from catchment.llm.tables import get_shuffle_partitions, staged, with_prefix_sum
from catchment.llm.texts import ranges
from catchment.llm.tokens import Encoder, prepare_encoder_input, serialize_token_ids
from catchment.session import create_local_df

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    num_groups: int = 256,
    small_fraction: float = 1 / 4,
) -> DataFrame:
    """Pack documents, each terminated by `end_id`, into as few `capacity`-token sequences as the planner can find.

    Only documents longer than `capacity` are split, into full chunks plus a remainder. Returns one row per
    chunk: `doc_id`, `piece`, its `start` in the document, `length`, `ids` (little-endian uint32), `ids_crc32`,
    `sequence_id` and its `offset` in that sequence. Chunks up to `small_fraction` of the capacity count as small.

    A single plan covers the whole corpus, but only the length histogram is collected to the driver.
    Null or empty text is encoded as just `end_id`. Every row is packed, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    chunks_df = staged(_tokenize_and_chunk(docs, tokenizer_path, end_id, capacity))
    length_counts = dict(chunks_df.groupBy("length").count().collect())
    plan = plan_packing(
        length_counts, capacity, num_groups, int(capacity * small_fraction)
    )
    return _place(chunks_df, length_counts, plan)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, bounds in encoder.encode_batches(batches):
            chunk_counts = -(-np.diff(bounds) // capacity)
            row_idx = np.repeat(np.arange(len(doc_ids)), chunk_counts)
            chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_bounds = np.append(bounds[row_idx] + chunk_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_bounds),
                    "ids": serialize_token_ids(ids, chunk_bounds),
                }
            )

    chunks_df = prepare_encoder_input(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _place(
    chunks_df: DataFrame, length_counts: dict[int, int], plan: list[PackingPattern]
) -> DataFrame:
    """Rank the chunks of each length, then join each chunk to the plan slot whose range contains its rank.

    Both broadcast tables have only a few rows per possible length, regardless of the number of chunks.
    """
    spark = chunks_df.sparkSession
    total_chunks = sum(length_counts.values())
    num_buckets = 8 * get_shuffle_partitions(chunks_df)
    salt_counts = [
        (length, num_buckets * count // total_chunks + 1)
        for length, count in length_counts.items()
    ]
    salted_df = chunks_df.join(
        broadcast(create_local_df(spark, salt_counts, "length bigint, salts bigint")),
        "length",
    )
    salt = pmod(xxhash64("doc_id", "piece", "ids_crc32"), "salts")
    ranked_df = with_prefix_sum(
        salted_df, "rank", lit(1), col("length"), salt, ["doc_id", "piece", "ids_crc32"]
    )
    joined_df = ranked_df.join(
        broadcast(create_local_df(spark, _iter_slots(plan), _SLOT_SCHEMA)), "length"
    )
    return joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        *chunks_df.columns,
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple]:
    next_rank, first_sequence = Counter(), 0
    for num_sequences, lengths in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
