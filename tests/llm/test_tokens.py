"""Tests for tokenization, token files and sequence packing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catchment.errors import SettingError
from catchment.llm import jobs
from catchment.llm.packing import assemble_sequences, pack_documents
from catchment.llm.packing_plan import plan_packing
from catchment.llm.pfor import decode_blocks, encode_blocks
from catchment.llm.texts import lengths_to_bounds
from catchment.llm.token_files import TokenFile, read_token_files, write_token_files
from catchment.llm.tokens import Encoder, resolve_tokenizer_path
from catchment.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, make_texts
from tests.support import assert_same_rows, collect_sorted_column, rows_of

TOKENIZER_PATH = resolve_tokenizer_path(jobs.TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)

edge_case_text = st.lists(
    st.sampled_from([*" \n\v\x1c ́.,'aAsΣİ1中", "'re", "<|endoftext|>"])
    | st.text(max_size=3),
    max_size=25,
).map("".join)


def encode_token_ids(text, end_id):
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(spark, name):
    encoder = Encoder(spark, resolve_tokenizer_path(name), 7)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(st.lists(edge_case_text, min_size=1, max_size=4))
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_reference(texts):
        ids, bounds = encoder.encode(make_texts(*texts))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    assert_matches_reference()


@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(1, 150)), min_size=1, max_size=8
    ),
    st.sampled_from([0, 90, 100]),
)
@settings(deadline=None, database=None)
def test_pfor_blocks_round_trip(runs, percentile):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.integers(0, 2**bit_width, count, np.uint32) for bit_width, count in runs]
    )
    encoded, block_sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(encoded, lengths_to_bounds(block_sizes)[:-1])[
            : len(values)
        ].tolist()
        == values.tolist()
    )


def test_outliers_are_patched_without_increasing_block_bit_width():
    values = 40_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] = 2**18
    assert encode_blocks(values)[1].tolist() == [7 + 3 * 16 + 2 * (1 + 2)]


def expected_token_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encoded = [encode_token_ids(row[1], 1) for row in sorted_rows]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(sorted_rows, offsets, encoded)
    ]


def test_sample_export_contains_all_token_ids(spark, samples):
    expected = expected_token_rows(
        [(doc.doc_id, doc.text) for doc in samples.rows("documents")]
    )
    assert_same_rows(
        jobs.token_file_export(spark, samples.path),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=len)
def test_edge_case_rows_round_trip_and_orphan_files_are_ignored(spark, folder, rows):
    folder = folder / "odd name 100%"
    write_token_files(
        documents(spark, rows), folder, TOKENIZER_PATH, end_id=1, file_tokens=300
    )
    Path(folder.path, "tokens-of-a-lost-task.pfor").write_bytes(b"made-up damage")
    assert_same_rows(read_token_files(folder), expected_token_rows(rows))
    with pytest.raises(SettingError):
        write_token_files(documents(spark, rows), folder, TOKENIZER_PATH, end_id=1)


def test_null_id_rows_are_distributed_across_tasks_in_order(spark, folder):
    rows = [(None, generate_text(n, 20)) for n in range(400)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), folder, TOKENIZER_PATH, end_id=1)
    assert (
        max(
            collect_sorted_column(
                spark.read.parquet((folder / "manifest").path), "n_docs"
            )
        )
        < len(rows) / 3
    )
    assert_same_rows(read_token_files(folder), expected_token_rows(rows))


def test_token_file_supports_random_access(spark, folder):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS[4:5]), folder, TOKENIZER_PATH, end_id=1
    )
    (path,), ids = Path(folder.path).glob("*.pfor"), encode_token_ids(
        EDGE_CASE_ROWS[4][1], 1
    )
    for start, end in [(0, 1), (127, 129), (256, 384), (300, len(ids))]:
        assert (
            TokenFile(pa.BufferReader(path.read_bytes())).tokens(start, end).tolist()
            == ids[start:end].tolist()
        )
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_packing_plan_assigns_each_chunk_exactly_once(length_counts, n_groups):
    planned_counts = Counter()
    for n_sequences, lengths in plan_packing(
        length_counts, 60, n_groups, small_length=10
    ):
        assert n_sequences > 0 and 0 < sum(lengths) <= 60
        planned_counts.update(
            {length: count * n_sequences for length, count in Counter(lengths).items()}
        )
    assert planned_counts == length_counts


def test_configuration_packing_outperforms_best_fit():
    length_counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    configuration_plan, best_fit_plan = (
        plan_packing(length_counts, 1000, 10, small_length)
        for small_length in (100, 1000)
    )
    assert sum(pattern.sequences for pattern in best_fit_plan) == 1100
    assert sum(pattern.sequences for pattern in configuration_plan) <= 901


def check_packing(packed_df, rows, capacity):
    """Validate the packing and return the sequence count and its lower bound (total tokens / capacity)."""
    expected = [
        (
            row[0],
            start // capacity,
            start,
            len(chunk := ids[start : start + capacity]),
            zlib.crc32(chunk),
        )
        for row in rows
        for ids in [encode_token_ids(row[1], 0)]
        for start in range(0, len(ids), capacity)
    ]
    actual = rows_of(packed_df.drop("ids"))
    sequences = defaultdict(list)
    assert_same_rows([row[:5] for row in actual], expected)
    for *_, length, _, sequence_id, offset in actual:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences), sum(row[3] for row in expected) / capacity


def test_sample_packing_is_near_optimal(spark, samples):
    rows = [(doc.doc_id, doc.text) for doc in samples.rows("documents")]
    n_sequences, lower_bound = check_packing(
        jobs.sequence_packing(spark, samples.path), rows, 2048
    )
    assert n_sequences <= 1.005 * lower_bound + 1


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(n % 200, "one hot length") for n in range(500)], []],
    ids=len,
)
def test_edge_case_rows_are_packed_and_assembled(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, end_id=0, capacity=256
    )
    n_sequences, _ = check_packing(packed_df, rows, 256)
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == n_sequences
    for sequence_id, offset, ids in rows_of(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
