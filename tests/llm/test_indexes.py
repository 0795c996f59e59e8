"""Tests for the single-shard suffix array and FM-index against brute-force reference implementations."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm.fm_index import FMIndex, WaveletTree
from catchment.llm.suffix_array import build_plcp_array, build_suffix_array
from catchment.llm.texts import Words, lengths_to_bounds
from tests.llm.corpus import generate_text, make_texts, split_words

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=200
).map(bytes)


def assert_valid_suffix_array(content):
    text = np.frombuffer(content, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(content)), key=lambda start: content[start:]
    )
    lcp_lengths = [
        len(commonprefix([content[a:], content[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == [
        0,
        *lcp_lengths,
    ]


@given(small_alphabet_bytes)
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(content):
    assert_valid_suffix_array(content)


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 2500, 40),
        generate_text(2, 100) * 4,
        "a" * 900 + "b" + "ab" * 400,
    ],
    ids=len,
)
def test_suffixes_of_long_and_periodic_texts_are_sorted(text):
    assert_valid_suffix_array(text.encode())


def test_wavelet_tree_ranks_correctly_within_entropy_size_bound():
    rng = np.random.default_rng(1)
    sequence = np.unique(rng.zipf(1.6, 20_000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    prefix_lengths = rng.integers(0, 20_001, (2, 300))
    expected = [
        [np.sum(sequence[:length] == symbol) for symbol, length in zip(symbols, row)]
        for row in prefix_lengths
    ]
    assert tree.rank(symbols, prefix_lengths).tolist() == expected
    counts = np.bincount(sequence)
    assert tree.words.nbytes * 8 < np.sum(
        counts * (np.log2(len(sequence) / counts) + 1)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), small_alphabet_bytes.map(lambda text: text[:30])),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_matching_statistics_only_match_lower_owner_ids(passages):
    owner_ids, texts = zip(*passages)
    symbols = np.unique(np.frombuffer(b"".join(texts), np.uint8), return_inverse=True)[
        1
    ]
    patterns = symbols, lengths_to_bounds([*map(len, texts)]), np.array(owner_ids)

    def longest_match_length(suffix, owner_id):
        earlier_texts = [text for other_id, text in passages if other_id < owner_id]
        return sum(
            any(suffix[:length] in text for text in earlier_texts)
            for length in range(1, len(suffix) + 1)
        )

    expected = [
        longest_match_length(text[start:], owner_id)
        for owner_id, text in passages
        for start in range(len(text))
    ]
    assert FMIndex(*patterns).matching_statistics(*patterns).tolist() == expected


@given(st.lists(st.text(" \t\v\x1c aé", max_size=12), max_size=6))
@settings(deadline=None, database=None)
def test_words_do_not_cross_row_boundaries(texts):
    words = Words(make_texts(*texts))
    assert words.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert words.spellings().to_pylist() == [
        word.encode() for text in texts for word in split_words(text)
    ]
