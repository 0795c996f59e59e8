"""Text tokenization using a `tokenizers` definition file."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from itertools import batched, chain
from operator import or_
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Encoding, Tokenizer

from catchment.llm.texts import (
    SLICE_BYTES,
    Texts,
    Words,
    lengths_to_bounds,
    ranges,
    iter_row_slices,
    to_utf8_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# The word cache uses 128 MiB, plus up to 64 MiB for the token id pool. Words too long for a key are not cached.
_CACHE_SLOT_BITS = 22
_ID_POOL_SIZE = 1 << 24
_KEY_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_KEY_BYTES = _KEY_HASH_MULTIPLIERS.nbytes
_TOKENIZE_BATCH_SIZE = 256
_PROBE_TEXT = "  It's 12 o'clock,\tsaid\r\n\nÉMILE.\vΟΔΟΣ ́x\f'sure' 中文 e.g., ...  !  done.\n".encode()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes each text without adding special tokens, then appends `end_id`.

    A tokenizer that discards whitespace encodes a word the same way in any context. This is checked once
    with a probe text, and if it holds, token ids are cached per word. Otherwise, texts are tokenized whole.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        # Broadcast so executors don't need the file. Workers reuse this dict, and the cache added to it, across tasks.
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self.end_id = end_id

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (document ids, token ids, bounds) for each slice of rows from `prepare_encoder_input`."""
        for batch in batches:
            for row_slice, _ in iter_row_slices(
                Texts.of(batch["text"]).bounds, slice_bytes
            ):
                yield batch["doc_id"][row_slice], *self.encode(
                    Texts.of(batch["text"][row_slice])
                )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        ids, bounds = (
            self._by_word(texts) if self._words_stand_alone else self._by_text(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _by_text(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._known.tokenize(text).ids for text in _decode_texts(texts.to_arrow())
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_bounds(
            [*map(len, encoded)]
        )

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, text_bounds = _pretokenize(texts)
        ids, bounds = self._known.encode(words)
        return ids, bounds[text_bounds]

    @cached_property
    def _known(self) -> "_KnownWords":
        worker_state = self._per_worker.value
        if "words" not in worker_state:
            worker_state["words"] = _KnownWords(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["words"]

    @cached_property
    def _words_stand_alone(self) -> bool:
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        return np.array_equal(self._by_text(probe)[0], self._by_word(probe)[0])


class _KnownWords:
    """A cache of token ids per word, backed by a fixed-size hash table with vectorized lookups.

    Each slot stores the word's bytes and length, so hits are exact, and the location of its ids in a pool.
    A collision evicts the existing entry, and the cache is cleared when the pool is full.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()

    def tokenize(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def encode(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each word."""
        if self._used > _ID_POOL_SIZE:
            self._forget()
        keys = _build_cache_keys(words)
        slots = (keys @ _KEY_HASH_MULTIPLIERS >> 64 - _CACHE_SLOT_BITS).astype(np.intp)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            reduce(or_, (entries[:, :-1] != keys).T) | (words.lengths >= _KEY_BYTES)
        )
        distinct = words.to_arrow().take(misses).dictionary_encode()
        entries[misses, :-1], entries[misses, -1] = (
            keys[misses],
            self._learn(distinct.dictionary)[distinct.indices],
        )
        self._table[slots[misses]] = entries[misses]
        starts, lengths = np.divmod(entries[:, -1].astype(np.int64), 1 << 32)
        return self._pool[ranges(starts, lengths)], lengths_to_bounds(lengths)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize `words` into the pool. Return each word's pool offset (high 32 bits) and token count (low 32 bits)."""
        ids, lengths = [], [np.empty(0, np.int64)]
        # Tokenizing many words as one text is much faster. Offsets map each token back to its word.
        for batch in batched(_decode_texts(words), _TOKENIZE_BATCH_SIZE):
            encoding, starts = self.tokenize(" ".join(batch)), lengths_to_bounds(
                [len(word) + 1 for word in batch]
            )
            ids += encoding.ids
            lengths.append(
                np.diff(
                    np.searchsorted([start for start, _ in encoding.offsets], starts)
                )
            )
        bounds = self._used + lengths_to_bounds(np.concatenate(lengths))
        if bounds[-1] > len(self._pool):
            self._pool = np.pad(
                self._pool[: self._used], (0, len(ids) + self._used // 4)
            )
        self._pool[self._used : bounds[-1]], self._used = ids, bounds[-1]
        return bounds[:-1] << 32 | np.diff(bounds)

    def _forget(self) -> None:
        self._table = np.zeros(
            (1 << _CACHE_SLOT_BITS, len(_KEY_HASH_MULTIPLIERS) + 1), np.uint64
        )
        self._pool, self._used = np.empty(0, np.uint32), 0


def _build_cache_keys(words: Texts) -> np.ndarray:
    """Pack each word's zero-padded prefix and a trailing length byte into a fixed-width key of uint64 values."""
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    keys = sliding_window_view(np.pad(words.data, (0, _KEY_BYTES)), _KEY_BYTES)[
        words.bounds[:-1]
    ]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _pretokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into words, returning one row per word and the row offsets that delimit each text.

    A trailing period or comma that follows an ASCII letter becomes a separate word.
    """
    words = Words(texts)
    data = texts.data[words.inside]
    bounds = lengths_to_bounds(words.ends - words.starts)
    split_indices = (
        np.flatnonzero(
            np.isin(data[bounds[1:] - 1], list(b".,")) & (np.diff(bounds) > 1)
        )
        + 1
    )
    split_indices = split_indices[
        np.isin(data[bounds[split_indices] - 2], list(ascii_letters.encode()))
    ]
    split_bounds = np.insert(bounds, split_indices, bounds[split_indices] - 1)
    return Texts(data, split_bounds), np.searchsorted(
        split_bounds, bounds[words.bounds]
    )


def prepare_encoder_input(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
    )


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each range of `ids` to one binary value of little-endian uint32 integers."""
    return (
        Texts(
            ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8),
            bounds * TOKEN_ID_DTYPE.itemsize,
        )
        .to_arrow()
        .cast("binary")
    )
