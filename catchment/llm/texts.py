"""Text batches stored as flat NumPy arrays for vectorized processing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are several times larger than the input text; this limit keeps them near the CPU cache size.
SLICE_BYTES = 1024 * 1024


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_row_slices(
    bounds: np.ndarray, max_size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, bounds) pairs of at most `max_size` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop), bounds[start : stop + 1]
        start = stop


class RaggedArray:
    """Variable-length rows stored contiguously. Row `i` holds the elements in `[bounds[i], bounds[i + 1])`."""

    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each element."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def room(self) -> np.ndarray:
        """Return the number of elements remaining in the row at each position, including the current one."""
        return np.repeat(self.bounds[1:], self.lengths) - np.arange(self.bounds[-1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the elements selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


class Texts(RaggedArray):
    """A ragged array of bytes with one row per text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        values = values.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield slices of whole rows totalling at most `max_bytes`. An oversized row gets its own slice."""
        for _, bounds in iter_row_slices(self.bounds, max_bytes):
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_values`."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def hashes(self) -> np.ndarray:
        """Return the byte values, which serve as hashes that are stable across batches."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each byte range."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class Words(RaggedArray):
    """A ragged array of words split on `separators`. Word `i` covers the bytes in `[starts[i], ends[i])`."""

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE_BYTES):
        self.texts = texts
        self.inside = ~texts.is_among(separators)
        continues_word = np.zeros(len(self.inside) + 1, bool)
        continues_word[1:-1] = self.inside[:-1] & self.inside[1:]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def spellings(self) -> pa.Array:
        return Texts(
            self.texts.data[self.inside], lengths_to_bounds(self.ends - self.starts)
        ).to_arrow()

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        codes, vocabulary = self.encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[codes]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each word range."""
        return self.texts.excerpts(self.starts[starts], self.ends[ends - 1])


def map_texts(
    func: Callable[[Texts], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF. It must return one `return_type` value per row."""

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in Texts.of(values).slices()])

    # Marked nondeterministic so the optimizer does not duplicate the UDF in filters and process every text twice.
    return arrow_udf(map_batch, return_type).asNondeterministic()(to_utf8_bytes(text))
