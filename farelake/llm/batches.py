"""Helpers for processing texts within a task, in size-bounded slices and once per distinct word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column

# The arrays derived from a slice use about 20 times as much memory as its texts.
_SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The seed of Spark's `xxhash64`, so that a string has the same hash in Python and in SQL.
_HASH_SEED = 42


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of one slice, unless the session already sets a batch size.

    Results are the same either way, but the default holds on the order of 100 MB of text per core
    outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _SLICE_BYTES)


def to_valid_text(value: ColumnOrName) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(value).cast("string")), F.lit(""))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about two million text bytes or list items each, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(values)]):
        yield slice(start, stop)
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *extra_cols: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the text column and any extra columns."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())

    return F.arrow_udf(apply, result_type)(F.struct(to_valid_text(text), *extra_cols))


def hash_values(values: Iterable[str | bytes]) -> np.ndarray:
    """Return the XXH64 hash of each value, matching Spark's `xxhash64`."""
    digests = map(xxhash.xxh64_intdigest, values, repeat(_HASH_SEED))
    return np.fromiter(digests, np.uint64).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, in order: `vocabulary[codes[i]]` occurs in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Build from one list of strings per text, dropping empty and whitespace-only strings."""
        encoded = pc.list_flatten(word_lists).dictionary_encode()
        is_word = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(word_lists)), pc.list_value_length(word_lists).to_numpy()
        )
        mask = is_word[codes]
        new_codes = np.cumsum(is_word) - 1
        vocabulary = encoded.dictionary.filter(is_word)
        return cls(
            vocabulary, new_codes[codes[mask]], text_indices[mask], len(word_lists)
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally only those in `selection`."""
        return np.bincount(self.owners[selection], minlength=self.text_count)

    def total(self, weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the weights of each text's words, given one weight per vocabulary entry."""
        values = np.asarray(weights).astype(np.float64)
        return np.bincount(self.owners, values[self.codes], self.text_count)

    def tally(
        self, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies per text or group, as (text or group index, word code, count)."""
        vocab_size = max(len(self.vocabulary), 1)
        group_indices = (
            self.owners if groups is None else groups.astype(np.int64)[self.owners]
        )
        keys, counts = np.unique(
            group_indices * vocab_size + self.codes, return_counts=True
        )
        return *np.divmod(keys, vocab_size), counts
