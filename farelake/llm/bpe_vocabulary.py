"""Byte-level BPE vocabularies, and an encoder that applies their merges within a task."""

import base64
import heapq
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from farelake.llm.batches import sizes_to_offsets, to_bytes_and_offsets, to_binary_array
from farelake.llm.pre_tokens import PreTokenizer

TOKEN_DTYPE = np.dtype("<u4")

# The split pattern used by the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, every whitespace character starts with a control byte, a space or one of these four bytes.
_MAY_BE_SPACE = (np.arange(256) <= 0x20) | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_NO_TOKEN = np.iinfo(TOKEN_DTYPE).max
_WORD_CACHE_SIZE = 340_000
_SHORT_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the pre-tokenization pattern.

    Every single byte needs a rank. The pattern must match at any position and not use lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def from_ranks_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    @classmethod
    def from_tokenizer_file(cls, path: str) -> "Vocabulary":
        """From the JSON of a plain byte-level `tokenizers` model, without its special tokens."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        tokens = ("".join(pair).replace(" ", "") for pair in model.get("merges", []))
        merged_ids = [model["vocab"][token] for token in tokens]
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and all(token["special"] for token in config["added_tokens"])
        )
        if not (is_plain and merged_ids and merged_ids == sorted(merged_ids)):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in merge order"
            )
        # The file stores visible bytes as themselves, and maps the rest to code points from 256 up.
        invisible_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        unicode_to_byte = dict(enumerate(invisible_bytes, 256))
        special_ids = {token["id"] for token in config["added_tokens"]}
        tokens = (
            (text.translate(unicode_to_byte), rank)
            for text, rank in model["vocab"].items()
        )
        return cls(
            {
                text.encode("latin-1"): rank
                for text, rank in tokens
                if rank not in special_ids
            }
        )

    def tables(self) -> dict:
        """Build the `Encoder` lookup tables: ranks, mergeable token pairs and their merged ids."""
        ranks = self.ranks
        merges = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        pairs = pd.Index(list(merges), "int64")
        merged_ids = np.array([*merges.values(), _NO_TOKEN])
        return {"ranks": ranks, "pairs": pairs, "merged": merged_ids}

    def broadcast(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the lookup tables, and return a factory that creates an encoder in a task."""
        pre_tokenizer = PreTokenizer(self.pattern)
        tables = spark.sparkContext.broadcast(self.tables())
        return lambda: Encoder(pre_tokenizer, **tables.value)


def _merge_long_pre_token(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the token ids of one pre-token, using a heap to merge in near-linear time."""
    size = len(pre_token)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pairs = (
        (ranks.get(pre_token[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        for left, boundary, right in (prev_pos[start], start, end), (
            start,
            end,
            next_pos[end],
        ):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(pre_token[left:right])) is not None
            ):
                heapq.heappush(heap, (rank, left, boundary, right))
    return [
        ranks[pre_token[start:end]]
        for start, end in enumerate(next_pos[:size])
        if end > 0
    ]


def _concat_ranges(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive indices in `boundaries`."""
    data, offsets = to_bytes_and_offsets(values)
    return to_binary_array(data, offsets[boundaries])


class Encoder:
    """BPE encoder that packs each text's token ids into one binary value of `TOKEN_DTYPE` integers.

    A pre-token that is not in the vocabulary starts as single bytes. The adjacent pair that forms
    the lowest-ranked token is merged, leftmost first on ties, until no pair can be merged.
    """

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        ranks: dict[bytes, int],
        pairs: pd.Index,
        merged: np.ndarray,
    ):
        self._split = pre_tokenizer.split
        self._is_usual = pre_tokenizer.pattern.pattern == SPLIT_PATTERN
        self._ranks = ranks
        self._pairs = pairs
        self._merged = merged
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._known: dict[bytes, bytes] = {}

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges to pre-tokens, as rows of a matrix that loses a column per step.

        Each pre-token's ids are written from its byte offset; all other positions are `_NO_TOKEN`.
        """
        ids = np.full(len(data), _NO_TOKEN, TOKEN_DTYPE)
        row_starts = rows = np.zeros(0, np.int64)
        for width in range(sizes.max(initial=0), 0, -1):
            new_starts = starts[sizes == width]
            columns = np.arange(width)
            row_starts = np.r_[row_starts, new_starts]
            rows = np.r_[
                rows.reshape(-1, width),
                self._byte_ids[data[new_starts[:, None] + columns]],
            ]
            merge_ranks = np.full(rows.shape, _NO_TOKEN)
            pair_indices = self._pairs.get_indexer(
                (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
            )
            merge_ranks[:, :-1] = self._merged[pair_indices].reshape(
                len(rows), width - 1
            )
            merge_pos = merge_ranks.argmin(axis=1, keepdims=True)
            min_ranks = np.take_along_axis(merge_ranks, merge_pos, 1)
            is_done = min_ranks[:, 0] == _NO_TOKEN
            ids[row_starts[is_done, None] + columns] = rows[is_done]
            np.put_along_axis(rows, merge_pos, min_ranks, 1)
            row_starts = row_starts[~is_done]
            rows = rows[~is_done[:, None] & (columns != merge_pos + 1)]
        return ids

    def encode_pieces(self, texts: list[Sequence[str]]) -> pa.Array:
        """Encode pre-tokenized texts into token ids."""
        pre_tokens = pa.array(
            list(chain.from_iterable(texts)), pa.binary()
        ).dictionary_encode()
        distinct, (data, offsets) = pre_tokens.dictionary.to_numpy(
            False
        ), to_bytes_and_offsets(pre_tokens.dictionary)
        exact_match_ids = np.fromiter(
            map(self._ranks.get, distinct, repeat(_NO_TOKEN)), TOKEN_DTYPE
        )
        sizes = np.where(exact_match_ids == _NO_TOKEN, np.diff(offsets), 0)
        ids = self._merge_short(
            data, offsets[:-1], np.where(sizes > _SHORT_BYTES, 0, sizes)
        )
        ids[offsets[:-1][sizes == 0]] = exact_match_ids[sizes == 0]
        for index in np.flatnonzero(sizes > _SHORT_BYTES):
            merged_ids = _merge_long_pre_token(distinct[index], self._ranks)
            ids[offsets[index] :][: len(merged_ids)] = merged_ids
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        encoded = to_binary_array(
            ids[token_positions],
            token_positions.searchsorted(offsets) * TOKEN_DTYPE.itemsize,
        )
        return _concat_ranges(
            encoded.take(pre_tokens.indices), sizes_to_offsets(list(map(len, texts)))
        )

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        is_single_pre_token = (
            pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(False)
            & self._is_usual
        )
        flagged_words = zip(words.to_numpy(False), is_single_pre_token.tolist())
        pre_tokens = [
            (word,) if is_single else self._split(word)
            for word, is_single in flagged_words
        ]
        return self.encode_pieces(pre_tokens).to_numpy(False)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode whole texts into token ids.

        The default pattern always starts a new pre-token at a space before a word. Texts are
        therefore split there, and only words missing from the cache are pre-tokenized and merged.
        """
        data, text_offsets = to_bytes_and_offsets(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._is_usual:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_start[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        distinct = words.dictionary.to_numpy(False)
        ids = np.fromiter(map(self._known.get, distinct), object)
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = self._encode_words(
            words.dictionary.filter(is_cache_miss).cast(pa.string())
        )
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        is_cache_miss &= (
            np.diff(to_bytes_and_offsets(words.dictionary)[1]) <= _SHORT_BYTES
        )
        self._known.update(zip(distinct[is_cache_miss], ids[is_cache_miss]))
        encoded_words = pa.array(ids, pa.binary()).take(words.indices)
        return _concat_ranges(encoded_words, word_offsets.searchsorted(text_offsets))
