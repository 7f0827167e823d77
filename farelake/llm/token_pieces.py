"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_binary_array,
    iter_slices,
    to_valid_text,
)
from farelake.llm.bpe_vocabulary import TOKEN_DTYPE, Vocabulary


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                token_ids, sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`.
    Special token strings are encoded as ordinary text. No shuffle is required.

    Null or empty text yields one piece containing only `eos_token_id`. Null ids are passed through,
    and duplicate rows produce duplicate pieces. Empty input returns no rows.
    """
    encoder_factory = vocabulary.broadcast(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            token_bytes, offsets = to_bytes_and_offsets(encoder.encode(rows["text"]))
            offsets //= TOKEN_DTYPE.itemsize
            token_ids = np.insert(
                token_bytes.view(TOKEN_DTYPE), offsets[1:], eos_token_id
            )
            yield _split_token_ids(
                rows["doc_id"], token_ids, np.diff(offsets) + 1, capacity
            )

    texts_df = docs.select("doc_id", to_valid_text("text").alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)
