"""Byte-level BPE encoding and decoding using a rank table.

A pattern splits text into pre-tokens, and merges never cross their boundaries. A long text is split
into overlapping chunks that separate tasks pre-tokenize. A chunk may start inside a pre-token, so
its first boundaries can be wrong; but once it shares a boundary with the previous scan, the two
agree from there on. The scans are merged at these points, and the pre-tokens are then encoded.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column, union_all
from farelake.llm.batches import (
    map_texts,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_binary_array,
    iter_slices,
    to_valid_text,
)
from farelake.llm.bpe_vocabulary import TOKEN_DTYPE, Vocabulary
from farelake.llm.pre_tokens import PreTokenizer

# A chunk boundary can truncate the last pre-token, and split 're into ' and r.
_UNSTABLE_PIECES = 2


def _merge_chunk_scans(
    text: str, scans: list[np.ndarray], pre_tokenizer: PreTokenizer
) -> Iterator[str]:
    """Yield the pre-tokens of a text by merging the boundaries found in each chunk's scan.

    A scan is used once one of its boundaries aligns with the current position. Until then, e.g.
    after a pre-token longer than the overlap, the pattern is matched against the text directly.
    """
    position, masked = 0, pre_tokenizer.masked(text)
    for scan in *scans, np.array([len(text)]):
        while position < scan[-1]:
            remaining = scan[scan.searchsorted(position) :]
            is_aligned = remaining[0] == position
            boundaries = (
                remaining.tolist()
                if is_aligned
                else pre_tokenizer.pattern.match(masked, position).span()
            )
            yield from (text[start:end] for start, end in pairwise(boundaries))
            position = boundaries[-1]


def _scan_in_chunks(
    texts_df: DataFrame, pre_tokenizer: PreTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Add a `scans` column with the pre-token lengths found in each chunk of the text."""

    def scan_chunks(chunks: pa.Array) -> pa.Array:
        split_chunks = (
            pre_tokenizer.split(chunk)[:-_UNSTABLE_PIECES]
            for chunk in chunks.to_pylist()
        )
        return pa.array(
            [list(map(len, pre_tokens)) for pre_tokens in split_chunks],
            pa.list_(pa.int32()),
        )

    def append_overlap(body: Column, index: Column) -> Column:
        return F.concat_ws("", body, F.left(F.get("bodies", index + 1), F.lit(overlap)))

    bodies = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars:d}}}+"), 0)
    scanned_chunk = F.struct(
        "number",
        F.left("chunk", F.lit(chunk_chars)).alias("body"),
        map_texts(scan_chunks, "array<int>", "chunk").alias("scan"),
    )
    return (
        texts_df.select(
            "doc_id", F.sha2("text", 256).alias("digest"), bodies.alias("bodies")
        )
        .select("doc_id", "digest", F.posexplode(F.transform("bodies", append_overlap)))
        .groupBy(
            "doc_id",
            "digest",
            F.col("pos").alias("number"),
            F.col("col").alias("chunk"),
        )
        .count()
        .withColumn("scanned", scanned_chunk)
        .groupBy("doc_id", "digest", "count")
        .agg(F.sort_array(F.collect_list("scanned")).alias("chunks"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
        .selectExpr(
            "doc_id", "array_join(chunks.body, '') AS text", "chunks.scan AS scans"
        )
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        list_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = to_bytes_and_offsets(
            tokens.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        )
        is_valid = np.array(id_lists.is_valid())
        unknown_positions = np.flatnonzero(np.diff(byte_offsets) == 0)
        is_valid[list_offsets.searchsorted(unknown_positions, "right") - 1] = False
        return pc.if_else(
            is_valid, to_binary_array(data, byte_offsets[list_offsets]), None
        )

    return decode_ids


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each whole `text`, without special tokens.

    With `round_trip`, the same task also adds `decoded`, the result of applying `decode` to the ids.

    The ids do not depend on `chunk_chars` or `overlap`. Only texts longer than one chunk are
    shuffled; the rest are encoded map-side. A null or empty text yields no ids, a null `doc_id` is
    passed through, and duplicate rows are preserved. An empty input returns no rows.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "chunks need a positive size and an overlap that is not negative"
        )
    encoder_factory = vocabulary.broadcast(docs.sparkSession)
    pre_tokenizer = PreTokenizer(vocabulary.pattern)
    decode_ids = _make_decoder(vocabulary)

    def rebuild_pre_tokens(text: pa.StringScalar, scans: pa.ListScalar) -> list[str]:
        lengths_per_chunk = (scan.values.to_numpy() for scan in scans)
        boundaries = [
            index * chunk_chars + sizes_to_offsets(lengths)
            for index, lengths in enumerate(lengths_per_chunk)
        ]
        return list(_merge_chunk_scans(text.as_py(), boundaries, pre_tokenizer))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            if "scans" in rows.column_names:
                encoded = encoder.encode_pieces(
                    list(map(rebuild_pre_tokens, rows["text"], rows["scans"]))
                )
            else:
                encoded = encoder.encode(rows["text"])
            data, offsets = to_bytes_and_offsets(encoded)
            ids = pa.ListArray.from_arrays(
                offsets // TOKEN_DTYPE.itemsize, data.view("<i4")
            )
            result = pa.record_batch({"doc_id": rows["doc_id"], "ids": ids})
            yield (
                result.append_column("decoded", decode_ids(ids))
                if round_trip
                else result
            )

    texts_df = docs.select("doc_id", to_valid_text("text").alias("text"))
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    chunked_df = _scan_in_chunks(
        texts_df.filter(is_long), pre_tokenizer, chunk_chars, overlap
    )
    output_schema = (
        f"doc_id {texts_df.dtypes[0][1]}, ids array<int>"
        + ", decoded binary" * round_trip
    )
    input_dfs = texts_df.filter(~is_long), chunked_df
    return union_all(df.mapInArrow(encode_batches, output_schema) for df in input_dfs)


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids into concatenated bytes, which are valid UTF-8 if the ids cover a whole text.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null.
    """
    decode_ids = _make_decoder(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decode_ids(id_lists[row_slice])
            for id_lists in batches
            for row_slice in iter_slices(id_lists)
        )

    return F.arrow_udf(decode_batches, "binary")(column(ids).cast("array<int>"))
