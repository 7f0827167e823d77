"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName
from farelake.llm import gray_index
from farelake.llm.batches import hash_values, map_texts
from farelake.llm.components import connected_components
from farelake.llm.grouping import skew_aware_join
from farelake.sources.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        while len(hashes := hash_values(islice(shingles, _SHINGLES_PER_BATCH))):
            set_bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            text_votes += 2 * set_bit_counts - len(hashes)
    return pa.array(np.packbits(bit_votes > 0).view(np.int64))


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words`
    words is joined with spaces and hashed using XXH64 with seed 42; a shorter text forms a single
    shingle. A bit is set if more than half of the hashes have it set, so a tie gives 0. Null or
    blank text has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = gray_index.PAGE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Requires `text` and an integer `doc_id`. Fingerprints match if their Hamming distance is at most
    `max_distance`, with no false negatives. `component_id` is the smallest id in the connected
    component, including the document's own. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are all
    returned, and fingerprints with the same minimum id share a component. Rows with a null id
    match nothing and get a null component. Empty input returns no rows.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("code")
    fingerprints_df, doc_metrics = materialize_with_metrics(
        docs.select(F.col("doc_id").cast("long"), fingerprint_col)
    )
    distinct_df, distinct_metrics = materialize_with_metrics(
        fingerprints_df.groupBy("code")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        .filter(F.col("id").isNotNull())
    )
    edges_df = gray_index.find_spanning_edges(
        distinct_df, distinct_metrics["count"], max_distance, page_size
    )
    components_df = connected_components(materialize(edges_df))
    duplicate_groups_df = (
        distinct_df.join(components_df, F.col("id") == F.col("node"), "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("code", "copies", F.coalesce("root", "id").alias("root"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return skew_aware_join(
        fingerprints_df, materialize(duplicate_groups_df), "code", doc_metrics["count"]
    ).select(
        "doc_id", F.col("code").alias("fingerprint"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` component, unchanged.

    If several rows share that id, one with the minimum text is kept. All null-id rows are kept.
    """
    is_canonical = F.col("component_id") == F.col("doc_id")
    duplicates_df, metrics = materialize_with_metrics(
        group_near_duplicates(docs, shingle_words, max_distance)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.count("*").alias("count"), F.bool_or(is_canonical).alias("stays"))
        .filter("count > 1 OR NOT stays"),
        repeated=F.count_if("stays"),
    )
    excluded_ids_df = broadcast_if_small(
        duplicates_df.select("doc_id"), metrics["count"]
    )
    retained_df = docs.join(
        excluded_ids_df, docs["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )
    if not metrics["repeated"]:
        return retained_df
    repeated_ids_df = broadcast_if_small(
        duplicates_df.filter("stays").select("doc_id"), metrics["repeated"]
    )
    deduplicated_df = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(repeated_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.min_by("row", F.struct("row.text", F.col("row").cast("string"))).alias(
                "row"
            )
        )
    )
    return retained_df.union(deduplicated_df.select("row.*"))
