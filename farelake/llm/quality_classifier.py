"""Document quality classifier: a factorisation machine over word, structure and metadata features.

The model captures pairwise feature interactions through a few latent factors per feature. This lets
it learn that symbols are normal with some words or document types but signal low quality elsewhere.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.batches import Words, hash_values, map_texts, sizes_to_offsets
from farelake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from farelake.llm.text_statistics import compute_statistics

THRESHOLD = 0.7

# Structural features, as (numerator, denominator) pairs of text statistics.
_RATIOS = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_sentences", "n_words"),
)

# Feature index layout: ratios, then hashed metadata values, then hashed words.
_METADATA_BUCKETS = 1 << 14
_WORD_BUCKETS = 1 << 18
_WORD_FEATURE_OFFSET = len(_RATIOS) + _METADATA_BUCKETS

_RATIO_SCALE = 3.0
_PUNCTUATION = ".,;:?!\"'()"


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def _hash_metadata(metadata: Sequence[str]) -> list[Column]:
    return [
        F.pmod(
            F.xxhash64(F.lit(index), F.expr(expr).cast("string")),
            F.lit(_METADATA_BUCKETS),
        )
        for index, expr in enumerate(metadata)
    ]


def _extract_features(texts: pa.Array, *metadata: pa.Array) -> SparseRows:
    """Extract sparse features. Ratios are square-rooted, giving word features unit L2 norm."""
    words = Words.split(texts)
    all_rows = np.arange(len(texts))
    stats = compute_statistics(texts, words)
    blocks = []
    for feature_index, (numerator, denominator) in enumerate(_RATIOS):
        scaled_ratio = _RATIO_SCALE * np.sqrt(
            stats[numerator] / np.maximum(stats[denominator], 1)
        )
        blocks.append((all_rows, np.full(len(texts), feature_index), scaled_ratio))
    for buckets in metadata:
        blocks.append(
            (all_rows, len(_RATIOS) + buckets.to_numpy(), np.ones(len(texts)))
        )

    terms = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    buckets = hash_values(terms.to_numpy(False)) % _WORD_BUCKETS
    keys, term_counts = np.unique(
        words.owners * _WORD_BUCKETS + buckets[words.codes], return_counts=True
    )
    term_rows, buckets = np.divmod(keys, _WORD_BUCKETS)
    blocks.append(
        (
            term_rows,
            _WORD_FEATURE_OFFSET + buckets,
            np.sqrt(term_counts / stats["n_words"][term_rows]),
        )
    )

    rows, features, values = map(np.concatenate, zip(*blocks))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows), features[order], values[order].astype(np.float32)
    )


def _extract_feature_lists(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    sparse_rows = _extract_features(texts, *metadata)
    offsets = sizes_to_offsets(sparse_rows.sizes)
    flat_arrays = {
        "features": sparse_rows.features.astype(np.int32),
        "values": sparse_rows.values,
    }
    columns = {
        name: pa.ListArray.from_arrays(offsets, array)
        for name, array in flat_arrays.items()
    }
    return pa.record_batch(columns).to_struct_array()


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a binary classifier on document `text` and metadata, joining labels on `doc_id`.

    `metadata` lists categorical columns or SQL expressions. The model is fitted on the first
    `max_examples` labelled ids in hash order. Features are extracted from the full texts on the
    executors, so texts are never collected. Null ids and labels other than 0 and 1 are ignored.
    Duplicate ids are deduplicated, keeping the minimum label and the minimum text.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    inputs = F.struct(
        "text", F.array(*_hash_metadata(metadata)).cast("array<long>").alias("meta")
    )
    metadata_buckets = [F.col("inputs.meta")[index] for index in range(len(metadata))]
    features = map_texts(
        _extract_feature_lists,
        "features array<int>, values array<float>",
        "inputs.text",
        *metadata_buckets,
    )
    table = (
        docs.select("doc_id", inputs.alias("inputs"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("doc_id", "label", features.alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = SparseRows(
        pc.list_value_length(table["features"]).to_numpy(),
        pc.list_flatten(table["features"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
    )
    machine = train(
        examples,
        table["label"].to_numpy(),
        _WORD_FEATURE_OFFSET + _WORD_BUCKETS,
        config,
    )
    return QualityModel(machine, tuple(metadata))


def _predict_probability(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_params = spark.sparkContext.broadcast(vars(model.machine))

    def predict_batch(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        probabilities, _ = FactorisationMachine(**broadcast_params.value).forward(
            _extract_features(texts, *metadata)
        )
        return pc.if_else(
            pc.match_substring_regex(texts, r"[^ \t-\r]"), probabilities, 0.0
        )

    return map_texts(predict_batch, "double", "text", *_hash_metadata(model.metadata))


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if score >= threshold, else 0).

    Each row is scored on its full text without a shuffle. The model size is fixed (10 MB at rank
    8). Null or blank text scores 0, and null metadata is treated as its own category. Duplicate
    rows get the same score. A model fitted on no examples scores all non-blank text 0.5.
    """
    scored_df = docs.withColumn("score", _predict_probability(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows `classify` predicts as 1, unchanged, or all rows for an untrained model."""
    if not model.machine.bias and not model.machine.weights.any():
        return docs
    return docs.filter(_predict_probability(docs.sparkSession, model) >= threshold)
