"""Per-language word and character n-gram frequency model for scoring words.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its known 4-grams, backing off to 3-grams and so on down to unigrams
(Jauhiainen, Lindén and Jauhiainen, 2016). The model is a table that grows with the corpus.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import array_literal, alias_columns
from farelake.llm.batches import (
    Words,
    expand_ranges,
    hash_values,
    sizes_to_offsets,
    iter_slices,
    to_valid_text,
)
from farelake.sources.storage import materialize

# Fixed-point scale for log values, so that sums do not depend on aggregation order.
GAIN_SCALE = 1 << 16

# Caps the broadcast size at 24 MB, regardless of the number of languages.
BROADCAST_GAINS = 2_000_000

# Sorted feature hashes and a gain matrix with one row per feature.
CommonFeatures = tuple[np.ndarray, np.ndarray]

_WHOLE_WORD_ORDER = 0
_BACKOFF_ORDERS = (4, 3, 2, 1)
_HASH_FACTOR = 6364136223846793005
_BACKOFF_FEATURES_SCHEMA = (
    "word_id long, order long, feature long, known long, gains array<long>"
)


def split_words(texts: pa.Array) -> tuple[Words, Words]:
    """Split texts into tokens on whitespace, then each distinct token into lowercase letter runs."""
    tokens = Words.split(texts)
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+"
    )
    return tokens, Words.from_lists(letter_runs)


def _hash_features(words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole word or n-gram of the given order.

    For n-grams of two or more characters, words are padded with a space on each side.
    """
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(words)), hash_values(words)
    padding = " " if order > 1 else ""
    padded_text = padding + (2 * padding).join(words) + padding
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<i4")
    offsets = sizes_to_offsets(
        np.fromiter(map(len, words), np.int64) + 2 * len(padding)
    )
    word_indices, positions = expand_ranges(
        offsets[:-1], np.maximum(offsets[1:] - order + 1, offsets[:-1])
    )
    hashes = np.full(len(positions), order)
    for step in range(order):
        hashes = hashes * _HASH_FACTOR + code_points[positions + step]
    return word_indices, hashes


def lookup_common_features(
    hashes: np.ndarray, common_features: CommonFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hashes found in `common_features`, and their gains (0 if not found)."""
    common_hashes, common_gains = common_features
    positions = common_hashes.searchsorted(hashes)
    is_common = positions < len(common_hashes)
    is_common[is_common] = common_hashes[positions[is_common]] == hashes[is_common]
    gains = np.zeros((len(hashes), common_gains.shape[1]))
    gains[is_common] = common_gains[positions[is_common]]
    return is_common, gains


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert an integer-valued matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int64).ravel())


def _extract_backoff_features(
    batch: pa.RecordBatch, common_ngrams: CommonFeatures
) -> Iterator[pa.RecordBatch]:
    """Yield each word's n-grams by descending `order`, through the first with a common n-gram.

    Common n-grams are aggregated into one row with their count (`known`) and summed `gains`. Each
    rare n-gram gets a row with null gains, so its `feature` can be looked up in the full model.
    """
    word_ids, words = batch["word_id"].to_numpy(), batch["word"].to_numpy(False)

    def build_batch(
        order: int,
        ids: np.ndarray,
        hashes: np.ndarray,
        known_counts: np.ndarray,
        gains: pa.Array,
    ):
        columns = {"word_id": ids, "order": np.full(len(ids), order), "feature": hashes}
        return pa.record_batch(columns | {"known": known_counts, "gains": gains})

    for order in _BACKOFF_ORDERS:
        word_indices, hashes = _hash_features(words, order)
        is_common, gains = lookup_common_features(hashes, common_ngrams)
        rare_hashes = hashes[~is_common]
        null_gains = pa.nulls(len(rare_hashes), pa.list_(pa.int64()))
        yield build_batch(
            order,
            word_ids[word_indices[~is_common]],
            rare_hashes,
            np.ones_like(rare_hashes),
            null_gains,
        )

        known_counts = np.bincount(word_indices[is_common], minlength=len(word_ids))
        sums = np.column_stack(
            [np.bincount(word_indices, gain, len(word_ids)) for gain in gains.T]
        )
        matched = known_counts > 0
        # Use the word hash as the feature for aggregated rows to avoid skew in the join.
        yield build_batch(
            order,
            word_ids[matched],
            word_ids[matched],
            known_counts[matched],
            to_list_array(sums[matched]),
        )
        word_ids, words = word_ids[~matched], words[~matched]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature weights, with one row in `entries` per `order` and hashed `feature`.

    Each row holds the feature's corpus `count` and its `gains`, one per entry in `languages`. A
    gain is the scaled log ratio of the feature's frequency in that language to the smoothed
    frequency assumed for a language in which it was never seen.
    """

    languages: list[str]
    entries: DataFrame

    def gains_by(self, agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate the `gains` arrays of a group element-wise, giving one value per language."""
        per_language = (
            agg_func(F.col("gains")[index]) for index in range(len(self.languages))
        )
        return F.array(*per_language).cast("array<long>").alias("gains")

    def _commonest(self, entries: DataFrame, max_gains: int) -> CommonFeatures:
        bucketed_df = entries.select(
            "feature", "gains", F.floor(F.log2("count")).alias("band")
        )
        buckets = sorted(bucketed_df.groupBy("band").count().collect(), reverse=True)
        cumulative_sizes = np.cumsum([count for _, count in buckets]) * len(
            self.languages
        )
        top_buckets = [
            bucket
            for (bucket, _), size in zip(buckets, cumulative_sizes)
            if size <= max_gains
        ]
        table = (
            bucketed_df.filter(F.col("band").isin(top_buckets))
            .drop("band")
            .toArrow()
            .sort_by("feature")
        )
        gains = (
            pc.list_flatten(table["gains"])
            .to_numpy()
            .reshape(len(table), len(self.languages))
        )
        return table["feature"].to_numpy(), gains

    def common_words(self, max_gains: int) -> CommonFeatures:
        """Collect sorted hashes and gains of the most frequent words, up to `max_gains` gains in total."""
        return self._commonest(
            self.entries.filter(F.col("order") == _WHOLE_WORD_ORDER), max_gains
        )

    def _back_off(self, unseen_df: DataFrame, max_gains: int) -> DataFrame:
        """Return the mean `gains` of each word's longest known n-grams, keyed by `word_id`."""
        ngrams_df = self.entries.filter(F.col("order") != _WHOLE_WORD_ORDER)
        common_ngrams_bc = unseen_df.sparkSession.sparkContext.broadcast(
            self._commonest(ngrams_df, max_gains)
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for words in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["word"])
            ):
                yield from _extract_backoff_features(words, common_ngrams_bc.value)

        return (
            unseen_df.select("word_id", "word")
            .mapInArrow(extract_features, _BACKOFF_FEATURES_SCHEMA)
            .join(
                ngrams_df.withColumnRenamed("gains", "listed"),
                ["order", "feature"],
                "left",
            )
            .withColumn("gains", F.coalesce("gains", "listed"))
            .filter(F.col("gains").isNotNull())
            .repartition("word_id")
            .groupBy("word_id", "order")
            .agg(self.gains_by(lambda gain: F.sum(gain) / F.sum("known")))
            .groupBy("word_id")
            .agg(self.gains_by(lambda gain: F.max_by(gain, "order")))
        )

    def score_words(
        self, words: DataFrame, max_gains: int = BROADCAST_GAINS
    ) -> DataFrame:
        """Add the `word_id` hash and `gains` to a DataFrame with one row per distinct `word`.

        One join looks up known words, and a second looks up the rare n-grams of unseen words. The
        most frequent n-grams are broadcast to avoid hot keys; `max_gains` limits the broadcast size
        without affecting results. Gains are null if none of the word's letters are known.
        """
        vocabulary_df = self.entries.filter(F.col("order") == _WHOLE_WORD_ORDER)
        hashed_df = words.withColumn("word_id", F.xxhash64("word"))
        joined_df = materialize(
            hashed_df.join(
                vocabulary_df.selectExpr("feature AS word_id", "gains"),
                "word_id",
                "left",
            )
        )
        unseen_df = joined_df.filter(F.col("gains").isNull()).drop("gains")
        backoff_df = materialize(
            unseen_df.join(self._back_off(unseen_df, max_gains), "word_id", "left")
        )
        return joined_df.filter(F.col("gains").isNotNull()).unionByName(backoff_df)


def _sum_counts_by_key(key_columns: dict, counts: np.ndarray) -> pa.Table:
    """Group by `key_columns` and sum `counts` into a trailing `count` column."""
    groups = pa.table(key_columns | {"count": counts}).group_by(
        list(key_columns), use_threads=False
    )
    return groups.aggregate([("count", "sum")]).rename_columns([*key_columns, "count"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            languages = batch["lang"][row_slice].dictionary_encode()
            tokens, words = split_words(batch["text"][row_slice])
            lang_codes, token_codes, counts = tokens.tally(languages.indices.to_numpy())
            offsets = sizes_to_offsets(words.count())
            indices, positions = expand_ranges(
                offsets[token_codes], offsets[token_codes + 1]
            )
            totals = _sum_counts_by_key(
                {"lang": lang_codes[indices], "word": words.codes[positions]},
                counts[indices],
            )
            decoded_keys = languages.dictionary.take(
                totals["lang"]
            ), words.vocabulary.take(totals["word"])
            yield from pa.table(
                [*decoded_keys, totals["count"]], totals.column_names
            ).to_batches()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].to_numpy(False)
        counts = batch["count"].to_numpy()
        for order in _WHOLE_WORD_ORDER, *_BACKOFF_ORDERS:
            word_indices, features = _hash_features(words, order)
            keys = {
                "lang": batch["lang"].take(word_indices),
                "order": np.full(len(word_indices), order),
            }
            yield from _sum_counts_by_key(
                keys | {"feature": features}, counts[word_indices]
            ).to_batches()


def _build_model(
    counts_df: DataFrame, count_columns: Mapping[str, str]
) -> LanguageModel:
    """Build a model from materialized counts per `order` and `feature`, with one column per label."""
    totals, max_log2_inverse_freq = {}, 0
    summary_aggs = (
        F.struct(F.sum(name), F.min(name)) for name in count_columns.values()
    )
    for order, *label_stats in (
        counts_df.groupBy("order").agg(*summary_aggs).collect() if count_columns else ()
    ):
        for label, (total, min_count) in zip(count_columns, label_stats):
            if total:
                totals.setdefault(label, [1] * (max(_BACKOFF_ORDERS) + 1))[
                    order
                ] = total
                max_log2_inverse_freq = max(
                    max_log2_inverse_freq, (total // min_count).bit_length() - 1
                )

    def compute_gain(label: str) -> Column:
        inverse_freq = array_literal(totals[label], "array<long>")[
            F.col("order")
        ] / F.col(count_columns[label])
        return F.zeroifnull(
            GAIN_SCALE
            * ((max_log2_inverse_freq + 2) * math.log(2) - F.log(inverse_freq))
        ).cast("int")

    languages = sorted(totals)
    gains = F.array(*map(compute_gain, languages)).cast("array<int>").alias("gains")
    return LanguageModel(
        languages, counts_df.select("order", "feature", "count", gains)
    )


def fit(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Fit a model by counting all words and n-grams in the labelled texts, including duplicate rows.

    Word counts are pre-aggregated before the shuffle, and n-grams are counted from distinct words.
    Nothing is pruned. A feature unseen in a language is smoothed to be two to four times as rare
    as the rarest observed feature. If there are no labelled words, the model has no languages.
    """
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("lang"),
        to_valid_text(text_col).alias("text"),
    )
    labels = sorted(
        row.lang for row in labelled_df.select("lang").dropna().distinct().collect()
    )
    count_columns = {label: f"count_{index}" for index, label in enumerate(labels)}
    label_aggs = {
        column: F.sum(F.when(F.col("lang") == label, F.col("count")))
        for label, column in count_columns.items()
    }
    counts_df = (
        labelled_df.dropna()
        .mapInArrow(_count_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            _count_features, "lang string, order long, feature long, count long"
        )
        .groupBy("order", "feature")
        .agg(F.sum("count").alias("count"), *alias_columns(label_aggs))
    )
    return _build_model(materialize(counts_df), count_columns)
