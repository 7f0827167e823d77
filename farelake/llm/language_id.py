"""Word-based language identification with backoff to progressively shorter character n-grams.

Each text is assigned the language with the highest mean word score. The most frequent words are
broadcast and scored map-side. The rest are deduplicated and scored by joining against the full
model, which bounds memory usage without pruning the vocabulary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import array_literal
from farelake.llm.batches import (
    Words,
    expand_ranges,
    hash_values,
    map_texts,
    sizes_to_offsets,
)
from farelake.llm.grouping import skew_aware_join, hash_key
from farelake.llm.language_model import (
    BROADCAST_GAINS,
    GAIN_SCALE,
    CommonFeatures,
    LanguageModel,
    to_list_array,
    lookup_common_features,
    split_words,
)
from farelake.sources.storage import materialize, materialize_with_metrics

UNDETERMINED = "und"

_WORD_STATS_SCHEMA = "words long, known long, gains array<long>, rare array<struct<word:string,times:long>>"


def _count_rare_words(tokens: Words, words: Words, is_rare: np.ndarray) -> pa.Array:
    """Return each text's (`word`, `times`) counts for the vocabulary entries flagged by `is_rare`."""
    rare_mask = is_rare[words.codes]
    rare_per_token = words.count(rare_mask)
    starts = sizes_to_offsets(rare_per_token)
    rare_tokens = np.flatnonzero(rare_per_token[tokens.codes])
    range_ids, positions = expand_ranges(
        starts[tokens.codes[rare_tokens]], starts[tokens.codes[rare_tokens] + 1]
    )
    occurrences = (
        words.codes[rare_mask][positions],
        tokens.owners[rare_tokens[range_ids]],
    )
    text_indices, codes, counts = Words(
        words.vocabulary, *occurrences, tokens.text_count
    ).tally()
    word_counts = pa.record_batch(
        {"word": words.vocabulary.take(codes), "times": counts}
    )
    offsets = text_indices.searchsorted(np.arange(tokens.text_count + 1))
    return pa.ListArray.from_arrays(offsets, word_counts.to_struct_array())


def _compute_word_stats(texts: pa.Array, common_words: CommonFeatures) -> pa.Array:
    """Return each text's word count, common word count and summed gains, and rare word counts."""
    tokens, words = split_words(texts)
    is_common, gains = lookup_common_features(
        hash_values(words.vocabulary.to_numpy(False)), common_words
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return tokens.total(words.total(word_values)).astype(np.int64)

    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    columns = {
        "words": has_letter * sum_per_text(np.ones(len(is_common))),
        "known": sum_per_text(is_common),
        "gains": to_list_array(np.column_stack(list(map(sum_per_text, gains.T)))),
        "rare": _count_rare_words(tokens, words, ~is_common),
    }
    return pa.record_batch(columns).to_struct_array()


def _text_key(text_col: str) -> Column:
    return hash_key(F.col(text_col).cast("string")).alias("key")


def _compute_rare_gains(
    word_stats_df: DataFrame,
    occurrence_count: int,
    model: LanguageModel,
    broadcast_gains: int,
) -> DataFrame:
    """Return each rare word's contribution to the `known` count and `gains` of each text `key`."""
    occurrences_df = word_stats_df.select("key", F.inline("rare"))
    distinct_words_df = occurrences_df.groupBy("word").agg(F.count("*").alias("copies"))
    scores_df = model.score_words(distinct_words_df, broadcast_gains)
    hashed_df = occurrences_df.select(
        "key", "times", F.xxhash64("word").alias("word_id")
    )
    weighted_gains = F.transform("gains", lambda gain: gain * F.col("times"))
    return (
        skew_aware_join(hashed_df, scores_df.drop("word"), "word_id", occurrence_count)
        .filter(F.col("gains").isNotNull())
        .select("key", F.col("times").alias("known"), weighted_gains.alias("gains"))
    )


def _predict_distinct_texts(
    docs: DataFrame, model: LanguageModel, text_col: str, broadcast_gains: int
) -> tuple[DataFrame, int]:
    """Return `key`, `copies`, `lang_pred` and `score` per distinct text, and the input row count."""
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        model.common_words(broadcast_gains)
    )
    stats = map_texts(
        lambda texts: _compute_word_stats(texts, common_words_bc.value),
        _WORD_STATS_SCHEMA,
        text_col,
    )
    word_stats_df, metrics = materialize_with_metrics(
        docs.select(_text_key(text_col), stats.alias("tally"))
        .groupBy("key")
        .agg(F.count("*").alias("copies"), F.any_value("tally").alias("tally"))
        .select("key", "copies", "tally.*"),
        copies=F.zeroifnull(F.sum("copies")),
        uses=F.zeroifnull(F.sum(F.size("rare"))),
    )
    count_aggs = (F.sum(name).alias(name) for name in ("copies", "words", "known"))
    rare_gains_df = _compute_rare_gains(
        word_stats_df, metrics["uses"], model, broadcast_gains
    )
    totals_df = (
        word_stats_df.drop("rare")
        .unionByName(rare_gains_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(*count_aggs, model.gains_by(F.sum))
    )

    max_gain = F.array_max("gains")
    scale = GAIN_SCALE * F.greatest("known", F.lit(1))
    normalizer = F.aggregate(
        "gains", F.lit(0.0), lambda acc, gain: acc + F.exp((gain - max_gain) / scale)
    )
    top_language = array_literal(model.languages, "array<string>")[
        F.array_position("gains", max_gain) - 1
    ]
    has_words = F.col("words") > 0
    coverage = F.col("known") / F.col("words")
    language = (
        F.when(has_words, top_language).otherwise(UNDETERMINED).alias("lang_pred")
    )
    score = F.when(has_words, coverage / normalizer).otherwise(0.0).alias("score")
    return totals_df.select("key", "copies", language, score), metrics["copies"]


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    broadcast_gains: int = BROADCAST_GAINS,
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` in [0, 1], based only on each row's full text.

    The score is the predicted language's probability for an average word, multiplied by the
    fraction of words the model can score. It is low for mixed-language texts and unseen scripts.
    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates.

    `broadcast_gains` only affects performance. The input is scanned three times, and only the
    columns selected from the result are shuffled.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    predictions_df, row_count = _predict_distinct_texts(
        docs, model, text_col, broadcast_gains
    )
    keyed_df = docs.drop("lang_pred", "score").select(
        _text_key(text_col), F.struct("*").alias("row")
    )
    joined_df = skew_aware_join(keyed_df, materialize(predictions_df), "key", row_count)
    return joined_df.select("row.*", "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
    broadcast_keys: int = 500_000,
) -> DataFrame:
    """Keep rows for which `identify_languages` predicts a language with at least `min_score`.

    Rows are returned unchanged and only shuffled if over `broadcast_keys` distinct texts are
    rejected. That threshold only affects performance. A model with no languages keeps all rows.
    """
    if not model.languages:
        return docs
    predictions_df, row_count = _predict_distinct_texts(
        docs, model, text_col, BROADCAST_GAINS
    )
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    flags_df, metrics = materialize_with_metrics(
        predictions_df.select("key", "copies", is_rejected.alias("goes")).filter(
            "goes OR copies > 1"
        ),
        rejected=F.count_if("goes"),
    )
    keyed_df = docs.select(_text_key(text_col), F.struct("*").alias("row"))
    if metrics["rejected"] <= broadcast_keys:
        return keyed_df.join(
            F.broadcast(flags_df.filter("goes")), "key", "left_anti"
        ).select("row.*")
    return (
        skew_aware_join(keyed_df, flags_df, "key", row_count)
        .filter("goes IS NOT TRUE")
        .select("row.*")
    )
