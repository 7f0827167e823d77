"""Document quality rules with adaptive thresholds per language and source.

Fixed cutoffs on word length or symbol ratio would drop languages with long words and sources that
contain code. Instead, the quartiles of each metric are estimated per language and source, and a
document fails if it is an outlier relative to its group's interquartile range (IQR).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import array_literal
from farelake.llm import quantile_sketch
from farelake.llm.grouping import skew_aware_join
from farelake.llm.text_statistics import STATISTICS, text_statistics
from farelake.sources.storage import materialize, materialize_with_metrics

_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of text statistics. Low outliers fail only if `two_sided`.

    `least_spread` is a floor on the IQR. Without it, a single symbol would fail a document in a
    group where most documents have none.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or 0 for a text with no words."""
        return F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.15),
    QualityRule("capitals", "n_upper_words", "n_words", 0.1),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for the base and adaptive quality rules.

    Base rules apply to every group: at least `min_words` words, with at most `max_repeat_percent`
    of them in repeated trigrams. Each rule in `rules` allows values up to `reach` times the group's
    IQR beyond the quartiles. A group with fewer than `min_group` documents falls back to the
    quartiles of its language, or of the corpus if the language is also too small.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_group: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def _compute_quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's document count (`copies`) and map of rule to [Q1, Q3] (`quartiles`)."""
    entries = F.collect_list(F.struct("measure", F.array("lower", "upper")))
    return (
        quantile_sketch.estimate_quantiles(sketches, keys, lower=0.25, upper=0.75)
        .groupBy(*keys)
        .agg(
            F.max("count").alias("copies"),
            F.map_from_entries(entries).alias("quartiles"),
        )
    )


def compute_thresholds(
    stats_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute each rule's `low` and `high` thresholds per language and source.

    Returns `group`, `copies` (the document count) and `limits` (the thresholds). Sketches are built
    in a single pass, then merged to the language and corpus levels.
    """
    measures = {rule.name: rule.value() for rule in policy.rules}
    sketches = materialize(
        quantile_sketch.build_sketches(stats_df, _GROUP_COLUMNS, measures)
    )
    corpus_quartiles = array_literal(
        _compute_quartiles(sketches, []).first()["quartiles"],
        "map<string,array<double>>",
    )
    reliable_quartiles = F.when(F.col("copies") >= policy.min_group, F.col("quartiles"))
    language_quartiles_df = _compute_quartiles(sketches, ["lang"]).select(
        F.col("lang").alias("language"), reliable_quartiles.alias("of_language")
    )
    quartiles = F.coalesce(reliable_quartiles, "of_language", corpus_quartiles)

    def build_bounds(rule: QualityRule) -> Column:
        q1 = quartiles[rule.name][0]
        q3 = quartiles[rule.name][1]
        margin = policy.reach * F.greatest(q3 - q1, F.lit(rule.least_spread))
        lower_bound = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    return (
        _compute_quartiles(sketches, _GROUP_COLUMNS)
        .join(
            materialize(language_quartiles_df),
            F.col("lang").eqNullSafe(F.col("language")),
        )
        .select(
            F.struct(*_GROUP_COLUMNS).alias("group"),
            "copies",
            F.struct(*map(build_bounds, policy.rules)).alias("limits"),
        )
    )


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Apply the quality rules to each row of a table with `doc_id`, `text`, `lang` and `source`.

    Returns `doc_id`, the text statistics, `base_failed`, `kept` and `failed_rules` (the adaptive
    rules the document violates). Texts are read once and never shuffled.

    Null text is treated as empty and fails the base rules. A null language or source is a valid
    grouping key, and null ids are passed through. Duplicate rows are each counted and get the same
    result. Thresholds are inclusive. Empty input returns no rows.
    """
    counts_df = docs.select(
        "doc_id", *_GROUP_COLUMNS, text_statistics("text").alias("counts")
    )
    string_keys_df = counts_df.withColumns(
        {key: F.col(key).cast("string") for key in _GROUP_COLUMNS}
    )
    stats_df, metrics = materialize_with_metrics(
        string_keys_df.select("doc_id", *_GROUP_COLUMNS, "counts.*")
    )
    thresholds_df = materialize(compute_thresholds(stats_df, policy))

    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(~rule.value().between(bounds["low"], bounds["high"]), rule.name)

    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < policy.min_words) | too_repetitive
    failed_rules = F.array_compact(F.array(*map(flag_violation, policy.rules)))
    keyed_df = stats_df.withColumn("group", F.struct(*_GROUP_COLUMNS))
    return skew_aware_join(keyed_df, thresholds_df, "group", metrics["count"]).select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )
