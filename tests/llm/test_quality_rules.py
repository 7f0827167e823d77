"""Test exact text statistics, quantile sketch merging and per-group quality thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import quality_rules, quantile_sketch, queries
from farelake.llm.batches import Words
from farelake.llm.text_statistics import compute_statistics
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab# \n\r\u00a0", max_size=60), min_size=1))
def test_statistics_match_reference_counts(texts):
    actual = compute_statistics(pa.array(texts), Words.split(pa.array(texts)))
    assert list(zip(*(actual[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_computes_statistics_and_applies_rules_to_edge_case_rows(spark):
    half_repeated = " ".join(map(str, [*range(13), *range(13), *range(100, 126)]))
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(Random(3), 49)),
        (2, generate_text(Random(3), 50)),
        (3, half_repeated),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"n_words": F.lit("x"), "group": F.lit(1)}
    )
    actual = (
        quality_rules.evaluate_quality(docs)
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        .collect()
    )
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (n, *plain_counts(text or "")) for n, text in rows
    )
    assert {row.doc_id for row in actual if not row.base_failed} == {2, 3, 1010}
    assert {row.doc_id for row in actual if row.kept} == {2, 1010}


def test_thresholds_are_computed_per_group(spark):
    rng = Random(4)

    def generate_symbol_heavy_text():
        return generate_text(rng, 80).replace(" ", "& ")

    rows = [(n, generate_text(rng, 80), "ka", "news") for n in range(200)]
    rows += [(n, generate_symbol_heavy_text(), "lo", None) for n in range(200, 240)]
    groups = [
        ("ka", "news"),
        ("ka", "rare"),
        (None, None),
        ("lo", None),
        ("lo", "rare"),
    ]
    rows += [(n, rows[-1][1], *group) for n, group in enumerate(groups, 300)]
    rejected_df = quality_rules.evaluate_quality(
        create_documents_df(spark, rows)
    ).filter("NOT kept")
    assert dict(rejected_df.select("doc_id", "failed_rules").collect()) == {
        n: ["symbols"] for n in (300, 301, 302)
    }


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    df = spark.range(5000).selectExpr(
        "id % 7 AS part", "greatest(id - 600, 0) * id / 9 AS size"
    )
    sketches = quantile_sketch.build_sketches(df, ["part"], {"size": F.col("size")})
    actual = quantile_sketch.estimate_quantiles(
        sketches, [], low=0.1, middle=0.5, high=0.99
    ).first()
    sizes = [max(n - 600, 0) * n / 9 for n in range(5000)]
    exact_quantiles = np.quantile(sizes, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx(
        (5000, *exact_quantiles), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules.evaluate_quality(create_documents_df(spark, [])).collect() == []
    )


def test_rule_results_agree_with_sample_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    results_df = queries.quality_rule_results(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    by_label = results_df.filter("n_words >= 50").groupBy("quality")
    pass_rates = dict(by_label.agg(F.expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05
