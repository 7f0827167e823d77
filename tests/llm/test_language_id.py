"""Test language identification: word scoring, n-gram backoff and held-out accuracy."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import language_id, language_model, queries
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)

CONFLICTING_COLUMNS = ("score", "key", "row", "copies", "tally")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, 300, lang), lang)
        for n, lang in enumerate(["ka", "lo"] * 10)
    ]
    rows += [*make_edge_case_rows(), (50, None, "ka"), (51, "123", "numbers")]
    return language_model.fit(create_documents_df(spark, rows))


def test_words_are_scored_at_first_matching_backoff_level(spark):
    rows = [(1, "ab ab, AB cd", "one"), (2, "ab cdx cdx cdx", "two")]
    model = language_model.fit(create_documents_df(spark, rows))
    words = ["ab", "cd", "cdxq", "qxq", "qq"]
    scored_df = model.score_words(
        table(spark, zip(words), pa.schema({"word": pa.string()}))
    )
    gains = dict(scored_df.select("word", "gains").collect())
    shared_gains, word_gains, ngram_gains, unigram_gains, unknown_gains = (
        gains[word] for word in words
    )
    assert shared_gains[0] - shared_gains[1] == pytest.approx(
        math.log(3) * language_model.GAIN_SCALE, abs=1
    )
    assert word_gains[0] > word_gains[1] == 0
    assert ngram_gains[1] > ngram_gains[0] == 0
    assert unigram_gains[1] > unigram_gains[0] == 0
    assert unknown_gains is None


def get_ngrams(word, order):
    """Return the word's character n-grams, or the whole word for order 0."""
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


@pytest.mark.parametrize("max_gains", [0, 60, 10**6])
def test_word_scores_match_brute_force(spark, max_gains):
    rng = Random(4)

    def generate_words(alphabet, count):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)
        ]

    train_words = {"one": generate_words("abcd", 40), "two": generate_words("cdeé", 25)}
    query_words = set(generate_words("abcdeéxy", 300))
    levels = {
        order: [
            Counter(g for word in words for g in get_ngrams(word, order))
            for words in train_words.values()
        ]
        for order in (0, 4, 3, 2, 1)
    }
    max_inverse_freq = max(
        counts.total() / min(counts.values())
        for level in levels.values()
        for counts in level
    )
    unseen_inverse_freq = 2 ** (math.floor(math.log2(max_inverse_freq)) + 2)

    def compute_expected_gains(word):
        for order, level in levels.items():
            if known_ngrams := [
                g
                for g in get_ngrams(word, order)
                if any(g in counts for counts in level)
            ]:
                odds = [
                    [
                        unseen_inverse_freq * counts[g] / counts.total() or 1
                        for g in known_ngrams
                    ]
                    for counts in level
                ]
                return pytest.approx(
                    np.log(odds).mean(axis=1) * language_model.GAIN_SCALE, abs=2
                )
        return None

    rows = [(1, " ".join(words), lang) for lang, words in train_words.items()]
    model = language_model.fit(create_documents_df(spark, rows))
    words_df = table(spark, zip(query_words), pa.schema({"word": pa.string()}))
    scored_df = model.score_words(words_df, max_gains).select("word", "gains")
    assert dict(scored_df.collect()) == {
        word: compute_expected_gains(word) for word in query_words
    }


def test_broadcast_respects_size_limit(model):
    assert model.languages == ["ka", "lo"]
    assert (
        0 < model.common_words(300)[1].size <= 300 < model.common_words(10**6)[1].size
    )


def test_broadcast_size_does_not_affect_results(spark, model):
    rng = Random(3)
    rows = [
        (n, f"{generate_text(rng, n, 'ka')} {generate_text(rng, 20, 'lo')} язык")
        for n in range(40)
    ]
    docs = create_documents_df(spark, [*rows, *[rows[5]] * 25, *make_edge_case_rows()])
    baseline, *limited_results = (
        sort_rows(
            language_id.identify_languages(docs, model, broadcast_gains=size)
            .drop("text")
            .collect()
        )
        for size in (10**6, 300, 0)
    )
    assert limited_results == [baseline, baseline]


def test_word_seen_once_overrides_ngrams_and_ties_pick_first_language(spark):
    rows = [(1, "katos " * 99 + "both", "ka"), (2, "ord " * 98 + "kato both", "lo")]
    model = language_model.fit(create_documents_df(spark, rows))
    docs = create_documents_df(spark, enumerate(["kato", "katoss", "both"]))
    actual_df = language_id.identify_languages(docs, model, broadcast_gains=4).select(
        "doc_id", "lang_pred"
    )
    assert sort_rows(actual_df.collect()) == [(0, "lo"), (1, "ka"), (2, "ka")]


def test_edge_case_rows_get_predictions(spark, model):
    docs = create_documents_df(spark, make_edge_case_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )
    actual = language_id.identify_languages(docs, model).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in actual)
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        1000,
        1001,
        1002,
        1005,
    }


def test_scores_full_text_and_rejects_unknown_scripts(spark, model):
    rng = Random(9)
    mixed_text = f"{generate_text(rng, 5000, 'ka')} {generate_text(rng, 20_000, 'lo')}"
    docs = create_documents_df(
        spark, [(1, mixed_text, "ka"), (2, "совсем другой язык"), (3, None)]
    )
    docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "rejected", "goes"], F.lit(True))
    )
    assert (
        language_id.identify_languages(docs, model)
        .filter("doc_id = 1")
        .first()
        .lang_pred
        == "lo"
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, model).collect()
    ] == [1]


def test_filter_keeps_same_rows_when_rejected_keys_exceed_broadcast_limit(spark, model):
    valid_rows = [(n, generate_text(Random(n % 7), 50)) for n in range(10)]
    docs = create_documents_df(
        spark, [*valid_rows, valid_rows[0], (20, None), (21, "язык"), (22, "язык")]
    )
    filtered_df = language_id.filter_by_language_score(docs, model, broadcast_keys=0)
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        [*valid_rows, valid_rows[0]]
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = language_model.fit(create_documents_df(spark, []))
    assert language_id.identify_languages(
        create_documents_df(spark, [(1, "kato")]), model
    ).first()[-2:] == ("und", 0)
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )
    assert (
        language_id.filter_by_language_score(
            create_documents_df(spark, [(1, "kato")]), model
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
