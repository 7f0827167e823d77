"""Test the factorisation machine's forward pass, feature interactions and held-out accuracy."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import quality_classifier, queries
from farelake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_forward_pass_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.3, (9, 4)))
    features = dict(zip([0, 2, 3, 8], rng.normal(size=4)))
    logit = model.bias + sum(model.weights[i] * features[i] for i in features)
    for i, j in combinations(features, 2):
        logit += model.factors[i] @ model.factors[j] * features[i] * features[j]
    actual, _ = model.forward(
        SparseRows(np.array([4]), *map(np.array, zip(*features.items())))
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_xor():
    pairs = np.random.default_rng(1).integers(0, 2, (500, 2))
    rows = SparseRows(np.full(500, 2), (pairs + [0, 2]).ravel(), np.ones(1000))
    labels = pairs[:, 0] ^ pairs[:, 1]
    assert train(rows, labels, 4, TrainingConfig()).forward(rows)[0] == pytest.approx(
        labels, abs=0.2
    )


def test_learns_word_and_metadata_interactions(spark):
    rng = Random(2)
    pairs = [
        (rng.choice(["buy", "cite"]), rng.choice(["shop", "paper"])) for _ in range(600)
    ]
    rows = [
        (n, f"{word} {generate_text(rng, 3)}", None, source)
        for n, (word, source) in enumerate(pairs)
    ]
    true_labels = [int((word == "buy") == (source == "shop")) for word, source in pairs]
    docs = create_documents_df(spark, rows)
    labels_df = table(spark, enumerate(true_labels[:500]), LABEL_SCHEMA)
    model = quality_classifier.fit(
        docs, labels_df, metadata=["source"], max_examples=450
    )
    predictions = quality_classifier.classify(
        docs.filter("doc_id >= 500"), model, 0.5
    ).collect()
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in predictions])
        > 0.95
    )


def test_fits_and_scores_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows()).withColumns(
        {"score": F.lit("x"), "label": F.lit(5)}
    )
    labels = [
        *((n, n % 2) for n in range(1000, 1012)),
        (1011, 0),
        (1003, None),
        (None, 1),
        (5, 1),
    ]
    model = quality_classifier.fit(docs, table(spark, labels, LABEL_SCHEMA))
    actual = quality_classifier.classify(docs, model).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert {row.score for row in actual if not (row.text or "").strip()} == {0}
    assert len({row.score for row in actual if row.doc_id == 1011}) == 1


def test_empty_training_set_gives_neutral_scores_and_keeps_all_rows(spark):
    docs = create_documents_df(spark, [(1, "some text")])
    model = quality_classifier.fit(
        create_documents_df(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert quality_classifier.classify(docs, model).first().score == 0.5
    assert quality_classifier.filter_by_quality(docs, model).count() == 1
    assert (
        quality_classifier.classify(create_documents_df(spark, []), model).collect()
        == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] > 0.97
    assert pass_rates[0] < 0.1
