"""Test that each corpus pipeline stage filters out exactly the expected documents."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.sources.storage import materialize
from tests.llm.corpus import sort_rows, create_documents_df, generate_text, table

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(spark, corpus_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    rng = Random(0)
    clean_rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["ka", "lo"] * 40)
    ]
    # Deliberately corrupted synthetic text.
    corrupted_rows = [
        (n, generate_text(rng, 150).replace(" ", "### "), "ka") for n in range(100, 130)
    ]
    cyrillic_row = (
        200,
        generate_text(rng, 150).translate(
            {code: code + 975 for code in range(97, 123)}
        ),
    )
    rows = [
        *clean_rows,
        *corrupted_rows,
        cyrillic_row,
        (201, None),
        (202, ""),
        (300, clean_rows[0][1], None),
        clean_rows[1],
    ]
    rows.append((400, generate_text(rng, 3000), None))
    labels = [*((n, 1) for n in range(60)), *((n, 0) for n in range(100, 120))]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)

    docs, ids_by_stage = (
        create_documents_df(spark, rows).withColumn("score", F.lit("extra")),
        [],
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])

    assert set(ids_by_stage[0]) == {*range(80), 200, 300, 400}
    assert sorted(ids_by_stage[1]) == sorted([*range(80), 1, 300, 400])
    assert sorted(ids_by_stage[2]) == [*range(80), 400]
    assert set(ids_by_stage[3]) == set(ids_by_stage[2])
    assert ids_by_stage[3].count(400) > 1


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        sort_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        )
        == []
    )
