"""Pipeline that turns raw documents into packed training sequences.

The stages filter by quality, filter by language, remove near duplicates, then tokenise and pack
the remaining documents. Each stage consumes the previous stage's output. All but the last filter
rows without modifying them, and an empty input gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import language_id, quality_classifier, queries, simhash
from farelake.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored at least 0.7 by a classifier trained on the labels in `sf_dir`.

    Null texts and texts without words are dropped. If there are no labels, all documents are kept.
    """
    return quality_classifier.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Null texts, texts without letters and texts in unknown scripts are dropped. A null `lang` is
    allowed, and if no document has a language label, all documents are kept.
    """
    return language_id.filter_by_language_score(
        docs, queries.train_language_model(docs)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the manifest that assigns document chunks to sequences of 2,048 tokens."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("simhash_near_dedup", keep_one_of_each),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
