"""Named queries that run each corpus operator over a full table in a data directory.

The directory contains `documents`, `labels`, `pages`, `embeddings` and `conversations`, each a
Parquet file or directory named `<table>.parquet`. Large outputs, such as token ids, are returned as
digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import (
    byte_bpe,
    chat_format,
    chat_layouts,
    embedding_dedup,
    html_extraction,
    language_id,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_pieces,
)
from farelake.llm.batches import use_small_batches
from farelake.llm.bpe_vocabulary import Vocabulary
from farelake.sources.storage import materialize

END_OF_DOCUMENT = 0

# The size bucket is the only metadata feature, as language and source would bias the score.
QUALITY_METADATA = ("floor(log2(1 + coalesce(octet_length(text), 0)))",)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session for long texts and read a table from `data_dir`."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the deterministic 25% of documents that are held out from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.fit(
        docs, labels.filter(~held_out()), metadata=QUALITY_METADATA
    )


def train_language_model(docs: DataFrame) -> language_model.LanguageModel:
    """Train a language ID model on the documents' language labels, excluding the held-out set."""
    return language_model.fit(docs.filter(~held_out()))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    pieces = token_pieces.tokenize_into_pieces(
        docs, vocabulary, packing.CAPACITY, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Convert and render JSON chat records by `conv_id` and `position`, then hash the output."""
    return chat_format.format_and_digest(chat_layouts.to_turns(records))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    tree = html_extraction.train_default_tree(spark)
    return html_extraction.extract_main_text(pages, tree).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language_id.identify_languages(docs, train_language_model(docs))
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at cosine similarity >= 0.9."""
    return embedding_dedup.group_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its assignment if one more shard were added."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(
        "doc_id", sharding.equal_weights(shard_count + 1)
    )
    sharded_df = sharding.assign_shards(
        materialize(manifest_df), sharding.equal_weights(shard_count)
    )
    return sharded_df.withColumn("grown_shard", shard_after_resize)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and rule results for its language and source."""
    leading_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(*leading_cols, "base_failed", "kept", failed_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality_classifier.classify(docs, train_quality_model(spark, data_dir))
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks_file(
        _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
