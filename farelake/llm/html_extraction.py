"""Extract the main text of web pages, removing menus, adverts, notices and comments.

Each page is parsed into text blocks. Body text and its neighbours have high word counts and low
link density (Kohlschütter, Fankhauser and Nejdl, 2010). A decision tree uses these features, along
with hints from the surrounding markup, to classify each block as content or boilerplate.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName
from farelake.llm.batches import map_texts, sizes_to_offsets, to_valid_text
from farelake.llm.decision_tree import Tree, fit_tree, to_sql
from farelake.llm.html_blocks import FEATURES, describe
from farelake.llm.sample_pages import generate_sample_pages

BLOCK_SEPARATOR = "\n\n"


def _parse_blocks(sources: pa.Array) -> pa.Array:
    pages = list(map(describe, sources.to_pylist()))
    texts = pa.array([text for page in pages for text, _ in page], pa.string())
    flat_features = np.array(
        [features for page in pages for _, features in page], np.float64
    ).ravel()
    features = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), flat_features
    )
    block_structs = pa.record_batch(
        {"text": texts, "features": features}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, pages))), block_structs
    )


def blocks(source: ColumnOrName) -> Column:
    """Parse an HTML column into an ordered array of visible blocks with `text` and `features`."""
    return map_texts(
        _parse_blocks, "array<struct<text:string,features:array<double>>>", source
    )


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return `features` and an `is_main` label per `html` block, using `main_text` as ground truth."""
    main_blocks = F.split(to_valid_text("main_text"), BLOCK_SEPARATOR).alias("wanted")
    parsed_df = pages.select(main_blocks, blocks("html").alias("blocks"))
    blocks_df = parsed_df.select("wanted", F.inline_outer("blocks"))
    return blocks_df.select(
        "features", F.array_contains("wanted", F.col("text")).alias("is_main")
    )


def fit(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 14,
    min_leaf: int = 8,
) -> Tree:
    """Fit a decision tree on `label_blocks` output, sampling up to `max_blocks` rows in hash order."""
    training_df = labelled_df.select("features", "is_main").dropna()
    sample = (
        training_df.orderBy(F.xxhash64("features", "is_main"))
        .limit(max_blocks)
        .toArrow()
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def train_default_tree(spark: SparkSession) -> Tree:
    """Train a tree on the built-in sample pages. Labelled pages from your own crawl work better."""
    return fit(label_blocks(generate_sample_pages(spark)))


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add `text` (the blocks classified as content, joined by blank lines) and its length `n_chars`.

    Pages are parsed in full regardless of size, nesting depth or malformed HTML, with no shuffle.
    A page that is null, empty or has no content blocks gets an empty string. All rows are
    preserved, including duplicates, and empty input returns no rows.
    """
    content_blocks = F.expr(f"filter(text, block -> {to_sql(tree, 'block.features')})")
    return (
        pages.withColumn("text", blocks(html_col))
        .withColumn("text", F.array_join(content_blocks["text"], BLOCK_SEPARATOR))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
