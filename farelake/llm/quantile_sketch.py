"""Mergeable quantile sketches for non-negative values, stored as DataFrames.

A sketch counts values in buckets of geometrically increasing width (DDSketch; Masson, Rim and Lee,
2019), giving every quantile a relative error of at most 1%. It has the columns `measure`, `bucket`
and `count` plus its grouping keys, and at most about 115 rows per measure and order of magnitude.
Sketches merge by summing counts, so results are independent of partitioning, row order and retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Bucket for zero and values below about 2e-9.
_ZERO_BUCKET = -1000


def build_sketches(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Build a sketch of each measure per group in a single pass, ignoring null values."""
    map_args = (arg for name, value in measures.items() for arg in (F.lit(name), value))
    bucket = F.greatest(
        F.ceil(F.log("value") / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.select(*keys, F.explode(F.create_map(*map_args)).alias("measure", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "measure", bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per group of `keys`."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return the value `count` and named quantile estimates per group of `keys` and measure."""
    window = Window.partitionBy(*keys, "measure")
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_centre = (
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    value = F.when(F.col("bucket") == _ZERO_BUCKET, 0.0).otherwise(bucket_centre)
    estimates = {
        name: F.min(F.when(F.col("reached") >= q, value))
        for name, q in quantiles.items()
    }
    return (
        merge_sketches(sketches, keys)
        .withColumn("reached", cumulative_fraction)
        .groupBy(*keys, "measure")
        .agg(F.sum("count").alias("count"), *alias_columns(estimates))
    )
