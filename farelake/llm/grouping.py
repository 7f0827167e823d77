"""Joins and row numbering for heavily skewed keys."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.columns import create_literal_df

# A single key sends at most about 1 / _SALT_BUCKETS of all rows to any one task.
_SALT_BUCKETS = 16_384

_SALT_COUNTS_SCHEMA = StructType().add("group", "long").add("lanes", "long")


def hash_key(value: Column) -> Column:
    """Hash a large value into a 128-bit surrogate key with `high` and `low` fields."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_count: int
) -> DataFrame:
    """Left-join `df`, which has `row_count` rows, to `lookup_df`, broadcasting hot keys.

    `lookup_df` must have one row per key, with that key's row count in `copies`. Hot keys are those
    with over 1/16,384 of the rows, so there are at most 16,384 of them. Only rows with other keys
    are shuffled. Both inputs are read twice and should be materialized.
    """
    is_hot = F.col("copies") > row_count / _SALT_BUCKETS
    hot_keys_df = F.broadcast(lookup_df.filter(is_hot))
    non_skewed_df = df.join(hot_keys_df, join_key, "left_anti").join(
        lookup_df.filter(~is_hot), join_key, "left"
    )
    return df.join(hot_keys_df, join_key).unionByName(non_skewed_df)


def add_group_index(
    df: DataFrame, group_col: str, group_sizes: Mapping[int, float], index_col: str
) -> DataFrame:
    """Add `index_col`, a consecutive zero-based row index within each group.

    `group_sizes` maps every value of the integer column `group_col` to its approximate relative
    size. Each group is salted into a proportional number of buckets by hashing the whole row. Each
    bucket is numbered independently and offset by the row count of the preceding buckets. The order
    is pseudorandom but independent of files and partitioning; identical rows get adjacent indices.
    """
    total_size = sum(group_sizes.values())
    salt_counts = [
        (group, math.ceil(_SALT_BUCKETS * size / total_size))
        for group, size in group_sizes.items()
    ]
    salted_df = (
        df.drop(index_col)
        .select(
            F.col(group_col).cast("long").alias("group"), F.struct("*").alias("row")
        )
        .join(
            F.broadcast(
                create_literal_df(df.sparkSession, salt_counts, _SALT_COUNTS_SCHEMA)
            ),
            "group",
        )
        .withColumn("order", F.xxhash64(F.to_json("row", {"timeZone": "UTC"})))
        .withColumn("lane", F.pmod("order", "lanes"))
        .drop("lanes")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("group", "lane").count().withColumn("shift", bucket_offset)
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("group", "lane").orderBy("order")) - 1
    )
    return (
        salted_df.withColumn("place", index_in_bucket)
        .join(F.broadcast(offsets_df), ["group", "lane"])
        .select("row.*", (F.col("shift") + F.col("place")).alias(index_col))
    )
