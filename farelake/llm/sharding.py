"""Weighted sharding that minimises data movement when shards are added, removed or reweighted.

Uses rendezvous hashing: each shard is scored from its id and the record's key, and the lowest score
wins. Scores are independent of the other shards, so adding a shard or increasing its weight only
moves records into that shard, and removing a shard only moves its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column, array_literal
from farelake.llm.grouping import add_group_index

Weights = Mapping[int, float]

_FRACTION_BITS = 52


def equal_weights(shard_count: int) -> Weights:
    """Return equal weights for shards 0 to `shard_count` - 1."""
    return dict.fromkeys(range(shard_count), 1.0)


def shard_for_key(key: ColumnOrName, weights: Weights) -> Column:
    """Map a key to a shard, with probability proportional to the shard's weight.

    Keys are hashed as strings, so 7 and '7' map to the same shard. All null keys go to one shard.
    Ties are broken by the lowest shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    entries = [{"shard": shard, "weight": weight} for shard, weight in weights.items()]
    key_hash = F.xxhash64(column(key).cast("string"))

    def score_shard(entry: Column) -> Column:
        """Compute an exponentially distributed score whose rate is the weight. The lowest wins."""
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, entry["shard"]), 64 - _FRACTION_BITS
        )
        score = -F.log((hash_bits + 0.5) / 2**_FRACTION_BITS) / entry["weight"]
        return F.struct(score.alias("wait"), entry["shard"].alias("shard"))

    shards = array_literal(entries, "array<struct<shard:int,weight:double>>")
    return F.array_min(F.transform(shards, score_shard))["shard"]


def assign_shards(df: DataFrame, weights: Weights, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by row hash, which gives each shard a reproducible pseudorandom order and lets
    tasks number it in parallel. Rows with the same key, including null, share a shard but get
    distinct slots. Other columns may be of any type. Empty input returns no rows. The input is
    read twice.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, weights))
    return add_group_index(sharded_df, "shard", weights, "slot")


def find_shard_moves(
    df: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with `from_shard` and `to_shard`."""
    shard_cols = {
        "from_shard": shard_for_key(key, old_weights),
        "to_shard": shard_for_key(key, new_weights),
    }
    return df.withColumns(shard_cols).filter("from_shard <> to_shard")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = 250_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=S/part=P`, sorted by slot."""
    parts_df = sharded_df.withColumn("part", F.expr(f"slot div {rows_per_part:d}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
