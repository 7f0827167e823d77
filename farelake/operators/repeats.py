"""Flag possible duplicates with a Bloom filter, without shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import is_true
from farelake.sources.storage import materialize

# Cap the Bloom filter at this many 64-bit words so it can be broadcast regardless of table size.
_FILTER_WORDS = 1 << 19


def flag_possible_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a `may_repeat` flag, true for all rows with a duplicate key and some false positives.

    Only key hashes are shuffled. Hashes that occur more than once populate a Bloom filter, so there
    are no false negatives. The false positive rate rises as the filter fills, leaving more unique
    rows for the caller's exact comparison.
    """
    hashed_df = df.withColumn("key_hash", F.xxhash64(*key))
    word_index = F.pmod("key_hash", F.lit(_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(key_hash >>> {shift}) & 63)" for shift in (46, 52, 58)
        )
    )
    bloom_filter = materialize(
        hashed_df.groupBy("key_hash")
        .count()
        .filter(F.col("count") > 1)
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("set_bits"))
    )
    return (
        hashed_df.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
        .withColumn(
            "may_repeat", is_true(F.col("set_bits").bitwiseAND(bitmask) == bitmask)
        )
        .drop("key_hash", "word", "set_bits")
    )
