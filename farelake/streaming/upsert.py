"""Merge micro-batches into the affected partitions of a Parquet table.

Spark replays the last batch after a failure, so every operation here is safe to retry.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_of
from farelake.session import cached
from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import Partition
from farelake.streaming.runner import ROCKSDB_STATE_STORE_CONF, Runner, RunningJob

_MAX_EXTRA_LEDGER_FILES = 5


def merge_partitions(
    table: PartitionedTable,
    changes: DataFrame,
    merge_func: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by `changes`, applying `merge_func` to their existing rows."""
    table.recover()
    if not storage.exists(table.spark, table.path):
        table.store(table.gathered(merge_func(table.no_rows())))
        return
    with cached(changes):
        partitions = table.partitions_of(changes)
        table.rewrite(partitions, table.gathered(merge_func(table.read(partitions))))


def exclude_matching_keys(
    df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `changes`, using a null-safe anti join."""
    changed_keys = changes.select(
        *(F.col(name).alias(f"changed_{name}") for name in key_cols)
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"changed_{name}")) for name in key_cols
    )
    return df.join(changed_keys, join_condition, "left_anti")


def get_new_records(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`.

    An anti join can only broadcast its right side, here the existing rows. Filtering them to the
    incoming keys first lets a small batch scan a large table without shuffling it.
    """
    matched_keys = existing_df.select(*key_cols).join(
        incoming_df.select(*key_cols), list(key_cols), "left_semi"
    )
    return incoming_df.join(matched_keys, list(key_cols), "left_anti")


def upsert(
    table: PartitionedTable,
    changes: DataFrame,
    key_cols: Sequence[str],
    new: DataFrame | None = None,
) -> None:
    """Upsert `changes` into the table, replacing existing rows with the same key.

    If `new` is given, its rows are inserted instead, so changed keys absent from it are deleted.
    """
    new = changes if new is None else new
    merge_partitions(
        table,
        changes,
        lambda existing_df: exclude_matching_keys(
            existing_df, changes, key_cols
        ).unionByName(new),
    )


def materialize_aggregation(
    runner: Runner,
    name: str,
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    period: Column,
    state_store_conf: Mapping[str, str] = ROCKSDB_STATE_STORE_CONF,
) -> RunningJob:
    """Materialize a streaming aggregation by upserting its updates into the table `name`.

    The table is partitioned by `period`, a time bucket derived from the key. Each micro-batch
    rewrites only the affected partitions, so its cost does not grow with the table's history.
    """
    df = aggregated_df.withColumn("period", period)
    table = PartitionedTable(df.sparkSession, runner.path(name), df.schema, ("period",))
    query = runner.on_batches(
        name,
        df,
        lambda batch_df, _: upsert(table, batch_df, key_cols),
        state_store_conf,
    )
    return RunningJob((query,), lambda: table.read().drop("period"))


@dataclass(frozen=True)
class Ledger:
    """An append-only log of a job's rows, partitioned by `day` and tagged with their `batch` ID.

    Each micro-batch reads and appends only to the affected days, whose files are compacted as they
    accumulate. A replayed batch is appended again, so readers must deduplicate identical rows.
    """

    table: PartitionedTable

    @classmethod
    def like(cls, df: DataFrame, folder: str) -> "Ledger":
        """Return a ledger in `folder` with the schema of `df` plus a `batch` column."""
        schema = df.withColumn("batch", F.lit(0).cast("bigint")).schema
        return cls(PartitionedTable(df.sparkSession, folder, schema, ("day",)))

    def record(
        self, df: DataFrame, batch: int, days: set[Partition] | None = None
    ) -> DataFrame:
        """Append a batch and return earlier batches' rows for `days` (default: the days in `df`)."""
        if storage.exists(self.table.spark, self.table.path):
            days = self.table.partitions_of(df) if days is None else days
            self.table.compact(days, spare_files=_MAX_EXTRA_LEDGER_FILES)
        prior_df = self.table.read(days or ()).filter(F.col("batch") < batch)
        batch_df = df.withColumn("batch", F.lit(batch).cast("bigint"))
        self.table.append(self.table.gathered(batch_df))
        return prior_df


@dataclass(frozen=True)
class RunningTotals:
    """A table of totals, partitioned by `period` and updated incrementally by each micro-batch.

    `combine` maps each measure to its aggregate function; the remaining columns form the key. Each
    row stores the ID of the last batch merged into it, so replayed batches are not double-counted.
    """

    table: PartitionedTable
    combine: Mapping[str, Callable[[str], Column]]

    @classmethod
    def like(
        cls, totals: DataFrame, folder: str, **agg_funcs: Callable[[str], Column]
    ) -> "RunningTotals":
        """Return running totals in `folder` with the schema of `totals` plus a `batch` column."""
        schema = totals.withColumn("batch", F.lit(0).cast("bigint")).schema
        table = PartitionedTable(totals.sparkSession, folder, schema, ("period",))
        return cls(table, agg_funcs | {"batch": F.max})

    def add(self, totals: DataFrame, batch: int) -> None:
        """Merge a batch's totals into the table."""
        totals = totals.withColumn("batch", F.lit(batch).cast("bigint"))
        key_cols = [name for name in totals.columns if name not in self.combine]

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            unapplied_df = exclude_matching_keys(
                totals, existing_df.filter(F.col("batch") >= batch), key_cols
            )
            agg_exprs = (
                agg_func(name).alias(name) for name, agg_func in self.combine.items()
            )
            return (
                existing_df.unionByName(unapplied_df).groupBy(*key_cols).agg(*agg_exprs)
            )

        merge_partitions(self.table, totals, merge_totals)

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.table.read().drop("period", "batch")
