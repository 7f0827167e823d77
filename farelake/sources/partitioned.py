"""A plain partitioned Parquet table with append, overwrite and compaction operations."""

import json
import math
import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.columns import create_empty_df, create_literal_df
from farelake.schemas import INT, STRING, schema_of
from farelake.session import estimate_task_count
from farelake.sources import storage
from farelake.sources.storage import Partition

FILE_BYTES = 64 << 20

# A task can write to this many partitions concurrently: a month of daily partitions, or a year of
# both feeds. If the limit is unset or exceeded, Spark first sorts the task's rows by partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at `path`, with Hive-style partitioning on the string columns `partition_by`.

    Methods that take partitions also accept key prefixes: a period matches the partitions of all
    its feeds. Writes do not shuffle, so a skewed partition is still written by every task. As with
    any Parquet folder, a partition supports one writer at a time, and readers may briefly miss it
    while a write is being committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a folder in storage."""
        return storage.list_partitions(self.spark, self.path, self.partition_by)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition keys in `df`."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def folder(self, partition: Partition) -> str:
        """Return the folder path of a partition."""
        return storage.partition_folder(self.path, self.partition_by, partition)

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        The explicit schema prevents a value such as `month=02` from being inferred as the number 2.
        """
        requested_folders = sorted(set(map(self.folder, partitions)))
        existing_folders = [
            folder for folder in requested_folders if storage.exists(self.spark, folder)
        ]
        if not existing_folders:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_folders).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self.schema)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Adaptive execution splits large partitions."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        # With the default attempt ID, the commit would also pick up files left by a failed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def store(
        self, df: DataFrame, expected_partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        """Dynamically overwrite the partitions present in `df`, leaving all others unchanged.

        Existing rows are kept until all new rows are written, so a failed job leaves them in place.
        Returns the `expected_partitions` that received no rows and still contain old data.
        """
        self.recover()
        return self._overwrite(df, expected_partitions)

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Write `df` with `store`, then clear any of `partitions` that received no rows."""
        for stale_partition in self.store(df, partitions):
            self._clear(self.folder(stale_partition))

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Like `replace`, but for rows derived from the partitions' current contents.

        The existing files are the only copy of that data, and Spark's commit deletes them before
        moving the new ones in. The new rows are therefore staged next to the table first, so that
        `recover` can finish an interrupted rewrite. Call `recover` before reading the current data.
        """
        if partitions:
            self._writer(df).mode("overwrite").parquet(self._staged)
            storage.write_text(
                self.spark, self._unfinished, json.dumps(sorted(partitions))
            )
            self.recover()

    def file_sizes(self, partitions: Iterable[Partition]) -> dict[Partition, list[int]]:
        """Return data file sizes in bytes per partition, omitting partitions with no files."""
        sizes = {}
        for folder in set(map(self.folder, partitions)):
            for file in storage.list_data_files(self.spark, folder):
                parent_folder = f"{folder}/{file.path}".rpartition("/")[0]
                key = storage.parse_partition_values(
                    parent_folder, len(self.partition_by)
                )
                sizes.setdefault(key, []).append(file.size)
        return sizes

    def compact(
        self,
        partitions: Collection[Partition],
        target_file_bytes: int = FILE_BYTES,
        spare_files: int = 0,
        order: Sequence[str] = (),
    ) -> None:
        """Compact each partition's small files into one file per `target_file_bytes`.

        A partition is skipped unless it exceeds its target file count by more than `spare_files`.
        Each output file consists of non-overlapping runs sorted by `order`, so readers can skip
        pages. No task sorts a whole large file, whose rows take over ten times its size in memory.
        """
        self.recover()
        target_file_counts = {
            key: target_count
            for key, sizes in self.file_sizes(partitions).items()
            if len(sizes)
            > (target_count := math.ceil(sum(sizes) / target_file_bytes)) + spare_files
        }
        if not target_file_counts:
            return
        # One task per output file. Hash source file and row index to pick a task in the partition.
        file_offsets = accumulate(target_file_counts.values(), initial=0)
        file_ranges = [
            (*key, offset, target_file_counts[key])
            for key, offset in zip(target_file_counts, file_offsets)
        ]
        file_ranges_schema = schema_of(
            **dict.fromkeys(self.partition_by, STRING), first_file=INT, files=INT
        )
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        task_id = F.expr("int(first_file + pmod(draw, files))")
        df = self.read(target_file_counts)
        assigned_df = (
            df.withColumn("draw", row_hash)
            .fillna(storage.HIVE_DEFAULT_PARTITION, self.partition_by)
            .join(
                create_literal_df(self.spark, file_ranges, file_ranges_schema),
                list(self.partition_by),
            )
            .withColumn("task", task_id)
        )
        if order:
            num_sort_partitions = max(
                estimate_task_count(df), self.spark.sparkContext.defaultParallelism
            )
            assigned_df = assigned_df.repartitionByRange(
                num_sort_partitions, "task", *order, "draw"
            )
            assigned_df = assigned_df.sortWithinPartitions(*order)
        self.rewrite(
            target_file_counts,
            assigned_df.drop("draw").repartitionById(
                sum(target_file_counts.values()), "task"
            ),
        )

    def recover(self) -> None:
        """Complete a pending `rewrite`, if one has been fully staged."""
        pending_manifest = storage.read_text(self.spark, self._unfinished)
        if pending_manifest:
            staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
            for stale_partition in self._overwrite(
                staged_df, list(map(tuple, json.loads(pending_manifest)))
            ):
                self._clear(self.folder(stale_partition))
            storage.write_text(self.spark, self._unfinished, "")
            self._clear(self._staged)

    @property
    def _staged(self) -> str:
        return f"{self.path}.rewrite/rows"

    @property
    def _unfinished(self) -> str:
        return f"{self.path}.rewrite/partitions.json"

    def _overwrite(
        self, df: DataFrame, expected_partitions: Collection[Partition]
    ) -> set[Partition]:
        old_files = {
            partition: storage.find_any_data_file(self.spark, self.folder(partition))
            for partition in (self.partitions() if expected_partitions else ())
            if any(partition[: len(prefix)] == prefix for prefix in expected_partitions)
        }
        self._writer(df, "dynamic").mode("overwrite").parquet(self.path)
        return {
            key
            for key, file in old_files.items()
            if file and storage.exists(self.spark, file)
        }

    def _clear(self, folder: str) -> None:
        self._writer(self.no_rows()).mode("overwrite").parquet(folder)

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        # Never restore this setting: that would break a write another thread has planned with it.
        if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        writer = df.selectExpr(*(f"`{name}`" for name in self.schema.names)).write
        writer.option("partitionOverwriteMode", overwrite_mode)
        return writer.partitionBy(*self.partition_by)
