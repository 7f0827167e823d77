"""File system utilities for any Spark-supported storage, and scratch space shared by executors."""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns

Partition = tuple[str, ...]

# Spark's partition path conventions: escaped characters and the placeholder for missing values.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Below this row count, launching another task takes longer than processing the rows.
_ROWS_PER_TASK = 100_000

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
_ROWS_TO_BROADCAST = 500_000


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the last Spark write to the folder completed, based on `_SUCCESS`."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


class DataFile(NamedTuple):
    """Metadata for a data file, with its modification time in milliseconds."""

    path: str
    size: int
    modified: int


def list_data_files(spark: SparkSession, folder: str) -> list[DataFile]:
    """Recursively list non-hidden files with relative paths, or [] if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if (name := status.getPath().getName()).startswith(("_", ".")):
            continue
        if status.isDirectory():
            nested_files = list_data_files(spark, f"{folder}/{name}")
            files += [
                file._replace(path=f"{name}/{file.path}") for file in nested_files
            ]
        else:
            files.append(DataFile(name, status.getLen(), status.getModificationTime()))
    return sorted(files)


def edition(spark: SparkSession, folders: Iterable[str]) -> str:
    """Return a fingerprint that changes whenever a data file is added, removed or rewritten."""
    listing = [list(map(tuple, list_data_files(spark, folder))) for folder in folders]
    return hashlib.sha256(repr(listing).encode()).hexdigest()[:20]


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any non-hidden file, or None, without listing the whole folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        path = statuses.next().getPath()
        if not path.getName().startswith(("_", ".")):
            return path.toString()
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def partition_folder(root: str, columns: Sequence[str], values: Partition) -> str:
    """Build the path `root/column=value/...` from values of the leading partition columns."""
    escaped = (
        _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value or "")
        for value in values
    )
    segments = (
        f"{name}={value or HIVE_DEFAULT_PARTITION}"
        for name, value in zip(columns, escaped)
    )
    return "/".join([root, *segments])


def parse_partition_values(folder: str, depth: int) -> Partition:
    """Parse partition values from the last `depth` segments of a partition path."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[-depth:]
    )


def list_partitions(
    spark: SparkSession, root: str, columns: Sequence[str]
) -> set[Partition]:
    """Discover the partitions under `root` without listing their files."""
    pattern = "/".join([root, *(f"{name}=*" for name in columns)])
    return {
        parse_partition_values(folder, len(columns))
        for folder in glob_paths(spark, pattern)
    }


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder inside `spark.checkpoint.dir` that lasts until the application ends."""
    folder = f"{_scratch_root(spark)}/farelake-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def save(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with the DataFrame as Parquet and read it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size
    statistics: a downstream join broadcasts the result if it is below the session's
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
    """
    return save(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame, observing its row `count` and other metrics during the write.

    The result is coalesced according to its row count. This avoids shuffles in the many short
    steps of an iterative algorithm while its state is small, and has no effect on large state.
    """
    return IterationCheckpointer().advance(df, **metrics)


class IterationCheckpointer:
    """Checkpoints an iterative algorithm's state, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint `df` as in `materialize_with_metrics` and delete the previous checkpoint."""
        folder = create_scratch_folder(df.sparkSession)
        observation = Observation()
        observed_df = df.observe(
            observation, *alias_columns({"count": F.count("*")} | metrics)
        )
        saved_df = save(observed_df, f"{folder}/rows")
        self.release(df.sparkSession)
        self._latest = folder
        return (
            saved_df.coalesce(observation.get["count"] // _ROWS_PER_TASK + 1),
            observation.get,
        )

    def release(self, spark: SparkSession) -> None:
        """Delete the latest checkpoint. Its DataFrame can no longer be read afterwards."""
        if self._latest:
            fs, hadoop_path = _get_filesystem_and_path(spark, self._latest)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
        self._latest = None


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row `count` is within the threshold."""
    return F.broadcast(df) if count <= _ROWS_TO_BROADCAST else df
