"""Start streaming queries with their checkpoint, trigger and state store configuration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.session import temporary_settings

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Use the default state store for thousands of keys, and RocksDB when state won't fit in memory.
DEFAULT_STATE_STORE_CONF = {}
ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries, with a `read` callable for its current result."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Await termination and return the job's result. If one query fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Runner:
    """Starts a job's streaming queries, storing their checkpoints and tables under `folder`.

    With a trigger `interval` such as "5 minutes", the job runs until stopped. Without one, it
    processes the available data and exits. Restarting on the same folder resumes from checkpoints.

    `state_partitions` sets the number of state store partitions for aggregations and defaults to
    the session's shuffle partition count. Every micro-batch commits each partition, and their
    number cannot change after the first run.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{name}"

    def on_batches(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        state_store_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch's rows (or updated aggregates) and batch ID.

        The last batch is replayed after a failure, so `write_batch` must be idempotent. For
        aggregations, pass `DEFAULT_STATE_STORE_CONF` or `ROCKSDB_STATE_STORE_CONF` as
        `state_store_conf`.
        """
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        settings = dict(state_store_conf or {})
        if state_store_conf is not None and self.state_partitions:
            settings[_SHUFFLE_PARTITIONS_CONF] = str(self.state_partitions)
        with temporary_settings(df.sparkSession, settings):
            return self._start(name, writer)

    def append(self, name: str, df: DataFrame) -> RunningJob:
        """Append each row exactly once to the Parquet table `name`."""
        path = self.path(name)
        reader = df.sparkSession.read.schema(df.schema)
        query = self._start(name, df.writeStream.format("parquet").option("path", path))
        return RunningJob((query,), lambda: reader.parquet(path))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.path(f"checkpoints/{name}")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
