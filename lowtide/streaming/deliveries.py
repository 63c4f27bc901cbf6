"""Structured Streaming over landing directories of Parquet files.

No watermark is used: a booking that arrives years late is still processed, and a duplicate that
arrives years later is still dropped. Seen IDs are persisted on disk, in RocksDB or in a ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lowtide.sources.inputs import SCHEMAS
from lowtide.sources.scratch import scratch_scope, stage
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Workspace

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming files, read recursively.

    Without a trigger ``interval``, such as '5 minutes', a stream processes all available files and
    stops, which suits scheduled jobs. On restart, it resumes from its checkpoint.
    """

    path: str
    max_files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(
                recursiveFileLookup=True, maxFilesPerTrigger=self.max_files_per_batch
            )
            .option("maxFileAge", "36500d")
            .parquet(self.path)
        )

    def read_all(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read all rows received so far as a batch DataFrame."""
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class MicroBatch:
    """The output of one streaming trigger.

    Spark reruns the last batch after a failure. Each table records its latest batch ID in the
    same commit as the rows, which gives the write methods below exactly-once semantics.
    """

    rows: DataFrame
    stream_name: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        return {f"{self.stream_name}_batch_no": self.number}

    def is_in(self, table: Table) -> bool:
        return self.notes.items() <= table.notes().items()

    def append(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, self.notes)

    def upsert(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        if not self.is_in(table):
            table.upsert(df, key, notes=self.notes)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs, so a query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream: DataFrame,
    inbox: Inbox,
    workspace: Workspace,
    name: str,
    batch_handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch and checkpoints to the workspace.

    Set ``reads_once`` to skip staging if the stream is stateless and the handler persists the rows.
    """
    spark = workspace.spark

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators only once, however often the handler reads the batch,
        # and moves the batch to a session with adaptive query execution enabled.
        with scratch_scope(spark):
            batch_handler(
                MicroBatch(
                    batch_df if reads_once else stage(batch_df, reader=spark),
                    name,
                    batch_id,
                )
            )

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", workspace.artifact_path("progress", name))
            .trigger(**trigger)
            .foreachBatch(run_batch)
            .start()
        )
