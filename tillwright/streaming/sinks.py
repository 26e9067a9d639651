"""Exactly-once sinks for streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwright.sources.store import TableStore, Transaction


class AppendSink:
    """Appends a stream's finalized rows to ``<folder>/<name>`` using Spark's file sink, which logs each batch's files."""

    def __init__(self, stream: DataFrame, folder: str, name: str):
        self._rows = stream
        self._path = f"{folder}/{name}"
        self.writer = stream.writeStream.format("parquet").options(
            path=self._path, checkpointLocation=f"{folder}/checkpoints/{name}"
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._rows.sparkSession.read.schema(
            self._rows.schema.toNullable().toDDL()
        ).parquet(self._path)


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that passes each batch to ``process_batch`` and commits the result with the batch id.

    Spark may replay the last batch after a restart; the stored batch id makes the write idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators only save state when the batch is evaluated, so call count() even on a replayed batch.
        try:
            if batch_df.persist().count() and batch_id > store.progress.get(
                f"{name}_batch", -1
            ):
                with store.transaction() as tx:
                    process_batch(tx, batch_df)
                    tx.progress[f"{name}_batch"] = batch_id
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
