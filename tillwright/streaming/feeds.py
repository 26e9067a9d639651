"""Streaming sources: a landing folder that a producer writes files to, or a replay of a table.

In both cases, pending rows are split into deliveries by ``received_at`` and passed to the queries one
delivery per micro-batch. Splitting by files or bytes instead would advance the watermark past rows still
pending in other files::

    <folder>/feed/outbox/backlog=<n>/delivery=<m>/   staged and pending
    <folder>/feed/inbox/backlog=<n>/delivery=<m>/    visible to the queries
"""

import json
import logging
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.errors import JobError
from tillwright.functions.times import (
    from_epoch_micros,
    to_epoch_micros,
    timedelta_to_micros,
)
from tillwright.session import session_settings
from tillwright.sources.arrivals import compute_daily_checksums, compute_load_boundaries
from tillwright.sources.files import Location
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.scratch import new_scratch_path, unique_name
from tillwright.sources.tables import read_table

log = logging.getLogger(__name__)

# Approximate upper bound on batch size, regardless of the size of the backlog or table.
MAX_ROWS_PER_BATCH = 500_000_000

MIN_REPLAY_BATCHES = 3
ROWS_PER_STATE_PARTITION = 50_000

# Up to this many state partitions are added linearly with batch size; beyond that, they scale with its square root.
PROPORTIONAL_STATE_PARTITIONS = 10

# Longer than any job holds state, so a replay's final heartbeat flushes all pending results.
CLOSING_DELAY = timedelta(days=7)

_MERGE_SESSIONS_BEFORE_SHUFFLE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_SUMMARY_FILE = "_summary.json"

# A query copies the session config on start, so starts must be serialized across threads.
_query_start_lock = threading.Lock()


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class Feed(ABC):
    """A ``stream`` and the ``folder`` that holds the tables and checkpoints of the queries that read it.

    All progress is stored under ``folder``, so an interrupted run resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self.spark = spark
        self.folder = folder
        self._root = Location(spark, f"{folder}/feed")
        self._outbox, self._inbox = self._root / "outbox", self._root / "inbox"
        self._outbox.make_folder()
        self._inbox.make_folder()
        self.stream = read_feed(spark, self._inbox.path, table)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently from their checkpoints until all pending rows are processed, then stop them."""
        settings = self._cut_backlog()
        pending = [
            (name, part)
            for name in _list_sorted_folders(self._outbox)
            for part in _list_sorted_folders(self._outbox / name)
        ]
        for backlog, delivery in pending:
            (self._inbox / backlog).make_folder()
            (self._outbox / backlog / delivery).rename(self._inbox / backlog / delivery)
            # Results finalized by a batch's watermark are emitted in the next batch, so only the last needs a no-data batch.
            if (backlog, delivery) != pending[-1]:
                self._catch_up(writers, {**settings, _NO_DATA_BATCHES_CONF: "false"})
        self._catch_up(writers, {**settings, _NO_DATA_BATCHES_CONF: "true"})

    @abstractmethod
    def _cut_backlog(self) -> Mapping[str, str]:
        """Stage new rows in the outbox and return the Spark settings to process them with."""

    def _put_in_outbox(
        self, backlog_id: int, df: DataFrame, boundaries: Sequence[int], summary: dict
    ) -> None:
        """Write a backlog atomically, partitioned into deliveries with ``boundaries`` as inclusive upper bounds."""
        splits = sorted(
            {-math.inf, *(float(boundary + 1) for boundary in boundaries), math.inf}
        )
        bucketizer = Bucketizer(splits=splits, inputCol="arrival", outputCol="delivery")
        bucketed = bucketizer.transform(
            df.withColumn("arrival", to_epoch_micros("received_at").cast("double"))
        )
        deliveries = bucketed.withColumn(
            "delivery", F.col("delivery").cast("int")
        ).drop("arrival")
        temp_dir = self._root / unique_name("draft")
        deliveries.write.partitionBy("delivery").parquet(temp_dir.path)
        (temp_dir / _SUMMARY_FILE).create_text(json.dumps(summary))
        temp_dir.rename(self._outbox / f"backlog={backlog_id}")

    def _last_summary(self) -> dict | None:
        backlogs = _list_sorted_folders(self._outbox)
        return (
            json.loads((self._outbox / backlogs[-1] / _SUMMARY_FILE).read_text())
            if backlogs
            else None
        )

    def _catch_up(
        self, writers: Sequence[DataStreamWriter], settings: Mapping[str, str]
    ) -> None:
        queries = []
        try:
            with _query_start_lock, session_settings(
                self.spark, {_MERGE_SESSIONS_BEFORE_SHUFFLE_CONF: "true", **settings}
            ):
                for writer in writers:
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class ReplayFeed(Feed):
    """A feed that replays a table's rows, followed by a heartbeat (a row with only ``received_at`` set).

    The heartbeat permanently closes every window, so a replay cannot resume once its table has changed.
    """

    def __init__(self, df: DataFrame, table: str, folder: str):
        super().__init__(df.sparkSession, table, folder)
        self._rows = df

    def _cut_backlog(self) -> Mapping[str, str]:
        checksums = compute_daily_checksums(
            self._rows, "received_at", self._rows.columns[0]
        )
        stored_checksums = self._last_summary()
        n_rows = sum(n for n, _ in checksums.values())
        n_batches = max(MIN_REPLAY_BATCHES, math.ceil(n_rows / MAX_ROWS_PER_BATCH))
        if stored_checksums is None:
            *boundaries, max_arrival = compute_load_boundaries(
                self._rows, to_epoch_micros("received_at"), n_batches
            ) or [0]
            heartbeat_micros = max_arrival + timedelta_to_micros(CLOSING_DELAY)
            heartbeat = self.spark.range(1, numPartitions=1).select(
                from_epoch_micros(F.lit(heartbeat_micros)).alias("received_at")
            )
            replay_df = self._rows.unionByName(heartbeat, allowMissingColumns=True)
            self._put_in_outbox(
                0, replay_df, [*boundaries, heartbeat_micros], checksums
            )
        elif stored_checksums != checksums:
            raise JobError(
                f"the table has changed since it was replayed into {self.folder}; "
                "replay it into a new output folder, or follow a growing table as a feed folder"
            )
        return {
            "spark.sql.shuffle.partitions": str(
                _n_state_partitions(self.spark, n_rows // n_batches)
            )
        }


class IncrementalFeed(Feed):
    """A feed of the files delivered since the last run, which may be in any order and overlap in time.

    Across runs, rows should arrive in ``received_at`` order. A new row that is older than previously
    ingested rows may be behind a watermark. It is still passed to the queries, and is also written to
    ``<folder>/overtaken_rows`` and logged to avoid silent data loss.
    """

    def __init__(self, file_stream: DataFrame, table: str, folder: str):
        super().__init__(file_stream.sparkSession, table, folder)
        self._files = file_stream

    def _cut_backlog(self) -> Mapping[str, str]:
        writer = self._files.writeStream.foreachBatch(self._take).option(
            "checkpointLocation", f"{self._root}/files"
        )
        self._catch_up([writer], {})
        # A checkpoint fixes the partition count on its first run, so size it for the largest possible batch.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return {
            "spark.sql.shuffle.partitions": str(
                min(shuffle_partitions, _max_state_partitions(MAX_ROWS_PER_BATCH))
            )
        }

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if (self._outbox / f"backlog={batch_id}").exists() or not (
            n_rows := batch_df.count()
        ):
            return
        boundaries = compute_load_boundaries(
            batch_df,
            to_epoch_micros("received_at"),
            math.ceil(n_rows / MAX_ROWS_PER_BATCH),
        )
        max_arrival = boundaries[-1]
        if previous_summary := self._last_summary():
            self._set_aside_overtaken(batch_df, previous_summary["newest"])
            max_arrival = max(max_arrival, previous_summary["newest"])
        self._put_in_outbox(batch_id, batch_df, boundaries, {"newest": max_arrival})

    def _set_aside_overtaken(self, batch_df: DataFrame, newest: int) -> None:
        id_column = batch_df.columns[0]
        arrival = F.col("received_at")
        late_rows = batch_df.filter(
            (arrival < from_epoch_micros(F.lit(newest))) & F.col(id_column).isNotNull()
        )
        if (
            min_arrival := late_rows.agg(F.min(to_epoch_micros(arrival))).first()[0]
        ) is None:
            return
        reader = batch_df.sparkSession.read.schema(batch_df.schema).option(
            "recursiveFileLookup", True
        )
        ingested = reader.parquet(self._inbox.path, self._outbox.path).filter(
            arrival >= from_epoch_micros(F.lit(min_arrival))
        )
        new_late_rows = late_rows.distinct().join(ingested, id_column, "left_anti")
        if n_late := new_late_rows.count():
            side_output = f"{self.folder}/overtaken_rows"
            new_late_rows.write.mode("append").parquet(side_output)
            log.warning(
                "%d rows came after newer ones and may not count; see %s",
                n_late,
                side_output,
            )


def open_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    feed_dir: str | None,
    unused: Sequence[str] = (),
) -> Feed:
    """Open an incremental feed on ``feed_dir`` if given, otherwise a replay of the table in ``data_dir``.

    The table's first column must be its id. The ``unused`` columns are not copied and are null in the stream.
    """
    folder = output_dir or new_scratch_path(spark, "stream")
    if feed_dir:
        return IncrementalFeed(
            read_feed(spark, feed_dir, table).drop(*unused), table, folder
        )
    return ReplayFeed(read_table(spark, data_dir, table).drop(*unused), table, folder)


def _max_state_partitions(rows_per_batch: int) -> int:
    """Return the partition limit that keeps overhead at most linear in batch size, regardless of cluster size.

    Every partition writes its own files in every batch, and small ones are never coalesced. Every task also
    reports a metric for each partition's state stores, so total task result size is quadratic in the partition count.
    """
    n_full_partitions = rows_per_batch // ROWS_PER_STATE_PARTITION
    return 2 + min(
        n_full_partitions, math.isqrt(PROPORTIONAL_STATE_PARTITIONS * n_full_partitions)
    )


def _n_state_partitions(spark: SparkSession, rows_per_batch: int) -> int:
    """Choose one partition per core, or several for very large batches, capped by :func:`_max_state_partitions`."""
    n_cores = spark.sparkContext.defaultParallelism
    n_full_partitions = rows_per_batch // ROWS_PER_STATE_PARTITION
    target_partitions = min(
        math.isqrt(n_full_partitions),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(
        _max_state_partitions(rows_per_batch),
        max(1, target_partitions // n_cores) * n_cores,
    )


def _list_sorted_folders(parent: Location) -> list[str]:
    return sorted(parent.folders(), key=lambda name: int(name.partition("=")[2]))
