"""Shared utilities for streaming jobs: settings, retries and run history."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeworks.functions.times import now_millis
from tapeworks.sources import files
from tapeworks.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class BadDataError(Exception):
    """A non-retryable error caused by the data in a batch."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per batch, including the first, and the delay between attempts."""

    attempts: int = 3
    wait_seconds: float = 5.0

    def call(self, write: Callable[[], None], batch_id: int) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                return write()
            except BadDataError:
                raise
            except Exception as error:
                log.warning(
                    "batch %d: attempt %d of %d failed: %s",
                    batch_id,
                    attempt,
                    self.attempts,
                    error,
                )
                if attempt == self.attempts:
                    raise
                time.sleep(self.wait_seconds)


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: a durable checkpoint directory. It is tied to the job's outputs; keep them together.
        interval: the processing-time trigger interval, such as "10 seconds". If set, the job runs until stopped;
            otherwise it processes the available input and terminates.
        files_per_batch: the maximum number of input files per batch. If unset, batches are sized to the cluster.
        retry: the retry policy for failed batch writes.
        compact_every: the number of batches after which a live table compacts the days those batches wrote.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None
    retry: RetryPolicy = RetryPolicy()
    compact_every: int = 100

    def stage(self, name: str) -> Self:
        """Return the settings for one query of a multi-query job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def compacts_before(self, batch: "Batch") -> bool:
        return batch.batch_id > 0 and batch.batch_id % self.compact_every == 0


@dataclass(frozen=True)
class Batch:
    """Metadata identifying the current micro-batch and job run."""

    batch_id: int
    run_no: int
    first_started_ms: int
    checkpoint: str = ""

    @property
    def version(self) -> int:
        """A version number that increases with each batch and is stable across retries."""
        return self.first_started_ms + self.batch_id

    @property
    def label(self) -> str:
        """An identifier that is unique across batches and jobs."""
        return f"{self.first_started_ms}_{self.batch_id}"

    def turn_on(self, table: KeyedTable) -> int:
        """Return the write version for a table shared with other jobs.

        A job reuses its version until another job claims one, so its own ordering resolves conflicts between its
        batches. After that it claims a new version and wins as the last writer. A retried batch keeps its version.
        """
        current_dir, previous_dir = (
            f"{self.checkpoint}/turns/{self.batch_id - offset}" for offset in (0, 1)
        )
        if claimed_versions := files.list_names(table.spark, current_dir):
            return int(claimed_versions[0])
        version = table.last_version()
        if files.list_names(table.spark, previous_dir) != [str(version)]:
            version = table.claim_version()
        files.create_marker(table.spark, f"{current_dir}/{version}")
        return version


BatchWriter = Callable[[DataFrame, Batch], None]


def get_previous_start_times(
    spark: SparkSession, settings: StreamSettings
) -> list[int]:
    """Return the start times that ``start_foreach_batch`` has recorded for this job, in epoch milliseconds."""
    return sorted(map(int, files.list_names(spark, f"{settings.checkpoint}/starts")))


def start(writer: DataStreamWriter, settings: StreamSettings) -> StreamingQuery:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=settings.checkpoint)


def start_append_stream(
    stream: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append a stream to a Parquet directory, with exactly-once semantics for Spark readers."""
    return start(
        stream.writeStream.format("parquet").option("path", output_path), settings
    )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with retries. It must be idempotent, as batches may be replayed."""
    start_times = [
        *get_previous_start_times(stream.sparkSession, settings),
        now_millis(),
    ]
    files.create_marker(
        stream.sparkSession, f"{settings.checkpoint}/starts/{start_times[-1]}"
    )

    def write_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(batch_id, len(start_times), start_times[0], settings.checkpoint)
        with files.temporary_scope(batch_df.sparkSession):
            settings.retry.call(lambda: write_batch(batch_df, batch), batch_id)
        log.info("batch %d written", batch_id)

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(write_with_retries),
        settings,
    )


class StreamingQueryGroup:
    """A group of queries that form one job, awaited and stopped like a single ``StreamingQuery``."""

    def __init__(self, settings: StreamSettings):
        self._ends_by_itself = settings.interval is None
        self.queries: list[StreamingQuery] = []

    def add(self, *start_fns: Callable[[], StreamingQuery]) -> Self:
        """Start queries that may consume the output of previously added queries.

        With an ``availableNow`` trigger, wait for the upstream queries first so the new ones see all their output.
        """
        try:
            if self._ends_by_itself:
                self.awaitTermination()
            for start_fn in start_fns:
                self.queries.append(start_fn())
        except BaseException:
            self.stop()
            raise
        return self

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every stage has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
