"""Read-only topic consumers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeworks import schemas
from tapeworks.operators import offsets, records
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources import files
from tapeworks.sources.keyed_table import KeyedTable, TableSpec, TableRef
from tapeworks.sources.topics import Topic
from tapeworks.sources.workspace import cached
from tapeworks.streaming.repeats import deduplicate_against_history
from tapeworks.streaming.runner import (
    Batch,
    StreamSettings,
    get_previous_start_times,
    start_foreach_batch,
)

CONSOLE = "console"

_RECORD_ID_SCHEMA = "msg_partition bigint, msg_offset bigint"
_START_OFFSETS_SCHEMA = "msg_partition bigint, start_offset bigint, started_from string"
REPLAY_SCHEMA = f"{_RECORD_ID_SCHEMA}, key_hex string, is_decodable boolean, msg_type string, msg_data {schemas.WIRE_TRADES}"
DELIVERIES = TableSpec(
    columns=f"group_name string, started_from string, {REPLAY_SCHEMA}",
    key=("group_name", *RECORD_KEY),
    bookkeeping="version bigint, run_no int",
)
POSITIONS = TableSpec(
    "group_name string, msg_partition bigint, next_offset bigint",
    key=offsets.POSITION_KEY,
    order=("next_offset",),
)


def _decode_new_records(
    batch_df: DataFrame, batch: Batch, read_history: Callable[[], DataFrame]
) -> DataFrame:
    """Deduplicate records within the batch and against the history, then return their keys and decoded envelopes."""
    new_df = deduplicate_against_history(
        batch_df, batch, RECORD_KEY, "msg_offset", "msg_partition", read_history
    )
    deduped_df = records.deduplicate_payloads(new_df, "msg_key")
    return records.decode(deduped_df).select(
        *RECORD_KEY, records.key_hex(), "is_decodable", "msg_type", "msg_data"
    )


def read_replay(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPLAY_SCHEMA).parquet(path)


def replay(
    spark: SparkSession, topic: Topic, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Replay a topic from the earliest offset, emitting each record's key and envelope once.

    ``output`` is "console" or a directory. Console output is one JSON line per record, fetched to the driver
    one bounded-size partition at a time.
    """
    sink_path = f"{settings.checkpoint}/printed" if output == CONSOLE else output

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(records.select_payloads(batch_df, "msg_key")) as batch_df:
            decoded = _decode_new_records(
                batch_df, batch, lambda: read_replay(spark, sink_path)
            )
            if output == CONSOLE:
                for (line,) in (
                    decoded.select(F.to_json(F.struct("*")))
                    .hint("rebalance")
                    .toLocalIterator()
                ):
                    print(line)
            files.append_idempotently(
                batch_df.select(*RECORD_KEY) if output == CONSOLE else decoded,
                sink_path,
                batch.label,
            )

    files.create_folder(spark, sink_path)
    return start_foreach_batch(
        topic.stream(spark, "earliest", settings.files_per_batch),
        process_batch,
        settings,
    )


class ConsumerGroup:
    """A named consumer that delivers each record to a table exactly once and tracks its offsets.

    Groups can share a table if they run one at a time. Each has its own checkpoint alongside the table, so a
    restart reads only new records.
    """

    def __init__(self, spark: SparkSession, name: str, ref: TableRef):
        self.spark, self.name = spark, name
        self.deliveries = KeyedTable(spark, ref, DELIVERIES).create()
        self._positions = KeyedTable(
            spark, ref.sibling("positions"), POSITIONS
        ).create()
        self._checkpoint = (
            f"{ref.sibling('checkpoints').location}/group_{name.encode().hex()}"
        )
        self._is_mine = F.col("group_name") == name

    def delivered(self) -> DataFrame:
        return self.deliveries.read(self._is_mine)

    def positions(self) -> DataFrame:
        """Return each partition's ``next_offset`` (highest delivered offset + 1), which is saved after every batch."""
        return self._positions.read(self._is_mine)

    def follow(
        self,
        topic: Topic,
        commits: DataFrame | None = None,
        interval: str | None = "1 second",
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Consume the topic, triggering every ``interval``. If it is None, process the available records and stop.

        The group's first run starts from its latest ``commits``, or the earliest offset in partitions without one.
        """
        settings = StreamSettings(self._checkpoint, interval, files_per_batch)
        offsets_df = self._first_starts(topic, commits, settings)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            metadata = {"group_name": F.lit(self.name), "run_no": F.lit(batch.run_no)}
            history_filter = self._is_mine & (F.col("version") < batch.version)
            if settings.compacts_before(batch):
                self._positions.compact()
            with cached(records.select_payloads(batch_df, "msg_key")) as batch_df:
                decoded = _decode_new_records(
                    batch_df, batch, lambda: self.deliveries.writes(history_filter)
                )
                decoded = decoded.join(
                    broadcast_if_small(offsets_df), "msg_partition", "left"
                )
                self.deliveries.upsert(
                    decoded.fillna({"started_from": "earliest"}).withColumns(metadata),
                    batch.version,
                )
                next_offsets = offsets.get_partition_bounds(batch_df).withColumnRenamed(
                    "end_offset", "next_offset"
                )
                self._positions.upsert(
                    next_offsets.withColumns(metadata), batch.version
                )

        start_offsets = {
            row.msg_partition: row.start_offset for row in offsets_df.collect()
        }
        return start_foreach_batch(
            topic.stream(self.spark, start_offsets, files_per_batch),
            process_batch,
            settings,
        )

    def catch_up(
        self,
        topic: Topic,
        commits: DataFrame | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Consume the backlog and return the records delivered by this run."""
        self.follow(topic, commits, None, files_per_batch).awaitTermination()
        run_no = len(
            get_previous_start_times(self.spark, StreamSettings(self._checkpoint))
        )
        return self.deliveries.read(self._is_mine & (F.col("run_no") == run_no))

    def _first_starts(
        self, topic: Topic, commits: DataFrame | None, settings: StreamSettings
    ) -> DataFrame:
        """Return each partition's initial offset. Only the first run validates commits against the topic's bounds."""
        path = f"{self._checkpoint}/first_starts"
        files.create_folder(self.spark, path)
        if commits is not None and not get_previous_start_times(self.spark, settings):
            committed = offsets.get_committed_offsets(commits.filter(self._is_mine))
            files.append_idempotently(
                offsets.resolve_start_offsets(topic.read(self.spark), committed),
                path,
                "commits",
            )
        return self.spark.read.schema(_START_OFFSETS_SCHEMA).parquet(path)
