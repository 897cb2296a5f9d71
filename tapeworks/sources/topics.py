"""File-backed and Kafka topics, both exposing the ``schemas.TOPIC_RECORDS`` schema."""

import json
import uuid
from dataclasses import dataclass, field
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions.times import from_millis
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.sources import files
from tapeworks.sources.landed import TOPIC_RECORDS

DEFAULT_TOPIC = "trading_data"
KAFKA_SCHEME = "kafka://"

# Where a reader without a checkpoint starts: earliest, latest, or an explicit offset for each partition to read.
StartingOffsets = Literal["earliest", "latest"] | dict[int, int]

# Producer settings: three retries with a 1 s backoff, and 16 KiB batches with a 50 ms linger.
PRODUCER_OPTIONS = {
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "1000",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "50",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str
    name: str = DEFAULT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        return TOPIC_RECORDS.read(spark, self.path)

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the records, ignoring files that retention deleted before they were read.

        To start at "latest", call ``skip_backlog`` before the first run.
        """
        records = TOPIC_RECORDS.stream(
            spark, self.path, files_per_batch, ignoreMissingFiles=True
        )
        if isinstance(start, str) or not start:
            return records
        offsets_df = spark.createDataFrame(
            pa.table({"msg_partition": [*start], "start_offset": [*start.values()]})
        )
        # The coarse filter is pushed down to the file scan. The join then applies each partition's exact offset.
        is_new_partition = F.expr(
            f"msg_partition NOT IN ({', '.join(map(str, start))})"
        )
        return (
            records.filter(
                is_new_partition | (F.col("msg_offset") >= min(start.values()))
            )
            .join(broadcast_if_small(offsets_df), "msg_partition", "left")
            .filter(is_new_partition | (F.col("msg_offset") >= F.col("start_offset")))
            .select(*records.columns)
        )

    def skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """Mark the existing files as processed in the checkpoint without reading them."""
        writer = TOPIC_RECORDS.stream(spark, self.path).writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()

    def create(self, spark: SparkSession) -> None:
        """Create the directory so that readers can start before the first record is published."""
        files.create_folder(spark, self.path)

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Append records. Retrying with the same ``label`` is idempotent, even after an interrupted write."""
        if files.exists(records.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream; its readers would not see a batch write"
            )
        topic_records = records.withColumns(
            {"topic": F.lit(self.name), "timestamp_type": F.lit(0)}
        )
        files.append_idempotently(topic_records, self.path, label or uuid.uuid4().hex)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )

    def stream(
        self,
        spark: SparkSession,
        start: StartingOffsets,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the records. Batch size is set by ``maxOffsetsPerTrigger`` in ``options``."""
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**self.read_options(start)).load()
        )

    def skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """No-op: the connector seeks to the latest offsets itself."""

    def create(self, spark: SparkSession) -> None:
        """No-op: the broker manages the topic."""

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Publish records with at-least-once delivery. ``label`` is ignored; the keyed table deduplicates."""
        to_kafka_columns(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        if isinstance(start, str) or not start:
            position = {"subscribe": self.name, "startingOffsets": start or "earliest"}
        else:
            position = {
                "assign": json.dumps({self.name: [*start]}),
                "startingOffsets": json.dumps({self.name: start}),
            }
        defaults = {"failOnDataLoss": "false", "includeHeaders": "true"}
        return (
            {"kafka.bootstrap.servers": self.servers}
            | position
            | defaults
            | self.options
        )

    def write_options(self) -> dict[str, str]:
        return (
            {"kafka.bootstrap.servers": self.servers, "topic": self.name}
            | PRODUCER_OPTIONS
            | self.options
        )


Topic = FolderTopic | KafkaTopic


def open_topic(location: str, kafka_options: dict[str, str] | None = None) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://host:port/name`` URI, or a ``FolderTopic`` for any other location."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, kafka_options or {})


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    origin = F.get(F.filter("headers", lambda header: header["key"] == "origin"), 0)[
        "value"
    ]
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        from_millis(F.unix_millis("timestamp")).alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
        F.from_json(origin.cast("string"), schemas.ORIGIN).alias("origin"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema. The connector assigns partitions, offsets and timestamps."""
    header = F.struct(
        F.lit("origin").alias("key"), F.to_json("origin").cast("binary").alias("value")
    )
    return records.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.when(F.col("origin").isNotNull(), F.array(header)).alias("headers"),
    )
