"""Batch and streaming readers for landed Parquet inputs, always with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeworks import schemas
from tapeworks.sources import files

# Micro-batch size limit per core, so that a backlog is processed in batches that fit the cluster.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass(frozen=True)
class LandedTable:
    """An input dataset, stored in a data directory as the file or folder ``<name>.parquet``.

    Set ``costly`` if rows are much more expensive to parse than to shuffle. Streaming reads then repartition
    small single-file inputs.
    """

    name: str
    schema: str
    costly: bool = False

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        **options,
    ) -> DataFrame:
        """Stream from a landing folder or a single file. ``options`` are passed to the stream reader."""
        # By default, the source ignores files over a week older than the newest, which would skip restored archives.
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge="36500d", **options
        )
        if files_per_batch:
            reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        if files.is_file(spark, path):
            reader.option(
                "recursiveFileLookup", True
            )  # Disables partition discovery, which requires a folder
        df = reader.parquet(path)
        return files.repartition_single_file(df, path) if self.costly else df


FEED_FRAMES = LandedTable("feed_frames", schemas.FEED_FRAMES, costly=True)
PARSED_ENVELOPES = LandedTable("parsed_envelopes", schemas.PARSED_ENVELOPES)
TOPIC_RECORDS = LandedTable("topic_records", schemas.TOPIC_RECORDS)
OFFSET_COMMITS = LandedTable("offset_commits", schemas.OFFSET_COMMITS)
RAW_TICKS = LandedTable("raw_ticks", schemas.RAW_TICKS)
STORED_TRADES = LandedTable("stored_trades", schemas.STORED_TRADES)
RANGE_REQUESTS = LandedTable("range_requests", schemas.RANGE_REQUESTS)
SYMBOL_LOOKUPS = LandedTable("symbol_lookups", schemas.SYMBOL_LOOKUPS)
WATCHLIST = LandedTable("watchlist", schemas.WATCHLIST)
