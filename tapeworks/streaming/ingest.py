"""Ingest job that publishes a stream of JSON frames to a topic as binary payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators import envelopes, frames
from tapeworks.sources import files
from tapeworks.sources.topics import Topic
from tapeworks.sources.workspace import cached
from tapeworks.streaming.runner import Batch, StreamSettings, start_foreach_batch


def feed_to_topic(
    feed: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    rejected_path: str,
    progress_path: str | None = None,
    first_token_only: bool = False,
) -> StreamingQuery:
    """Publish one unkeyed record per valid frame, and append invalid frames to ``rejected_path``.

    If set, ``progress_path`` receives the first symbol of each published envelope that contains trades. Each frame is
    read and validated once for all sinks. Each sink tracks its committed batches, so a restart causes no duplicates
    or data loss.
    """
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.withColumn("frame", F.when(~is_valid, F.col("frame")))
        ) as validated:
            topic.publish(
                envelopes.encode_records(validated.filter(is_valid)), batch.label
            )
            files.append_idempotently(
                validated.filter(~is_valid).select(*feed.columns, "reason"),
                rejected_path,
                batch.label,
            )
            if progress_path:
                progress_df = envelopes.select_lead_symbols(
                    validated, "seq", "session_id", "received_at"
                )
                files.append_idempotently(progress_df, progress_path, batch.label)

    topic.create(feed.sparkSession)
    return start_foreach_batch(
        frames.validate(feed, first_token_only), process_batch, settings
    )
