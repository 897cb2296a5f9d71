"""Live deduplication of frames resent by the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.times import from_millis
from tapeworks.operators import envelopes, frames
from tapeworks.sources.keyed_table import TableSpec
from tapeworks.sources.workspace import cached
from tapeworks.streaming.live.base import LiveTable, before
from tapeworks.streaming.runner import Batch


class DistinctFrames(LiveTable):
    """Valid frames that contain trades, deduplicated by text, with their first arrival and occurrence count.

    Duplicates share the timestamp of their first trade, so the table is partitioned on that. A batch can then
    find a frame's earlier copies in a single partition, no matter when they arrived.
    """

    layout = TableSpec(
        columns="digest binary, first_trade_ts timestamp_ntz, frame string, seq bigint, "
        "received_at timestamp_ntz, last_seq bigint, n_copies bigint",
        key=("first_trade_ts", "digest"),
        time="first_trade_ts",
    )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        deduped_df = batch_df.groupBy("frame").agg(
            F.min("seq").alias("seq"),
            F.min_by("received_at", "seq").alias("received_at"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n_copies"),
        )
        first_arrival = F.struct("seq", "received_at")
        keyed_df = envelopes.filter_nonempty(
            frames.parse_valid_frames(deduped_df)
        ).select(
            F.unhex(F.sha2("frame", 256)).alias("digest"),
            F.coalesce(
                from_millis(F.col("msg_data")[0]["t"]), from_millis(F.lit(0))
            ).alias("first_trade_ts"),
            *deduped_df.columns,
        )
        with cached(keyed_df) as incoming:
            stored = self.table.read(self.table.near(incoming) & before(batch)).select(
                *self.layout.key,
                F.struct(first_arrival.alias("first"), "last_seq", "n_copies").alias(
                    "old"
                ),
            )
            merged = incoming.join(stored, list(self.layout.key), "left").select(
                *self.layout.key,
                "frame",
                F.least(first_arrival, "old.first").alias("first"),
                F.greatest("last_seq", "old.last_seq").alias("last_seq"),
                (F.col("n_copies") + F.zeroifnull("old.n_copies")).alias("n_copies"),
            )
            self.table.upsert(merged.select("*", "first.*"), batch.version)
