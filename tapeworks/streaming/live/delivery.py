"""Live reconciliation that checks received trades are published to the topic on time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.functions.times import MINUTE, floor_to, to_millis
from tapeworks.operators import envelopes, frames, records
from tapeworks.operators.trades import ARRIVAL_ORDER, READABLE_NAMES
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources.keyed_table import KeyedTable, TableSpec, TableRef
from tapeworks.sources.workspace import cached
from tapeworks.streaming.live.base import LiveTable, before
from tapeworks.streaming.runner import Batch

_MATCH_KEY = ("trade_ms", "symbol")
_TOLERANCES_PER_SLICE = 15

PUBLISHED_TRADES = TableSpec(
    columns="symbol string, trade_ms bigint, seen_at timestamp_ntz, msg_partition bigint, msg_offset bigint",
    key=(*_MATCH_KEY, *RECORD_KEY),
    time="seen_at",
)


class DeliveryCheck(LiveTable):
    """Matches each received trade to records with the same symbol and trade time within ``tolerance_ms`` of arrival.

    A stream-stream outer join would require watermarks and drop late data. Instead, both sides are stored,
    and a trade's result is updated whenever another matching record arrives.
    """

    layout = TableSpec(
        columns="seq bigint, pos int, symbol string, trade_ms bigint, seen_at timestamp_ntz, n_records bigint, "
        "delay_ms bigint",
        key=ARRIVAL_ORDER,
        time="seen_at",
    )

    def __init__(self, spark: SparkSession, ref: TableRef, tolerance_ms: int = MINUTE):
        super().__init__(spark, ref)
        self.published = self._history("published", PUBLISHED_TRADES)
        self.tolerance_ms = tolerance_ms

    @staticmethod
    def sightings(feed: DataFrame, topic: DataFrame) -> DataFrame:
        """Union received and published trades into the input stream for ``start``, so one checkpoint covers both."""
        received = envelopes.explode_trades(
            frames.parse_valid_frames(feed),
            "seq",
            F.col("received_at").alias("seen_at"),
        )
        published = records.decode_trades(
            topic.withColumnRenamed("msg_timestamp", "seen_at"), "seen_at"
        )
        combined = received.unionByName(
            published, allowMissingColumns=True
        ).withColumnsRenamed(READABLE_NAMES)
        return combined.select(*_MATCH_KEY, "seen_at", *ARRIVAL_ORDER, *RECORD_KEY)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        def read_matching(table: KeyedTable, new_df: DataFrame) -> DataFrame:
            stored = table.writes(
                table.near(new_df, margin=2 * self.tolerance_ms) & before(batch)
            )
            return stored.join(
                new_df.select(*_MATCH_KEY).distinct(), list(_MATCH_KEY), "left_semi"
            )

        with cached(batch_df):
            batch_df.count()  # Populate the cache up front so that branches of the same plan don't race to fill it
            received = batch_df.filter(F.col("seq").isNotNull()).select(
                *ARRIVAL_ORDER, *_MATCH_KEY, "seen_at"
            )
            published = batch_df.filter(F.col("seq").isNull()).select(
                *self.published.columns
            )
            to_check = received.union(
                read_matching(self.table, published)
                .select(*received.columns)
                .distinct()
            )
            candidates = published.union(
                read_matching(self.published, batch_df).select(*published.columns)
            )
            self.table.upsert(
                match_deliveries(to_check, candidates.distinct(), self.tolerance_ms),
                batch.version,
            )
            self.published.upsert_copies(published, batch.version)


def match_deliveries(
    received: DataFrame, published: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Add the count (``n_records``) and minimum ``delay_ms`` of matching published rows to each received row.

    A direct join would produce a Cartesian product of a heavily duplicated trade's copies. Instead, both sides are
    unioned into one timeline per trade, aggregated by millisecond, and matched using running totals. The timeline
    is partitioned into time buckets, and a record near a boundary is replicated into both adjacent buckets.
    """
    ms = F.col("ms")
    bucket_ms = _TOLERANCES_PER_SLICE * tolerance_ms
    join_keys = [*_MATCH_KEY, "slice", "ms"]
    bucketed_received = received.withColumn("ms", to_millis("seen_at")).withColumn(
        "slice", floor_to(ms, bucket_ms)
    )
    buckets = F.sequence(
        floor_to(ms - tolerance_ms, bucket_ms),
        floor_to(ms + tolerance_ms, bucket_ms),
        F.lit(bucket_ms),
    )
    bucketed_published = published.withColumn("ms", to_millis("seen_at")).withColumn(
        "slice", F.explode(buckets)
    )
    timeline = (
        bucketed_published.select(*join_keys, F.lit(1).alias("n"))
        .union(bucketed_received.select(*join_keys, F.lit(0)))
        .groupBy(*join_keys)
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("is_asked"))
    )

    bucket_window = Window.partitionBy(*_MATCH_KEY, "slice")
    count_to_end, count_before_start = (
        F.zeroifnull(
            F.sum("n").over(
                bucket_window.orderBy(ms).rangeBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (tolerance_ms, -tolerance_ms - 1)
    )
    from_start = bucket_window.orderBy(ms.desc()).rangeBetween(
        Window.unboundedPreceding, tolerance_ms
    )
    match_stats = timeline.withColumns(
        {
            "n_records": count_to_end - count_before_start,
            "first": F.min(F.when(F.col("n") > 0, ms)).over(from_start),
        }
    )
    delay = F.when(F.col("n_records") > 0, F.col("first") - ms).alias("delay_ms")
    return bucketed_received.join(match_stats.filter("is_asked"), join_keys).select(
        *received.columns, "n_records", delay
    )
