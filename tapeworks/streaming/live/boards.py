"""Live tables with bounded state: one row per symbol, or a fixed number of counters per day."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeworks import schemas
from tapeworks.functions.numbers import is_positive
from tapeworks.operators import trades
from tapeworks.sources.keyed_table import TableSpec, TableRef
from tapeworks.sources.workspace import cached
from tapeworks.streaming.live.base import LiveTable, before
from tapeworks.streaming.runner import Batch, StreamSettings


class LatestPrices(LiveTable):
    """Each symbol's latest trade with a valid price, by event time. A late trade never overwrites a newer one."""

    layout = TableSpec(schemas.STORED_TRADES, key=("symbol",))

    def start(
        self, stream: DataFrame, settings: StreamSettings, output_mode: str = "update"
    ) -> StreamingQuery:
        valid_df = trades.filter_storable(stream).filter(is_positive("p"))
        latest_df = valid_df.groupBy("s").agg(
            F.max(F.struct("t", *trades.ARRIVAL_ORDER, "p", "v", "c")).alias("tick")
        )
        return super().start(
            trades.normalize(latest_df.select("s", "tick.*")), settings, output_mode
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert(batch_df, batch.version)


class HotSymbols(LiveTable):
    """Heavy-hitter symbols by row count, estimated with one Misra-Gries summary per arrival date.

    A symbol with at least ``share`` of the rows is always reported, and one below ``share - error`` never is.
    Counts are underestimated by at most ``error`` of the day's rows, regardless of batching (Agarwal et
    al., Mergeable Summaries, PODS 2012).
    """

    layout = TableSpec(
        columns="arrival_date date, day_rows bigint, counters array<struct<symbol:string,n:bigint>>",
        key=("arrival_date",),
        time="arrival_date",
    )

    def __init__(
        self,
        spark: SparkSession,
        ref: TableRef,
        share: float = 0.02,
        error: float = 0.0025,
    ):
        super().__init__(spark, ref)
        self.threshold = share - error
        self.capacity = math.ceil(1 / error)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        day = "arrival_date"
        by_symbol = batch_df.groupBy(
            F.col("received_at").cast("date").alias(day), F.col("s").alias("symbol")
        )
        with cached(by_symbol.agg(F.count("*").alias("n"))) as counts:
            day_filter = F.col("day").between(
                *counts.select(F.min(day), F.max(day)).first()
            )
            stored = self.table.read(day_filter & before(batch)).join(
                counts.select(day).distinct(), day, "left_semi"
            )
            subtotals = stored.select(day, "day_rows").union(counts.select(day, "n"))
            totals = subtotals.groupBy(day).agg(F.sum("day_rows").alias("day_rows"))
            summaries = self._summarize(
                counts.unionByName(stored.select(day, F.inline("counters")))
            )
            self.table.upsert(summaries.join(totals, day), batch.version)

    def _summarize(self, counts: DataFrame) -> DataFrame:
        """Keep each day's top ``capacity`` counters, decremented by the largest evicted count."""
        n, rank = F.col("n"), F.col("place")
        top_counters = (
            counts.groupBy("arrival_date", "symbol")
            .agg(F.sum(n).alias("n"))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("arrival_date").orderBy(n.desc(), "symbol")
                ),
            )
            .filter(rank <= self.capacity + 1)
            .groupBy("arrival_date")
            .agg(
                F.collect_list(F.struct("symbol", n)).alias("counters"),
                F.sum(F.when(rank > self.capacity, n).otherwise(0)).alias("excess"),
            )
        )
        decremented = F.transform(
            "counters",
            lambda counter: counter.withField("n", counter["n"] - F.col("excess")),
        )
        return top_counters.withColumn(
            "counters", F.filter(decremented, lambda counter: counter["n"] > 0)
        )

    def read(self) -> DataFrame:
        counters = self.table.read().select(
            "arrival_date", F.inline("counters"), "day_rows"
        )
        return counters.filter(
            F.col("n") >= F.col("day_rows") * self.threshold
        ).withColumnRenamed("n", "est_rows")
