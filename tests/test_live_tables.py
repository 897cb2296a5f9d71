"""Live tables converge to the same result regardless of row order, batching, restarts and batch replays."""

from dataclasses import replace
from datetime import datetime

import pytest
from tapeworks.functions.times import HOUR
from tapeworks.sources.landed import FEED_FRAMES, RAW_TICKS, TOPIC_RECORDS
from tapeworks.streaming import live, queries
from tapeworks.streaming.runner import Batch
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    deliveries,
    delete_last_commit,
    create_dataframe,
    write_landing_file,
    to_epoch_millis,
    timestamp,
    to_tuples,
)

MIDNIGHT_MS = to_epoch_millis(datetime(2025, 3, 4))


def run_incremental_stream(spark, workspace, settings, table_cls, source, data_dir):
    """Stream a shuffled table in three runs, compacting after the first and replaying the second after a simulated crash."""
    for run_index, rows in enumerate(deliveries(data_dir, source, 3)):
        if run_index == 2:
            delete_last_commit(settings.checkpoint)
        table = table_cls(spark, workspace.table("live"))
        table.start(
            source.stream(
                spark, write_landing_file(workspace.path("landing"), source, rows)
            ),
            settings,
        ).awaitTermination()
        if run_index == 0:
            table.compact()
    return table.read()


def test_resent_frames_are_deduplicated_across_restarts(
    spark, workspace, settings, built_dir
):
    result = run_incremental_stream(
        spark, workspace, settings, live.DistinctFrames, FEED_FRAMES, built_dir
    )
    expected = brute_force.stream_drop_resent_frames(built_dir)
    assert any(n_copies > 1 for *_, n_copies in expected)
    assert_same_rows(
        result.select("seq", "received_at", "last_seq", "n_copies"), expected
    )


def test_delivery_status_is_updated_regardless_of_source_arrival_order(
    spark, workspace, settings, built_dir
):
    sources = (FEED_FRAMES, TOPIC_RECORDS)
    for run_index, batches in enumerate(
        zip(*(deliveries(built_dir, source, 3) for source in sources))
    ):
        if run_index == 2:
            delete_last_commit(settings.checkpoint)
        streams = [
            source.stream(
                spark, write_landing_file(workspace.path(source.name), source, rows)
            )
            for source, rows in zip(sources, batches)
        ]
        check = live.DeliveryCheck(spark, workspace.table("live"))
        check.start(check.sightings(*streams), settings).awaitTermination()
    assert_same_rows(
        check.read().drop("seen_at"), brute_force.stream_delivery_check(built_dir)
    )


def snapshot_after_each_batch(table, batches, *columns):
    """Apply batches of (seconds from midnight, price) and yield the table's sorted rows after each batch."""
    for seq, batch in enumerate(batches):
        rows = [
            (
                seq,
                pos,
                timestamp(MIDNIGHT_MS),
                None,
                "A",
                price,
                MIDNIGHT_MS + 1000 * offset_seconds,
                1.0,
            )
            for pos, (offset_seconds, price) in enumerate(batch)
        ]
        table.update(
            create_dataframe(table.table.spark, RAW_TICKS, rows),
            Batch(seq, run_no=1, first_started_ms=0),
        )
        yield sorted(to_tuples(table.read().select(*columns)))


def test_overwrite_lowers_high_price_and_deletes_candle(spark, workspace):
    candles = live.MinuteCandles(spark, workspace.table("live"))
    batches = [[(0, 5.0), (59, 9.0), (60, 7.0)], [(59, 4.0), (60, 0.0)]]
    assert list(
        snapshot_after_each_batch(candles, batches, "high_price", "n_trades")
    ) == [[(7.0, 1), (9.0, 2)], [(5.0, 2)]]


def test_late_trade_merges_two_bursts_across_midnight(spark, workspace):
    bursts = live.ActivityBursts(spark, workspace.table("live"))
    batches = [[(-30, 1.0), (30, 1.0), (61, 1.0)], [(0, 1.0)]]
    assert list(snapshot_after_each_batch(bursts, batches, "n_trades")) == [
        [(1,), (1,), (1,)],
        [(1,), (3,)],
    ]


def test_late_trade_retracts_alert_and_overwrite_restores_it(spark, workspace):
    alerts = live.PriceJumpAlerts(spark, workspace.table("live"))
    batches = [[(-20, 100.0), (40, 103.0)], [(-1, 101.5)], [(-1, -1.0)]]
    assert list(
        snapshot_after_each_batch(alerts, batches, "previous_price", "price")
    ) == [[(100.0, 103.0)], [], [(100.0, 103.0)]]


@pytest.mark.parametrize("kind", [live.ActivityBursts, live.HotSymbols])
def test_files_read_per_batch_stay_bounded(
    spark, workspace, settings, monkeypatch, kind
):
    for seq in range(20):
        trade_ms = MIDNIGHT_MS + seq * 3 * HOUR
        write_landing_file(
            workspace.path("landing"),
            RAW_TICKS,
            [(seq, 0, timestamp(trade_ms), None, "A", 1.0, trade_ms, 1.0)],
        )
    table = kind(spark, workspace.table("live"))
    file_counts = []
    read = table.table.read
    monkeypatch.setattr(
        table.table,
        "read",
        lambda scope: file_counts.append(len(read(scope).inputFiles())) or read(scope),
    )
    ticks = RAW_TICKS.stream(spark, workspace.path("landing"), files_per_batch=1)
    table.start(ticks, replace(settings, compact_every=4)).awaitTermination()
    monkeypatch.undo()

    assert len(file_counts) == 20 and 0 < max(file_counts) <= 4
    assert (
        table.read()
        .selectExpr(f"sum({'day_rows' if kind is live.HotSymbols else 'n_trades'})")
        .first()[0]
        == 20
    )
