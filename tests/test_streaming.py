"""Test the ingest, storage and consumer jobs under batching, restarts and failures."""

import itertools
import json
import logging
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.jobs.tables import load_export
from tapeworks.operators import symbols
from tapeworks.operators.queries import (
    subscribed_trades,
    upsert_trades,
    load_watchlist_and_lookups,
)
from tapeworks.sources import files
from tapeworks.sources.landed import (
    FEED_FRAMES,
    OFFSET_COMMITS,
    RAW_TICKS,
    STORED_TRADES,
    SYMBOL_LOOKUPS,
    TOPIC_RECORDS,
    WATCHLIST,
)
from tapeworks.sources.topics import FolderTopic
from tapeworks.sources.trade_table import TradeTable
from tapeworks.streaming import consume, ingest, runner, store, subscriptions
from tests.support import brute_force, wire
from tests.support.odd_data import make_frame_with_replacement
from tests.support.rows import (
    assert_same_rows,
    deliveries,
    delete_last_commit,
    create_dataframe,
    write_landing_file,
    to_tuples,
)

NOON = datetime(2025, 3, 4, 12)


def record(offset: int, value: bytes | None = None, partition: int = 0) -> tuple:
    """Build a topic record. The payload defaults to a single trade whose symbol is the offset."""
    payload = value or wire.encode("trade", [(None, str(offset), 1.0, 0, 1.0)])
    return offset, partition, "trading_data", None, payload, NOON, 0


def get_stored_symbols(table) -> list[str]:
    return sorted(symbol for (symbol,) in to_tuples(table.writes().select("symbol")))


@pytest.fixture
def landing(workspace) -> str:
    os.makedirs(workspace.path("landing"))
    return workspace.path("landing")


def test_ingest_processes_frames_exactly_once_across_restarts(
    spark, workspace, landing, settings, built_dir
):
    topic, rejected_path, progress_path = FolderTopic(workspace.path("topic")), *map(
        workspace.path, ("rejected", "progress")
    )
    for run_index, rows in enumerate(deliveries(built_dir, FEED_FRAMES, 2)):
        if run_index:
            delete_last_commit(settings.checkpoint)
        feed = FEED_FRAMES.stream(spark, write_landing_file(landing, FEED_FRAMES, rows))
        ingest.feed_to_topic(
            feed, topic, settings, rejected_path, progress_path
        ).awaitTermination()

    published_df = topic.read(spark).selectExpr(
        "origin.seq", "hex(msg_key)", "hex(msg_value)"
    )
    assert_same_rows(published_df, brute_force.stream_feed_to_topic(built_dir))
    rejected_df = spark.read.parquet(rejected_path).select("seq", "frame", "reason")
    assert_same_rows(rejected_df, brute_force.rejected_frames(built_dir))
    progress_df = spark.read.parquet(progress_path).select(
        "seq", "received_at", "lead_symbol", "n_trades"
    )
    assert_same_rows(progress_df, brute_force.lead_symbol_progress(built_dir))


def test_append_interrupted_during_rename_resumes_without_duplicates(
    spark, landing, monkeypatch
):
    rename, calls = files._rename, itertools.count()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "_rename",
            lambda *paths: rename(*paths) if next(calls) < 2 else 1 / 0,
        )
        files.append_idempotently(spark.range(9, numPartitions=3), landing, "batch")
    for _ in range(2):
        files.append_idempotently(spark.range(9, numPartitions=2), landing, "batch")
    assert_same_rows(spark.read.parquet(landing), spark.range(9))


def test_first_token_mode_accepts_trailing_text_and_rejects_embedded_spaces(
    spark, workspace, landing, settings
):
    rows = [
        (1, 1, NOON, make_frame_with_replacement() + " trailing"),
        (2, 1, NOON, make_frame_with_replacement("ABC", "A B")),
    ]
    feed = FEED_FRAMES.stream(spark, write_landing_file(landing, FEED_FRAMES, rows))
    topic = FolderTopic(workspace.path("topic"))
    ingest.feed_to_topic(
        feed, topic, settings, workspace.path("rejected"), first_token_only=True
    ).awaitTermination()
    assert to_tuples(topic.read(spark).select("msg_offset")) == [(1,)]
    assert to_tuples(spark.read.parquet(workspace.path("rejected"))) == [
        (*rows[1], "malformed_json")
    ]


def test_end_to_end_pipeline_runs_live_and_resumes_from_checkpoint(
    spark, workspace, landing, table, settings, built_dir
):
    def start_pipeline(interval):
        inputs = (
            FEED_FRAMES.stream(spark, landing),
            WATCHLIST.path(built_dir),
            SYMBOL_LOOKUPS.path(built_dir),
        )
        topic = FolderTopic(workspace.path("topic"))
        rejected_path = workspace.path("rejected")
        return store.feed_to_table(
            *inputs, topic, table, replace(settings, interval=interval), rejected_path
        )

    first_batch, second_batch = deliveries(built_dir, FEED_FRAMES, 2)
    pipeline = start_pipeline("100 milliseconds")
    try:
        write_landing_file(landing, FEED_FRAMES, first_batch)
        pipeline.processAllAvailable()
    finally:
        pipeline.stop()
    assert not table.read().isEmpty()

    write_landing_file(landing, FEED_FRAMES, second_batch)
    start_pipeline(None).awaitTermination()
    assert_same_rows(table.read(), brute_force.stream_feed_to_table(built_dir))


def test_trades_stay_pending_until_late_lookups_arrive(
    spark, workspace, landing, table, settings, built_dir
):
    feed = FEED_FRAMES.stream(spark, FEED_FRAMES.path(built_dir))
    topic = FolderTopic(workspace.path("topic"))
    for run_index, rows in enumerate(deliveries(built_dir, SYMBOL_LOOKUPS, 3)):
        if run_index == 2:
            delete_last_commit(settings.stage("store").checkpoint)
        inputs = (
            feed,
            WATCHLIST.path(built_dir),
            write_landing_file(landing, SYMBOL_LOOKUPS, rows),
        )
        store.feed_to_table(
            *inputs, topic, table, settings, workspace.path("rejected")
        ).awaitTermination()
    assert_same_rows(table.read(), brute_force.stream_feed_to_table(built_dir))
    assert (
        not store.get_pending_trades_table(table).writes().filter("deleted").isEmpty()
    )


def test_failing_stage_stops_all_queries(spark, landing, settings):
    live_settings = replace(settings, interval="100 milliseconds")
    stream = TOPIC_RECORDS.stream(
        spark, write_landing_file(landing, TOPIC_RECORDS, [record(1)])
    )
    query_group = runner.StreamingQueryGroup(live_settings).add(
        lambda: runner.start_foreach_batch(
            stream, lambda df, batch: None, live_settings.stage("sound")
        ),
        lambda: runner.start_foreach_batch(
            stream, lambda df, batch: 1 / 0, live_settings.stage("failing")
        ),
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        query_group.awaitTermination()
    assert not any(query.isActive for query in query_group.queries)


def test_table_and_quarantines_are_independent_of_batching(
    landing, table, settings, built_dir
):
    for rows in deliveries(built_dir, TOPIC_RECORDS, 3):
        write_landing_file(landing, TOPIC_RECORDS, rows)
    store.topic_to_table(
        FolderTopic(landing), table, settings, "earliest", "quarantine"
    ).awaitTermination()

    undecodable = [row for row in brute_force.records(built_dir) if row["type"] is None]
    corrupt = [
        (*row["id"], row["msg_value"])
        for row in undecodable
        if row["msg_value"] is not None
    ]
    unstorable = [
        row
        for row in brute_force.decode_topic_trades(built_dir)
        if not brute_force.apply_upserts([row[3:]])
    ]
    assert corrupt and unstorable
    assert_same_rows(table.read(), brute_force.stream_topic_to_table(built_dir))
    assert_same_rows(
        table.quarantine.read().select("msg_partition", "msg_offset", "msg_value"),
        corrupt,
    )
    assert_same_rows(table.unstorable.read(), unstorable)


def test_restart_reads_only_new_records(landing, table, settings):
    for offset in (1, 2):
        topic = FolderTopic(
            write_landing_file(landing, TOPIC_RECORDS, [record(offset)])
        )
        store.topic_to_table(topic, table, settings, "earliest").awaitTermination()
    assert_same_rows(table.writes().select("symbol", "run_no"), [("1", 1), ("2", 2)])


@pytest.mark.parametrize("backlog", [[], [record(9)]])
def test_latest_starting_offset_skips_backlog_on_first_start_only(
    landing, table, settings, backlog
):
    for new_records in (backlog, [record(1)], [record(2)]):
        if new_records:
            write_landing_file(landing, TOPIC_RECORDS, new_records)
        store.topic_to_table(FolderTopic(landing), table, settings).awaitTermination()
    assert get_stored_symbols(table) == ["1", "2"]


def test_corrupt_record_fails_job_before_batch_is_written(landing, table, settings):
    null_value_record = (*record(2)[:4], None, NOON, 0)
    write_landing_file(landing, TOPIC_RECORDS, [record(1), null_value_record])
    topic = FolderTopic(
        write_landing_file(landing, TOPIC_RECORDS, [record(3), record(4, b"\x02")])
    )  # Synthetic corrupt payload
    with pytest.raises(
        StreamingQueryException, match="cannot decode partition 0, offset 4"
    ):
        store.topic_to_table(
            topic, table, settings, "earliest", keep_receipts=True
        ).awaitTermination()
    assert get_stored_symbols(table) == ["1"]

    store.topic_to_table(
        topic, table, settings, "earliest", "quarantine", keep_receipts=True
    ).awaitTermination()
    assert get_stored_symbols(table) == ["1", "3"]
    assert to_tuples(store.account(table)) == [(0, 2, 1, 1, 2)]


def test_restart_tolerates_records_deleted_by_retention(landing, table, settings):
    topic = FolderTopic(
        write_landing_file(landing, TOPIC_RECORDS, [record(1, b"\x02")])
    )  # Synthetic corrupt payload
    with pytest.raises(StreamingQueryException):
        store.topic_to_table(topic, table, settings, "earliest").awaitTermination()
    write_landing_file(landing, TOPIC_RECORDS, [record(7)])
    os.remove(f"{landing}/0.parquet")
    store.topic_to_table(topic, table, settings, "earliest").awaitTermination()
    assert get_stored_symbols(table) == ["7"]


class FailingTable(TradeTable):
    """A trade table whose first ``failures`` upserts write a partial batch and then raise."""

    failures = 0

    def upsert(self, df, version=None, delete=None):
        self.failures -= 1
        super().upsert(df.filter("pos = 0") if self.failures >= 0 else df, version)
        if self.failures >= 0:
            raise OSError("store is down")


@pytest.mark.parametrize("failures", [2, 3])
def test_failed_writes_cause_no_data_loss_or_duplicates(
    spark, table, settings, built_dir, caplog, failures
):
    flaky_table = FailingTable(spark, table.ref)
    ticks = RAW_TICKS.stream(spark, RAW_TICKS.path(built_dir))
    flaky_table.failures = failures
    with caplog.at_level(logging.WARNING, runner.log.name):
        if failures == 3:
            with pytest.raises(StreamingQueryException, match="store is down"):
                store.ticks_to_table(ticks, flaky_table, settings).awaitTermination()
        store.ticks_to_table(ticks, flaky_table, settings).awaitTermination()

    log_messages = [
        entry.getMessage() for entry in caplog.records if entry.name == runner.log.name
    ]
    assert log_messages == [
        f"batch 0: attempt {attempt + 1} of 3 failed: store is down"
        for attempt in range(failures)
    ]
    assert_same_rows(flaky_table.read(), upsert_trades(spark, built_dir))


def test_default_retry_policy_makes_three_attempts_five_seconds_apart(monkeypatch):
    delays = []
    monkeypatch.setattr(runner.time, "sleep", delays.append)
    with pytest.raises(ZeroDivisionError):
        runner.RetryPolicy().call(lambda: 1 / 0, batch_id=0)
    assert delays == [5, 5]


def test_late_batches_overwrite_stored_rows_but_not_newer_ticks(
    spark, landing, table, settings, built_dir
):
    stored_df = STORED_TRADES.load(spark, built_dir)
    load_export(stored_df, table)
    for rows in deliveries(built_dir, RAW_TICKS, 3):
        ticks = RAW_TICKS.stream(spark, write_landing_file(landing, RAW_TICKS, rows))
        store.ticks_to_table(ticks, table, settings).awaitTermination()
        assert (
            spark.table(table.ref.identifier)
            .groupBy("symbol", "trade_ts")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
    streamed_df = upsert_trades(spark, built_dir)
    expected = streamed_df.unionByName(
        stored_df.join(streamed_df, ["symbol", "trade_ts"], "left_anti")
    )
    assert_same_rows(spark.table(table.ref.identifier), expected)


def make_tick(seq: int, price: float, symbol: str = "1") -> tuple:
    return seq, 0, NOON, None, symbol, price, 0, 1.0


def stream_tick(tick: tuple, landing: str, table: TradeTable, settings) -> None:
    ticks = RAW_TICKS.stream(
        table.spark, write_landing_file(landing, RAW_TICKS, [tick])
    )
    store.ticks_to_table(ticks, table, settings).awaitTermination()


def test_last_write_wins_across_jobs_but_replayed_batch_keeps_original_precedence(
    spark, workspace, landing, table, settings
):
    def load_trade(price):
        load_export(
            create_dataframe(
                spark, STORED_TRADES, [("1", price, datetime(1970, 1, 1), 1.0, None)]
            ),
            table,
        )

    def get_stored_price():
        return table.read().filter("symbol = '1'").first().price

    stream_tick(make_tick(5, 10.0), landing, table, settings)
    load_trade(50.0)
    delete_last_commit(settings.checkpoint)
    stream_tick(make_tick(6, 1.0, "other"), landing, table, settings)
    assert get_stored_price() == 50
    stream_tick(make_tick(7, 777.0), landing, table, settings)
    assert get_stored_price() == 777

    load_trade(50.0)
    old_record = record(1, wire.encode("trade", [(None, "1", 7.0, 0, 1.0)]))
    topic = FolderTopic(
        write_landing_file(workspace.path("topic"), TOPIC_RECORDS, [old_record])
    )
    store.topic_to_table(
        topic, table, runner.StreamSettings(workspace.path("second")), "earliest"
    ).awaitTermination()
    assert get_stored_price() == 7


class KeyedStore(dict):
    """An in-memory serving store that keeps the last row sent for each key and can simulate an outage."""

    is_down = False

    def create(self):
        pass

    def send(self, changes):
        if self.is_down:
            raise OSError("store is down")
        self.last_sent = to_tuples(changes.drop("deleted"))
        self.update({(row[0], row[2]): row for row in self.last_sent})


def test_mirror_matches_table_after_late_batches_and_outage(
    spark, landing, table, settings
):
    mirror = KeyedStore()
    mirrored_table = TradeTable(spark, table.ref, mirror)
    for tick in (make_tick(9, 90.0), make_tick(1, 10.0)):
        stream_tick(tick, landing, mirrored_table, settings)
        assert [row[1] for row in mirror.values()] == [90]

    mirror.is_down = True
    with pytest.raises(StreamingQueryException, match="store is down"):
        stream_tick(
            make_tick(10, 5.0),
            landing,
            mirrored_table,
            replace(settings, retry=runner.RetryPolicy(attempts=1)),
        )
    mirror.is_down = False
    stream_tick(make_tick(11, 3.0, "other"), landing, mirrored_table, settings)
    assert_same_rows(table.read(), list(mirror.values()))
    assert [row[0] for row in mirror.last_sent] == ["other"]


def test_reconnect_updates_subscription_filter_without_duplicating_ticks(
    spark, workspace, landing, settings
):
    def make_lookup(session_id, hour, symbol, found=True):
        return (
            session_id * 10 + ord(symbol),
            session_id,
            NOON.replace(hour=hour),
            symbol,
            [(symbol, "")] if found else None,
        )

    def make_tick_at(seq, hour, symbol):
        return seq, 0, NOON.replace(hour=hour), None, symbol, 1.0, 0, 1.0

    watchlist_path = write_landing_file(
        workspace.path("watchlist"), WATCHLIST, [("A",), ("B",)]
    )
    output_path = workspace.path("passed")
    first_batch = [make_lookup(1, 2, "A"), make_lookup(1, 2, "B", False)], [
        make_tick_at(1, 1, "A"),
        make_tick_at(2, 2, "A"),
        make_tick_at(3, 3, "B"),
    ]
    second_batch = [make_lookup(2, 5, "A"), make_lookup(3, 5, "B")], [
        make_tick_at(2, 2, "A"),
        make_tick_at(4, 4, "A"),
        make_tick_at(5, 5, "A"),
        make_tick_at(6, 5, "B"),
    ]
    for run_index, (lookups, ticks) in enumerate([first_batch, second_batch]):
        if run_index:
            delete_last_commit(settings.checkpoint)
        lookups_path = write_landing_file(
            workspace.path("lookups"), SYMBOL_LOOKUPS, lookups
        )
        stream = RAW_TICKS.stream(spark, write_landing_file(landing, RAW_TICKS, ticks))
        subscriptions.start_subscription_filter(
            stream, watchlist_path, lookups_path, output_path, settings
        ).awaitTermination()
    assert_same_rows(
        subscriptions.read_subscribed_trades(spark, output_path).select(
            "seq", "session_id"
        ),
        [(2, 1), (4, 1), (6, 3)],
    )


def test_subscribed_trades_are_emitted_exactly_once_across_restarts(
    spark, workspace, landing, settings, built_dir
):
    for run_index, rows in enumerate(deliveries(built_dir, RAW_TICKS, 2)):
        if run_index:
            delete_last_commit(settings.checkpoint)
        ticks = RAW_TICKS.stream(spark, write_landing_file(landing, RAW_TICKS, rows))
        subscribed_df = symbols.filter_subscribed(
            ticks, *load_watchlist_and_lookups(spark, built_dir)
        )
        runner.start_append_stream(
            subscribed_df, workspace.path("passed"), settings
        ).awaitTermination()
    expected = subscribed_trades(spark, built_dir).select("seq", "pos")
    assert_same_rows(
        spark.read.parquet(workspace.path("passed")).select("seq", "pos"), expected
    )


def test_replay_emits_each_record_once_and_leaves_topic_unchanged(
    spark, workspace, landing, settings, capsys
):
    for offsets in ([*range(30), 0], range(20, 40)):
        topic = FolderTopic(
            write_landing_file(
                landing, TOPIC_RECORDS, [record(offset) for offset in offsets]
            )
        )
    consume.replay(
        spark, topic, consume.CONSOLE, settings.stage("console")
    ).awaitTermination()
    assert sorted(
        json.loads(line)["msg_offset"] for line in capsys.readouterr().out.splitlines()
    ) == [*range(40)]
    consume.replay(
        spark, topic, workspace.path("shown"), settings.stage("folder")
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(workspace.path("shown")).select("msg_offset"),
        spark.range(40),
    )
    assert sorted(os.listdir(landing)) == ["0.parquet", "1.parquet"]


def test_consumer_group_commits_offsets_while_running_and_skips_processed_files_on_restart(
    spark, workspace, landing
):
    group = consume.ConsumerGroup(spark, "mine", workspace.table("deliveries"))
    topic = FolderTopic(landing)
    write_landing_file(landing, TOPIC_RECORDS, [record(1), record(4)])
    query = group.follow(topic, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and to_tuples(group.positions()) == [("mine", 0, 5)]
    finally:
        query.stop()

    Path(landing, "0.parquet").write_text("made-up corruption")
    write_landing_file(landing, TOPIC_RECORDS, [record(2), record(4)])
    assert to_tuples(group.catch_up(topic).select("msg_offset")) == [(2,)]
    assert to_tuples(group.positions()) == [("mine", 0, 5)]


def test_consumer_group_resumes_from_committed_offsets(spark, workspace, landing):
    rewound_commits = [(1, "mine", 0, 3, NOON), (2, "mine", 0, 2, NOON)]
    commits = create_dataframe(
        spark, OFFSET_COMMITS, [*rewound_commits, (3, "other", 0, 4, NOON)]
    )
    topic = FolderTopic(
        write_landing_file(landing, TOPIC_RECORDS, [record(1), record(2), record(3)])
    )

    def catch_up(group_id):
        delivered_df = consume.ConsumerGroup(
            spark, group_id, workspace.table("deliveries")
        ).catch_up(topic, commits)
        return sorted(
            to_tuples(
                delivered_df.select("msg_partition", "msg_offset", "started_from")
            )
        )

    assert catch_up("mine") == [(0, 2, "commit"), (0, 3, "commit")]
    assert catch_up("mine") == []
    write_landing_file(landing, TOPIC_RECORDS, [record(8), record(0, partition=1)])
    assert (
        catch_up("mine") == catch_up("other") == [(0, 8, "commit"), (1, 0, "earliest")]
    )


def test_consumer_group_resumes_across_thousands_of_partitions(
    spark, workspace, landing
):
    partitions = range(3_000)
    commits = create_dataframe(
        spark,
        OFFSET_COMMITS,
        [(partition, "mine", partition, 2, NOON) for partition in partitions],
    )
    rows = [
        record(offset, partition=partition)
        for partition in partitions
        for offset in (1, 2)
    ]
    group = consume.ConsumerGroup(spark, "mine", workspace.table("deliveries"))
    assert group.catch_up(
        FolderTopic(write_landing_file(landing, TOPIC_RECORDS, rows)), commits
    ).count() == len(partitions)
