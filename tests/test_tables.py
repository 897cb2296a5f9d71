"""Tests for the keyed trade table and the batch jobs that modify it."""

import glob
import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tapeworks.functions.times import from_millis
from tapeworks.jobs import daily_candles, retention, tables
from tapeworks.monitoring.trades import compute_overwritten_volume
from tapeworks.operators import trades
from tapeworks.sources import files
from tapeworks.sources.landed import (
    FEED_FRAMES,
    RAW_TICKS,
    STORED_TRADES,
    TOPIC_RECORDS,
)
from tapeworks.sources.mirrors import ConnectorMirror, ServingTable
from tapeworks.sources.trade_table import TradeTable
from tapeworks.streaming import store
from tests.support import brute_force, wire
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    write_landing_file,
    to_epoch_millis,
    get_executed_plan,
    to_tuples,
)

NOON = datetime(2025, 3, 4, 12)
BUSY_DAY_TRADES = 200_000


def tick(seq, pos=0, symbol="A", at=NOON, price=1.0, volume=1.0, codes=None):
    return seq, pos, NOON, codes, symbol, price, to_epoch_millis(at), volume


def row(day, hour=0, price=1.0, minute=0):
    return "A", price, datetime(2025, 3, day, hour, minute), 2.0, None


def load(table, *rows):
    return tables.load_export(
        create_dataframe(table.spark, STORED_TRADES, list(rows)), table
    )


def reopened(table) -> TradeTable:
    """Register the table's files under a new catalog name to simulate a restart without a metastore."""
    return TradeTable(table.spark, replace(table.ref, name="reopened")).create()


def inject_failure_before_rewrite_commit(patch):
    create_marker = files.create_marker

    def fail_on_rewrite_marker(spark, path):
        if "/_rewrites/" in path:
            raise OSError("stopped midway")
        return create_marker(spark, path)

    patch.setattr(files, "create_marker", fail_on_rewrite_marker)


def assert_files_sorted(directory):
    paths = glob.glob(f"{directory}/**/*.parquet", recursive=True)
    assert paths
    for path in paths:
        keys = to_tuples(pq.read_table(path, columns=["symbol", "trade_ts"]))
        assert keys == sorted(keys)


def assert_log_shuffled_without_sort(df):
    plan_above_scan, scan, _ = get_executed_plan(df).partition("trades_log")
    _, shuffle, scan_stage_plan = plan_above_scan.rpartition(
        "Exchange hashpartitioning"
    )
    assert scan and shuffle and "Sort" not in scan_stage_plan


@pytest.fixture
def busy_table(spark, table) -> TradeTable:
    """Load about 25 MB of trades starting at noon, padded with synthetic codes, using one shuffle partition."""
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", 1)
    padding = F.sha2(F.col("id").cast("string"), 512)
    columns = (
        F.lit("A"),
        F.lit(1.0),
        from_millis(to_epoch_millis(NOON) + F.col("id")),
        F.lit(2.0),
        padding,
    )
    export_df = (
        single_partition_spark.range(BUSY_DAY_TRADES)
        .select(*columns)
        .toDF(*table.columns)
    )
    return tables.load_export(export_df, TradeTable(single_partition_spark, table.ref))


def max_rows_per_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_last_write_replaces_entire_row_regardless_of_batch_order(spark, table):
    old_ts = datetime(2023, 1, 1)
    first_batch = [
        tick(0, 0, price=10.0, codes=["1"]),
        tick(0, 1, price=11.0, codes=["12"]),
        tick(0, 2, "B", codes=[]),
    ]
    second_batch = [tick(2, 0, price=9.0, volume=5.0), tick(2, 1, at=old_ts)]
    for batch in (second_batch, first_batch, first_batch):
        table.create().upsert(
            trades.table_writes(create_dataframe(spark, RAW_TICKS, batch)), version=1
        )
    expected = [
        ("A", 9.0, NOON, 5.0, None),
        ("A", 1.0, old_ts, 1.0, None),
        ("B", 1.0, NOON, 1.0, ""),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.table(table.ref.identifier), expected)


def test_read_after_streaming_write_has_no_sort_in_scan_stage(
    spark, table, workspace, settings
):
    landing_path = write_landing_file(
        workspace.path("ticks"), RAW_TICKS, [tick(2, price=5.0, volume=2.0), tick(1)]
    )
    store.ticks_to_table(
        RAW_TICKS.stream(spark, landing_path), load(table, row(3), row(4, 12)), settings
    ).awaitTermination()
    assert_log_shuffled_without_sort(table.read())
    assert_same_rows(table.read(), [row(3), row(4, 12, price=5.0)])


def test_overwritten_volume_keeps_precision_when_retained_volume_is_large(spark):
    ticks_df = create_dataframe(
        spark,
        RAW_TICKS,
        [tick(1, volume=0.25), tick(2, volume=-1.0), tick(3, volume=2.0**100)],
    )
    assert to_tuples(compute_overwritten_volume(ticks_df)) == [
        ("A", NOON.date(), 1, 2, 2.0**100, 0.25, 3)
    ]


def test_later_load_overwrites_existing_values_with_nulls(table):
    load(table, row(3), row(4))
    assert_same_rows(
        load(table, row(4, price=None)).read(), [row(3), row(4, price=None)]
    )


def test_new_table_is_empty_with_expected_columns(spark, table):
    assert table.create().is_unwritten()
    assert spark.table(table.ref.identifier).columns == [
        "symbol",
        "price",
        "trade_ts",
        "volume",
        "trading_condition",
    ]
    assert table.read().isEmpty()


def test_create_rejects_existing_name_with_different_location(spark, table, workspace):
    table.create()
    with pytest.raises(ValueError, match="already exists"):
        TradeTable(
            spark, replace(table.ref, location=workspace.path("elsewhere"))
        ).create()


def test_location_supports_spaces_and_quotes(spark, table, workspace):
    special_chars_table = TradeTable(
        spark, replace(table.ref, location=workspace.path("it's a table"))
    )
    assert_same_rows(load(special_chars_table, row(3)).create().read(), [row(3)])


def test_deleted_keys_are_removed_unless_also_upserted(spark, table):
    load(table, row(3), row(4), row(5))
    upserts_df, deletes_df = (
        create_dataframe(spark, STORED_TRADES, rows)
        for rows in ([row(4, price=7.0)], [row(3), row(4)])
    )
    table.upsert(upserts_df, delete=deletes_df)
    assert_same_rows(table.read(), [row(4, price=7.0), row(5)])
    assert_same_rows(spark.table(table.ref.identifier), table.read())


def test_read_range_prunes_partitions_and_pushes_filter_to_sorted_files(
    spark, table, built_dir
):
    tables.load_export(STORED_TRADES.load(spark, built_dir), table)
    start = datetime(2025, 3, 5, 12)
    end = datetime(2025, 3, 8)
    range_df = table.read_range("ABC", start, end)
    assert_same_rows(
        range_df,
        trades.get_trades_in_range(table.read(), "ABC", start, end).drop("row_no"),
    )
    assert "EqualTo(symbol,ABC)" in get_executed_plan(range_df)
    assert {path.split("day=")[1][:10] for path in range_df.inputFiles()} <= {
        f"2025-03-0{day}" for day in range(5, 9)
    }
    assert_files_sorted(table.ref.location)


def test_compaction_drops_overwritten_rows_without_deleting_files(table):
    load(table, row(3), row(4))
    load(table, row(3, price=2.0), row(4, price=2.0)).compact(
        date(2025, 3, 4), date(2025, 3, 4)
    )
    for trade_table in (table, reopened(table)):
        assert trade_table.writes().count() == 3
        assert_same_rows(trade_table.read(), [row(3, price=2.0), row(4, price=2.0)])
    (retired_dir,) = table.retired_folders()
    assert retired_dir.endswith("day=2025-03-04") and os.listdir(
        retired_dir.removeprefix("file:")
    )
    assert_same_rows(
        load(table, row(4, price=3.0)).read(), [row(3, price=2.0), row(4, price=3.0)]
    )


def test_sql_day_filter_prunes_partitions(spark, table):
    load(table, row(3), row(4))
    day_df = spark.sql(
        f"SELECT * FROM {table.ref.sibling('by_day').identifier} WHERE day = DATE '2025-03-04'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-04", get_executed_plan(day_df))
    assert_same_rows(day_df.drop("day"), [row(4)])


def test_catalog_read_has_no_sort_in_scan_stage(spark, table):
    load(load(table, row(3), row(4)), row(4, price=2.0))
    for view in (table.ref, table.ref.sibling("by_day")):
        assert_log_shuffled_without_sort(
            tables.summarize_by_day(spark.table(view.identifier))
        )
        assert_same_rows(
            spark.table(view.identifier).drop("day"), [row(3), row(4, price=2.0)]
        )


def test_compacted_partitions_are_read_without_shuffle_and_not_recompacted(table):
    load(table, row(3), row(4))
    load(table, row(3, price=2.0), row(5)).compact()
    assert "Exchange" not in get_executed_plan(table.read())
    compacted_files = set(table.writes().inputFiles())

    expected = [row(3, price=2.0), row(4, price=3.0), row(5)]
    assert_same_rows(load(table, row(4, price=3.0)).read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert {
        "day=2025-03-04" in path
        for path in compacted_files - set(table.writes().inputFiles())
    } == {True}


@pytest.mark.parametrize("interrupted", ["compaction", "upsert"])
def test_upsert_interleaved_with_compaction_is_not_lost(
    spark, table, monkeypatch, interrupted
):
    jobs = {
        "compaction": TradeTable.compact,
        "upsert": lambda target: load(target, row(3, 1, price=2.0)),
    }
    original_append = load(table, row(3))._append
    concurrent_table = TradeTable(spark, table.ref)

    def append_after_concurrent_job(*args):
        while jobs:
            jobs.popitem()[1](concurrent_table)
        original_append(*args)

    monkeypatch.setattr(table, "_append", append_after_concurrent_job)
    jobs.pop(interrupted)(table)
    for trade_table in (table, reopened(table)):
        assert_same_rows(trade_table.read(), [row(3), row(3, 1, price=2.0)])


def test_upserts_and_compaction_can_run_concurrently(spark, table):
    load(table, row(3))
    with ThreadPoolExecutor() as pool:
        upsert_futures = [
            pool.submit(
                table.upsert, create_dataframe(spark, STORED_TRADES, [row(3, hour)])
            )
            for hour in range(1, 7)
        ]
        for future in [pool.submit(table.compact), *upsert_futures]:
            future.result()
    assert_same_rows(table.read(), [row(3, hour) for hour in range(7)])


def test_compaction_preserves_writes_from_another_catalog(table):
    load(reopened(load(table, row(3), row(5))), row(4))
    table.compact()
    assert_same_rows(table.read(), [row(3), row(4), row(5)])


def test_failed_compaction_does_not_duplicate_rows(table, monkeypatch):
    load(load(table, row(3)), row(3, price=2.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure_before_rewrite_commit(patch)
        table.compact()
    assert_same_rows(table.read(), [row(3, price=2.0)])
    table.compact()
    assert_same_rows(table.writes().select(*table.columns), [row(3, price=2.0)])


def test_serving_table_applies_deletes_and_connector_mirror_rejects_them(
    spark, table, workspace
):
    serving_table = ServingTable(spark, workspace.table("serving"))
    mirrored_table = load(
        TradeTable(spark, table.ref, serving_table), row(3), row(4), row(5)
    )
    mirrored_table.upsert(
        create_dataframe(spark, STORED_TRADES, [row(6)]),
        delete=create_dataframe(spark, STORED_TRADES, [row(5)]),
    )
    mirrored_table.expire(datetime(2025, 3, 4))
    assert_same_rows(serving_table.read(), [row(4), row(6)])

    with pytest.raises(NotImplementedError, match="cannot be deleted"):
        TradeTable(spark, table.ref, ConnectorMirror("noop")).expire(
            datetime(2025, 3, 5)
        )
    assert_same_rows(table.read(), serving_table.read())


def test_mirror_receives_upserted_rows_with_utc_timestamps(spark, table, workspace):
    mirrored_table = TradeTable(
        spark, table.ref, ConnectorMirror("parquet", {"path": workspace.path("mirror")})
    ).create()
    mirrored_table.upsert(
        trades.last_writes(
            create_dataframe(spark, RAW_TICKS, [tick(2, price=5.0), tick(1)])
        )
    )
    mirror_df = spark.read.parquet(workspace.path("mirror")).selectExpr(
        "symbol", "price", "unix_millis(timestamp)"
    )
    assert to_tuples(mirror_df) == [("A", 5.0, to_epoch_millis(NOON))]


def test_log_compaction_sorts_and_never_overwrites(spark, workspace, built_dir):
    ticks_df = RAW_TICKS.load(spark, built_dir)
    output_path = workspace.path("compacted")
    tables.compact_log(ticks_df, output_path)
    assert_files_sorted(output_path)
    with pytest.raises(AnalysisException, match="already exists"):
        tables.compact_log(ticks_df, output_path)


def test_backfill_is_idempotent(spark, table, built_dir):
    for _ in range(2):
        tables.backfill(FEED_FRAMES.load(spark, built_dir), table)
    assert_same_rows(table.read(), brute_force.frames_to_table(built_dir))
    assert_same_rows(
        table.rejected.read().select("seq", "frame", "reason"),
        brute_force.rejected_frames(built_dir),
    )


def test_read_after_backfilling_compacted_table_has_no_sort_in_scan_stage(spark, table):
    frame = f'{{"type":"trade","data":[{{"s":"A","p":5.0,"t":{to_epoch_millis(NOON)},"v":2.0,"c":null}}]}}'
    load(table, row(3), row(4, 12)).compact()
    tables.backfill(create_dataframe(spark, FEED_FRAMES, [(7, 1, NOON, frame)]), table)
    _, shuffle, scan_stage_plan = get_executed_plan(table.last_writes()).rpartition(
        "Exchange hashpartitioning"
    )
    assert shuffle and "Sort" not in scan_stage_plan
    assert_same_rows(
        table.last_writes().select("price", "seq"), [(1.0, None), (5.0, 7)]
    )


def test_large_backfilled_table_is_repartitioned_regardless_of_shuffle_config(
    busy_table,
):
    frame = f'{{"type":"trade","data":[{{"s":"A","p":5.0,"t":{to_epoch_millis(NOON)},"v":2.0,"c":null}}]}}'
    tables.backfill(
        create_dataframe(busy_table.spark, FEED_FRAMES, [(7, 1, NOON, frame)]),
        busy_table,
    )
    merged_df = busy_table.last_writes()
    assert max_rows_per_partition(merged_df) < BUSY_DAY_TRADES / 2
    assert_same_rows(
        merged_df.groupBy("price", "seq").count(),
        [(1.0, None, BUSY_DAY_TRADES - 1), (5.0, 7, 1)],
    )


def test_merge_applies_changes_and_is_idempotent(spark, table, workspace, built_dir):
    ticks_df = RAW_TICKS.load(spark, built_dir)
    stored_df = STORED_TRADES.load(spark, built_dir)
    tables.load_export(stored_df, table)
    first_changes_df, second_changes_df = (
        tables.merge_with_changes(ticks_df, table, workspace.path("changes"))
        for _ in range(2)
    )
    assert second_changes_df.isEmpty()
    assert (
        table.read().count()
        == stored_df.count() + first_changes_df.filter("change_type = 'insert'").count()
        > stored_df.count()
    )


def test_repair_preserves_existing_rows_and_is_idempotent(spark, table, built_dir):
    stored_df = STORED_TRADES.load(spark, built_dir)
    tables.load_export(stored_df, table)
    first_inserts_df, second_inserts_df = (
        tables.repair(TOPIC_RECORDS.load(spark, built_dir), table) for _ in range(2)
    )
    assert second_inserts_df.isEmpty()
    assert_same_rows(table.read(), stored_df.union(first_inserts_df))
    assert table.quarantine.read().count() == len(
        brute_force.undecodable_records(built_dir)
    )


def test_trade_overwrite_can_lower_or_delete_daily_candle(spark, table):
    daily_candles.build(load(table, row(3), row(4), row(5, 1, 9.0), row(5, 2, 4.0)))
    amendments = [
        tick(1, at=datetime(2025, 3, 4), price=0.0),
        tick(2, at=datetime(2025, 3, 5, 1), price=3.0),
    ]
    daily_candles.merge_and_refresh(
        create_dataframe(spark, RAW_TICKS, amendments), table
    )
    candles_df = (
        daily_candles.candle_table(table)
        .read()
        .select("trade_date", "high_price", "refreshed")
    )
    assert_same_rows(
        candles_df, [(date(2025, 3, 3), 1.0, False), (date(2025, 3, 5), 4.0, True)]
    )


def test_daily_candle_input_has_no_sort_in_scan_stage(spark, table, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        daily_candles,
        "_write_candles",
        lambda df, table, refreshed: captured_dfs.append(df),
    )
    daily_candles.build(load(table, row(3), row(4)))
    daily_candles.merge_and_refresh(
        create_dataframe(spark, RAW_TICKS, [tick(1)]), table
    )
    assert len(captured_dfs) == 2
    for df in captured_dfs:
        assert_log_shuffled_without_sort(df)


def test_daily_candle_partition_count_scales_with_input_size(busy_table, monkeypatch):
    write_candles = daily_candles._write_candles
    partition_stats = []

    def record_and_write(df, table, refreshed):
        partition_stats.append(
            (max_rows_per_partition(df), "REPARTITION_BY_NUM" in get_executed_plan(df))
        )
        write_candles(df, table, refreshed)

    monkeypatch.setattr(daily_candles, "_write_candles", record_and_write)
    daily_candles.build(busy_table)
    for late_tick in (tick(1, price=5.0), tick(2, at=datetime(2025, 3, 9))):
        daily_candles.merge_and_refresh(
            create_dataframe(busy_table.spark, RAW_TICKS, [late_tick]), busy_table
        )
    max_partition_sizes, has_explicit_partition_count = zip(*partition_stats)
    assert max(max_partition_sizes) < BUSY_DAY_TRADES / 2
    assert has_explicit_partition_count == (True, True, False)
    candles_df = (
        daily_candles.candle_table(busy_table)
        .read()
        .select("trade_date", "open_price", "n_trades")
    )
    assert_same_rows(
        candles_df, [(NOON.date(), 5.0, BUSY_DAY_TRADES), (date(2025, 3, 9), 1.0, 1)]
    )


def test_large_daily_candle_merge_splits_scan_and_write_across_tasks(
    spark, table, workspace
):
    single_partition_spark = spark.newSession()
    tick_count = 2 * BUSY_DAY_TRADES
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", 1)
    single_partition_spark.conf.set("spark.sql.files.minPartitionNum", 1)
    # Pad the ticks to about 50 MB with synthetic condition codes.
    codes = F.array(F.sha2(F.col("id").cast("string"), 512))
    one = F.lit(1.0).cast("float")
    columns = (
        "id",
        F.lit(0),
        codes,
        F.lit("A"),
        one,
        to_epoch_millis(NOON) + F.col("id"),
        one,
    )
    landing_df = (
        single_partition_spark.range(0, tick_count, 1, 16)
        .select(*columns)
        .toDF("seq", "pos", "c", "s", "p", "t", "v")
    )
    landing_df.write.parquet(workspace.path("ticks"))
    ticks_df = RAW_TICKS.read(
        single_partition_spark, workspace.path("ticks")
    ).withColumn("pos", F.spark_partition_id())
    target_table = TradeTable(single_partition_spark, table.ref)
    daily_candles.merge_and_refresh(ticks_df, target_table)

    scan_task_key = F.col("pos")
    write_task_key = F.input_file_name()
    for task_key in (scan_task_key, write_task_key):
        task_sizes_df = (
            target_table.writes().select(task_key.alias("task")).groupBy("task").count()
        )
        assert task_sizes_df.agg(F.max("count")).first()[0] < tick_count / 2
    assert to_tuples(
        daily_candles.candle_table(target_table).read().select("trade_date", "n_trades")
    ) == [(NOON.date(), tick_count)]


def read_retention_tiers(table):
    return retention.read_all_tiers(table).select(
        "tier", "start_ts", "n_trades", "last_price"
    )


def test_expiry_handles_failure_rerun_and_late_trades(table, monkeypatch):
    cutoff = datetime(2025, 3, 4, 12, 30)
    load(
        table,
        row(3, 9),
        row(3, 9, 5.0, minute=30),
        row(4, 12),
        row(4, 12, minute=30),
        row(5),
    )
    initial_rows = to_tuples(read_retention_tiers(table))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure_before_rewrite_commit(patch)
        retention.expire(table, cutoff)
    assert_same_rows(read_retention_tiers(table), initial_rows)

    other_rows = [
        ("hourly", NOON, 1, 1.0),
        ("raw", cutoff, 1, 1.0),
        ("raw", datetime(2025, 3, 5), 1, 1.0),
    ]
    for _ in range(2):
        retention.expire(table, cutoff)
        assert_same_rows(
            read_retention_tiers(table),
            [("hourly", datetime(2025, 3, 3, 9), 2, 5.0), *other_rows],
        )

    retention.expire(load(table, row(3, 9, 7.0, minute=10)), cutoff)
    assert_same_rows(
        read_retention_tiers(reopened(table)),
        [("hourly", datetime(2025, 3, 3, 9), 3, 5.0), *other_rows],
    )


def test_expired_trade_is_not_double_counted_after_repair_or_amendment(
    spark, table, workspace
):
    payload = wire.encode("trade", [(None, "A", 1.0, to_epoch_millis(NOON), 2.0)])
    landing_path = write_landing_file(
        workspace.path("topic"), TOPIC_RECORDS, [(1, 0, "t", None, payload, NOON, 0)]
    )
    topic_df = TOPIC_RECORDS.read(spark, landing_path)
    cutoff = datetime(2025, 3, 8)
    for expected_insert_count in (1, 0):
        assert tables.repair(topic_df, table).count() == expected_insert_count
        retention.expire(table, cutoff)

    expected_rollup = [("hourly", "A", NOON, 1, 1.0, 2.0)]
    assert_same_rows(
        retention.read_all_tiers(load(table, row(4, 12, price=9.0))), expected_rollup
    )
    retention.expire(table, cutoff)
    assert_same_rows(retention.read_all_tiers(table), expected_rollup)
