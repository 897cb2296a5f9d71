"""Skew-safe implementations match their standard equivalents, and physical plans have the expected shape."""

import random
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeworks.analytics import correlation, moves
from tapeworks.analytics import queries as analytics
from tapeworks.functions.times import (
    FIRST_STORABLE_MS,
    HOUR,
    LAST_STORABLE_MS,
    from_millis,
)
from tapeworks.operators import history
from tapeworks.operators import queries as operators
from tapeworks.plans.components import with_component
from tapeworks.plans.joins import broadcast_if_small, cross_join_dimension
from tapeworks.plans.ranges import explode_covering_runs
from tapeworks.plans.sizing import bounded_tasks
from tapeworks.plans.sliced import (
    SlicedOrder,
    running_max,
    running_min,
    running_sum,
    with_quantile_slices,
    with_range_slices,
)
from tapeworks.plans.spans import MAX_SPANS, TimeSpans
from tapeworks.sources.landed import RAW_TICKS, STORED_TRADES
from tapeworks.sources.workspace import materialize, make_narrow_materializer
from tests.support.brute_force import group_by_key
from tests.support.rows import assert_same_rows, get_executed_plan, to_tuples


@pytest.fixture(scope="module")
def series(spark):
    """Skewed data with one hot key and several sparse keys, so slices range from empty to far larger than any window offset."""
    rng = random.Random(1)
    rows = [
        (rng.choice("hhhhhhabc"), position, rng.choice([None, *range(50)]))
        for position in range(-150, 450)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 0, 1)], "name string, place bigint, value bigint"
    )


def make_sliced_order(width: int) -> SlicedOrder:
    return SlicedOrder(["name"], ["place"], F.floor(F.col("place") / width))


@pytest.mark.parametrize(
    "width, inclusive", [(1, True), (7, False), (60, True), (10_000, False)]
)
def test_running_aggregates_match_standard_window(series, width, inclusive):
    window = (
        Window.partitionBy("name")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    expected = series.select(
        "*",
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.min("value").over(window),
    )
    aggregates = {
        "total": running_sum("value"),
        "high": running_max("value"),
        "low": running_min("value"),
    }
    assert_same_rows(
        make_sliced_order(width).running(series, inclusive=inclusive, **aggregates),
        expected,
    )


@pytest.mark.parametrize("width", [1, 7, 60, 10_000])
def test_neighbours_match_standard_window(series, width):
    def build_window_columns(window):
        frame_positions = F.collect_list("place").over(window.rowsBetween(-3, 3))
        return {"around": frame_positions, "far": F.lag("value", 3).over(window)}

    expected = series.withColumns(
        build_window_columns(Window.partitionBy("name").orderBy("place"))
    )
    assert_same_rows(
        make_sliced_order(width).neighbours(series, 3, build_window_columns), expected
    )


def test_quantile_slices_balance_skewed_values_and_preserve_order(spark):
    skewed_df = spark.range(50_000).select(
        F.when(F.col("id") == 0, 2**62).otherwise(F.col("id")).alias("seq")
    )
    slices = (
        with_quantile_slices(skewed_df, "seq")
        .groupBy("slice")
        .agg(F.min("seq"), F.max("seq"), F.count("*"))
    )
    _, min_seqs, max_seqs, sizes = zip(*sorted(to_tuples(slices)))
    assert sum(sizes) == 50_000 and max(sizes) < 15_000
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_seqs, min_seqs[1:])
    )


def test_runs_cover_each_range_without_gaps_or_overlaps(spark):
    rng = random.Random(2)
    ranges = [
        (FIRST_STORABLE_MS, LAST_STORABLE_MS + 1),
        (0, 1),
        (-1, 1),
        (1024, 2048),
        (5, 5),
        (9, 2),
    ]
    for _ in range(300):
        low = rng.randint(-(2**45), 2**45) >> (shift := rng.randint(0, 40)) << shift
        ranges.append((low, low + 2 ** rng.randint(0, 44) + rng.randint(-1, 1)))
    ranges_df = spark.createDataFrame(
        [(i, *bounds) for i, bounds in enumerate(ranges)],
        "id int, low bigint, high bigint",
    )
    runs_df = explode_covering_runs(ranges_df, "low", "high").select(
        "id", "run_start", "run_end"
    )
    runs = group_by_key((i, run) for i, *run in to_tuples(runs_df))
    for i, (low, high) in enumerate(ranges):
        starts, ends = (sorted(run[side] for run in runs[i]) for side in (0, 1))
        assert [*starts, high] == [low, *ends] if low < high else not starts


@pytest.mark.parametrize("limit", [0, 10**9])
def test_cross_join_is_complete_with_and_without_broadcast(spark, limit):
    joined_df = cross_join_dimension(
        spark.range(3), spark.range(5_000).toDF("member"), limit
    )
    assert joined_df.count() == joined_df.distinct().count() == 15_000


def test_broadcast_depends_on_measured_size(spark):
    df = spark.range(1_000)
    assert broadcast_if_small(df, limit=1_000) is df
    assert broadcast_if_small(df, limit=1_000_000) is not df


@pytest.mark.parametrize("count", [0, 1, 300, 25_000])
def test_spans_cover_all_timestamps_with_bounded_range_count(spark, count):
    def make_timestamps(offset_ms):
        ts = from_millis((F.col("id") * F.floor(F.sqrt("id")) - 50) * HOUR + offset_ms)
        return spark.range(count).select(ts.alias("at"), ts.cast("date").alias("day"))

    spans = TimeSpans.around(make_timestamps(0), "at", margin=10)
    assert len(spans.spans) <= min(count, MAX_SPANS)
    assert (
        make_timestamps(-10)
        .union(make_timestamps(10))
        .filter(spans.contain("at"))
        .count()
        == 2 * count
    )
    assert count != 1 or make_timestamps(11).filter(spans.contain("at")).isEmpty()


def test_narrow_materializer_reduces_partitions_only_to_avoid_small_files(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 8 * cores)
    df = session.range(1_000, numPartitions=8 * cores)
    materialized_df = make_narrow_materializer(session, 1_000)(df)
    assert len(materialized_df.inputFiles()) <= cores
    assert_same_rows(materialized_df, df)
    assert make_narrow_materializer(session, 10**9) is materialize


def test_connected_components_handle_long_chains(spark):
    edges = [(node, node + 1) for node in range(60)] + [
        (70, 71),
        (71, 70),
        (72, 70),
        (80, 80),
    ]
    labelled_df = with_component(
        spark.range(90), "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    components = group_by_key(
        (component, node)
        for node, component in to_tuples(labelled_df.select("id", "component"))
    )
    assert sorted(sorted(nodes) for nodes in components.values() if len(nodes) > 1) == [
        [*range(61)],
        [70, 71, 72],
    ]
    assert len(components) == 28


@pytest.mark.parametrize("hot_rows", [0, 3])
def test_version_history_is_independent_of_hot_key_threshold(
    spark, built_dir, hot_rows
):
    ticks = RAW_TICKS.load(spark, built_dir)
    assert_same_rows(
        history.build_version_history(ticks, hot_rows),
        history.build_version_history(ticks),
    )


def test_correlations_are_independent_of_block_size(spark, built_dir):
    trades = STORED_TRADES.load(spark, built_dir)
    assert_same_rows(
        correlation.correlations(trades, block_size=2), correlation.correlations(trades)
    )


def test_correlation_is_numerically_stable_for_near_constant_returns():
    near_constant_returns = 0.01 + np.array([[0, 0, 0, 0], [0, 1e-12, 2e-12, 3e-12]])
    _, pearson = correlation._pearson(
        near_constant_returns, np.array([[1.0, 2.0, 3.0, np.nan]]), min_hours=3
    )
    assert np.isnan(pearson[0, 0]) and pearson[1, 0] == pytest.approx(1)


@pytest.mark.parametrize("drift", [0, 0.002, -0.002])
def test_slice_outcomes_match_sequential_scan_from_any_anchor(drift):
    rng = np.random.default_rng(3)
    prices = (100 * np.exp(rng.normal(drift, 0.003, 300).cumsum())).round(1).tolist()
    outcomes = moves._compute_candidate_outcomes(prices, 1)
    for anchor in np.arange(95, 105, 0.05):
        assert (
            moves._get_exit_anchor(anchor, outcomes, 1)
            == prices[moves._walk(prices, anchor, 1)[-1]]
        )


def test_steadily_rising_prices_have_few_candidates():
    assert (
        len(moves._compute_candidate_outcomes(np.linspace(100, 1_000, 100_000), 1)[0])
        < 250
    )


def test_rising_symbol_is_processed_in_bounded_passes_with_same_events(spark):
    price = (100 + F.col("id") / 500).cast("float")
    trade_ts = from_millis(F.col("id") * 10_000)
    rising_df = spark.range(3_000).select(
        F.lit("A").alias("symbol"), trade_ts.alias("trade_ts"), price.alias("price")
    )
    assert_same_rows(
        moves.detect_move_events(rising_df, leg_size=1_000),
        moves.detect_move_events(rising_df),
    )

    summaries = spark.range(100).selectExpr(
        "'A' symbol", "id slice", "90 n", "array(array_repeat(1, 90)) outcomes"
    )
    pass_sizes = (
        moves.assign_passes(summaries, 1_000).groupBy("leg").agg(F.sum("candidates"))
    )
    assert max(candidates for _, candidates in to_tuples(pass_sizes)) < 1_090


def test_block_count_uses_all_cores_with_few_symbols():
    n_blocks = correlation.choose_block_count(
        240, correlation.SYMBOLS_PER_BLOCK, cores=8
    )
    assert n_blocks * (n_blocks + 1) / 2 >= 16


def test_range_slices_split_ties_on_leading_sort_key(spark):
    sliced_df = with_range_slices(
        spark.range(8_000).withColumn("time", F.lit(1)), ["time", "id"]
    )
    bounds = sorted(to_tuples(sliced_df.groupBy("slice").agg(F.min("id"), F.max("id"))))
    assert all(max_id - min_id < 2_000 for _, min_id, max_id in bounds)
    assert all(
        previous[2] + 1 == current[1] for previous, current in zip(bounds, bounds[1:])
    )


def test_frames_are_parsed_once_without_python_udfs(spark, sample_dir):
    baseline_plan, filtered_plan = (
        get_executed_plan(query(spark, sample_dir))
        for query in (operators.validate_frames, operators.lead_symbol_progress)
    )
    assert filtered_plan.count("from_json") == baseline_plan.count("from_json")
    assert "Python" not in filtered_plan


def test_payloads_are_decoded_once(spark, sample_dir):
    for query in (operators.decode_envelopes, operators.expand_struct):
        assert get_executed_plan(query(spark, sample_dir)).count("ArrowEvalPython") == 1


def test_upserts_deduplicate_map_side_before_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(operators.frames_to_table(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_bounded_tasks_keep_stricter_limits_and_restore_config_after_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1GB")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    original_conf = session.conf.getAll
    with pytest.raises(OSError), bounded_tasks(session.range(1)):
        assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) < 2**30
        assert (
            session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16k"
        )
        raise OSError("stopped midway")
    assert session.conf.getAll == original_conf


def test_overlapping_bounded_tasks_restore_config_only_after_last_exit(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with ExitStack() as stack:
        with bounded_tasks(session.range(1)):
            bounded_conf = session.conf.getAll
            stack.enter_context(bounded_tasks(session.range(1)))
        assert session.conf.getAll == bounded_conf != original_conf
    assert session.conf.getAll == original_conf


def test_unknown_table_size_leaves_initial_partition_count_unset(spark, table):
    with bounded_tasks(table.create().read()):
        assert (
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            is None
        )


def test_subscribed_trades_are_not_shuffled(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        operators.subscribed_trades(spark, sample_dir)
    )


def test_analytics_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(analytics.quote_board(spark, sample_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert "volume" not in plan and "trading_condition" not in plan
