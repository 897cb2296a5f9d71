"""Compare every named query that has an exact result with its equivalent SQL or a brute-force reference."""

import pytest

from tapeworks.catalog import load_equivalent_sql, discover_queries
from tests.support import brute_force, odd_data
from tests.support.rows import ARROW_SCHEMAS, assert_same_rows, executed_plans, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]
# These are checked against bounds rather than exact results; see test_estimates.py and test_models.py.
APPROXIMATE_QUERIES = [
    "approx_arrival_delay_quantiles",
    "approx_table_rows_per_symbol",
    "stream_approx_hot_symbols",
    "cluster_trading_hours",
    "forecast_hourly_trades",
    "forecast_volatility",
    "predict_price_direction",
    "trade_anomaly_scores",
]


@pytest.fixture(autouse=True)
def scalable_plans(spark):
    """Fail if any executed plan, including writes and micro-batches, uses an operator that scales poorly."""
    with executed_plans(spark) as plans:
        yield
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(forbidden_operator in plan for plan in plans)


def test_micro_batch_plans_are_captured(spark, built_dir):
    with executed_plans(spark) as plans:
        QUERIES["stream_topic_to_table"](spark, built_dir)
    assert any(
        "InsertIntoHadoopFsRelation" in plan and "WindowGroupLimit" in plan
        for plan in plans
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir), run_sql(load_equivalent_sql(query), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), getattr(brute_force, name)(data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in ARROW_SCHEMAS}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
