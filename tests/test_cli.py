"""Smoke tests for every CLI command."""

import shlex

import pytest

from tapeworks import cli
from tests.support import brute_force
from tests.support.rows import ARROW_SCHEMAS, assert_same_rows


@pytest.fixture
def run(spark, workspace, built_dir):
    """Return a CLI runner that expands {out} to a fresh directory and each landed table placeholder to its path."""
    table_paths = {name: f"{built_dir}/{name}.parquet" for name in ARROW_SCHEMAS}
    arg_aliases = {
        "TABLE": f"--table {{out}}/rows --namespace {workspace.namespace}",
        "SYMBOLS": "--watchlist {watchlist} --lookups {symbol_lookups}",
    }

    def run_command(line: str) -> None:
        expanded = " ".join(arg_aliases.get(token, token) for token in line.split())
        cli.main(
            shlex.split(
                expanded.format(out=workspace.root, data=built_dir, **table_paths)
            )
        )

    return run_command


def test_ingest_then_store_writes_trades_to_table(spark, workspace, built_dir, run):
    run(
        "ingest --frames {feed_frames} --topic {out}/topic --rejected {out}/rejected --checkpoint {out}/ingest"
    )
    run("store --topic {out}/topic TABLE --start earliest --checkpoint {out}/store")
    keys_df = spark.table(f"{workspace.namespace}.rows").select("symbol", "trade_ts")
    assert_same_rows(
        keys_df, [(row[0], row[2]) for row in brute_force.frames_to_table(built_dir)]
    )


def test_loads_queries_and_maintains_table(spark, workspace, run, capsys):
    run("load --export {stored_trades} TABLE")
    run("daily-candles TABLE")
    run("range TABLE --symbol abc --start 2025-03-05 --end 2025-03-06")
    assert "abc" in capsys.readouterr().out
    run("compact TABLE --first-day 2025-03-12 --last-day 2025-03-12")
    assert capsys.readouterr().out.strip().endswith("generation=0/day=2025-03-12")
    run("expire TABLE --cutoff 2025-03-08")
    assert (
        spark.table(f"{workspace.namespace}.rows")
        .filter("trade_ts < '2025-03-08'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "line",
    [
        "run --frames {feed_frames} SYMBOLS --topic {out}/topic TABLE --rejected {out}/rejected --checkpoint {out}/c",
        "consume --group trading_data --commits {offset_commits} --topic {topic_records} TABLE",
        "store-ticks --ticks {raw_ticks} TABLE --checkpoint {out}/c --mirror-format noop",
        "live latest-prices --ticks {raw_ticks} TABLE --checkpoint {out}/c --compact",
        "drop-resent --frames {feed_frames} TABLE --checkpoint {out}/c",
        "check-delivery --frames {feed_frames} --topic {topic_records} TABLE --checkpoint {out}/c",
        "backfill --frames {feed_frames} TABLE",
        "merge --ticks {raw_ticks} TABLE --changes {out}/changes",
        "repair --topic {topic_records} TABLE",
        "daily-candles --ticks {raw_ticks} TABLE",
        "subscribe SYMBOLS --output {out}/rows",
        "replay --topic {topic_records} --output {out}/rows --checkpoint {out}/c",
        "filter-ticks --ticks {raw_ticks} SYMBOLS --output {out}/rows --checkpoint {out}/c",
        "filter-ticks --per-session --ticks {raw_ticks} SYMBOLS --output {out}/rows --checkpoint {out}/c",
        "load --export {stored_trades} TABLE --serving-table {out}/served",
        "publish --envelopes {parsed_envelopes} --topic {out}/rows --rejected {out}/rejected",
        "rekey --topic {topic_records} --target {out}/rows",
        "query symbol_time_range --data-dir {data} --param symbol=abc --param start=2025-03-01 --output {out}/rows",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_rows(spark, workspace, run, line):
    run(line)
    assert not spark.read.parquet(workspace.path("rows")).isEmpty()


def test_rejects_unknown_query_parameter(run):
    with pytest.raises(SystemExit, match="no parameter"):
        run("query quote_board --data-dir {data} --param colour=red")
