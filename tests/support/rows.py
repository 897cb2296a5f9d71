"""Helpers for converting and comparing rows across Python, Spark and DuckDB."""

import math
import os
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.landed import LandedTable

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)

_TIMESTAMP_TYPE = pa.timestamp("us")
_CONDITION_CODES_TYPE = pa.list_(pa.string())
_PARSED_TRADE_TYPE = pa.struct(
    {
        "c": _CONDITION_CODES_TYPE,
        "s": pa.string(),
        "p": pa.float64(),
        "t": pa.int64(),
        "v": pa.float64(),
    }
)
ARROW_SCHEMAS = {
    "feed_frames": {
        "seq": "int64",
        "session_id": "int64",
        "received_at": _TIMESTAMP_TYPE,
        "frame": "string",
    },
    "parsed_envelopes": {
        "seq": "int64",
        "msg_data": pa.list_(_PARSED_TRADE_TYPE),
        "msg_type": "string",
    },
    "topic_records": {
        "msg_offset": "int64",
        "msg_partition": "int64",
        "topic": "string",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_timestamp": _TIMESTAMP_TYPE,
        "timestamp_type": "int32",
    },
    "offset_commits": {
        "commit_id": "int64",
        "group_name": "string",
        "msg_partition": "int64",
        "next_offset": "int64",
        "committed_at": _TIMESTAMP_TYPE,
    },
    "raw_ticks": {
        "seq": "int64",
        "pos": "int32",
        "received_at": _TIMESTAMP_TYPE,
        "c": _CONDITION_CODES_TYPE,
        "s": "string",
        "p": "float32",
        "t": "int64",
        "v": "float32",
    },
    "stored_trades": {
        "symbol": "string",
        "price": "float32",
        "trade_ts": _TIMESTAMP_TYPE,
        "volume": "float32",
        "trading_condition": "string",
    },
    "range_requests": {
        "request_id": "int64",
        "symbol": "string",
        "from_ts": _TIMESTAMP_TYPE,
        "to_ts": _TIMESTAMP_TYPE,
    },
    "symbol_lookups": {
        "lookup_id": "int64",
        "session_id": "int64",
        "looked_up_at": _TIMESTAMP_TYPE,
        "query_text": "string",
        "candidates": pa.list_(
            pa.struct({"symbol": pa.string(), "description": pa.string()})
        ),
    },
    "watchlist": {"symbol": "string"},
}


def timestamp(millis: int) -> datetime:
    return EPOCH + millis * MILLISECOND


def to_epoch_millis(ts: datetime) -> int:
    return (ts - EPOCH) // MILLISECOND


def float32(value: float) -> float:
    """Round to the nearest 32-bit float, raising ``OverflowError`` if a finite value is out of range."""
    return struct.unpack("<f", struct.pack("<f", value))[0]


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(ARROW_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, source: LandedTable, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(source.name, rows), source.schema)


def write_landing_file(
    landing_dir: str | Path, source: LandedTable, rows: list[tuple]
) -> str:
    """Add a Parquet file to a landing directory, with a later modification time than the existing files."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(landing_dir))
    temp_path = Path(landing_dir) / f".{file_index}"
    pq.write_table(create_arrow_table(source.name, rows), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(Path(landing_dir) / f"{file_index}.parquet")
    return str(landing_dir)


def deliveries(data_dir: str, source: LandedTable, n_batches: int) -> list[list[tuple]]:
    """Split a table's rows round-robin into batches that each span its full time range."""
    rows = [tuple(row.values()) for row in read_table(data_dir, source.name)]
    return [rows[start::n_batches] for start in range(n_batches)]


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action and write in the block."""

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverse()
            .iterator()
        )

    executions_before, plans = iter_executions(), []
    last_id = (
        executions_before.next().executionId() if executions_before.hasNext() else -1
    )
    yield plans
    executions_after = iter_executions()
    while (
        executions_after.hasNext()
        and (execution := executions_after.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription() or "")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return [
        _normalize_value(row)
        for row in (rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ARROW_SCHEMAS:
            if os.path.exists(f"{data_dir}/{name}.parquet"):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order. NaN equals NaN, and a float tolerance allows for summation order."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.7e}" for value in row if isinstance(value, float)
    ]


def _close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
