"""Range joins expressed as equi-joins over hierarchical time buckets (cells).

Level 0 cells are one millisecond wide, and each cell has one parent at the next level. Any range decomposes
exactly into at most two runs of consecutive sibling cells per level. When joined with per-cell aggregates, a range
matches a bounded number of rows, regardless of its length or how many ranges overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cell at level i is 2 ** _BITS[i] milliseconds wide: 1 ms, then about a second, a minute, an hour, three days, ...
# The last width exceeds any storable timestamp and is used only as the parent of the top level.
_BITS = (0, 10, 16, 22, 28, 38, 48)
_LEVELS = range(len(_BITS) - 1)
RUN_KEY = ("parent", "level")


def explode_enclosing_cells(df: DataFrame, millis_col: str) -> DataFrame:
    """Explode each row into its enclosing cell at every level, adding ``level``, ``parent`` and ``cell_start``."""
    millis = F.col(millis_col)
    cells = (
        F.struct(*_run_key(level, millis), _floor(millis, level).alias("cell_start"))
        for level in _LEVELS
    )
    return df.select("*", F.inline(F.array(*cells)))


def explode_covering_runs(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode half-open ranges into one row per run, with ``level``, ``parent``, ``run_start`` and ``run_end``."""
    start, end = F.col(start_col), F.col(end_col)
    runs = []
    for level in _LEVELS:
        first_boundary = _ceil(start, level + 1)
        last_boundary = _floor(end, level + 1)
        runs.append(
            _run(
                level, _ceil(start, level), F.least(first_boundary, _floor(end, level))
            )
        )
        runs.append(
            _run(level, F.greatest(first_boundary, last_boundary), _floor(end, level))
        )
    exploded = ranges.select("*", F.inline(F.array(*runs))).drop(start_col, end_col)
    return exploded.filter(F.col("run_start") < F.col("run_end"))


def _run_key(level: int, millis: Column) -> tuple[Column, Column]:
    return F.shiftright(millis, _BITS[level + 1]).alias("parent"), F.lit(level).alias(
        "level"
    )


def _run(level: int, start: Column, end: Column) -> Column:
    return F.struct(
        *_run_key(level, start), start.alias("run_start"), end.alias("run_end")
    )


def _floor(millis: Column, level: int) -> Column:
    return millis.bitwiseAND(-(2 ** _BITS[level]))


def _ceil(millis: Column, level: int) -> Column:
    return _floor(millis + (2 ** _BITS[level] - 1), level)
