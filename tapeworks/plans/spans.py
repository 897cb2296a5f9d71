"""Partition pruning and data skipping predicates built from the time ranges that a batch covers."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.times import (
    FIRST_STORABLE_MS,
    HOUR,
    LAST_STORABLE_MS,
    floor_to,
    to_millis,
)

# A batch with more distinct hours than this is treated as having an unbounded time range.
_MAX_HOURS = 20_000
# Above this limit, the closest spans are merged. A predicate with several dozen spans generates a method too large
# for the JVM to compile, which makes the scan many times slower.
MAX_SPANS = 16


def _millis_to_datetime(millis: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(
        milliseconds=min(max(millis, FIRST_STORABLE_MS), LAST_STORABLE_MS)
    )


@dataclass(frozen=True)
class TimeSpans:
    """A small set of closed time intervals covering a superset of a batch's timestamps."""

    spans: tuple[tuple[datetime, datetime], ...] = ()

    @classmethod
    def around(cls, df: DataFrame, time_col: str, margin: int = 0) -> Self:
        """Build spans that cover every value of ``time_col``, padded by ``margin`` milliseconds on each side."""
        millis = to_millis(time_col)
        hourly_bounds = df.groupBy(floor_to(millis, HOUR)).agg(
            F.min(millis), F.max(millis)
        )
        hours = sorted(hourly_bounds.take(_MAX_HOURS + 1))
        if not hours:
            return cls()
        if len(hours) > _MAX_HOURS:
            return cls(((datetime.min, datetime.max),))

        _, starts, ends = zip(*hours)
        largest_gap_indices = sorted(
            range(1, len(hours)), key=lambda i: starts[i] - ends[i - 1], reverse=True
        )
        splits = [0, *sorted(largest_gap_indices[: MAX_SPANS - 1]), len(hours)]
        return cls(
            tuple(
                (
                    _millis_to_datetime(starts[i] - margin),
                    _millis_to_datetime(ends[j - 1] + margin),
                )
                for i, j in pairwise(splits)
            )
        )

    def contain(self, time_col: str) -> Column:
        """Return a predicate for rows within any span. The ``day`` partition must be the date of ``time_col``."""
        day_filter = _any_of(
            {
                f"day BETWEEN DATE '{start.date()}' AND DATE '{end.date()}'"
                for start, end in self.spans
            }
        )
        return day_filter & self.overlap(time_col, time_col)

    def from_first_day(self) -> Column:
        """Return a partition filter for intervals that may overlap a span, where ``day`` is the interval's end date."""
        return _any_of({f"day >= DATE '{start.date()}'" for start, _ in self.spans[:1]})

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for rows whose interval from ``start_col`` to ``end_col`` overlaps any span."""
        return _any_of(
            {
                f"{start_col} <= TIMESTAMP_NTZ '{end}' AND {end_col} >= TIMESTAMP_NTZ '{start}'"
                for start, end in self.spans
            }
        )


def _any_of(conditions: set[str]) -> Column:
    return F.expr(
        " OR ".join(f"({condition})" for condition in sorted(conditions)) or "false"
    )
