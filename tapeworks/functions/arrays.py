"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_STEP = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with a leading zero. Chunked because each append copies the array."""

    def accumulate(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan(array: Column) -> Column:
        def scan_chunk(acc: Column, start: Column) -> Column:
            chunk_result = F.aggregate(
                F.slice(array, start, _SCAN_STEP), F.slice(acc, -1, 1), accumulate
            )
            return F.concat(acc, F.slice(chunk_result, 2, _SCAN_STEP))

        return F.aggregate(
            F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_STEP)),
            F.array(F.lit(0)),
            scan_chunk,
        )

    return let(values, scan)
