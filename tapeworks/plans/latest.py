"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` for each key. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    # Reverse the keys: they are listed coarse to fine, and sorting is fastest with the most selective column first.
    window = Window.partitionBy(*reversed(key_cols)).orderBy(*map(F.desc, order_cols))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") == 1).drop("_place")
