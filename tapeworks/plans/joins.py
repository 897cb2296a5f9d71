"""Size-checked broadcast joins that fall back to a shuffle when the small side is too large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_BLOCK_BYTES = 64 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.select(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Scan ``df`` to estimate its size, and add a broadcast hint only if it is at most ``limit`` bytes."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= limit else df


def cross_join_dimension(
    df: DataFrame, dimension: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Cross join ``df`` with a dimension, for reports that must include members with no data.

    The dimension is hashed into blocks of bounded size, which are joined to each row on block ID. The blocks are
    broadcast if they fit within ``limit``; above it, there are enough blocks to parallelise a shuffle join.
    """
    size_bytes = _estimate_size_bytes(dimension)
    num_blocks = size_bytes // _BLOCK_BYTES + 1
    blocks = dimension.groupBy(
        F.pmod(F.hash(*dimension.columns), F.lit(num_blocks)).alias("_block")
    ).agg(F.collect_list(F.struct(*dimension.columns)).alias("_members"))
    return (
        df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .join(F.broadcast(blocks) if size_bytes <= limit else blocks, "_block")
        .select(*df.columns, F.inline("_members"))
    )
