"""Generate the subscribe messages and validation report that the feed listener emits on connect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.symbols import get_session_status


def subscribe(watchlist: DataFrame, lookups: DataFrame, output_path: str) -> DataFrame:
    """Write each session's subscribe messages and its report of symbols that were not validated.

    Writes the ``outcome=subscribed`` and ``outcome=not_validated`` partitions under ``output_path`` and returns both.
    """
    status = get_session_status(watchlist, lookups)
    outcome = F.when(F.col("is_valid"), "subscribed").otherwise("not_validated")
    status.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        output_path
    )
    return (
        status.sparkSession.read.schema(status.schema)
        .parquet(output_path)
        .select(*status.columns)
    )
