"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.plans.joins import broadcast_if_small

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_HOT_KEYS = 10_000


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Deterministically sample up to ``limit`` rows for training. Only about twice that many rows are sorted."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
    return (
        df.filter(hash_fraction < (2 * limit + 100) / max(df.count(), 1))
        .orderBy(hash_fraction, *keys)
        .limit(limit)
    )


def sample_training_documents(docs: DataFrame, limit: int) -> DataFrame:
    """Return the ids and full texts of up to ``limit`` documents. Sampling runs on the ids alone."""
    docs = select_id_and_text(docs)
    sampled_ids = sample_by_hash(docs.select("doc_id"), limit, "doc_id")
    return docs.join(broadcast_if_small(sampled_ids), "doc_id", "left_semi")


def join_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Perform a skew-aware join to ``groups_df``, which has one narrow row per key and a row count in ``size_col``.

    Hot keys, those with more than 1/10,000 of the rows, use a broadcast join; there can be at most 10,000 of them.
    Only the remaining keys go through the shuffle join.
    """
    hot_keys_df = F.broadcast(
        groups_df.filter(F.col(size_col) > df.count() / _MAX_HOT_KEYS)
    )
    return df.join(hot_keys_df, join_key).unionByName(
        df.join(hot_keys_df, join_key, "left_anti").join(groups_df, join_key)
    )


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` in ``ids_df``.

    Rows with a null id are dropped. Duplicate ids keep the longest text, with ties broken by ascending text order.
    """
    matched_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        ids_df.select("doc_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.length("row.text").desc(), "row.text")
    )
    return (
        matched_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
