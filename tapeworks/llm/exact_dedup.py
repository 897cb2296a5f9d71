"""Exact deduplication using an extendible hash index on shared storage. Runs entirely in the JVM.

The leading bits of a text's hash select a directory slot, which points to a bucket: a hash range with a bounded
load. Each bucket is processed by one task, which resolves hash collisions by chaining and byte comparison, so
collisions never affect the result. Bucket splits cannot separate duplicates of one text, so skewed hashes are
salted across separately partitioned overflow pages, and only the chain heads of each page are compared again.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeworks.llm.rows import (
    WHITESPACE_PATTERN,
    select_id_and_text,
    get_shuffle_partitions,
)
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.sources.files import create_temporary_folder
from tapeworks.sources.workspace import materialize, save, get_checkpoint_dir

BUCKET_BYTES = 32 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 64
_PAGES_PER_BUCKET = 8
_MAX_SKEWED_HASHES = 100_000
_HASH_BITS = 63


def _directory_slot(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth).alias("slot")


def _grow_directory(
    hash_loads: DataFrame, depth: int, capacity: int
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket with multiple hashes exceeds capacity. Return its slots and global depth.

    Only overfull buckets split; the others are referenced by twice as many slots. A bucket ID is a leading 1 bit
    followed by the bucket's hash prefix.
    """
    slots = hash_loads.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while True:
        slot_loads = hash_loads.groupBy(_directory_slot(depth)).agg(
            F.sum("load").alias("load"), F.count("*").alias("hashes")
        )
        overfull = materialize(
            slot_loads.filter((F.col("load") > capacity) & (F.col("hashes") > 1))
        )
        if overfull.isEmpty():
            bucket = F.expr(f"shiftright(slot + {2**depth}L, {depth} - local_depth)")
            return slots.withColumn("bucket", bucket), depth
        slots = slots.join(overfull, "slot", "left").select(
            F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"),
            (F.col("local_depth") + F.col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1


def _resolve_hash_collisions(entries: DataFrame) -> DataFrame:
    """Number the distinct texts per hash and page. Only the top-ranked row of each text retains its key bytes."""
    hash_window = Window.partitionBy("hash", "bucket", "page").orderBy("key")
    key_window = Window.partitionBy("hash", "bucket", "page", "key").orderBy("rank")
    full_key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = entries.withColumns(
        {
            "head": F.row_number().over(key_window) == 1,
            "keep_id": F.first("doc_id").over(full_key_window),
            "group_size": F.count("*").over(full_key_window),
        }
    )
    chained = ranked.withColumn("link", F.dense_rank().over(hash_window))
    return chained.withColumns(
        {"text_sha256": F.sha2("key", 256), "key": F.when(F.col("head"), F.col("key"))}
    )


@dataclass(frozen=True)
class HashIndex:
    """A file-backed hash index: the slot ``directory`` and the ``entries`` sorted by hash."""

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        return cls(
            spark.read.parquet(f"{path}/directory"),
            spark.read.parquet(f"{path}/entries"),
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_function: Callable[[Column], Column] = F.xxhash64,
    ) -> "HashIndex":
        """Index the texts with whitespace removed. ``path`` must not already contain an index."""
        key = F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")
        rank = F.struct(
            (-F.length("text")).alias("brevity"),
            F.col("doc_id").isNull().alias("nameless"),
            "doc_id",
        )
        entries = select_id_and_text(docs).select(
            "doc_id", rank.alias("rank"), key.alias("key")
        )
        entries = entries.withColumn(
            "hash", F.shiftrightunsigned(hash_function(F.col("key")), 64 - _HASH_BITS)
        )

        entry_sizes = entries.select(
            "hash", (F.length("key") + _ENTRY_OVERHEAD_BYTES).alias("load")
        )
        hash_loads = materialize(
            entry_sizes.groupBy("hash").agg(F.sum("load").alias("load"))
        )
        total_bytes = hash_loads.select(F.sum("load")).first()[0] or 1
        n_partitions = max(
            math.ceil(2 * total_bytes / bucket_bytes), get_shuffle_partitions(docs)
        )
        capacity = math.ceil(2 * total_bytes / n_partitions)
        page_bytes = math.ceil(capacity / _PAGES_PER_BUCKET)
        # Each skewed hash exceeds a fixed fraction of the total load, which bounds the size of the broadcast.
        skewed_hashes = hash_loads.filter(
            F.col("load") > max(page_bytes, total_bytes // _MAX_SKEWED_HASHES)
        )

        capped_loads = hash_loads.withColumn("load", F.least("load", F.lit(page_bytes)))
        slots, depth = _grow_directory(
            capped_loads, max(total_bytes // capacity, 1).bit_length() - 1, capacity
        )
        directory = save(slots, f"{path}/directory")
        page = F.coalesce(
            1 + F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("load") / page_bytes)),
            F.lit(0),
        )
        routed = (
            entries.select("*", _directory_slot(depth))
            .join(F.broadcast(skewed_hashes), "hash", "left")
            .join(
                broadcast_if_small(directory.select("slot", "bucket")), "slot", "left"
            )
            .select("bucket", page.alias("page"), "hash", "key", "rank", "doc_id")
        )
        _resolve_hash_collisions(
            routed.repartition(n_partitions, "bucket", "page")
        ).write.parquet(f"{path}/entries", compression="zstd")
        return cls.open(docs.sparkSession, path)

    def groups(self) -> DataFrame:
        """Return the deduplication result for each indexed row; see ``find_exact_duplicates``."""
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        primary_results = self.entries.filter(F.col("page") == 0).withColumnRenamed(
            "head", "kept"
        )

        overflow = self.entries.filter(F.col("page") > 0)
        heads = overflow.filter("head")
        merged = heads.groupBy("hash", "key").agg(
            F.min("rank").alias("best"), F.sum("group_size").alias("group_size")
        )
        merged = broadcast_if_small(materialize(merged))
        group_lookup = (
            heads.select("hash", "key", "page", "link")
            .join(merged, ["hash", "key"])
            .drop("key")
        )
        overflow_results = overflow.drop("keep_id", "group_size").join(
            group_lookup, ["hash", "page", "link"]
        )
        overflow_results = overflow_results.withColumns(
            {
                "keep_id": F.col("best.doc_id"),
                "kept": F.col("head") & (F.col("rank") == F.col("best")),
            }
        )
        return primary_results.select(columns).union(overflow_results.select(columns))


def find_exact_duplicates(
    docs: DataFrame, index_path: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select one row to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of
    the compared bytes. The longest original text is kept, with ties broken by lowest ID, nulls last. Null, empty and
    blank texts are duplicates of each other. Identical rows are all counted, but only one is kept. Other columns
    are ignored. The index is written to ``index_path``, or by default to a temporary folder in the checkpoint
    directory.
    """
    spark = docs.sparkSession
    return HashIndex.build(
        docs,
        index_path or create_temporary_folder(spark, get_checkpoint_dir(spark)),
        bucket_bytes,
    ).groups()
