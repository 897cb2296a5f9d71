"""Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each distinct text has a MinHash path in every tree. Sorting a tree's leaves by path forms a prefix trie in which the
texts under a node are contiguous. The required prefix is shortened from the full path until the target recall is
reached on this corpus. Texts that share a node are then verified with exact Jaccard similarity, in bounded-size
tiles that emit link counts and spanning trees instead of pairs.

Large clusters of near-duplicates are first compared with their center, the shingles found in the majority of a small
sample of their texts. Texts close to the center are provably similar to each other, so this core is linked in linear
time.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.rows import select_id_and_text, join_groups
from tapeworks.llm.words import (
    TokenizedTexts,
    to_list_array,
    offsets,
    split_batches,
    window_hashes,
)
from tapeworks.plans.components import with_component
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.shipping import register_pickle_by_value
from tapeworks.sources.workspace import Materializer, make_narrow_materializer

register_pickle_by_value(__name__)

# A path is a 64-bit integer with one byte per trie level.
_LEVELS = 8
_SIGNATURE_BATCH_BYTES = 1024 * 1024
_TEXTS_PER_BLOCK = 500
_SHINGLES_PER_PRODUCT = 4096
# Number of texts sampled to estimate a cluster's center. A poor estimate only means more pairwise verification.
_CENTER_SAMPLE_SIZE = 7


def _digest(text: pa.Scalar) -> bytes:
    return hashlib.sha256(b" ".join(text.as_buffer().to_pybytes().split())).digest()


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Return one row per id. If several texts share an id, keep the one its signature was computed from."""
    index_by_id = {
        row_id: index
        for index, (row_id, text, digest) in enumerate(
            zip(rows["id"].to_pylist(), rows["text"], rows["digest"])
        )
        if _digest(text) == digest.as_py()
    }
    return rows.take(list(index_by_id.values()))


def _count_differing_labels(one: Column, other: Column) -> Column:
    masks = (
        F.shiftleft(F.lit(0xFF).cast("long"), 8 * level) for level in range(_LEVELS)
    )
    return sum(
        (one.bitwiseXOR(other).bitwiseAND(mask) != 0).cast("int") for mask in masks
    )


def _filter_shared_prefix_leaves(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Keep sorted leaves that share a prefix with the ``previous`` or next leaf, or might across a batch boundary."""
    for batch in batches:
        tree = batch["tree"].to_numpy()
        prefix = batch["path"].to_numpy() >> 8 * (_LEVELS - depth)
        matches_previous = np.concatenate(
            [[False], (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1])]
        )
        keep_mask = matches_previous | np.roll(matches_previous, -1)
        keep_mask[[0, -1]] = True
        previous_ids = pa.array(
            np.roll(batch["id"].to_numpy(), 1), mask=~matches_previous
        )
        yield batch.append_column("previous", previous_ids).filter(keep_mask)


def _min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each vertex's connected component, given edges as ``left`` and ``right`` indices."""
    roots = ids.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return roots


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity and recall settings. A tile contains two blocks of about ``block_shingles`` shingles each."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 40
    block_shingles: int = 250_000

    def shorten(self, histogram: list[tuple[float, int]]) -> int:
        """Return the greatest prefix depth that meets the target recall for a (similarity, pair count) histogram."""
        for depth in range(_LEVELS, 0, -1):
            expected_misses = sum(
                count * (1 - similarity**depth) ** self.trees
                for similarity, count in histogram
            )
            if expected_misses <= (1 - self.target_recall) * sum(
                count for _, count in histogram
            ):
                return depth
        raise ValueError("the target recall needs more trees at this threshold")

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=self.trees * _LEVELS, dtype=np.uint32
            )
            | 1
        )
        for docs in split_batches(batches, _SIGNATURE_BATCH_BYTES):
            words = TokenizedTexts(docs["text"], pad_to=self.shingle_words)
            hashes = window_hashes(words.hashes(), self.shingle_words)[
                words.window_starts(self.shingle_words)
            ]
            shingles = (hashes >> np.uint64(32)).astype(np.uint32) | 1
            sizes = words.counts - self.shingle_words + 1
            starts = offsets(sizes)[:-1]
            minhashes = np.stack(
                [
                    np.minimum.reduceat(shingles * factor, starts)
                    for factor in multipliers
                ],
                axis=1,
            )
            labels = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
            paths = to_list_array(
                np.full(len(docs), self.trees), labels.ravel().view(np.int64)
            )
            digests = pa.array(map(_digest, docs["text"]), pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "digest": digests,
                    "size": sizes,
                    "paths": paths,
                }
            )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle id, text index) pairs. Shingles are compared by their words, not by hash."""
        words = TokenizedTexts(texts, pad_to=self.shingle_words)
        starts = words.window_starts(self.shingle_words)
        shingles = words.codes[starts].astype(np.int64)
        for step in range(1, self.shingle_words):
            _, shingles = np.unique(
                shingles * len(words.vocabulary) + words.codes[starts + step],
                return_inverse=True,
            )
        return np.divmod(
            np.unique(shingles * len(texts) + words.text_at(starts)), len(texts)
        )

    def find_core(self, block: pa.Table) -> pa.Table:
        """Return the ids of a block's texts that are close enough to the center that any two meet the threshold.

        The intersection of two texts is at least the center minus their missing shingles, and their union is at most
        the center plus their extra shingles. A text is in the core if it uses at most half of the resulting margin
        above the threshold.
        """
        sample = _deduplicate_by_id(block.filter(pc.field("panel")))
        members = _deduplicate_by_id(block.filter(~pc.field("panel")))
        shingles, text_idx = self._shingle_sets(
            pa.concat_tables([sample, members])["text"].combine_chunks()
        )
        center = 2 * np.bincount(shingles, text_idx < len(sample)) > len(sample)
        overlap = np.bincount(text_idx, center[shingles])
        missing = center.sum() - overlap
        extra = np.bincount(text_idx) - overlap
        is_core = (center.sum() - 2 * missing) / (
            center.sum() + 2 * extra
        ) >= self.threshold
        return members.select(["id"]).filter(is_core[len(sample) :])

    def _similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity matrix between the texts at indices ``left`` and ``right``."""
        shingles, text_idx = self._shingle_sets(texts)
        sizes = np.bincount(text_idx)

        is_shared = np.bincount(shingles) > 1
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        text_idx = text_idx[is_shared[shingles]]
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (len(texts), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[text_idx[chunk], columns[chunk] - start] = 1
            overlap += incidence[left] @ incidence[right].T
        return overlap / (sizes[left, None] + sizes[right] - overlap)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the linked document count and component root for each text that has a match within the tile."""
        tile = _deduplicate_by_id(tile)
        ids, copies, block = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)

        is_match = (
            self._similarities(tile["text"].combine_chunks(), left, right)
            >= self.threshold
        )
        rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        left, right = left[rows], right[columns]
        n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        result = pa.table(
            {
                "id": ids,
                "root": _min_connected_ids(ids, left, right),
                "links": n_links.astype(np.int64),
            }
        )
        return result.filter(n_links > 0)


def _build_forest(texts: DataFrame, depth: int, store: Materializer) -> DataFrame:
    """Sort the tries and keep leaves that share a node at ``depth``. The id in the partition key mitigates skew."""
    sort_keys = ["tree", "path", "id"]
    leaves = texts.select(F.posexplode("paths").alias("tree", "path"), "id")
    tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "tree int, path long, id long, previous long"
    return store(
        tries.mapInArrow(
            lambda batches: _filter_shared_prefix_leaves(batches, depth), schema
        )
    )


def _estimate_link_counts(
    leaves: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> list[tuple[float, int]]:
    """Count adjacent leaf pairs that may match, grouped by the lower confidence bound on their MinHash similarity."""
    pairs = leaves.select("id", "previous").dropna().distinct()
    pairs = pairs.join(texts.select("id", "paths"), "id")
    pairs = pairs.join(
        texts.select(F.col("id").alias("previous"), F.col("paths").alias("other")),
        "previous",
    )
    n_differing = F.aggregate(
        F.zip_with("paths", "other", _count_differing_labels),
        F.lit(0),
        lambda acc, n: acc + n,
    )
    n_labels = config.trees * _LEVELS
    margin = 3 * (config.threshold * (1 - config.threshold) / n_labels) ** 0.5
    counts = (
        pairs.select((1 - n_differing / n_labels).alias("agreement"))
        .groupBy("agreement")
        .count()
        .collect()
    )
    return [
        (max(score - margin, config.threshold), n)
        for score, n in counts
        if score + margin >= config.threshold
    ]


def _members(leaves: DataFrame, depth: int, store: Materializer) -> DataFrame:
    """Return the members of each ``node`` at ``depth`` with multiple texts, with their minimum id as ``leader``."""
    members = leaves.select(
        F.xxhash64("tree", F.shiftright("path", 8 * (_LEVELS - depth))).alias("node"),
        "id",
    )
    nodes = members.groupBy("node").agg(
        F.min("id").alias("leader"), F.count("*").alias("crowd")
    )
    return store(
        join_groups(members, nodes.filter(F.col("crowd") > 1), "node", "crowd")
    )


def _with_text(assignments: DataFrame, docs: DataFrame) -> DataFrame:
    assigned_docs = docs.withColumnRenamed("doc_id", "id").join(
        broadcast_if_small(assignments.select("id")), "id", "left_semi"
    )
    return assignments.join(assigned_docs, "id")


def _find_cluster_cores(
    clusters: DataFrame, docs: DataFrame, config: LSHForestConfig, store: Materializer
) -> DataFrame:
    """Return the ids in each cluster's core. All blocks of a cluster get the same sample, so their centers match."""
    sample_buckets = clusters.groupBy(
        "home", F.pmod(F.hash("id"), F.lit(_CENTER_SAMPLE_SIZE))
    )
    samples = sample_buckets.agg(F.min(F.struct("id", "digest")).alias("voter"))
    block_samples = (
        clusters.select("home", "block")
        .distinct()
        .join(samples, "home")
        .select("block", "voter.*", F.lit(True))
    )
    assignments = store(
        clusters.select("block", "id", "digest", F.lit(False).alias("panel")).union(
            block_samples
        )
    )
    return (
        _with_text(assignments, docs)
        .groupBy("block")
        .applyInArrow(lambda block: config.find_core(block), "id long")
    )


def _blocks(
    members: DataFrame,
    texts: DataFrame,
    docs: DataFrame,
    config: LSHForestConfig,
    store: Materializer,
) -> DataFrame:
    """Assign each text to one bounded-size block, co-locating texts that share nodes where possible.

    Texts are clustered by ``home``, the minimum leader id across their nodes. If a cluster spans multiple blocks,
    its ``core`` texts are assigned to separate blocks.
    """
    limit = config.block_shingles
    weight = F.greatest("size", F.lit(limit // _TEXTS_PER_BLOCK))

    def assign_blocks(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            "id",
            "digest",
            "copies",
            "size",
            "home",
            F.struct("home", "core").alias("circle"),
        )
        group_sizes = rows.groupBy("circle").agg(
            F.sum(weight).alias("load"), F.count("*").alias("texts")
        )
        block_id = F.xxhash64(
            "circle", F.pmod(F.xxhash64("id"), F.ceil(F.col("load") / limit))
        )
        return store(
            join_groups(rows, group_sizes, "circle", "texts").withColumn(
                "block", block_id
            )
        )

    clustered = store(
        members.groupBy("id")
        .agg(F.min("leader").alias("home"))
        .join(texts.drop("paths"), "id")
    )
    blocks = assign_blocks(clustered.withColumn("core", F.lit(False)))
    large_clusters = blocks.filter(F.col("load") > limit)
    if large_clusters.isEmpty():
        return blocks
    cores = _find_cluster_cores(large_clusters, docs, config, store).withColumn(
        "core", F.lit(True)
    )
    large_clusters = store(
        large_clusters.join(cores, "id", "left").fillna({"core": False})
    )
    return blocks.filter(F.col("load") <= limit).unionByName(
        assign_blocks(large_clusters)
    )


def _core_links(blocks: DataFrame) -> DataFrame:
    """Count links within each core without verification: each text links to every copy of the other core texts."""
    core_texts = blocks.filter("circle.core").select("home", "id", "copies")
    aggregates = (
        F.min("id").alias("root"),
        F.sum("copies").alias("documents"),
        F.count("*").alias("texts"),
    )
    with_totals = join_groups(
        core_texts, core_texts.groupBy("home").agg(*aggregates), "home", "texts"
    )
    return with_totals.select(
        "id", "root", (F.col("documents") - F.col("copies")).alias("links")
    )


def _tiles(members: DataFrame, blocks: DataFrame, store: Materializer) -> DataFrame:
    """Assign each text to the tiles (``low``, ``high``) that pair its block with each block it shares a node with.

    A candidate pair is compared in exactly one tile, however many trees it collides in. Pairs within the same core
    are skipped.
    """
    node_blocks = members.join(blocks.select("id", "circle", "block"), "id").groupBy(
        "node", "circle", "block"
    )
    node_blocks = store(node_blocks.agg(F.collect_list("id").alias("ids")))
    other_blocks = node_blocks.select(
        "node", F.col("circle").alias("host"), F.col("block").alias("other")
    )
    needs_verification = ~F.col("circle.core") | (F.col("circle") != F.col("host"))
    block_pairs = (
        node_blocks.join(other_blocks.drop("other").distinct(), "node")
        .filter(needs_verification)
        .join(other_blocks, ["node", "host"])
    )
    ids_by_pair = block_pairs.groupBy("block", "other").agg(
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids")
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    assignments = ids_by_pair.select(*tile_key, F.explode("ids").alias("id"))
    return store(
        assignments.join(blocks.select("id", "digest", "copies", "block"), "id")
    )


def _build_duplicate_clusters(matches: DataFrame, store: Materializer) -> DataFrame:
    """Return each linked text with its total ``links`` and the minimum id in its connected component."""
    linked = matches.groupBy("id").agg(F.sum("links").alias("links"))
    edges = matches.select(F.col("id").alias("a"), F.col("root").alias("b"))
    linked = store(with_component(linked, "id", edges, store))
    clusters = linked.groupBy("component").agg(
        F.min("id").alias("class_id"), F.count("*").alias("texts")
    )
    return join_groups(linked, clusters, "component", "texts").select(
        "id", "class_id", "links"
    )


def similarity_join(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Link documents whose shingle Jaccard similarity meets the threshold, and cluster them by connected component.

    Returns one row per ``doc_id`` with ``class_id``, the minimum id in its cluster, and ``n_links``, the number of
    other documents it links to. A text shorter than one shingle is treated as a single shingle, so null, empty and
    blank texts only match each other. Rows are deduplicated by id, keeping the text with the lowest digest. Rows
    with a null id are dropped, and other columns are ignored.

    Exact duplicates need no comparisons, and texts in a cluster's core need one each. Only borderline texts outside
    the core are compared with the whole cluster, using matrix products that are distributed across tasks by tile.
    """
    safe_depth = config.shorten([(config.threshold, 1)])
    docs = select_id_and_text(docs).dropna(subset="doc_id")
    store = make_narrow_materializer(docs.sparkSession, docs.count())
    signatures = docs.mapInArrow(
        config.sign, "doc_id long, digest binary, size long, paths array<long>"
    )
    signatures = signatures.groupBy("doc_id").agg(
        F.min(F.struct("digest", "size", "paths")).alias("text")
    )
    signatures = store(signatures.select("doc_id", "text.*"))
    first_values = (F.first(name).alias(name) for name in ("size", "paths"))
    texts = store(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), *first_values
        )
    )

    leaves = _build_forest(texts, safe_depth, store)
    histogram = _estimate_link_counts(leaves, texts, config)
    members = _members(
        leaves, config.shorten(histogram) if histogram else safe_depth, store
    )
    blocks = _blocks(members, texts, docs, config, store)
    tiles = _with_text(_tiles(members, blocks, store), docs).groupBy("low", "high")
    verified = tiles.applyInArrow(
        lambda tile: config.verify(tile), "id long, root long, links long"
    )
    matches = store(verified.union(_core_links(blocks)))

    text_clusters = texts.join(
        _build_duplicate_clusters(matches, store), "id", "left"
    ).select(
        "digest",
        "copies",
        F.coalesce("class_id", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    doc_clusters = join_groups(
        signatures.select("doc_id", "digest"), store(text_clusters), "digest", "copies"
    )
    return doc_clusters.select("doc_id", "class_id", "n_links")
