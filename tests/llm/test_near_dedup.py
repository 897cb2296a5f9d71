import itertools
import random
from collections import Counter, defaultdict

import pytest

from tapeworks.llm import near_dedup
from tapeworks.llm.near_dedup import LSHForestConfig, similarity_join
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words


def brute_force_near_dedup(texts: dict[int, str | None]) -> set[tuple[int, int, int]]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    components = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    degrees = Counter(itertools.chain.from_iterable(edges))
    return {(doc_id, components[doc_id], degrees[doc_id]) for doc_id in texts}


def test_clusters_and_link_counts_match_brute_force(spark, sample_dir):
    rng = random.Random(3)
    base = generate_words(rng, 120)
    chain = generate_words(rng, 400)
    boundary = generate_words(rng, 104)
    long_doc = generate_words(rng, 60_000)
    edits = ({rng.randrange(120) for _ in range(rng.randint(1, 3))} for _ in range(150))
    word_lists = [
        [f"edit{pos}" if pos in edit else word for pos, word in enumerate(base)]
        for edit in edits
    ]
    word_lists += [base] * 300 + [
        chain[start : start + 100] for start in range(0, 300, 8)
    ]
    # Include pairs exactly at and just below the Jaccard similarity threshold.
    word_lists += [boundary, boundary[:84], boundary[21:], long_doc, long_doc[:-5_000]]
    sample_texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "one",
                "one two",
                *map(" ".join, word_lists),
                *sample_texts,
            ],
            start=-20,
        )
    )

    rows = [*texts.items(), (0, texts[0]), (None, texts[0])]
    actual = similarity_join(
        documents(spark, rows), LSHForestConfig(block_shingles=4_000)
    ).collect()
    assert len(actual) == len(texts)
    assert set(map(tuple, actual)) == brute_force_near_dedup(texts)


def test_dense_cluster_core_is_linked_without_tiling(spark, monkeypatch):
    rng = random.Random(5)
    base = generate_words(rng, 200)
    texts = {
        i: " ".join([*base[: i % 200], f"edit{i}", *base[i % 200 + 1 :]])
        for i in range(1_500)
    }
    rows = [*texts.items(), *((2_000 + i, texts[i]) for i in range(100)), (0, texts[0])]

    captured_tiles = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    actual = similarity_join(
        documents(spark, rows), LSHForestConfig(block_shingles=10_000)
    ).collect()
    assert Counter((row.class_id, row.n_links) for row in actual) == {(0, 1_599): 1_600}
    assert captured_tiles[0].isEmpty()


def test_neighbouring_clusters_with_outliers_match_brute_force(spark):
    rng = random.Random(6)
    first_base = generate_words(rng, 200)
    word_lists = []
    for base in (first_base, first_base[:180] + generate_words(rng, 20)):
        for _ in range(70):
            edits = rng.sample(range(200), rng.choice([1, 1, 2, 2, 3, 5]))
            word_lists.append(
                [
                    f"edit{len(word_lists)}" if pos in edits else word
                    for pos, word in enumerate(base)
                ]
            )
    rng.shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists + word_lists[:10])))
    actual = similarity_join(
        documents(spark, list(texts.items())), LSHForestConfig(block_shingles=3_000)
    ).collect()
    assert set(map(tuple, actual)) == brute_force_near_dedup(texts)


def test_shorten_returns_longest_prefix_meeting_recall_target():
    config = LSHForestConfig()
    assert [config.shorten([(similarity, 10)]) for similarity in (0.95, 0.83, 0.8)] == [
        8,
        7,
        6,
    ]
    assert config.shorten([(0.95, 1_000), (0.8, 1)]) == 8
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(trees=2).shorten([(0.8, 1)])


def test_duplicate_id_with_different_texts_is_counted_once(spark):
    words = generate_words(random.Random(4), 200)
    rows = [(1, " ".join(words)), (1, " ".join(words[1:])), (2, " ".join(words[2:]))]
    assert sorted(map(tuple, similarity_join(documents(spark, rows)).collect())) == [
        (1, 1, 1),
        (2, 1, 1),
    ]


def test_empty_table(spark):
    assert similarity_join(documents(spark, [])).count() == 0
