import random
from collections import Counter

import pytest

from tapeworks.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    expected = Counter()
    for doc_id, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return expected


def collect_results(deduped_df) -> Counter:
    return Counter(
        map(
            tuple, deduped_df.select("doc_id", "n_words", "n_removed", "text").collect()
        )
    )


def test_removes_duplicates_of_at_least_window_length_at_any_offset(spark):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(40):
        for passage in (
            generate_words(rng, 34),
            generate_words(rng, 35),
            generate_words(rng, 60),
        ):
            texts += [
                " ".join(generate_words(rng, offset) + passage),
                "\n".join(generate_words(rng, 7) + passage + ["end"]),
            ]
    texts += [
        " ".join(generate_words(rng, 200_000) + passage),
        "again " * 36,
        "once " * 35,
    ]
    duplicate_row = (9_000, " ".join(generate_words(rng, 50)))
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (None, " ".join(passage))]
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 6, 9])
def test_dense_repeats_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(generate_words(rng, rng.randrange(40), vocabulary=3)))
        for i in range(150)
    ]
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows), window, shard_bytes=2_000)
    ) == brute_force_substring_dedup(rows, window)


def test_sample_documents_match_brute_force_with_single_file_scan(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    deduped_df = remove_duplicate_substrings(docs_df).drop("repeats")
    assert Counter(map(tuple, deduped_df.collect())) == brute_force_substring_dedup(
        docs_df.select("doc_id", "text").collect(), 35
    )
    assert (
        get_executed_plan(deduped_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )


def test_repeats_are_maximal(spark):
    rows = remove_duplicate_substrings(
        documents(spark, ["x a b c d y e f g", "a b c d z e f g"]), window=3
    ).collect()
    assert {row.doc_id: list(map(tuple, row.repeats)) for row in rows} == {
        0: [(1, 5), (6, 9)],
        1: [(0, 4), (5, 8)],
    }


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
