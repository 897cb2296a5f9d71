import random

import pytest
from pyspark.sql import functions as F

from tapeworks.llm.fingerprints import (
    SIGNATURE_SIZE,
    as_hex,
    fingerprint,
    estimate_jaccard,
    phrases,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def test_splits_text_into_shortest_unseen_phrases():
    assert phrases("aababcaab") == {"a", "ab", "abc", "aa", "b"}


def test_estimates_jaccard_similarity_of_phrase_sets(spark):
    rng = random.Random(7)
    text = " ".join(generate_words(rng, 2_000))
    unrelated_text = " ".join(generate_words(rng, 2_000)).upper()
    pairs = [
        (text, text[:split_at] + unrelated_text[split_at:])
        for split_at in range(0, len(text) + 1, 2_000)
    ]
    pairs += [(text, text), ("abc", "abd"), ("abc", "")]
    df = spark.createDataFrame(pairs, "one string, other string")
    actual = df.select(
        estimate_jaccard(fingerprint(F.col("one")), fingerprint(F.col("other")))
    ).collect()
    phrase_sets = [(phrases(left), phrases(right)) for left, right in pairs]
    assert [row[0] for row in actual] == pytest.approx(
        [len(a & b) / len(a | b) for a, b in phrase_sets], abs=0.12
    )
    assert [row[0] for row in actual[-3:]] == [1.0, 0.5, 0.0]


def test_handles_edge_cases_and_empty_table(spark):
    long_text = " ".join(generate_words(random.Random(8), 100_000))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, (None, long_text)]
    ).withColumn("fingerprint", F.lit("old"))
    signature = F.col("fingerprint")
    rows = (
        with_fingerprint(docs)
        .select(
            "*",
            as_hex(signature).alias("hex"),
            estimate_jaccard(signature, signature).alias("self"),
        )
        .collect()
    )
    assert rows[0].fingerprint == rows[1].fingerprint == []
    assert (
        rows[-1].fingerprint == rows[-2].fingerprint
        and len(rows[-1].fingerprint) == SIGNATURE_SIZE
    )
    assert all(
        row.self == 1
        and len(row.hex) == 8 * len(row.fingerprint)
        and row.hash == "extra"
        for row in rows
    )
    assert with_fingerprint(docs.limit(0)).count() == 0
