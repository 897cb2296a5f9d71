import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tapeworks.catalog import load_equivalent_sql
from tapeworks.llm import queries
from tapeworks.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, uses_python_udf


def assert_matches_sql(actual, docs) -> None:
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    expected = connection.sql(load_equivalent_sql(queries.find_exact_copies)).fetchall()
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab ",
        "a\N{NO-BREAK SPACE}b",
        "A b",
        "long " * 3_000,
        "long" * 3_000,
    ]
    texts += [" ".join(generate_words(rng, 20)) for _ in range(600)]
    texts += ["the hot text" + " " * rng.randrange(4) for _ in range(400)]
    return documents(
        spark,
        [
            *enumerate(texts),
            (3, "one"),
            (None, "one"),
            (None, "alone"),
            *[(900, texts[900])] * 3,
        ],
    )


def test_sample_documents(spark, sample_dir):
    actual = queries.find_exact_copies(spark, sample_dir)
    assert_matches_sql(actual, queries.read_table(spark, sample_dir, "documents"))
    assert not uses_python_udf(actual)


def test_handles_edge_cases_and_hot_key(spark, docs, workspace):
    assert_matches_sql(
        find_exact_duplicates(docs, workspace.path("index"), bucket_bytes=4_000), docs
    )

    index = HashIndex.open(spark, workspace.path("index"))
    assert (
        index.entries.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 40
    )
    slots = index.directory.collect()
    depths = {row.bucket: row.local_depth for row in slots}
    assert len(set(depths.values())) > 1
    assert Counter(row.bucket for row in slots) == {
        bucket: len(slots) >> depth for bucket, depth in depths.items()
    }


def test_resolves_hash_collisions_by_comparing_bytes(docs, workspace):
    index = HashIndex.build(
        docs,
        workspace.path("index"),
        hash_function=lambda key: F.xxhash64(F.crc32(key) % 40),
    )
    assert_matches_sql(index.groups(), docs)
    assert (
        index.entries.filter("page = 0 AND link > 1").count()
        and index.entries.filter("page > 0 AND link > 1").count()
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
