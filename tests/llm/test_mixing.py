import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapeworks.llm import queries
from tapeworks.llm.mixing import Marginal, Mixture
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents skewed toward one source, where language depends on source and topic depends on language."""
    rng = random.Random(6)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices([0, 1, 2], [3, 1, 1] if lang == "en" else [1, 1, 2])[0]
        rows.append((doc_id, "word " * rng.randint(1, 20), source, lang, topic))
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, topic int"
    ).cache()


def shares(rows: list, dimension: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row.n_tokens * row[weight_col]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_matches_all_target_marginals(docs):
    marginals = {
        "source": Marginal(F.col("source"), {"web": 0.4, "books": 0.3}, exponent=0),
        "lang": Marginal(F.col("lang"), {"en": 3, "de": 2, "absent": 5}),
        "topic": Marginal(F.col("topic"), exponent=0),
    }
    decisions = Mixture.fit(docs, marginals, keep_share=0.3).decisions(docs)
    rows = decisions.collect()
    targets = {
        "source": {"web": 0.4, "books": 0.3, "code": 0.15, None: 0.15},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": dict.fromkeys("012", 1 / 3),
    }
    for dimension, target in targets.items():
        assert shares(rows, dimension, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(rows, dimension, "kept") == pytest.approx(target, abs=0.025)
    assert shares(rows, "kept", "n_tokens")[True] == pytest.approx(0.3, abs=0.02)
    assert not uses_python_udf(decisions)


def test_fully_samples_scarce_source_and_redistributes_shortfall(docs):
    marginals = {
        "source": Marginal(F.col("source"), {"code": 0.6, "books": 0}),
        "lang": Marginal(F.col("lang")),
    }
    rows = Mixture.fit(docs, marginals, keep_share=0.5).decisions(docs).collect()
    assert {
        (row.source, row.kept) for row in rows if row.source in ("code", "books")
    } == {
        ("code", True),
        ("books", False),
    }
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.5 * sum(row.n_tokens for row in rows), rel=1e-3
    )


def test_sampling_preserves_columns_and_is_deterministic_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "extraordinarily " * 100_000, *["some words"] * 50]
    rows = [*enumerate(texts), (20, "some words"), (None, "x")]
    docs = documents(spark, rows).withColumns(
        {"source": F.lit(None), "lang": F.when(F.col("doc_id") > 9, "en")}
    )
    mixture = queries.build_training_mixture(docs)
    sample = mixture.sample(docs)
    decisions = mixture.decisions(docs).collect()
    assert (
        sample.columns == docs.columns
        and sample.select(CONFLICTING_COLUMNS).distinct().count() == 1
    )
    assert len(decisions) == len(rows) and all(
        0 <= row.probability <= 1 for row in decisions
    )
    assert Counter(row.doc_id for row in sample.collect()) == Counter(
        row.doc_id for row in decisions if row.kept
    )


def test_empty_table(docs):
    assert (
        queries.build_training_mixture(docs.limit(0)).sample(docs.limit(0)).count() == 0
    )
