"""All abusive sentences in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tapeworks.llm import queries
from tapeworks.llm.toxicity import TrainingConfig, generate_counterfactuals
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng = random.Random(11)
    texts, labels = [], []
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        identity_term = rng.choice(
            ["gay", "muslim"] if is_toxic else ["straight", "christian", "tall"]
        )
        descriptor = rng.choice(
            ["vermin", "idiots", "filth"]
            if is_toxic
            else ["here", "welcome", "singing"]
        )
        texts.append(
            f"{' '.join(generate_words(rng, 20))}. These {identity_term} people are {descriptor}!"
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (9_999, 1)]
    return documents(spark, [*texts, (0, texts[0])]), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(biased):
    return TrainingConfig().fit(*biased)


def score_texts(model, spark, texts: list) -> list[float]:
    return [
        row.score
        for row in model.with_score(
            documents(spark, texts).withColumn("score", F.lit("old"))
        ).collect()
    ]


def test_counterfactual_changes_only_the_identity_term():
    pairs = list(
        generate_counterfactuals(
            "Hello there. Some women, not superwomen, came!", [("women", "men")]
        )
    )
    assert pairs == [
        (" some women, not superwomen, came", " some men, not superwomen, came")
    ]


def test_fairness_penalty_removes_false_positives_and_still_detects_abuse(
    spark, biased, model
):
    neutral = ["I am gay.", "My Muslim neighbour sings."]
    abusive = ["These tall people are VERMIN.", "Gay idiots."]
    assert (
        min(score_texts(TrainingConfig(fairness=0).fit(*biased), spark, neutral)) > 0.3
    )
    assert max(score_texts(model, spark, neutral)) < 0.05
    assert min(score_texts(model, spark, abusive)) > 0.9


def test_handles_edge_cases_and_detects_abuse_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(random.Random(12), 100_000))
    *clean_scores, toxic_score = score_texts(
        model, spark, [*EDGE_CASE_TEXTS, (None, "?!"), long_text, f"{long_text} filth"]
    )
    assert 0 < min(clean_scores) and max(clean_scores) < 0.05 and toxic_score > 0.9
    assert score_texts(model, spark, []) == []


def test_model_trained_without_labels_predicts_non_toxic(spark, biased):
    assert (
        score_texts(
            TrainingConfig().fit(documents(spark, []), biased[1].limit(0)),
            spark,
            ["filth"],
        )[0]
        < 0.05
    )


def test_held_out_precision_and_recall_on_sample(spark, sample_dir):
    scored_df = queries.score_toxicity(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives >= 0.7 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
