"""All names, addresses and numbers in these tests are synthetic."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tapeworks.llm.boosting import BoostedTrees, spread_examples
from tapeworks.llm.personal.candidates import (
    PII_KINDS,
    find_strict_spans,
    generate_candidates,
)
from tapeworks.llm.personal.candidates import features as span_features
from tapeworks.llm.personal.detector import Detector
from tapeworks.llm.personal.examples import annotated_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def detector(sample) -> Detector:
    return Detector.train(annotated_examples(sample.filter("doc_id % 4 > 0")))


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"+@.- (é_1",
                "a@b.c",
                "1.2",
                "0255.",
                "256",
                "4111 1111",
                "11111111",
                "+1 555",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(parts):
    text = "".join(parts)
    expected = [
        (kind, *m.span())
        for kind, pattern, is_valid in RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    assert find_strict_spans(text) == expected


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (12_000, 4))
    true_probs = np.where((features[:, 0] > 2) & (features[:, 1] < 5), 0.85, 0.1)
    labels = rng.random(len(true_probs)) < true_probs
    model = BoostedTrees.fit(features[:6_000], labels[:6_000], trees=20, depth=2)
    probs = model.calibrated(features[6_000:9_000], labels[6_000:9_000]).probabilities(
        features[9_000:]
    )
    assert np.abs(probs - true_probs[9_000:]).mean() < 0.04


def test_distributed_weighted_fit_matches_local_fit_on_repeated_rows(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 60, (110_000, 3), np.uint8)
    labels = rng.random(len(features)) < features[:, 0] / 60
    counts = rng.integers(1, 4, len(features))
    df = spark.createDataFrame(
        pa.table(
            {"features": list(map(bytes, features)), "label": labels, "count": counts}
        )
    )
    with spread_examples(df, 3) as examples:
        distributed_model = BoostedTrees.fit_on(examples, trees=3, depth=3)
    local_model = BoostedTrees.fit(
        features.repeat(counts, axis=0), labels.repeat(counts), trees=3, depth=3
    )
    assert np.array_equal(
        distributed_model.probabilities(features), local_model.probabilities(features)
    )


def test_each_document_yields_one_deterministic_example(spark):
    examples_df = annotated_examples(
        documents(spark, [*["a few words"] * 2_000, *EDGE_CASE_TEXTS, (None, "no id")])
    )
    assert examples_df.count() == 2_001 + len(EDGE_CASE_TEXTS)
    assert examples_df.collect() == examples_df.collect()


def test_training_and_threshold_tuning_use_all_candidates(spark):
    annotated_df = annotated_examples(
        documents(spark, ["just a few plain words"] * 2_500)
    )
    candidates = [
        (
            doc.source % 4 == 0,
            span.kind,
            list(span_features(doc.text, span)),
            span in doc.spans,
        )
        for doc in annotated_df.withColumn("source", F.xxhash64("text")).collect()
        for span in generate_candidates(doc.text)
    ]
    held_out, kinds, features, labels = map(np.array, zip(*candidates))
    model = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probs = model.probabilities(features)
    trained = Detector.train(annotated_df)
    assert len(candidates) > 60_000
    assert np.abs(trained.trees.probabilities(features) - probs).max() < 1e-9

    def compute_cost(kind, threshold):
        return np.where(labels, 2, 1)[
            held_out & (kinds == kind) & ((probs >= threshold) != labels)
        ].sum()

    for kind in PII_KINDS:
        assert compute_cost(kind, trained.thresholds[kind]) == min(
            compute_cost(kind, threshold) for threshold in np.arange(0.15, 1, 0.05)
        )


def test_held_out_precision_and_recall_of_model_predicted_spans(detector, sample):
    rows = detector.scan(annotated_examples(sample.filter("doc_id % 4 = 0"))).collect()
    strict_spans = {
        (row.doc_id, *span[:3]) for row in rows for span in row.personal if span.certain
    }
    predicted = {
        (row.doc_id, *span[:3]) for row in rows for span in row.personal
    } - strict_spans
    expected = {
        (row.doc_id, *span) for row in rows for span in row.spans
    } - strict_spans
    assert (
        len(predicted & expected) >= 0.93 * len(predicted)
        and len(predicted & expected) >= 0.93 * len(expected) > 300
    )


def test_redaction_uses_context_and_separates_adjacent_spans(spark, detector):
    cases = {
        "please call 2025550147 today": "please call [PHONE] today",
        "your order 2025550147 has left": "your order 2025550147 has left",
        "she was born on 1984-03-12, it says": "she was born on [BIRTHDATE], it says",
        "it was released 1984-03-12, it says": "it was released 1984-03-12, it says",
        "é jo@example.org or jo [at] example [dot] org": "é [EMAIL] or [EMAIL]",
        "see +1 (202) 555-0147 4111111111111111 there": "see [PHONE] [CARD] there",
        "from 10.0.0.1@example.org on": "from [EMAIL] on",
    }
    actual = (
        documents(spark, list(cases)).select(detector.redact(F.col("text"))).collect()
    )
    assert [row[0] for row in actual] == list(cases.values())


def test_no_false_positives_on_clean_documents(detector, sample):
    assert (
        detector.scan(sample.filter(~F.col("text").rlike("[0-9]{2}|@")))
        .filter("size(personal) > 0")
        .count()
        == 0
    )


def test_scan_handles_edge_case_rows(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1.2.3." + "9" * 5_000,
        "7 " * 2_000,
    ]
    rows = [*texts, (None, "x@y.zz"), (None, "x@y.zz")]
    actual = detector.scan(
        documents(spark, rows).withColumn("personal", F.lit(1))
    ).collect()
    assert [len(row.personal) for row in actual] == [0] * len(texts) + [1, 1]


def test_untrained_detector_finds_only_strict_formats(spark):
    untrained = Detector.train(annotated_examples(documents(spark, [])))
    spans = (
        untrained.scan(documents(spark, ["call 2025550147 or x@y.zz"])).first().personal
    )
    assert [span.kind for span in spans] == ["email"]
    assert untrained.scan(documents(spark, [])).count() == 0


def test_pickled_feature_extractor_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tapeworks'] = None; pickle.load(sys.stdin.buffer)('1', ('ip', 0, 1))"
    payload = cloudpickle.dumps(span_features)
    subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
