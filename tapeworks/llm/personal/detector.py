"""Train a classifier on PII candidates and use it to detect and redact PII."""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.boosting import BoostedTrees, spread_examples
from tapeworks.llm.personal.candidates import (
    FEATURE_COUNT,
    PII_KINDS,
    Span,
    find_strict_spans,
    features,
    generate_candidates,
)
from tapeworks.llm.rows import text_or_empty
from tapeworks.llm.words import split_batches
from tapeworks.shipping import register_pickle_by_value
from tapeworks.sources.workspace import materialize

register_pickle_by_value(__name__)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)
_LABELLED_SCHEMA = (
    "held boolean, kind string, features binary, label boolean, count long"
)
_CANDIDATE_BATCH_SIZE = 20_000
# Sorted by distance from 0.55, so that cost ties resolve to a threshold near even odds.
_THRESHOLDS = sorted(
    np.arange(0.15, 1, 0.05).tolist(), key=lambda threshold: abs(threshold - 0.55)
)


def _to_feature_matrix(rows: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, FEATURE_COUNT)


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        counts = Counter()
        for doc in docs.to_pylist():
            text, is_holdout = doc["text"], doc["held"]
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in doc["spans"] or []
                if span
            }
            counts.update(
                (is_holdout, span.kind, features(text, span), span in true_spans)
                for span in generate_candidates(text)
            )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(
                columns, ["held", "kind", "features", "label", "count"]
            )


def _tune_thresholds(
    trees: BoostedTrees, candidates: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the threshold for each PII kind that minimises the total cost of false negatives and false positives."""

    def predict_probabilities(feature_rows: pa.Array) -> pa.Array:
        return pa.array(
            trees.probabilities(_to_feature_matrix(feature_rows.to_pylist()))
        )

    scored_df = candidates.withColumn(
        "chance", F.arrow_udf(predict_probabilities, "double")("features")
    )
    is_misclassified = (F.col("chance") >= F.col("threshold")) != F.col("label")
    error_counts_df = (
        scored_df.withColumn("threshold", F.explode(F.lit(_THRESHOLDS)))
        .groupBy("kind", "threshold", "label")
        .agg(F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)))
    )
    costs = Counter()
    for kind, threshold, label, count in error_counts_df.collect():
        costs[kind, threshold] += false_negative_cost * count if label else count
    return {
        kind: min(_THRESHOLDS, key=lambda threshold: costs[kind, threshold])
        for kind in PII_KINDS
    }


def _resolve_overlaps(text: str, accepted: list[tuple[float, Span]]) -> list[tuple]:
    """Keep all strict matches, then greedily add non-overlapping accepted spans by descending probability."""
    findings = [(*span, True, 1.0) for span in find_strict_spans(text)]
    if accepted:
        is_covered = np.zeros(len(text), bool)
        for _, start, end, *_ in findings:
            is_covered[start:end] = True
        for probability, span in sorted(accepted, reverse=True):
            if not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                findings.append((*span, False, probability))
    return sorted(
        findings, key=lambda finding: (finding[1], PII_KINDS.index(finding[0]))
    )


def _detect_pii(
    trees: BoostedTrees, thresholds: Mapping[str, float], batch: pa.Array
) -> Iterator[tuple[str, list]]:
    """Yield each text with its findings. Candidates from multiple texts are batched for inference."""
    for docs in split_batches([pa.record_batch({"text": batch.fill_null("")})]):
        texts = docs["text"].to_pylist()
        accepted = [[] for _ in texts]
        candidates = (
            (row_idx, span)
            for row_idx, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        while candidate_batch := list(
            itertools.islice(candidates, _CANDIDATE_BATCH_SIZE)
        ):
            probabilities = trees.probabilities(
                _to_feature_matrix(
                    features(texts[row_idx], span) for row_idx, span in candidate_batch
                )
            )
            for (row_idx, span), probability in zip(
                candidate_batch, probabilities.tolist()
            ):
                if probability >= thresholds[span.kind]:
                    accepted[row_idx].append((probability, span))
        yield from zip(texts, map(_resolve_overlaps, texts, accepted))


def _redact(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class Detector:
    """PII detector that uses boosted trees and a calibrated probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls, annotated_df: DataFrame, false_negative_cost: float = 2.0
    ) -> "Detector":
        """Train on all candidates in texts with ground-truth ``spans``, aggregating identical examples into counts.

        A quarter of the texts are held out for probability calibration and threshold tuning.
        ``false_negative_cost`` is the cost of a false negative relative to a false positive. If there are no
        training candidates, the detector only finds strict pattern matches.
        """
        texts_df = annotated_df.select(
            text_or_empty().alias("text"), "spans"
        ).withColumn("held", F.xxhash64("text") % 4 == 0)
        grouped = texts_df.mapInArrow(_label_candidates, _LABELLED_SCHEMA).groupBy(
            "held", "kind", "features", "label"
        )
        examples_df = materialize(grouped.agg(F.sum("count").alias("count")))
        train_df = examples_df.filter(~F.col("held"))
        holdout_df = examples_df.filter("held")
        with spread_examples(train_df, FEATURE_COUNT) as examples:
            trees = BoostedTrees.fit_on(examples)
        with spread_examples(holdout_df, FEATURE_COUNT) as examples:
            trees = trees.calibrated_on(examples)
        return cls(trees, _tune_thresholds(trees, holdout_df, false_negative_cost))

    def find(self, text: Column) -> Column:
        """Return PII spans sorted by start, then kind. Offsets are in code points and the end is exclusive."""
        detect = partial(_detect_pii, self.trees, self.thresholds)

        def find_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [findings for _, findings in detect(texts)],
                pa.list_(_FINDING_ARROW_TYPE),
            )

        return F.arrow_udf(find_batch, _FINDINGS_SCHEMA)(text)

    def redact(self, text: Column) -> Column:
        """Replace each finding with a placeholder such as ``[EMAIL]``. Overlapping findings share the first one."""
        detect = partial(_detect_pii, self.trees, self.thresholds)

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(itertools.starmap(_redact, detect(texts)), pa.string())

        return F.arrow_udf(redact_batch, "string")(text)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``personal`` column with the PII spans of each full text, without a shuffle.

        Strict pattern matches are always reported, even when different kinds overlap; the classifier adds further
        spans. Null and empty texts have no findings. Rows are processed independently, so duplicates are preserved.
        """
        return docs.withColumn("personal", self.find(text_or_empty()))
