"""Detect credentials using regex patterns and two character-level Markov models. Scanning runs entirely in the JVM.

One model captures character transitions in random strings, the other in ordinary words and identifiers.
A long token that is much more likely under the random model is reported even if it matches no pattern.
"""

import json
import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.arrays import let, running
from tapeworks.llm.rows import sample_training_documents, text_or_empty

# Known secret formats: credential assignments, cloud access keys and long hexadecimal keys.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MODEL_KIND = "random"
_MIN_ASSIGNED_CHARS = 8

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# State 0 is the start of a token, or any character outside the alphabet.
_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5


def _find_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans for leftmost matches satisfying ``predicate``. Offsets are cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        rank = F.lit([*PATTERNS, MODEL_KIND].index(kind))
        fields = {
            "start": end - F.length(value),
            "rank": rank,
            "end": end,
            "kind": F.lit(kind),
            "value": value,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        spans = F.filter(
            F.zip_with(matches, F.slice(ends, 2, F.size(matches)), build_span),
            lambda s: predicate(s["value"]),
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the index into the flattened transition matrix for each character transition in a token."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )
    return let(
        states,
        lambda sequence: F.transform(
            sequence,
            lambda state, i: F.coalesce(F.get(sequence, i - 1), F.lit(0)) * _STATES
            + state,
        ),
    )


def _log_probabilities(counts: dict[int, int]) -> list[float]:
    rows = [
        [counts.get(prev * _STATES + curr, 0) + _SMOOTHING for curr in range(_STATES)]
        for prev in range(_STATES)
    ]
    return [math.log(count / sum(row)) for row in rows for count in row]


def build_labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate training samples (``value``, ``is_random``) from up to ``max_documents`` unlabelled documents.

    Each three-word phrase yields a negative sample (the phrase in a common identifier style) and a positive sample
    (its hash in a common key encoding).
    """
    trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"), 0
    )
    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    snake_case = F.translate(phrase, " ", "_")
    base64 = F.base64(F.unhex(digest))
    numeric_suffix = F.pmod(F.xxhash64(phrase), F.lit(2100)).cast("string")
    variants_by_label = {
        False: [
            *(F.translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
            F.translate(F.initcap(phrase), " ", ""),
            F.upper(snake_case),
            F.concat_ws("_", snake_case, numeric_suffix),
        ],
        True: [
            F.left(key, F.lit(32))
            for key in (
                digest,
                base64,
                F.translate(base64, "+/", "-_"),
                F.upper(base64),
            )
        ],
    }
    samples = (
        F.struct(
            F.array(*variants)[F.pmod(F.hash(phrase), len(variants))].alias("value"),
            F.lit(label).alias("is_random"),
        )
        for label, variants in variants_by_label.items()
    )
    phrases = sample_training_documents(docs, max_documents).select(
        F.explode(trigrams).alias("phrase")
    )
    return phrases.select(F.inline(F.array(*samples)))


@dataclass(frozen=True)
class SecretScanner:
    """Reports tokens of ``min_chars`` or more whose log-likelihood ratio per character exceeds ``threshold``."""

    log_ratios: tuple[float, ...]
    min_chars: int = 16
    threshold: float = 0.5

    @classmethod
    def train(cls, samples: DataFrame) -> "SecretScanner":
        """Fit both models on transition counts from samples (``value``, ``is_random``), skipping null or empty ones.

        With no samples, the models are identical and only pattern matches are reported.
        """
        valid_df = samples.filter(
            (F.length("value") > 0) & F.col("is_random").isNotNull()
        )
        transitions_df = valid_df.select(
            "is_random", F.explode(_transition_indices(F.col("value"))).alias("step")
        )
        counts = transitions_df.groupBy("is_random", "step").count().collect()
        random_counts, ordinary_counts = (
            {idx: n for label, idx, n in counts if label is target}
            for target in (True, False)
        )
        return cls(
            tuple(
                map(
                    operator.sub,
                    _log_probabilities(random_counts),
                    _log_probabilities(ordinary_counts),
                )
            )
        )

    def randomness(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character. Positive values favour the random model."""
        ratios = F.from_json(
            F.lit(json.dumps([round(ratio, 4) for ratio in self.log_ratios])),
            "array<double>",
        )
        total = F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + ratios[idx]
        )
        return F.try_divide(total, F.length(token))

    def find(self, text: Column) -> Column:
        """Return secret spans (``kind``, ``start``, ``end``) with code point offsets, sorted by start, then kind."""

        def has_min_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
                >= _MIN_ASSIGNED_CHARS
            )

        def looks_random(token: Column) -> Column:
            return token.rlike("[A-Za-z]") & (self.randomness(token) > self.threshold)

        def drop_covered_model_spans(spans: Column) -> Column:
            return let(
                running(spans["end"], F.greatest),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: (span["kind"] != MODEL_KIND)
                    | (span["end"] > max_ends[i]),
                ),
            )

        all_spans = F.concat(
            _find_spans(text, "assign", PATTERNS["assign"], has_min_length),
            _find_spans(text, "access", PATTERNS["access"], lambda _: F.lit(True)),
            _find_spans(text, "hex", PATTERNS["hex"], lambda _: F.lit(True)),
            _find_spans(
                text, MODEL_KIND, f"{_TOKEN_CHAR}{{{self.min_chars},}}", looks_random
            ),
        )
        filtered_spans = let(F.sort_array(all_spans), drop_covered_model_spans)
        return F.transform(
            filtered_spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``secrets`` column with the secret spans of each full text, without a shuffle.

        Pattern matches are always reported, even when different kinds overlap. The models add random-looking
        tokens not covered by a pattern match, but never numeric tokens. Null and empty texts have no secrets.
        Rows are processed independently, so duplicates are preserved.
        """
        return docs.withColumn("secrets", self.find(text_or_empty()))
