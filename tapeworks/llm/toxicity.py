"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on the words and word stems associated with toxic labels. Weights are
non-negative, so an insult counts the same in a long text as in a short one. Labelled sentences that contain an
identity term are paired with a counterfactual that substitutes another term, and the loss penalises the difference
between their logits. This keeps a mere mention of a frequently targeted group from being scored as toxic.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.boosting import sigmoid
from tapeworks.llm.rows import select_id_and_text, sample_by_hash, text_or_empty
from tapeworks.llm.words import TokenizedTexts, to_list_array, split_batches
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.shipping import register_pickle_by_value
from tapeworks.sources.workspace import materialize

register_pickle_by_value(__name__)

# Identity terms by category. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "latino", "hispanic", "arab"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "turkish",
        "german",
        "french",
        "spanish",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "locals"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("she", "he"),
)
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_TERM_PATTERN = re.compile(r"[^\W_]+")
_EXAMPLE_SCHEMA = "label int, features array<int>, values array<float>"
_TRAINING_STEPS = 400


def _extract_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract lowercase words and their stems, returning (source token indices, features)."""
    split = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words = split.flatten()
    token_indices = pc.list_parent_indices(split).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    parts = [(token_indices[lengths > 0], words.filter(lengths > 0))]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        parts.append(
            (
                token_indices[lengths >= length],
                pc.binary_join_element_wise(stems, "-", ""),
            )
        )
    return np.concatenate([part[0] for part in parts]), pa.concat_arrays(
        [part[1] for part in parts]
    )


@dataclass(frozen=True)
class _Matrix:
    """A sparse document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    features: pa.Array

    @classmethod
    def of_texts(cls, texts: pa.Array, features: pa.Array | None = None) -> "_Matrix":
        """Build a matrix of log-scaled counts of ``features``, or of all observed features by default."""
        words = TokenizedTexts(texts)
        token_indices, extracted = _extract_features(words.vocabulary)
        features = extracted.unique() if features is None else features
        codes = pc.index_in(extracted, features).fill_null(-1).to_numpy()
        token_indices = token_indices[codes >= 0]
        codes = codes[codes >= 0]
        features_per_token = np.bincount(token_indices, minlength=len(words.vocabulary))
        positions = np.flatnonzero(features_per_token[words.codes])
        feature_ids = to_list_array(
            features_per_token, codes[np.argsort(token_indices)]
        ).take(words.codes[positions])
        rows = np.repeat(
            words.text_at(positions), features_per_token[words.codes[positions]]
        )
        cells, counts = np.unique(
            rows * len(features) + feature_ids.flatten().to_numpy(), return_counts=True
        )
        return cls(
            *np.divmod(cells, max(len(features), 1)),
            np.log2(1 + counts),
            len(texts),
            features,
        )

    @classmethod
    def of_examples(cls, examples: pa.Table, features: pa.Array) -> "_Matrix":
        columns = examples["features"].combine_chunks()
        values = examples["values"].combine_chunks()
        rows = pc.list_parent_indices(columns).to_numpy()
        return cls(
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            len(examples),
            features,
        )

    def as_examples(self, labels: pa.Array) -> pa.RecordBatch:
        counts = np.bincount(self.rows, minlength=self.height)
        columns = to_list_array(counts, self.columns.astype(np.int32))
        values = to_list_array(counts, self.values.astype(np.float32))
        return pa.record_batch({"label": labels, "features": columns, "values": values})

    def minus(self, other: "_Matrix") -> "_Matrix":
        width = max(len(self.features), 1)
        flat_indices = np.concatenate(
            [self.rows * width + self.columns, other.rows * width + other.columns]
        )
        cells, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return _Matrix(
            *np.divmod(cells[values != 0], width),
            values[values != 0],
            self.height,
            self.features,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * errors[self.rows], len(self.features)
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        matrix = _Matrix.of_texts(docs["text"])
        is_toxic = docs["label"].to_numpy()[matrix.rows] == 1
        counts = (
            np.bincount(matrix.columns[mask], minlength=len(matrix.features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([matrix.features, *counts], ["feature", "toxic", "clean"])


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a (sentence, counterfactual) pair per identity term in the text, swapping in a term from its group."""
    term_groups = {term: group for group in groups for term in group}
    sentences = _SENTENCE_PATTERN.findall(text.lower())
    mentions = {
        term: sent
        for sent in sentences
        for term in term_groups.keys() & _TERM_PATTERN.findall(sent)
    }
    for term, sentence in sorted(mentions.items()):
        alternatives = [other for other in term_groups[term] if other != term]
        substitution = {
            term: alternatives[zlib.crc32(sentence.encode()) % len(alternatives)]
        }
        yield sentence, _TERM_PATTERN.sub(
            lambda match: substitution.get(match[0], match[0]), sentence
        )


def _build_examples(
    features: pa.Array,
    groups: Sequence[Sequence[str]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled feature vectors for documents and unlabelled difference vectors for counterfactual pairs."""
    for docs in split_batches(batches):
        yield _Matrix.of_texts(docs["text"], features).as_examples(docs["label"])
        if pairs := [
            pair
            for text in docs["text"].to_pylist()
            for pair in generate_counterfactuals(text, groups)
        ]:
            original, counterfactual = (
                _Matrix.of_texts(pa.array(sentences), features)
                for sentences in zip(*pairs)
            )
            yield original.minus(counterfactual).as_examples(
                pa.nulls(len(pairs), pa.int32())
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression over word and stem features. Stem features end in a hyphen."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic."""
        features = pa.array(self.features, pa.string())
        weights = np.array(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts.fill_null("")})])
            logits = [
                _Matrix.of_texts(batch["text"], features).times(weights)
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits]) + bias))

        return F.arrow_udf(score_batch, "double")(text)

    def with_score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, without a shuffle.

        The score depends only on the text, so duplicate rows score the same. Null and empty texts get the lowest score.
        """
        return docs.withColumn("score", self.score(text_or_empty()))


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most ``max_rows`` labelled documents and ``max_features`` features.

    A feature must be at least ``min_lift`` times as frequent in toxic documents as in clean ones. ``sparsity`` is the
    L1 penalty and ``fairness`` the penalty on squared logit differences, both relative to one document's log loss.
    """

    max_rows: int = 40_000
    max_features: int = 2_000
    min_lift: float = 4.0
    sparsity: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS

    def _select(self, sample: DataFrame) -> pa.Array:
        """Select the features most predictive of a toxic label."""
        n_toxic, n_clean = sample.select(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        counts = sample.mapInArrow(
            _count_features, "feature string, toxic long, clean long"
        )
        counts = counts.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        lift = (
            F.col("toxic") / max(n_toxic, 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
        )
        candidates = counts.filter((F.col("toxic") > 1) & (lift >= self.min_lift))
        top_features = candidates.orderBy(
            (F.col("toxic") * F.log(lift)).desc(), "feature"
        ).limit(self.max_features)
        return pa.array([row.feature for row in top_features.collect()], pa.string())

    def _descend(
        self, examples: pa.Table, features: pa.Array
    ) -> tuple[np.ndarray, float]:
        """Minimise the loss using Adam with a decaying learning rate, keeping the weights non-negative."""
        labelled = examples.filter(pc.field("label").is_valid())
        pairs = examples.filter(pc.field("label").is_null())
        doc_matrix = _Matrix.of_examples(labelled, features)
        pair_diffs = _Matrix.of_examples(pairs, features)
        labels, doc_counts, pair_counts = (
            c.to_numpy() for c in (labelled["label"], labelled["count"], pairs["count"])
        )
        params, momentum, second_moment = np.zeros((3, len(features) + 1))
        for step in range(1, _TRAINING_STEPS + 1):
            weights, bias = params[:-1], params[-1]
            errors = doc_counts * (sigmoid(doc_matrix.times(weights) + bias) - labels)
            fairness_grad = pair_diffs.gradient(
                2 * self.fairness * pair_counts * pair_diffs.times(weights)
            )
            # Add one clean pseudo-example so the bias has a gradient even when there are no labels.
            grad = np.append(
                doc_matrix.gradient(errors) + fairness_grad + self.sparsity,
                errors.sum() + sigmoid(bias),
            )
            momentum = 0.9 * momentum + 0.1 * grad
            second_moment = 0.95 * second_moment + 0.05 * grad**2
            params -= (
                0.3
                * (1 - step / _TRAINING_STEPS)
                * momentum
                / (np.sqrt(second_moment) + 1e-9)
            )
            params[:-1] = np.maximum(params[:-1], 0)
        return params[:-1], float(params[-1])

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Other labels, null ids and other columns are ignored. Texts are deduplicated, and conflicting labels resolve
        to toxic. Without toxic examples every text gets the same low score.
        """
        labels = labels.select(
            "doc_id", F.col("toxic").cast("int").alias("label")
        ).filter(F.col("label").isin(0, 1))
        labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        docs = select_id_and_text(docs)
        sampled_labels = materialize(
            sample_by_hash(
                labels.join(docs, "doc_id", "left_semi"), self.max_rows, "doc_id"
            )
        )
        sample = docs.join(broadcast_if_small(sampled_labels), "doc_id")
        sample = materialize(sample.groupBy("text").agg(F.max("label").alias("label")))

        features = self._select(sample)
        examples = sample.mapInArrow(
            partial(_build_examples, features, self.identity_terms), _EXAMPLE_SCHEMA
        )
        distinct = (
            examples.groupBy(*examples.columns)
            .count()
            .withColumn("order", F.xxhash64(*examples.columns))
        )
        weights, bias = self._descend(distinct.toArrow().sort_by("order"), features)
        return ToxicityModel(
            tuple(features.filter(weights > 0).to_pylist()),
            tuple(weights[weights > 0]),
            bias,
        )
