"""Sample a corpus to target token shares using iterative proportional fitting (raking). Runs entirely in the JVM.

Tokens are aggregated per cell, a combination of dimension values such as source, language and topic. Each cell has
a sampling rate, which is scaled to meet the targets of each dimension in turn until convergence. Iteration only
touches the cell table, whose size depends on the number of categories rather than the number of documents.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.rows import WORD_PATTERN, text_or_empty
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.sources.workspace import materialize

_ITERATIONS_PER_JOB = 4
# Conflicting targets could make the rates oscillate indefinitely, so updates are damped after this many jobs.
_UNDAMPED_JOBS = 10
_CELLS_PER_TASK = 500_000
# The rate of a fully sampled cell keeps growing while its target is unreachable; this cap keeps it finite.
_MAX_RATE = 1e12


@dataclass(frozen=True, eq=False)
class Marginal:
    """Target token shares for one dimension.

    Values listed in ``shares`` get the given share. All others, including null, split the remainder in proportion to
    their token counts raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. Shares are
    normalized to sum to one over the values present in the data.
    """

    values: Column
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0


def count_tokens(text: Column) -> Column:
    """Approximate the token count without a tokenizer by counting words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def vocabulary_topic(text: Column, n_topics: int = 8) -> Column:
    """Derive a proxy topic label by hashing the MinHash of a text's long words into ``n_topics`` buckets.

    Texts with more vocabulary overlap are more likely to share a label. All texts without long words share a label.
    """
    long_words = F.regexp_extract_all(text, F.lit(r"\p{L}{8,}"), 0)
    return F.pmod(
        F.xxhash64(F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))),
        F.lit(n_topics),
    )


def _cell_key(marginals: Mapping[str, Marginal]) -> Column:
    return F.struct(
        *(
            marginal.values.cast("string").alias(dimension)
            for dimension, marginal in marginals.items()
        )
    )


def _compute_token_targets(
    cells: DataFrame, dimension: str, marginal: Marginal, budget: float
) -> DataFrame:
    """Compute the token target per ``value`` of a dimension, capping at its token count and redistributing the rest."""
    shares = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(marginal.shares.items()))
    )
    explicit_share = shares.cast("map<string, double>")[F.col("value")]
    weight = F.when(explicit_share.isNull(), F.pow("tokens", F.lit(marginal.exponent)))
    totals = cells.groupBy(F.col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    explicit_sum, weight_sum = (
        total or 0.0
        for total in totals.select(F.sum(explicit_share), F.sum(weight)).first()
    )
    share = F.coalesce(
        explicit_share, weight * max(1 - explicit_sum, 0.0) / (weight_sum or 1)
    )

    scale = 0.0
    while True:
        is_capped = F.col("tokens") <= share * scale
        capped_tokens, uncapped_share = totals.select(
            F.sum(F.when(is_capped, F.col("tokens"))), F.sum(F.when(~is_capped, share))
        ).first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_share
            if uncapped_share
            else scale
        )
        if next_scale <= scale:
            return totals.select(
                "value", F.least(share * scale, "tokens").alias("target")
            )
        scale = next_scale


def _run_raking_iteration(
    cells: DataFrame, dimensions: list[str], step_size: float
) -> DataFrame:
    """Rake the rates over each dimension, damped by ``step_size``. Previous probabilities are saved in ``before``."""
    probability = F.least("rate", F.lit(1.0))
    cells = cells.withColumn("before", probability)
    for index, dimension in enumerate(dimensions):
        expected = F.sum(F.col("tokens") * probability).over(
            Window.partitionBy(F.col("cell")[dimension])
        )
        factor = F.coalesce(F.try_divide(F.col("targets")[index], expected), F.lit(0.0))
        cells = cells.withColumn(
            "rate", F.least(F.col("rate") * factor**step_size, F.lit(_MAX_RATE))
        )
    return cells.withColumn("probability", probability)


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling probabilities. ``cells`` has one row per ``cell`` with its ``tokens`` and ``probability``."""

    marginals: Mapping[str, Marginal]
    tokens: Column
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        marginals: Mapping[str, Marginal],
        keep_share: float,
        tokens: Column | None = None,
        tolerance: float = 1e-4,
    ) -> "Mixture":
        """Fit sampling probabilities for a budget of ``keep_share`` of all tokens.

        Raking stops when an iteration changes the expected token counts by at most ``tolerance`` of the budget.
        Sampling is without replacement, so a value with fewer tokens than its target is fully sampled and the
        shortfall is redistributed. Null is treated as a regular dimension value. Null text has zero tokens, and cells
        with zero tokens are never sampled. Duplicate rows are counted separately. Empty input yields an empty mixture.
        """
        if not 0 < keep_share <= 1 or tolerance <= 0:
            raise ValueError(
                "keep_share must be above 0 and at most 1, and tolerance above 0"
            )
        tokens = count_tokens(text_or_empty()) if tokens is None else tokens
        doc_tokens = docs.select(
            _cell_key(marginals).alias("cell"), tokens.alias("tokens")
        )
        cells = materialize(
            doc_tokens.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .filter(F.col("tokens") > 0)
        )
        n_cells, total_tokens = cells.select(F.count("*"), F.sum("tokens")).first()
        budget = keep_share * (total_tokens or 0)
        n_partitions = n_cells // _CELLS_PER_TASK + 1

        raked = cells.withColumns(
            {
                "rate": F.lit(float(keep_share)),
                "targets": F.array().cast("array<double>"),
            }
        )
        for dimension, marginal in marginals.items():
            targets = _compute_token_targets(
                cells.coalesce(n_partitions), dimension, marginal, budget
            )
            raked = raked.join(
                targets, F.col("cell")[dimension].eqNullSafe(F.col("value"))
            )
            raked = raked.select(
                "cell",
                "tokens",
                "rate",
                F.array_append("targets", F.col("target")).alias("targets"),
            )
        for job in itertools.count(1):
            raked = raked.coalesce(n_partitions)
            for _ in range(_ITERATIONS_PER_JOB):
                raked = _run_raking_iteration(
                    raked, list(marginals), min(1.0, _UNDAMPED_JOBS / job)
                )
            raked = materialize(raked)
            delta = raked.select(
                F.sum(F.col("tokens") * F.abs(F.col("probability") - F.col("before")))
            ).first()[0]
            if (delta or 0) <= tolerance * budget:
                return cls(
                    marginals, tokens, raked.select("cell", "tokens", "probability")
                )

    def _draw(self, docs: DataFrame, seed: int, payload: Column) -> DataFrame:
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
        )
        rows = docs.select(
            payload.alias("row"),
            _cell_key(self.marginals).alias("cell"),
            uniform_draw.alias("luck"),
        )
        joined = rows.join(
            broadcast_if_small(self.cells.select("cell", "probability")), "cell", "left"
        )
        return joined.fillna({"probability": 0.0}).withColumn(
            "kept", F.col("luck") < F.col("probability")
        )

    def decisions(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, dimension values, ``probability`` and ``kept`` flag."""
        payload = F.struct("doc_id", self.tokens.alias("n_tokens"))
        return self._draw(docs, seed, payload).select(
            "row.*", "cell.*", "probability", "kept"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows with all input columns, even those whose names match internal columns.

        The random draw depends only on the seed and ``doc_id``, so sampling is deterministic. Rows with the same id,
        including null, get the same draw.
        """
        return self._draw(docs, seed, F.struct("*")).filter("kept").select("row.*")
