"""Run the corpus operators with production settings on a directory of ``documents``, ``labels`` and ``pages``.

Long outputs are returned as hashes to make runs easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import (
    exact_dedup,
    html_text,
    near_dedup,
    pieces,
    secret_scan,
    substring_dedup,
)
from tapeworks.llm.mixing import Marginal, Mixture, vocabulary_topic
from tapeworks.llm.personal.candidates import STRICT_PATTERNS
from tapeworks.llm.personal.detector import Detector
from tapeworks.llm.personal.examples import annotated_examples
from tapeworks.llm.rows import select_id_and_text, text_or_empty
from tapeworks.llm.toxicity import ToxicityModel, TrainingConfig
from tapeworks.sources.files import repartition_single_file

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    return repartition_single_file(spark.read.parquet(path), path)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return TrainingConfig().fit(read_table(spark, data_dir, "documents"), train_labels)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture that keeps half the tokens, with square-root source weights, 50% English and uniform topics."""
    marginals = {
        "source": Marginal(F.col("source"), exponent=0.5),
        "lang": Marginal(F.col("lang"), {"en": 0.5}, exponent=0.5),
        "topic": Marginal(vocabulary_topic(text_or_empty()), exponent=0.0),
    }
    return Mixture.fit(docs, marginals, keep_share=0.5)


def get_tokenizer_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 32k SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def _build_span_report(
    scanned_df: DataFrame, spans_col: str, pattern_spans: Column, kinds: list[str]
) -> DataFrame:
    """Return per-kind counts and a hash of the pattern-matched spans, plus all spans serialized as a string."""

    def serialize_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned_df.withColumn("base", pattern_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page, removing boilerplate."""
    articles = html_text.extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_dedup.similarity_join(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that repeat in the corpus, returning word counts and a hash of the remaining text."""
    cleaned_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its EOS-terminated SentencePiece ids and decoded text."""
    encoded_df = pieces.encode(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_model_path(),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the training mixture and whether it was sampled."""
    docs = read_table(spark, data_dir, "documents")
    return build_training_mixture(docs).decisions(docs)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking keys in each document."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    scanned_df = secret_scan.SecretScanner.train(
        secret_scan.build_labelled_samples(docs)
    ).scan(docs)
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.MODEL_KIND
    )
    return _build_span_report(
        scanned_df, "secrets", pattern_spans, list(secret_scan.PATTERNS)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored_df = train_toxicity_model(spark, data_dir).with_score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    scanned_df = Detector.train(annotated_examples(docs)).scan(docs)
    return _build_span_report(
        scanned_df,
        "personal",
        F.filter("personal", lambda span: span["certain"]),
        list(STRICT_PATTERNS),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
