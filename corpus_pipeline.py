"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes (spark, docs, sf_dir). All but the last return rows of ``docs`` and preserve all input columns,
regardless of name. Null text is treated as empty, and empty input produces empty output. From the second stage on,
``doc_id`` is unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import exact_dedup, near_dedup, pieces, queries
from tapeworks.llm.rows import filter_documents_by_id, text_or_empty
from tapeworks.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score(text_or_empty())
        < queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return filter_documents_by_id(
        docs, exact_dedup.find_exact_duplicates(docs).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return filter_documents_by_id(
        docs,
        near_dedup.similarity_join(docs).filter(F.col("doc_id") == F.col("class_id")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.build_training_mixture(docs).sample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 hash of its decoded text."""
    encoded = pieces.encode(docs, queries.get_tokenizer_model_path(), round_trip=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
