import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapeworks.llm import pieces
from tapeworks.llm.queries import get_tokenizer_model_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_model_path())


def test_token_ids_and_decoded_text_match_sentencepiece(spark, sample_dir, library):
    rng = random.Random(2)
    alphabet = [*"  ▁\n\r\t\xa0;é😀漢7", "  ", "the", "ing", "<s>", "</s>"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "▁",
        "a ",
        " " * 100,
        "x" * 50_000,
        " ".join(generate_words(rng, 100_000)),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2_000)]
    texts += [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]

    encoded = pieces.encode(
        documents(spark, rows), get_tokenizer_model_path(), round_trip=True
    ).collect()
    expected_ids = [
        (doc_id, (*library.encode(text or ""), library.eos_id()))
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, token_ids, library.decode(list(token_ids)))
        for doc_id, token_ids in expected_ids
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in encoded)
        == expected
    )


def test_bos_and_eos_are_configurable_and_text_round_trips(spark, library):
    texts = ["two  words\n", "", "😀"]
    encoded_df = pieces.encode(
        documents(spark, texts),
        get_tokenizer_model_path(),
        add_start=True,
        add_end=False,
    )
    rows = sorted(
        encoded_df.withColumn(
            "text", pieces.decode(F.col("ids"), get_tokenizer_model_path())
        ).collect()
    )
    assert [(row.ids, row.text) for row in rows] == [
        (library.encode(text, add_bos=True), text) for text in texts
    ]


def test_null_or_empty_ids_decode_to_empty_string(spark):
    ids_df = spark.createDataFrame([(None,), ([],), ([None],)], "ids array<int>")
    assert [
        row[0]
        for row in ids_df.select(
            pieces.decode(F.col("ids"), get_tokenizer_model_path())
        ).collect()
    ] == ["", "", ""]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    # Append one synthetic piece to the real model's serialized protobuf.
    piece = "of▁the".encode()
    serialized_piece = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(
        Path(get_tokenizer_model_path()).read_bytes() + serialized_piece
    )
    with pytest.raises(ValueError, match="crosses white space"):
        pieces.encode(documents(spark, ["of the"]), str(tmp_path / "crossing.model"))


def test_empty_table(spark):
    assert pieces.encode(documents(spark, []), get_tokenizer_model_path()).count() == 0
