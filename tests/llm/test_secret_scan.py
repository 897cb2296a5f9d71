"""All credentials in these tests are synthetic."""

import random
import re
import string

import pytest

from tapeworks.llm.secret_scan import SecretScanner, build_labelled_samples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_known_format_secrets(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def scanner(sample) -> SecretScanner:
    return SecretScanner.train(
        build_labelled_samples(sample.filter("doc_id % 2 = 0"), max_documents=200)
    )


def secrets(scanner: SecretScanner, docs_df) -> list[list[tuple]]:
    scanned_df = scanner.scan(docs_df)
    assert not uses_python_udf(scanned_df)
    return [list(map(tuple, row.secrets)) for row in scanned_df.collect()]


def test_known_formats_match_reference_regexes(spark, scanner):
    rng = random.Random(9)
    parts = [
        *'=" 😀x',
        ": ",
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token= abcdefghi",
        f"é {'ab' * 16} " * 3_000,
        "f" * 200_000,
    ]
    actual = secrets(
        scanner, documents(spark, [*texts, (None, texts[0]), (0, texts[0])])
    )
    known_format_spans = [
        [span for span in spans if span[0] != "random"] for spans in actual
    ]
    assert known_format_spans == [
        find_known_format_secrets(text or "") for text in [*texts, texts[0], texts[0]]
    ]


def test_models_distinguish_unseen_keys_from_unseen_identifiers(spark, scanner, sample):
    rng = random.Random(10)
    words = re.findall(
        "[a-z]{3,}",
        " ".join(row.text for row in sample.filter("doc_id % 2 = 1").collect()),
    )
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        for _ in range(300)
    ]
    identifiers = [
        separator.join(rng.sample(words, 4)) for separator in "_-/" for _ in range(100)
    ]
    identifiers += [
        "".join(map(str.title, rng.sample(words, 4))) for _ in range(100)
    ] + ["4111111111111111"]
    actual = secrets(
        scanner, documents(spark, [f"é {token}." for token in keys + identifiers])
    )
    assert sum(
        spans == [("random", 2, 2 + len(key))] for spans, key in zip(actual, keys)
    ) >= 0.97 * len(keys)
    assert sum(map(bool, actual[len(keys) :])) <= 0.01 * len(identifiers)


def test_only_known_format_secrets_are_found_in_sample_documents(scanner, sample):
    assert secrets(scanner, sample) == [
        find_known_format_secrets(row.text) for row in sample.collect()
    ]


def test_untrained_scanner_finds_only_known_formats(spark):
    untrained = SecretScanner.train(build_labelled_samples(documents(spark, [])))
    assert secrets(
        untrained, documents(spark, ["secret=12345678 Zq8xK2vLp9WmT4rYb7Nc"])
    ) == [[("assign", 0, 15)]]
    assert secrets(untrained, documents(spark, [])) == []
