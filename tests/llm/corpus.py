"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve 😀 𝒳\N{NO-BREAK SPACE}two three",
    " lead and trail ",
    "a\x00b",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row key hash rank head page shard cell luck kept size label digest place tokens probability".split()


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create documents from (doc_id, text) pairs or plain texts, with extra columns to expose name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za an el".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        "".join(syllables[word_id // 18**position % 18] for position in range(3))
        for word_id in word_ids
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
