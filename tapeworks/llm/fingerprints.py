"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, KDD 2017).

A text is parsed into the phrases of its LZ78 dictionary. Texts that compress well together
share phrases, so the Jaccard similarity of the phrase sets behaves like a compression distance. A
fingerprint is a bottom-k sketch (the smallest hashes of the set), from which that similarity is estimated.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.rows import text_or_empty
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SIGNATURE_SIZE = 128
# Checksums of similar phrases are correlated; multiplying by an odd constant mixes their bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def phrases(text: str) -> set[str]:
    """Return the text's LZ78 phrases, scanning left to right and ending each phrase at the first unseen prefix."""
    seen: set[str] = set()
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def _compute_signature(text: str, size: int) -> np.ndarray:
    checksums = np.fromiter(map(zlib.crc32, map(str.encode, phrases(text))), np.uint32)
    hashes = np.sort((checksums * _HASH_MULTIPLIER).view(np.int32))
    return np.concatenate(
        [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]][: size - 1]]
    )


def fingerprint(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest distinct 32-bit hashes of a text's phrases, in ascending order."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signature(value.as_py() or "", size) for value in texts],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(compute_signatures, "array<int>")(text)


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate Jaccard similarity as the shared fraction of the union's smallest hashes. Two empty texts score 1.0."""
    union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    n_shared = F.size(F.array_intersect(union_sketch, F.array_intersect(left, right)))
    return F.when(left == right, 1.0).otherwise(n_shared / F.size(union_sketch))


def as_hex(signature: Column) -> Column:
    """Encode a fingerprint as a hex string, with eight digits per hash."""
    digits = F.transform(
        signature, lambda value: F.lpad(F.hex(value.cast("long") + 2**31), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def with_fingerprint(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text, replacing any existing column of that name.

    Null and empty texts get an empty fingerprint. Rows are processed independently, so identical texts, including
    duplicate rows, get identical fingerprints.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), size))
