"""Corpus-wide lookups of word-level keys without shuffling one row per word.

Documents are hash-partitioned into shards, and keys are hash-partitioned across the same number of owners. Each
shard sends its distinct keys as one request row per owner, and the responses are cogrouped with the shard. This
limits skew: even a hot key making up a third of the corpus reaches its owner only once per shard. Output does not
depend on the order of the input documents, so task retries produce the same rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.rows import select_id_and_text, get_shuffle_partitions
from tapeworks.llm.words import offsets, find_runs
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A task needs about twenty times its shard's size in memory.
_MIN_SHARD_BYTES = 8 * 1024 * 1024
_MAX_SHARD_BYTES = 256 * 1024 * 1024
# Target amount of text whose keys are batched into one shuffle row: about 100 words.
_TEXT_BYTES_PER_MESSAGE = 640
_ROW_OVERHEAD_BYTES = 32
_MESSAGE_SCHEMA = "shard int, sender int, step int, payload binary"

RequestBuilder = Callable[..., Iterable[tuple[int, bytes]]]
RequestHandler = Callable[[list[bytes]], Iterable[bytes]]


def compute_shard_size(corpus_bytes: int) -> int:
    """Return the target shard size in bytes: 8 MB for corpora up to 100 GB, growing to 256 MB at 100 TB.

    Every shard writes to every owner, so the message count is quadratic in the shard count. Shard size must scale
    with the square root of the corpus size to keep messages full and their count linear in the corpus size.
    """
    return min(
        max(math.isqrt(corpus_bytes * _TEXT_BYTES_PER_MESSAGE), _MIN_SHARD_BYTES),
        _MAX_SHARD_BYTES,
    )


def pack(*arrays: np.ndarray) -> bytes:
    lengths = np.array([len(array) for array in arrays], np.uint32)
    return zstandard.compress(b"".join(array.tobytes() for array in (lengths, *arrays)))


def unpack(payload: bytes, *dtypes) -> list[np.ndarray]:
    data = zstandard.decompress(payload)
    arrays = [np.frombuffer(data, np.uint32, len(dtypes))]
    for dtype, length in zip(dtypes, arrays[0].tolist()):
        arrays.append(
            np.frombuffer(data, dtype, length, sum(array.nbytes for array in arrays))
        )
    return arrays[1:]


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of each string and their concatenated bytes."""
    strings = pa.concat_arrays([strings])
    lengths = pc.binary_length(strings).to_numpy().astype(np.uint32)
    return lengths, np.frombuffer(strings.buffers()[2], np.uint8, int(lengths.sum()))


def strings_from_buffers(byte_offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a string array by splitting UTF-8 bytes at the given offsets."""
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )


def pack_strings(strings: pa.Array) -> bytes:
    return pack(*strings_to_buffers(strings))


def unpack_strings(payload: bytes) -> pa.Array:
    lengths, data = unpack(payload, np.uint32, np.uint8)
    return strings_from_buffers(offsets(lengths), data)


def group_by_owner(owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (owner, key indices) pairs in ascending owner order."""
    order = np.argsort(owners, kind="stable")
    return (
        (int(owners[order[start]]), order[start:end])
        for start, end in find_runs(owners[order])
    )


def get_response_indices(owners: np.ndarray) -> np.ndarray:
    """Return each key's index in the concatenated responses, for requests built with ``group_by_owner``."""
    indices = np.empty(len(owners), np.int64)
    indices[np.argsort(owners, kind="stable")] = np.arange(len(owners))
    return indices


def _split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"shard": pa.int32(), "doc_ids": pa.list_(pa.int64()), "texts": pa.binary()}
    )
    for batch in batches:
        parts = (
            (shard, batch.take(indices))
            for shard, indices in group_by_owner(batch["shard"].to_numpy())
        )
        rows = [
            {
                "shard": shard,
                "doc_ids": part["doc_id"].to_pylist(),
                "texts": pack_strings(part["text"]),
            }
            for shard, part in parts
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _assemble_documents(parts: pa.Table) -> pa.RecordBatch:
    texts = pa.concat_arrays(
        [unpack_strings(payload) for payload in parts["texts"].to_pylist()]
    )
    docs = pa.record_batch(
        {"doc_id": parts["doc_ids"].combine_chunks().flatten(), "text": texts}
    )
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_payloads(messages: pa.Table, step: int) -> list[bytes]:
    return (
        messages.filter(pc.equal(messages["step"], step))
        .sort_by("sender")["payload"]
        .to_pylist()
    )


def _build_messages(
    sender: int, step: int, shard_payloads: Iterable[tuple[int, bytes]]
) -> pa.Table:
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "sender": pa.int32(),
            "step": pa.int32(),
            "payload": pa.binary(),
        }
    )
    rows = [
        {"shard": shard, "sender": sender, "step": step, "payload": payload}
        for shard, payload in shard_payloads
    ]
    return pa.Table.from_pylist(rows, schema)


def _build_requests(
    question: RequestBuilder,
    step: int,
    shard: int,
    docs: pa.RecordBatch,
    *answers: list[bytes]
) -> pa.Table:
    return _build_messages(shard, step, question(docs, *answers))


class ShardedCorpus:
    """Documents partitioned into ``count`` shards. The shuffle runs once and every step reuses its output.

    Each shard holds about ``shard_bytes``, which defaults to ``compute_shard_size`` for the corpus.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int | None = None):
        docs = select_id_and_text(docs)
        corpus_bytes = (
            docs.select(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        self.count = max(
            corpus_bytes // (shard_bytes or compute_shard_size(corpus_bytes)) + 1,
            get_shuffle_partitions(docs),
        )
        sharded_df = docs.withColumn(
            "shard", F.pmod(F.hash("doc_id", "text"), F.lit(self.count))
        )
        self._parts = self._route(
            sharded_df.mapInArrow(
                _split_by_shard, "shard int, doc_ids array<long>, texts binary"
            )
        )
        self._answers: list[DataFrame] = []

    def _route(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, "shard")

    def _apply(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        steps = range(len(self._answers))

        def process_shard(parts, messages):
            responses = (_get_payloads(messages, step) for step in steps)
            return func(
                parts["shard"][0].as_py(), _assemble_documents(parts), *responses
            )

        shards = self._parts.groupBy("shard")
        if not self._answers:
            return shards.applyInArrow(lambda parts: process_shard(parts, None), schema)
        responses_df = self._route(reduce(DataFrame.union, self._answers))
        return shards.cogroup(responses_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )

    def ask(self, question: RequestBuilder, handler: RequestHandler) -> None:
        """Add a lookup step where ``question(docs, *prior_responses)`` builds each shard's (owner, payload) requests.

        ``handler`` receives all request payloads for one owner and must return one response payload per request.
        """
        step = len(self._answers)

        def handle_requests(messages):
            responses = zip(
                messages["sender"].to_pylist(),
                handler(messages["payload"].to_pylist()),
                strict=True,
            )
            return _build_messages(messages["shard"][0].as_py(), step, responses)

        requests_df = self._route(
            self._apply(partial(_build_requests, question, step), _MESSAGE_SCHEMA)
        )
        self._answers.append(
            self._route(
                requests_df.groupBy("shard").applyInArrow(
                    handle_requests, _MESSAGE_SCHEMA
                )
            )
        )

    def finish(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func(docs, *responses)`` to each shard, passing each step's responses sorted by owner."""
        return self._apply(lambda _, *args: func(*args), schema)
