"""SentencePiece encoding using a lookup table of distinct chunks, and the corresponding decoding.

A chunk is a run of whitespace markers plus the following word. As long as no piece in the vocabulary crosses a word
boundary, chunks can be tokenized independently. Each distinct chunk in the corpus is therefore tokenized once, by
the task that owns it, and documents are reassembled from the responses by position.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapeworks.llm.shards import (
    ShardedCorpus,
    get_response_indices,
    group_by_owner,
    pack,
    pack_strings,
    strings_to_buffers,
    strings_from_buffers,
    unpack,
    unpack_strings,
)
from tapeworks.llm.words import hash_strings, to_list_array, offsets
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_CROSS_WORD_PATTERN = re.compile(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}")
# Chunks are already normalised. Appending this protobuf fragment to a model overrides its normaliser with one
# that has no character map, adds no dummy prefix and preserves whitespace.
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


def _require_chunkable(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    for piece in processor.id_to_piece(list(range(len(processor)))):
        if _CROSS_WORD_PATTERN.search(piece):
            raise ValueError(
                f"the piece {piece!r} crosses white space, so words cannot be segmented on their own"
            )


def _decode(model: bytes, ids: pa.ListArray) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


@dataclass(frozen=True)
class _ChunkTableSteps:
    """Shard-side and owner-side callbacks for each step of the distributed chunk lookup."""

    model: bytes
    owners: int
    add_start: bool
    add_end: bool
    round_trip: bool

    def _chunks(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the flattened chunks, the owner of each distinct chunk, and the chunk offsets of each text."""
        normalized = SentencePieceProcessor(model_proto=self.model).normalize(
            texts.to_pylist()
        )
        lengths, data = strings_to_buffers(pa.array(normalized, pa.large_string()))
        first_byte, second_byte, third_byte = _WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(data == first_byte)
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second_byte)
            & (data[marker_offsets + 2] == third_byte)
        ]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + 3] = False
        is_boundary[offsets(lengths)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = strings_from_buffers(boundaries, data).dictionary_encode()
        owners = hash_strings(chunks.dictionary) % np.uint64(self.owners)
        return chunks, owners, np.searchsorted(boundaries, offsets(lengths))

    def request(self, docs: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        chunks, owners, _ = self._chunks(docs["text"])
        return (
            (owner, pack_strings(chunks.dictionary.take(indices)))
            for owner, indices in group_by_owner(owners)
        )

    def segment(self, requests: list[bytes]) -> Iterator[bytes]:
        processor = SentencePieceProcessor(model_proto=self.model + _NO_NORMALIZER)
        requested_chunks = [unpack_strings(request) for request in requests]
        chunks = pa.concat_arrays(requested_chunks).dictionary_encode()
        encoded_chunks = processor.encode(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoded_chunks),
            np.min_scalar_type(len(processor)),
        )
        lookup_table = to_list_array(
            np.fromiter(map(len, encoded_chunks), np.int64), ids
        )
        for start, end in itertools.pairwise(
            offsets([len(part) for part in requested_chunks])
        ):
            chunk_tokens = lookup_table.take(chunks.indices[start:end])
            yield pack(
                chunk_tokens.value_lengths().to_numpy(),
                chunk_tokens.flatten().to_numpy(),
            )

    def assemble(self, docs: pa.RecordBatch, responses: list[bytes]) -> pa.Table:
        processor = SentencePieceProcessor(model_proto=self.model)
        id_type = np.min_scalar_type(len(processor))
        parts = [
            to_list_array(*unpack(response, np.int32, id_type))
            for response in responses
        ]
        lookup_table = pa.chunked_array(
            parts, pa.list_(pa.from_numpy_dtype(id_type))
        ).combine_chunks()
        chunks, owners, doc_offsets = self._chunks(docs["text"])
        chunk_tokens = lookup_table.take(
            get_response_indices(owners)[chunks.indices.to_numpy()]
        )

        ids = chunk_tokens.flatten().to_numpy().astype(np.int32)
        counts = np.diff(chunk_tokens.offsets.to_numpy()[doc_offsets])
        if self.add_start:
            ids = np.insert(ids, offsets(counts)[:-1], processor.bos_id())
            counts = counts + 1
        if self.add_end:
            ids = np.insert(ids, offsets(counts)[1:], processor.eos_id())
            counts = counts + 1
        columns = {"doc_id": docs["doc_id"], "ids": to_list_array(counts, ids)}
        return pa.table(
            columns
            | (
                {"decoded": _decode(self.model, columns["ids"])}
                if self.round_trip
                else {}
            )
        )


def encode(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, exactly matching the SentencePiece library's output.

    ``round_trip`` adds a ``decoded`` column with the ids decoded back to text. Null or empty texts produce only the
    requested BOS/EOS ids. Duplicate rows and null document ids are preserved, and other columns are ignored. The
    model is read on the driver and serialized with the tasks. Models with pieces that cross words are rejected.
    """
    model = Path(model_path).read_bytes()
    _require_chunkable(model)
    shards = ShardedCorpus(docs, shard_bytes)
    steps = _ChunkTableSteps(model, shards.count, add_start, add_end, round_trip)
    shards.ask(steps.request, steps.segment)
    return shards.finish(
        steps.assemble,
        "doc_id long, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string, and null ids are skipped."""
    model = Path(model_path).read_bytes()

    def decode_batch(batch: pa.Array) -> pa.Array:
        return _decode(model, batch)

    return F.arrow_udf(decode_batch, "string")(ids)
