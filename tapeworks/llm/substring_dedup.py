"""Substring deduplication using fixed-size anchor blocks.

Each text is split into blocks of half a window, so every window contains a full block. The blocks are indexed and
probed with the word n-gram at every position in the corpus. A window can only be a duplicate if its block matches
at another position, so only the windows around matched blocks become candidates. Candidates are grouped by
fingerprint rather than compared pairwise, so a passage in a million documents costs a million keys. Overlapping
duplicate windows are merged into maximal spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapeworks.llm.shards import (
    ShardedCorpus,
    get_response_indices,
    group_by_owner,
    pack,
    unpack,
)
from tapeworks.llm.words import TokenizedTexts, to_list_array, find_runs, window_hashes
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"
_HALF_BITS = np.uint64(32)
_FINGERPRINT_DTYPE = np.dtype("V16")


def _unpack_flags(responses: list[bytes]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, bool), *(unpack(response, bool)[0] for response in responses)]
    )


def _deduplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprints and each input's index into them."""
    values = pa.Array.from_buffers(
        pa.binary(16), len(fingerprints), [None, pa.py_buffer(fingerprints.tobytes())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    distinct = np.empty(codes.max(initial=-1) + 1, _FINGERPRINT_DTYPE)
    distinct[codes] = fingerprints
    return distinct, codes


def _find_hits(questions: list[bytes]) -> Iterator[bytes]:
    """Flag blocks matched by at least two probes, since every block matches the probe at its own position."""
    blocks, probes = zip(
        *(unpack(request, np.uint32, np.uint32) for request in questions)
    )
    index, inverse = np.unique(np.concatenate(blocks), return_inverse=True)
    probes = np.sort(np.concatenate(probes))
    is_hit = (
        np.searchsorted(probes, index, side="right") - np.searchsorted(probes, index)
        > 1
    )
    return map(
        pack, np.split(is_hit[inverse], np.cumsum([len(part) for part in blocks[:-1]]))
    )


def _find_cross_shard_duplicates(questions: list[bytes]) -> Iterator[bytes]:
    """Flag candidate windows that occur in more than one shard."""
    windows = [unpack(request, _FINGERPRINT_DTYPE)[0] for request in questions]
    _, codes = _deduplicate_fingerprints(np.concatenate(windows))
    return map(
        pack,
        np.split(
            np.bincount(codes)[codes] > 1,
            np.cumsum([len(part) for part in windows[:-1]]),
        ),
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-shard stages of the duplicate search: probe, extend and remove."""

    window: int
    owners: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the block key at every position: the owner id followed by a 32-bit hash.

        Hash collisions are harmless, as they are filtered out when hits are extended to full windows.
        """
        return window_hashes(hashes, self.block) % np.uint64(self.owners << 32)

    def _owners(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint64)[::2] % np.uint64(self.owners)

    def _extensions(
        self, words: TokenizedTexts, hits: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, distinct fingerprints and fingerprint indices of the windows around hits."""
        hashes = words.hashes()
        anchors = words.window_starts(self.block, stride=self.block)
        _, inverse = np.unique(self._keys(hashes)[anchors], return_inverse=True)
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[
            np.maximum(
                anchors[_unpack_flags(hits)[inverse], None] - np.arange(self.block), 0
            )
        ] = True

        starts = words.window_starts(self.window)
        starts = starts[is_candidate[starts]]
        halves = [
            window_hashes(half, self.window)[starts]
            for half in (hashes, words.hashes(seed=1))
        ]
        return starts, *_deduplicate_fingerprints(
            np.stack(halves, axis=1).ravel().view(_FINGERPRINT_DTYPE)
        )

    def probe(self, docs: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
        words = TokenizedTexts(docs["text"])
        keys = self._keys(words.hashes())
        blocks = np.unique(keys[words.window_starts(self.block, stride=self.block)])
        probes = np.sort(keys[words.window_starts(self.block)])
        # Send at most two copies of each probe, which is enough for the owner to detect a duplicate.
        probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])
        for start, end in find_runs(probes >> _HALF_BITS):
            owned = blocks[
                np.searchsorted(blocks, probes[start]) : np.searchsorted(
                    blocks, probes[end - 1], "right"
                )
            ]
            yield int(probes[start] >> _HALF_BITS), pack(
                owned.astype(np.uint32), probes[start:end].astype(np.uint32)
            )

    def extend(
        self, docs: pa.RecordBatch, hits: list[bytes]
    ) -> Iterator[tuple[int, bytes]]:
        _, distinct, _ = self._extensions(TokenizedTexts(docs["text"]), hits)
        return (
            (owner, pack(distinct[indices]))
            for owner, indices in group_by_owner(self._owners(distinct))
        )

    def remove(
        self, docs: pa.RecordBatch, hits: list[bytes], duplicates: list[bytes]
    ) -> pa.Table:
        words = TokenizedTexts(docs["text"])
        starts, distinct, codes = self._extensions(words, hits)
        repeated = _unpack_flags(duplicates)[
            get_response_indices(self._owners(distinct))
        ] | (np.bincount(codes) > 1)
        starts = starts[repeated[codes]]

        rows = words.text_at(starts)
        is_span_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.window
        )
        begin = starts[is_span_start]
        end = starts[np.roll(is_span_start, -1)] + self.window
        rows = rows[is_span_start]
        lengths = np.diff(
            np.stack([begin, end], axis=1).ravel(), prepend=0, append=len(words.codes)
        )
        retained_words = words.vocabulary.take(
            words.codes[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        )
        n_removed = np.bincount(rows, end - begin, len(docs)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [begin - words.offsets[rows], end - words.offsets[rows]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": to_list_array(np.bincount(rows, minlength=len(docs)), spans),
                "text": pc.binary_join(
                    to_list_array(
                        words.counts - n_removed, retained_words.cast(pa.string())
                    ),
                    " ",
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (zero-based, end-exclusive word
    ranges) and ``text`` (the remaining words, joined by single spaces). All occurrences are removed, including the
    first, so duplicate rows are all emptied. Null texts are treated as empty, texts shorter than the window keep all
    their words, null ids are passed through, and other columns are ignored. Windows are compared by 128-bit
    fingerprint; the probability of any collision among 10**13 windows is below 10**-12.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    shards = ShardedCorpus(docs, shard_bytes)
    search = _DuplicateSearch(window, shards.count)
    shards.ask(search.probe, _find_hits)
    shards.ask(search.extend, _find_cross_shard_duplicates)
    return shards.finish(search.remove, _RESULT_SCHEMA)
