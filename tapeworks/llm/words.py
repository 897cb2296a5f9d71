"""The words of many texts at once, as NumPy arrays, for use inside tasks."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_TEXT_BYTES = 2 * 1024 * 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of about ``limit`` bytes of ``text``, to bound working memory."""
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // limit
        for start, end in find_runs(piece):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal values."""
    changes = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return itertools.pairwise([0, *changes, len(values)] if len(values) else [])


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(counts: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, itertools.repeat(seed)),
        np.uint64,
        len(encoded),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes. Each step joins two windows into one of up to twice the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        covered += step
    return hashes


class TokenizedTexts:
    """The words of some texts, end to end, as ``codes`` into their ``vocabulary``.

    Words are separated by ASCII white space. A text with fewer than ``pad_to`` words is filled up with empty ones.
    """

    def __init__(self, texts: pa.Array, pad_to: int = 0):
        split = pc.ascii_split_whitespace(texts)
        present = pc.not_equal(split.flatten(), "")
        encoded = split.flatten().filter(present).dictionary_encode()
        counts = np.bincount(
            pc.list_parent_indices(split).filter(present).to_numpy(),
            minlength=len(texts),
        )

        self.counts = np.maximum(counts, pad_to)
        self.offsets = offsets(self.counts)
        self.vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([""], encoded.dictionary.type)]
        )
        gaps = np.repeat(np.cumsum(counts), self.counts - counts)
        self.codes = np.insert(
            encoded.indices.to_numpy(), gaps, len(encoded.dictionary)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_strings(self.vocabulary, seed)[self.codes]

    def text_at(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that holds the word at each place."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def window_starts(self, width: int, stride: int = 1) -> np.ndarray:
        """The places of the windows that lie within one text, from its first word on and ``stride`` words apart."""
        counts = np.maximum((self.counts - width) // stride + 1, 0)
        firsts = offsets(counts)
        return np.arange(firsts[-1]) * stride + np.repeat(
            (self.offsets - firsts * stride)[:-1], counts
        )
