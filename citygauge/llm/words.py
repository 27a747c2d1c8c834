"""Tokenisation of texts into words and word shingles, represented as 64-bit fingerprints.

A word is a run of characters other than ASCII whitespace, with A-Z lowercased. The collision
probability for two different words or shingles is about one in 10^18.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    GOLDEN_RATIO_64,
    build_binary_array,
    hash_byte_ranges,
    flat,
    splitmix64,
    count_values,
    slice_texts_by_bytes,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


class Runs(NamedTuple):
    """Byte ranges in a batch of ASCII-lowercased texts, with the row index of each range."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> "Runs":
        """Find the maximal runs of bytes that match `predicate`, which must not match a space."""
        text_offsets, data = flat(pc.ascii_lower(texts))
        data = np.insert(data, text_offsets, 0x20)
        is_match = predicate(data)
        edges = np.flatnonzero(is_match[1:] != is_match[:-1]) + 1
        run_offsets = (
            np.searchsorted(edges, text_offsets + np.arange(len(text_offsets)), "right")
            // 2
        )
        rows = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
        return cls(data, edges[0::2], edges[1::2], rows)

    def only(self, mask: np.ndarray) -> "Runs":
        """Return the runs selected by `mask`."""
        return Runs(self.data, self.starts[mask], self.ends[mask], self.rows[mask])

    def strings(self) -> pa.Array:
        """Return the text of each run."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        runs_and_gaps = build_binary_array(offsets, self.data)
        return runs_and_gaps.take(np.arange(0, len(runs_and_gaps), 2)).view(pa.string())


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all words in order, and each text's offsets into that array."""
    text_offsets, data = flat(pc.ascii_lower(texts))
    data = np.insert(data, text_offsets, 0x20)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    word_offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return hash_byte_ranges(data, starts, ends), word_offsets


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle fingerprints of each text.

    A non-empty text with fewer than `shingle_size` words produces a single shingle.
    """
    for chunk in slice_texts_by_bytes(texts):
        word_hashes, word_offsets = fingerprint_words(texts[chunk])
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size), 0)
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for pos in range(shingle_size):
            shingles = shingles * GOLDEN_RATIO_64 + padded[pos : pos + len(shingles)]
        shingles = splitmix64(shingles)

        n_words = np.diff(word_offsets)
        starts = word_offsets[:-1] + shingle_size * np.arange(len(n_words))
        stops = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
        for start, stop in zip(starts.tolist(), stops.tolist()):
            yield count_values(shingles[start:stop])[0]
