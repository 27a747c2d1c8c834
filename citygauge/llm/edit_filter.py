"""Hashes of single-character word edits, and blocked Bloom filters to probe them against.

Words use a polynomial hash of their code points, so an edit's hash can be derived in constant time
and the edited string is built only if it passes the filter. Each word sets a few bits in a single
64-bit block, so a probe costs one memory access (Putze, Sanders and Singler, 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citygauge.llm.batches import (
    GOLDEN_RATIO_64,
    build_binary_array,
    sizes_to_offsets,
    flat,
    splitmix64,
    slice_by_size,
    concat_ranges,
)

# Minimum word length of each shard: one shard per length below 64, then one per power of two.
SHARD_LENGTHS = (*range(64), *(1 << power for power in range(6, 32)))

BLOCK_BITS = 64
_BITS_PER_WORD = 7
_DELETED = -1
_EDIT_BATCH_SIZE = 1 << 16
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Edits(NamedTuple):
    """Parallel arrays of each edit's position, replacement code point, and new length and hash."""

    place: np.ndarray
    letter: np.ndarray
    length: np.ndarray
    hash: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Edits":
        """Return the edits selected by a mask, index array or slice."""
        return Edits(*(column[selector] for column in self))


class CodePointBuffer:
    """Non-null words stored as one contiguous array of code points."""

    def __init__(self, words: pa.Array):
        joined = flat(words)[1].tobytes().decode()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.word_at = np.repeat(np.arange(len(words)), self.lengths)
        self._bounds = sizes_to_offsets(self.lengths)
        powers = np.cumprod(np.full(self.lengths.max(initial=0), GOLDEN_RATIO_64))
        self._powers = powers[concat_ranges(0, self.lengths)]
        self._sums = np.append(
            np.uint64(0), np.cumsum(_values(self.codes) * self._powers)
        )
        self.hashes = np.diff(self._sums[self._bounds])

    def edits(self, alphabet: np.ndarray) -> Iterator[Edits]:
        """Yield batches of edits, covering each pair at edit distance 1 in one direction only.

        Insertions are skipped because each is a deletion from the longer word. A character is only
        substituted with those before it in `alphabet`, which keeps the candidates few if the
        alphabet is sorted by descending frequency.
        """
        is_word_start = np.diff(self.word_at, prepend=-1) != 0
        # Deleting either of two identical adjacent characters gives the same word.
        positions = np.flatnonzero(
            is_word_start | (np.diff(self.codes, prepend=0) != 0)
        )
        word_idx = self.word_at[positions]
        prefix_hashes = self._sums[positions] - self._sums[self._bounds[word_idx]]
        suffix_hashes = (
            self._sums[self._bounds[word_idx + 1]] - self._sums[positions + 1]
        )
        deletion_markers = np.full(len(positions), _DELETED)
        yield Edits(
            positions,
            deletion_markers,
            self.lengths[word_idx] - 1,
            prefix_hashes + suffix_hashes * _INVERSE_BASE,
        )

        sort_order = np.argsort(alphabet)
        n_substitutions = sort_order[
            np.searchsorted(alphabet, self.codes, sorter=sort_order)
        ]
        hashes_without_char = self.hashes[self.word_at] - np.diff(self._sums)
        char_hashes = _values(alphabet)
        lengths = self.lengths[self.word_at]
        for batch in slice_by_size(n_substitutions, _EDIT_BATCH_SIZE):
            positions = np.repeat(
                np.arange(batch.start, batch.stop), n_substitutions[batch]
            )
            char_idx = concat_ranges(0, n_substitutions[batch])
            hashes = (
                hashes_without_char[positions]
                + char_hashes[char_idx] * self._powers[positions]
            )
            yield Edits(positions, alphabet[char_idx], lengths[positions], hashes)

    def spelled(self, edits: Edits) -> pa.Array:
        """Apply the edits and return the resulting words."""
        word_idx = self.word_at[edits.place]
        starts = self._bounds[word_idx]
        sizes = self.lengths[word_idx]
        codes = self.codes[concat_ranges(starts, sizes)]
        codes[sizes_to_offsets(sizes)[:-1] + edits.place - starts] = edits.letter
        joined = codes[codes != _DELETED].tobytes().decode("utf-32-le")
        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return build_binary_array(
            char_offsets[sizes_to_offsets(edits.length)], data
        ).view(pa.string())


def _values(codes: np.ndarray) -> np.ndarray:
    return splitmix64(codes.astype(np.uint64) + GOLDEN_RATIO_64)


@dataclass(frozen=True)
class Shards:
    """Offsets of the Bloom filter for each word length within one contiguous array of blocks.

    Filters are sized by character count rather than word count. Longer words have more edits, so
    they need a sparser filter to produce as few false positives as shorter words.
    """

    bounds: np.ndarray

    @classmethod
    def sized(cls, char_counts: np.ndarray, bits_per_char: float) -> "Shards":
        """Build the layout from the character count of each shard in `SHARD_LENGTHS`."""
        return cls(
            sizes_to_offsets(
                np.ceil(char_counts * bits_per_char / BLOCK_BITS).astype(np.int64)
            )
        )

    def block_of(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's block index, or -1 if the filter for its length is empty."""
        shard_ids = get_shard_ids(lengths)
        sizes = np.diff(self.bounds)[shard_ids]
        block_offsets = (splitmix64(hashes) >> 1).view(np.int64) % np.maximum(sizes, 1)
        return np.where(sizes > 0, self.bounds[shard_ids] + block_offsets, -1)

    def lengths_in(self, first_block: int, stop_block: int) -> tuple[int, int]:
        """Return the minimum and maximum word length covered by a range of blocks."""
        first_shard, last_shard = (
            np.searchsorted(self.bounds, [first_block, stop_block - 1], "right") - 1
        )
        return SHARD_LENGTHS[first_shard], SHARD_LENGTHS[last_shard + 1] - 1


def get_shard_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the shard ID for each word length."""
    return np.searchsorted(SHARD_LENGTHS, lengths, "right") - 1


def compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each word sets in its block."""
    mixed_hashes = splitmix64(hashes + GOLDEN_RATIO_64)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_WORD):
        masks |= np.uint64(1) << ((mixed_hashes >> 6 * i) & BLOCK_BITS - 1)
    return masks


@dataclass(frozen=True)
class ShardedBloomFilter:
    """A contiguous range of Bloom filter `blocks` in the `shards` layout, from `first_block` on."""

    shards: Shards
    first_block: int
    blocks: np.ndarray

    def passing(self, edits: Edits) -> Edits:
        """Return the edits that map to these blocks and pass the filter, with no false negatives."""
        block_idx = self.shards.block_of(edits.length, edits.hash) - self.first_block
        masks = compute_bit_masks(edits.hash)
        in_range = (block_idx >= 0) & (block_idx < len(self.blocks))
        return edits.only(
            in_range & (self.blocks.take(block_idx, mode="clip") & masks == masks)
        )
