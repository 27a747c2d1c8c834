"""Normalizes texts into one stream of lowercase letters and single spaces, with word windows."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_ranges,
    find_run_offsets,
)

_SPACE = ord(" ")
_MIN_SPELLED_OUT_LENGTH = 4
_MAX_WORD_LENGTH = 32


def letter_table() -> np.ndarray:
    """Build a boolean lookup table of which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


class LetterStream(NamedTuple):
    """Normalized texts stored as a flat array of code points.

    Word i spans `codes` from ``cuts[i]`` to ``cuts[i + 1]``, including the space at either end, and
    comes from input row ``rows[i]``.
    """

    codes: np.ndarray
    cuts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_letter: np.ndarray) -> "LetterStream":
        """Build a stream from full texts, collapsing each run of non-letters into one space.

        Spelled-out words such as "w o r d" are merged, and overlong words are split into parts.
        """
        lowercased = pc.utf8_lower(texts)
        text_offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy())
        code_points = np.frombuffer(
            flat(lowercased)[1].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = np.insert(code_points, text_offsets, _SPACE)
        keep_mask = is_letter[code_points]
        boundaries = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2]
        row_indices = (
            np.searchsorted(text_offsets + np.arange(len(text_offsets)), starts) - 1
        )

        run_offsets = find_run_offsets(2 * row_indices + (lengths == 1))
        is_spelled_out = (lengths[run_offsets[:-1]] == 1) & (
            np.diff(run_offsets) >= _MIN_SPELLED_OUT_LENGTH
        )
        is_word_start = ~np.repeat(is_spelled_out, np.diff(run_offsets))
        is_word_start[run_offsets[:-1]] = True
        space_positions = np.append(starts[is_word_start] - 1, len(code_points) - 1)
        code_points[space_positions], keep_mask[space_positions] = _SPACE, True
        code_points = code_points[keep_mask]

        word_offsets = np.flatnonzero(code_points == _SPACE)
        step = _MAX_WORD_LENGTH // 4
        lengths = np.diff(word_offsets)
        n_parts = np.where(lengths > _MAX_WORD_LENGTH, lengths // step, 1)
        word_offsets = np.append(
            np.repeat(word_offsets[:-1], n_parts) + step * concat_ranges(0, n_parts),
            word_offsets[-1],
        )
        return cls(
            code_points,
            word_offsets,
            np.repeat(row_indices[is_word_start], n_parts).astype(np.int32),
        )

    @classmethod
    def joined(
        cls, parts: Sequence["LetterStream"], row_offsets: Sequence[int]
    ) -> "LetterStream":
        """Concatenate streams built from consecutive slices of texts."""
        offsets = sizes_to_offsets([len(part.codes) - 1 for part in parts])
        code_points = np.concatenate(
            [*(part.codes[:-1] for part in parts), np.uint32([_SPACE])]
        )
        word_offsets = np.concatenate(
            [*(p.cuts[:-1] + offset for p, offset in zip(parts, offsets)), offsets[-1:]]
        )
        return cls(
            code_points,
            word_offsets,
            np.concatenate([p.rows + offset for p, offset in zip(parts, row_offsets)]),
        )

    def words(self) -> pa.Array:
        """Return each word as UTF-32 bytes, including its leading space."""
        return build_binary_array(self.cuts, self.codes)

    def window(self, start: int, n_words: int) -> str:
        """Return the text of `n_words` words from index `start`, with the surrounding spaces."""
        code_points = self.codes[self.cuts[start] : self.cuts[start + n_words] + 1]
        return code_points.tobytes().decode("utf-32-le")
