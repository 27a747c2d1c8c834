"""A minimal acyclic finite-state transducer (FST) that maps terms to their lexicographic ordinals.

The trie of the sorted terms is minimised bottom-up, by merging states of equal height that have
the same arcs (Revuz, 1992). An arc's output is the number of terms that leave its state by a
smaller symbol, so the outputs along a term's path sum to its ordinal (Lucchesi and Kowaltowski,
1993). Multiple term lists, each with its own start state, share one set of states.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_ranges,
    find_run_offsets,
)

# Construction and lookup take one iteration per byte of the longest term, however few terms remain.
MAX_TERM_LENGTH = 64

ABSENT = -1

# Label of the end-of-term arc in the trie. It sorts before every byte value.
_END = -1


@dataclass(frozen=True)
class Transducer:
    """States and arcs stored as flat arrays. Each state's arcs are contiguous and sorted by label."""

    start_states: np.ndarray
    is_final: np.ndarray
    n_arcs: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def build(cls, terms: pa.Array, list_starts: np.ndarray) -> "Transducer":
        """Build a transducer from concatenated term lists that begin at the `list_starts` offsets.

        Each list must be non-empty and in strictly ascending byte order. Its ordinals start at 0.
        """
        trie = _Trie.of(terms, list_starts)
        node_to_state, representatives = trie.merged()
        arc_counts = np.diff(trie.bounds)[representatives]
        arcs = concat_ranges(trie.bounds[representatives], arc_counts)
        is_final = trie.labels[trie.bounds[representatives]] == _END
        arcs = arcs[trie.labels[arcs] != _END]
        return cls(
            start_states=node_to_state[: len(list_starts)].copy(),
            is_final=is_final,
            n_arcs=(arc_counts - is_final).astype(np.uint16),
            labels=trie.labels[arcs].astype(np.uint8),
            targets=node_to_state[trie.targets[arcs]],
            outputs=trie.outputs[arcs],
        )

    def read(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        list_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the ordinal of each byte range of `data` in its term list, or `ABSENT`.

        All ranges advance in lockstep, one byte at a time. A lookup fails when no arc matches.
        """
        masks, first_arcs = self._arc_index
        ordinals = np.full(len(starts), ABSENT, np.int64)
        active = np.flatnonzero(ends - starts <= MAX_TERM_LENGTH)
        # Sort longest first, so the ranges that end at each step are at the tail of the arrays.
        active = active[
            np.argsort((starts - ends)[active].astype(np.int8), kind="stable")
        ]
        offsets = starts[active]
        n_longer = len(active) - np.bincount((ends - starts)[active]).cumsum()
        state = self.start_states[list_ids[active]].astype(np.int64)
        output_sums = np.zeros(len(active), np.int64)
        is_match = np.ones(len(active), bool)
        for step, n_remaining in enumerate(n_longer.tolist()):
            finished = slice(n_remaining, len(state))
            is_term = is_match[finished] & self.is_final[state[finished]]
            ordinals[active[finished]] = np.where(
                is_term, output_sums[finished], ABSENT
            )

            byte = data[offsets[:n_remaining] + step]
            mask_idx = 4 * state[:n_remaining] + (byte >> 6)
            shifted_masks = masks[mask_idx] << (~byte & 63)
            is_match[:n_remaining] &= shifted_masks.view(np.int64) < 0
            if not is_match[:n_remaining].any():
                break
            arc = first_arcs[mask_idx] + np.bitwise_count(shifted_masks) - 1
            output_sums[:n_remaining] += self.outputs[arc]
            state = self.targets[arc].astype(np.int64)
        return ordinals

    @cached_property
    def _arc_index(self) -> tuple[np.ndarray, np.ndarray]:
        """The arc label bitmask and first arc offset for each state and block of 64 byte values."""
        mask_idx = 4 * np.repeat(np.arange(len(self.n_arcs)), self.n_arcs) + (
            self.labels >> 6
        )
        masks = np.zeros(4 * len(self.n_arcs), np.uint64)
        np.bitwise_or.at(
            masks, mask_idx, np.uint64(1) << (self.labels & 63).astype(np.uint64)
        )
        return masks, sizes_to_offsets(np.bitwise_count(masks))


class _Trie(NamedTuple):
    """A trie stored in level order, roots first.

    `levels` holds the node offsets of each level, and `bounds` the arc offsets of each node. An
    end-of-term arc has the target -1.
    """

    levels: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, list_starts: np.ndarray) -> "_Trie":
        """Build a trie from terms that are sorted, so that those under each node are contiguous."""
        term_offsets, data = flat(terms)
        lengths = np.diff(term_offsets)
        data = np.append(data, np.uint8(0)).astype(np.int16)
        if lengths.max() > MAX_TERM_LENGTH:
            raise ValueError(f"a term has more than {MAX_TERM_LENGTH} bytes")
        active = np.arange(len(terms), dtype=np.int32)
        is_node_start = np.zeros(len(terms), bool)
        is_node_start[list_starts] = True
        level_sizes, arcs_by_level = [], []
        while len(active):
            depth = len(level_sizes)
            label = np.where(
                lengths[active] > depth, data[term_offsets[active] + depth], _END
            )
            is_arc_start = is_node_start | (np.diff(label, prepend=label[:1]) != 0)
            node_first_term = np.maximum.accumulate(active * is_node_start)
            level_columns = is_node_start, label, active - node_first_term
            arcs_by_level.append([column[is_arc_start] for column in level_columns])
            level_sizes.append(is_node_start.sum())
            active = active[label != _END]
            is_node_start = is_arc_start[label != _END]

        is_first_arc, labels, outputs = map(np.concatenate, zip(*arcs_by_level))
        has_target = labels != _END
        targets = np.where(
            has_target, len(list_starts) + has_target.cumsum(dtype=np.int32) - 1, -1
        )
        arc_offsets = np.append(np.flatnonzero(is_first_arc), len(labels))
        return cls(sizes_to_offsets(level_sizes), arc_offsets, labels, targets, outputs)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge nodes with identical suffix sets into states.

        Returns the state of each node and one representative node per state.
        """
        n_nodes = self.levels[-1]
        heights = np.zeros(n_nodes + 1, np.uint8)
        for start, stop in zip(self.levels[-2::-1], self.levels[:0:-1]):
            arc_offsets = self.bounds[start : stop + 1]
            child_heights = heights[self.targets[arc_offsets[0] : arc_offsets[-1]]]
            heights[start:stop] = (
                np.maximum.reduceat(child_heights, arc_offsets[:-1] - arc_offsets[0])
                + 1
            )

        by_height = np.argsort(heights[:-1], kind="stable")
        node_to_state = np.full(n_nodes + 1, -1, np.int32)
        representatives = []
        n_states = 0
        for nodes in np.split(by_height, find_run_offsets(heights[by_height])[1:-1]):
            arc_counts = self.bounds[nodes + 1] - self.bounds[nodes]
            arcs = concat_ranges(self.bounds[nodes], arc_counts)
            arc_keys = (
                node_to_state[self.targets[arcs]].astype(np.int64) * 512
                + self.labels[arcs]
            )
            signature_ids = (
                build_binary_array(sizes_to_offsets(arc_counts), arc_keys)
                .dictionary_encode()
                .indices.to_numpy()
            )
            node_to_state[nodes] = n_states + signature_ids
            representatives.append(
                nodes[np.unique(signature_ids, return_index=True)[1]]
            )
            n_states += len(representatives[-1])
        return node_to_state, np.concatenate(representatives)
