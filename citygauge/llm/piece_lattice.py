"""SentencePiece segmentation lattice with Viterbi and n-best search.

A forward Viterbi pass computes the best prefix score at each node. A backward A* search then uses
those scores as an exact heuristic, so it enumerates complete paths from best to worst with no
wasted expansions (Nagata, 1994; Kudo, "Subword regularization", 2018).
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count

import numpy as np
from sentencepiece import SentencePieceProcessor

from citygauge.llm.batches import sizes_to_offsets
from citygauge.llm.tokens import TOKEN_ID_DTYPE

SPACE_MARK = "\u2581"

# Scores are integers in millionths of a nat, so that sums and ties are exact.
SCORE_UNIT = 1e-6

# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR = b"\xff"
_NO_PIECE = -1
_UNREACHABLE_SCORE = -(1 << 60)

# Processing is vectorized across words up to this many bytes. The few longer words are then
# finished one at a time.
_LONG_WORD_THRESHOLD = 256


class PieceVocabulary:
    """The vocabulary of a byte-fallback SentencePiece model, stored as bytes with plain spaces.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, in id order,
    so each piece's log probability is estimated from its rank using Zipf's law.
    """

    def __init__(self, model: SentencePieceProcessor):
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("the model must have byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        self.texts = [b""] * len(ids)
        for piece_id in normal_ids:
            self.texts[piece_id] = (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
        if any(b" " in text.lstrip(b" ") for text in self.texts):
            raise ValueError("the model's pieces must not span words")
        self._build_trie(normal_ids)
        for byte, piece_id in enumerate(self.byte_ids):
            self.texts[piece_id] = bytes([byte])
        self.texts[model.unk_id()] = model.decode([model.unk_id()]).encode()

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(ids) + 1, _UNREACHABLE_SCORE)
        self.scores[normal_ids] = np.round(scores / SCORE_UNIT)
        self.scores[self.byte_ids] = self.scores[normal_ids].min()

    def _build_trie(self, piece_ids: list[int]) -> None:
        """Build a trie over nibbles to keep the transition table small.

        Node 0 is the dead state and node 1 is the root.
        """
        children, terminal_nodes = {}, []
        for piece_id in piece_ids:
            node = 1
            for byte in self.texts[piece_id]:
                node = children.setdefault(16 * node + (byte >> 4), len(children) + 2)
                node = children.setdefault(16 * node + (byte & 15), len(children) + 2)
            terminal_nodes.append(node)
        self._children = np.zeros(16 * (len(children) + 2), np.int32)
        self._children[list(children)] = list(children.values())
        self._piece_at = np.full(len(children) + 2, _NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = piece_ids

    def ending_at(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose row n - 1 holds the id of the n-byte piece ending at each byte.

        The last byte of `data` must be a separator.
        """
        rows = []
        positions = np.arange(len(data))
        nodes = np.ones(len(data), np.int32)
        while len(positions) or len(rows) < 4:
            byte = data[positions]
            nodes = self._children[
                16 * self._children[16 * nodes + (byte >> 4)] + (byte & 15)
            ]
            rows.append(np.full(len(data), _NO_PIECE, np.int32))
            rows[-1][positions] = self._piece_at[nodes]
            active = np.flatnonzero(nodes)
            positions = positions[active] + 1
            nodes = nodes[active]
        edges = np.stack(rows)

        # Use byte fallback for characters that are not in the vocabulary.
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_sizes = np.diff(char_starts, append=len(data))
        is_unknown = np.repeat(
            edges[char_sizes - 1, char_starts + char_sizes - 1] == _NO_PIECE, char_sizes
        )
        is_unknown &= data != _SEPARATOR[0]
        edges[0, is_unknown] = self.byte_ids[data[is_unknown]]
        return edges


class Lattice:
    """A segmentation lattice over concatenated words, each preceded by a separator.

    Node i is the position after byte i.
    """

    def __init__(self, vocab: PieceVocabulary, words: Sequence[bytes]):
        self._scores = vocab.scores
        self._edges = vocab.ending_at(
            np.frombuffer(_SEPARATOR.join([b"", *words, b""]), np.uint8)
        )
        sizes = np.array([len(word) for word in words], np.int64)
        self._starts = sizes_to_offsets(sizes + 1)
        self._ends = self._starts[1:] - 1

        # Run the forward pass on all words at once, one byte per step. Ties go to the longer last piece.
        self._forward, self._last_size, self._lead = np.zeros(
            (3, self._edges.shape[1]), np.int64
        )
        nodes, remaining = self._starts[:-1], sizes
        for step in range(1, min(sizes.max(initial=0), _LONG_WORD_THRESHOLD) + 1):
            nodes = nodes[remaining > 0] + 1
            remaining = remaining[remaining > 0] - 1
            piece_sizes = np.arange(min(step, len(self._edges)), 0, -1)[:, None]
            path_scores = (
                self._forward[nodes - piece_sizes]
                + self._scores[self._edges[piece_sizes - 1, nodes]]
            )
            best_idx = path_scores.argmax(axis=0), np.arange(len(nodes))
            self._forward[nodes], self._last_size[nodes] = (
                path_scores[best_idx],
                piece_sizes[best_idx[0], 0],
            )
            path_scores[best_idx] = _UNREACHABLE_SCORE
            self._lead[nodes] = self._forward[nodes] - path_scores.max(axis=0)
        for last_node, n_remaining in zip(
            nodes[remaining > 0].tolist(), remaining[remaining > 0].tolist()
        ):
            self._go_on_alone(last_node + 1, last_node + n_remaining + 1)

    def _go_on_alone(self, first_node: int, stop_node: int) -> None:
        """Finish the forward pass for a single long word, one edge at a time."""
        offsets, rows = np.nonzero(self._edges[:, first_node:stop_node].T != _NO_PIECE)
        nodes = first_node + offsets
        edges = map(
            memoryview, (nodes, rows + 1, self._scores[self._edges[rows, nodes]])
        )
        self._forward[first_node:stop_node] = _UNREACHABLE_SCORE
        forward, last_size, margin = map(
            memoryview, (self._forward, self._last_size, self._lead)
        )
        for node, size, score in zip(*edges):
            gain = forward[node - size] + score - forward[node]
            if gain >= 0:
                forward[node], last_size[node], margin[node] = (
                    forward[node] + gain,
                    size,
                    gain,
                )
            elif -gain < margin[node]:
                margin[node] = -gain

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the Viterbi piece ids of all words, the word offsets into them, and each word's
        score and margin over its second-best segmentation. Words must be non-empty."""
        on_path = np.zeros(len(self._forward), bool)
        nodes = self._ends
        for _ in range(_LONG_WORD_THRESHOLD):
            on_path[nodes] = True
            nodes = nodes - self._last_size[nodes]
            nodes = nodes[self._last_size[nodes] > 0]
        last_size = memoryview(self._last_size)
        for node in nodes.tolist():
            while last_size[node]:
                on_path[node], node = True, node - last_size[node]
        nodes = np.flatnonzero(on_path)
        offsets = np.searchsorted(nodes, self._starts)
        ids = self._edges[self._last_size[nodes] - 1, nodes].astype(TOKEN_ID_DTYPE)
        margins = np.minimum.reduceat(self._lead[nodes], offsets[:-1])
        return ids, offsets, self._forward[self._ends], margins

    def paths(
        self, first_word: int, stop_word: int, n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the `n_best` segmentations of a range of words, best first, by backward A* search.

        Each item is the score loss relative to the best segmentation, and the piece ids of each
        word. A partial path's loss is exact because the forward score is the best score of the
        remaining prefix. The heap can therefore be safely pruned to its `n_best` best entries.
        """
        offsets, sizes, ids, losses = self._incoming
        goal = int(self._starts[first_word]) - 1
        tie_breaker = count()
        heap = [(0, int(self._starts[stop_word]) - 1, next(tie_breaker), None)]
        while heap and n_best:
            if len(heap) > 16 * n_best:
                heap = sorted(heap)[:n_best]
            loss, node, _, path = heapq.heappop(heap)
            if node == goal:
                n_best -= 1
                yield loss, _split_path_by_word(path)
            elif offsets[node] == offsets[node + 1]:
                heapq.heappush(
                    heap, (loss, node - 1, next(tie_breaker), (_NO_PIECE, path))
                )
            else:
                for edge in range(offsets[node], offsets[node + 1]):
                    start = node - sizes[edge]
                    extended_path = (ids[edge], path)
                    heapq.heappush(
                        heap,
                        (loss + losses[edge], start, next(tie_breaker), extended_path),
                    )

    @cached_property
    def _incoming(self) -> tuple[memoryview, ...]:
        """Edges grouped by end node, with each edge's loss relative to the node's forward score."""
        nodes, rows = np.nonzero(self._edges.T != _NO_PIECE)
        ids = self._edges[rows, nodes]
        losses = (
            self._forward[nodes] - self._forward[nodes - rows - 1] - self._scores[ids]
        )
        offsets = np.searchsorted(nodes, np.arange(len(self._forward) + 1))
        return tuple(map(memoryview, (offsets, rows + 1, ids, losses)))


def _split_path_by_word(path: tuple | None) -> list[list[int]]:
    words = []
    while path:
        piece_id, path = path
        if piece_id == _NO_PIECE:
            words.append([])
        else:
            words[-1].append(piece_id)
    return words
