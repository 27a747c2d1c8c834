"""Support vector machine (SVM) for short text windows, using a gap-weighted subsequence kernel.

The kernel scores two texts by their shared subsequences, decaying the weight of a subsequence for
each character it skips (Lodhi et al., "Text classification using string kernels", 2002). This makes
it robust to inserted characters. Spaces are treated as ordinary characters. The SVM is trained in
the span of a set of landmark texts (the Nyström method: Williams and Seeger, 2001).

The kernel is normalised by text length. A margin is therefore a plain sum over a text's
subsequences, so the margins of all windows of a long text can be computed from prefix sums.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pandas as pd

from citygauge.llm.batches import (
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    find_run_offsets,
)

_TEXTS_PER_BATCH = 32
_GAP_BITS, _HASH_BITS = 3, 22

# Fixed-point unit for prefix sums. Integer sums keep a margin independent of the preceding text.
_SUM_UNIT = 2.0**-20


class SparseFeatures(NamedTuple):
    """Sparse feature vectors in coordinate (COO) format: text index, subsequence hash, weight."""

    text: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given `lengths` with at most `max_gaps` skipped characters.

    Subsequences are identified by hash, with a pairwise collision rate of about one in four million.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.6

    def occurrences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the span, gap count and hash at every start position for each subsequence pattern."""
        multipliers = (
            splitmix64(np.arange(1, max(self.lengths) + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        char_hashes = [code_points * multiplier for multiplier in multipliers]
        for length, n_gaps in product(self.lengths, range(self.max_gaps + 1)):
            span = length + n_gaps
            n_starts = max(len(code_points) - span + 1, 0)
            endpoint_hashes = (
                char_hashes[0][:n_starts] + char_hashes[length - 1][span - 1 :]
            )
            for inner_offsets in combinations(range(1, span - 1), length - 2):
                hashes = sum(
                    (
                        h[i : i + n_starts]
                        for h, i in zip(char_hashes[1:], inner_offsets)
                    ),
                    endpoint_hashes,
                )
                yield span, n_gaps, hashes >> 32 - _HASH_BITS

    def scale(self, text_lengths: np.ndarray) -> np.ndarray:
        """Return the feature normalisation factor for each text length."""
        return 0.5 / np.sqrt(text_lengths)

    def features(self, texts: Sequence[str]) -> SparseFeatures:
        """Compute the sparse feature vectors whose inner products give the kernel."""
        text_lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        remaining_chars = np.repeat(text_lengths, text_lengths) - concat_ranges(
            0, text_lengths
        )
        text_keys = np.repeat(np.arange(len(texts)), text_lengths) << _HASH_BITS

        # Pack (text, subsequence, gaps) into one key so a single sort groups by text and subsequence.
        keys = []
        for span, n_gaps, hashes in self.occurrences(code_points):
            starts = np.flatnonzero(remaining_chars >= span)
            keys.append((text_keys[starts] | hashes[starts]) << _GAP_BITS | n_gaps)
        keys = np.sort(np.concatenate(keys))
        group_starts = find_run_offsets(keys >> _GAP_BITS)[:-1]
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.add.reduceat(
            gap_weights[keys & (1 << _GAP_BITS) - 1], group_starts
        )
        text_indices, subsequences = np.divmod(
            keys[group_starts] >> _GAP_BITS, 1 << _HASH_BITS
        )
        return SparseFeatures(
            text_indices, subsequences, weights * self.scale(text_lengths)[text_indices]
        )

    def matrix(self, texts: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        landmark_features = self.features(landmarks)
        landmark_features = SparseFeatures(
            *(
                col[np.argsort(landmark_features.subsequence)]
                for col in landmark_features
            )
        )
        offsets = find_run_offsets(landmark_features.subsequence)
        index = pd.Index(landmark_features.subsequence[offsets[:-1]])
        sizes = np.append(np.diff(offsets), 0)
        matrix = np.empty((len(texts), len(landmarks)), np.float32)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch_slice = slice(start, start + _TEXTS_PER_BATCH)
            text_features = self.features(texts[batch_slice])
            groups = index.get_indexer(text_features.subsequence)
            matches = concat_ranges(offsets[groups], sizes[groups])
            flat_indices = (
                np.repeat(text_features.text * len(landmarks), sizes[groups])
                + landmark_features.text[matches]
            )
            products = (
                np.repeat(text_features.weight, sizes[groups])
                * landmark_features.weight[matches]
            )
            matrix[batch_slice].flat = np.bincount(
                flat_indices, products, matrix[batch_slice].size
            )
        return matrix


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose landmark coefficients are collapsed into one weight per subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        texts: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Train on `texts` and their +1/-1 `labels`, with squared hinge loss scaled by `sample_weights`."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = kernel.matrix(texts, landmarks) @ whitening.astype(np.float32)
        features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
        *coef, bias = _solve_svm(features, labels, sample_weights)

        landmark_features = kernel.features(landmarks)
        subsequences, inverse = np.unique(
            landmark_features.subsequence, return_inverse=True
        )
        weights = np.bincount(
            inverse,
            (whitening @ coef)[landmark_features.text] * landmark_features.weight,
        )
        return cls(kernel, subsequences, weights, float(bias))

    def margins(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the decision value of each window of `code_points`; the margin lies between -1 and 1."""
        weights_by_span_and_gaps = defaultdict(int)
        for span, n_gaps, hashes in self.kernel.occurrences(code_points):
            weights_by_span_and_gaps[span, n_gaps] += self._table.take(
                hashes, mode="wrap"
            )
        weights_by_span = defaultdict(int)
        for (span, n_gaps), weights in weights_by_span_and_gaps.items():
            weights_by_span[span] += weights * np.float32(
                self.kernel.decay**n_gaps / _SUM_UNIT
            )
        window_sums = 0
        for span, weights in weights_by_span.items():
            prefix_sums = sizes_to_offsets(weights.astype(np.int64))
            range_ends = np.maximum(stops - span + 1, starts)
            window_sums += prefix_sums.take(range_ends, mode="clip") - prefix_sums.take(
                starts, mode="clip"
            )
        return window_sums * _SUM_UNIT * self.kernel.scale(stops - starts) + self.bias

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << _HASH_BITS, np.float32)
        table[self.subsequences] = self.weights
        return table


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, 2005)."""

    def hinge_loss(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ coef.astype(features.dtype)), 0)

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + sample_weights @ hinge_loss(coef) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(50):
        is_active = hinge_loss(coef) > 0
        sqrt_weights = np.sqrt(sample_weights[is_active]).astype(features.dtype)
        weighted_features = features[is_active] * sqrt_weights[:, None]
        hessian = weighted_features.T @ weighted_features + np.eye(len(coef))
        newton_coef = np.linalg.solve(
            hessian,
            (sqrt_weights * labels[is_active]).astype(features.dtype)
            @ weighted_features,
        )
        best_coef = min(
            (coef + (newton_coef - coef) / 2**n_halvings for n_halvings in range(6)),
            key=objective,
        )
        if objective(best_coef) > objective(coef) * (1 - 1e-3):
            return min(best_coef, coef, key=objective)
        coef = best_coef
    return coef
