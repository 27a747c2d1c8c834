"""A GRU language model over token ids, with a class-factored softmax.

The cell follows Cho et al. (2014). Token ids are ordered by descending frequency and partitioned
into classes, and a token's probability is P(class) * P(token | class) (Goodman, 2001). Frequent
tokens get small classes, so the within-class softmax is usually cheap (Mikolov et al., "Extensions
of recurrent neural network language model", 2011).

Hidden states and their gradients have shape (units, tokens), the fastest layout for matmul.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from citygauge.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
)

# End-of-document token. It is also the input from which the first word is predicted.
END = 0

_SCORING_BATCH_SIZE = 1 << 14
_SOFTMAX_BATCH_SIZE = 1024
_MIN_UPDATES = 64

# For logits up to this magnitude, the exponentials and their sums fit in float32.
_MAX_SAFE_LOGIT = 75

# Gradient views shaped like the model's parameters, or None when only scoring.
Gradients = SimpleNamespace | None


@dataclass(frozen=True)
class GruSettings:
    """Model and training hyperparameters. The vocabulary size is ``n_classes * class_size``."""

    n_classes: int = 64
    class_size: int = 64
    embedding: int = 16
    hidden: int = 16
    window: int = 24
    max_lanes: int = 512
    learning_rate: float = 0.01
    max_gradient_norm: float = 1.0

    @property
    def n_tokens(self) -> int:
        """The size of the model's vocabulary."""
        return self.n_classes * self.class_size

    @property
    def class_bounds(self) -> np.ndarray:
        """Class offsets. Class size grows with sqrt(token rank), the cheapest under Zipf's law."""
        idx = np.arange(self.n_classes + 1)
        return idx + (self.n_tokens - self.n_classes) * idx**2 // self.n_classes**2

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Parameter shapes. The cell has three parts: update gate, reset gate and candidate state.

        The last column of an output layer is its bias.
        """
        return {
            "embeddings": (self.n_tokens, self.embedding),
            "from_input": (3, self.embedding, self.hidden),
            "from_state": (3, self.hidden, self.hidden),
            "cell_bias": (3, 1, self.hidden),
            "to_class": (self.n_classes, self.hidden + 1),
            "to_member": (self.n_tokens, self.hidden + 1),
        }

    def views(self, params: np.ndarray) -> SimpleNamespace:
        """Return the named parameter arrays as views of the flat vector `params`."""
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        named_parts = zip(self.shapes.items(), parts)
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in named_parts}
        )

    def initial_vector(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution of positive `counts`."""
        params = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        weights = self.views(params)
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        for matrix in weights.from_input, weights.from_state:
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Start with a negative update gate bias so the cell retains most of its previous state.
        weights.cell_bias[0] = -1
        padded = np.pad(counts, (0, self.n_tokens - len(counts)), constant_values=1e-9)
        class_counts = np.add.reduceat(padded, self.class_bounds[:-1])
        weights.to_class[:, -1] = np.log(class_counts / padded.sum())
        weights.to_member[:, -1] = np.log(
            padded / class_counts.repeat(np.diff(self.class_bounds))
        )
        return params


class Gru:
    """A GRU language model backed by a flat parameter vector, which `learn` updates in place."""

    def __init__(self, settings: GruSettings, params: np.ndarray):
        self.settings, self.vector = settings, params
        self._weights = settings.views(params)
        self._mean, self._variance = np.zeros((2, len(params)), params.dtype)
        self._n_updates = 0
        bounds = settings.class_bounds
        self._members = [slice(*span) for span in pairwise(bounds.tolist())]
        self._class_sizes = np.diff(bounds)
        self._class_of = np.arange(settings.n_classes, dtype=np.uint16).repeat(
            self._class_sizes
        )
        self._place_in_class = concat_ranges(0, self._class_sizes)

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document. Each must end with `END`.

        Documents are batched longest first, and hidden states carry over between windows of time
        steps, so every token is conditioned on all preceding tokens in its document.
        """
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        n_active = np.searchsorted(-sizes[order], -np.arange(sizes.max()))
        state = np.zeros((self.settings.hidden, len(sizes)), self.vector.dtype)
        totals, (embeddings, w_input, w_hidden) = np.zeros(len(sizes)), self._cell()
        for window in slice_by_size(n_active, _SCORING_BATCH_SIZE):
            batch_sizes = n_active[window]
            doc_idx = order[concat_ranges(0, batch_sizes)]
            positions = bounds[doc_idx] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            embedded = embeddings.take(tokens[positions - 1], axis=0)
            states = np.ones((len(state) + 1, len(positions)), state.dtype)
            for start, stop in pairwise(sizes_to_offsets(batch_sizes).tolist()):
                state = state[:, : stop - start]
                state = _gru_cell_forward(
                    w_input @ embedded[start:stop].T, w_hidden @ state, state
                )[0]
                states[:-1, start:stop] = state
            totals += np.bincount(
                doc_idx, self._predict(states, tokens[positions])[0], len(sizes)
            )
        return totals

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch with Adam and truncated backpropagation through time.

        The concatenated documents are split into a batch of parallel sequences, the last padded by
        wrapping around to the start. Hidden states carry over between windows, but gradients don't.
        """
        window = self.settings.window
        max_batch_size = self.settings.max_lanes
        batch_size = np.clip(len(tokens) // (window * _MIN_UPDATES), 1, max_batch_size)
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs = np.resize(np.roll(tokens, 1), shape).T
        targets = np.resize(tokens, shape).T
        state = np.zeros((self.settings.hidden, batch_size), self.vector.dtype)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            _, gradient, state = self.backpropagate(
                inputs[steps], targets[steps], state
            )
            self._update(gradient)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch) window."""
        gradient, (embeddings, w_input, w_hidden) = (
            np.zeros_like(self.vector),
            self._cell(),
        )
        grads = self.settings.views(gradient)
        batch_size = inputs.shape[1]
        embedded = embeddings.take(inputs, axis=0)
        carry_mask = (inputs != END).astype(state.dtype)

        states = np.ones((len(state) + 1, *inputs.shape), state.dtype)
        cache = []
        for step in range(len(inputs)):
            prev_state = state * carry_mask[step]
            state, *activations = _gru_cell_forward(
                w_input @ embedded[step].T, w_hidden @ prev_state, prev_state
            )
            states[:-1, step] = state
            cache.append((prev_state, *activations))

        states = states.reshape(-1, inputs.size)
        log_probs, d_outputs = self._predict(states, targets.ravel(), grads)

        d_embedded = np.empty((self.settings.embedding, *inputs.shape), state.dtype)
        d_state = 0
        d_w_input = np.zeros_like(w_input)
        d_w_hidden = np.zeros_like(w_hidden)
        d_proj = np.empty((3, *state.shape), state.dtype)
        d_proj_stacked = d_proj.reshape(-1, batch_size)
        for step in reversed(range(len(inputs))):
            prev_state, gates, hidden_proj, candidate = cache[step]
            d_state = (
                d_state + d_outputs[:, step * batch_size : (step + 1) * batch_size]
            )
            d_candidate = d_state * gates[0]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            np.multiply(d_candidate_preact, gates[1], out=d_proj[2])
            np.multiply(d_proj[2], hidden_proj, out=d_proj[1])
            np.multiply(d_candidate, candidate - prev_state, out=d_proj[0])
            d_proj[:2] *= 1 - gates
            d_w_hidden += d_proj_stacked @ prev_state.T
            d_state = (
                d_state - d_candidate + w_hidden.T @ d_proj_stacked
            ) * carry_mask[step]

            # Unlike the hidden state, the input feeds the candidate without the reset gate applied.
            d_proj[2] = d_candidate_preact
            d_w_input += d_proj_stacked @ embedded[step]
            d_embedded[:, step] = w_input[:, :-1].T @ d_proj_stacked

        grads.from_state[:] = d_w_hidden.reshape(3, len(state), -1).mT
        d_w_input = d_w_input.reshape(3, len(state), -1).mT
        grads.from_input[:], grads.cell_bias[:] = d_w_input[:, :-1], d_w_input[:, -1:]
        tokens = inputs.ravel()
        for column, d_column in zip(grads.embeddings.T, d_embedded):
            np.add.at(column, tokens, d_column.ravel())
        return -log_probs.mean(), gradient / inputs.size, state

    def _cell(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embeddings with a bias column of ones, and stacked input and hidden weights."""
        weights = self._weights
        n_units = 3 * self.settings.hidden
        embeddings = np.hstack(
            [weights.embeddings, np.ones_like(weights.embeddings[:, :1])]
        )
        w_input = np.hstack([weights.from_input, weights.cell_bias]).mT.reshape(
            n_units, -1
        )
        return embeddings, w_input, weights.from_state.mT.reshape(n_units, -1)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Gradients = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities and, if `grads` is given, the state gradients.

        `grads` is filled in place. The last row of `states` must be all ones, for the biases.
        """
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states, d_sorted = np.empty((2, len(states) - 1, len(targets)), states.dtype)
        class_log_probs = self._class_softmax(states, classes, grads, d_states)
        member_log_probs = self._member_softmax(
            states.take(order, axis=1), targets[order], grads, d_sorted
        )
        return class_log_probs + member_log_probs[inverse_order], (
            d_states + d_sorted.take(inverse_order, axis=1) if grads else None
        )

    def _class_softmax(
        self,
        states: np.ndarray,
        classes: np.ndarray,
        grads: Gradients,
        d_states: np.ndarray,
    ) -> np.ndarray:
        weights, log_probs = self._weights.to_class, []
        may_overflow = _may_overflow(weights)
        for start in range(0, len(classes), _SOFTMAX_BATCH_SIZE):
            batch = slice(start, start + _SOFTMAX_BATCH_SIZE)
            logits = weights @ states[:, batch]
            if may_overflow:
                logits -= logits.max(axis=0)
            target_idx = classes[batch] * np.intp(logits.shape[1]) + np.arange(
                logits.shape[1]
            )
            target_logits = logits.take(target_idx)
            probs = np.exp(logits, out=logits)
            sum_exp = probs.sum(axis=0)
            log_probs.append(target_logits - np.log(sum_exp))
            if grads:
                probs *= 1 / sum_exp
                probs.ravel()[target_idx] -= 1
                grads.to_class += probs @ states[:, batch].T
                d_states[:, batch] = weights[:, :-1].T @ probs
        return np.concatenate(log_probs)

    def _member_softmax(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Gradients,
        d_states: np.ndarray,
    ) -> np.ndarray:
        """Return the within-class log probabilities of `targets`, which must be sorted by class.

        All logits share one flat array, so only the matrix multiplications run per class.
        """
        weights = self._weights.to_member
        classes = self._class_of[targets]
        sizes = self._class_sizes[classes]
        bounds = sizes_to_offsets(sizes)
        logits = np.empty(bounds[-1], states.dtype)
        blocks = []
        for start, stop in pairwise(find_run_offsets(classes).tolist()):
            batch = slice(start, stop)
            members = self._members[classes[start]]
            block = logits[bounds[start] : bounds[stop]].reshape(stop - start, -1)
            np.matmul(states[:, batch].T, weights[members].T, out=block)
            blocks.append((batch, members, block))

        if _may_overflow(weights):
            logits -= np.maximum.reduceat(logits, bounds[:-1]).repeat(sizes)
        target_idx = bounds[:-1] + self._place_in_class[targets]
        target_logits = logits[target_idx]
        probs = np.exp(logits, out=logits)
        sum_exp = np.add.reduceat(probs, bounds[:-1])
        if grads:
            probs /= sum_exp.repeat(sizes)
            probs[target_idx] -= 1
            for batch, members, block in blocks:
                np.matmul(block.T, states[:, batch].T, out=grads.to_member[members])
                d_states[:, batch] = np.dot(weights[members, :-1].T, block.T)
        return target_logits - np.log(sum_exp)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(
            float(np.linalg.norm(gradient)) / self.settings.max_gradient_norm, 1
        )
        self._n_updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._variance += 0.01 * (gradient * gradient + 1e-12 - self._variance)
        bias_correction = math.sqrt(1 - 0.99**self._n_updates) / (
            1 - 0.9**self._n_updates
        )
        self.vector -= (
            self.settings.learning_rate
            * bias_correction
            * self._mean
            / np.sqrt(self._variance)
        )


def _gru_cell_forward(
    input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one GRU step and return the next state and the activations the backward pass needs."""
    input_proj = input_proj.reshape(3, *state.shape)
    hidden_proj = hidden_proj.reshape(3, *state.shape)
    gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
    candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
    return state + gates[0] * (candidate - state), gates, hidden_proj[2], candidate


def _may_overflow(weights: np.ndarray) -> bool:
    """Check whether exp(logits) could overflow. States lie in [-1, 1], so `weights` bound logits."""
    return (
        np.abs(weights) @ np.ones(weights.shape[1], weights.dtype)
    ).max() > _MAX_SAFE_LOGIT
