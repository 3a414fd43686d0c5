"""A gated recurrent network (Cho et al. 2014) with a class-factored softmax (Goodman 2001).

Sequences are batched into parallel lanes and processed one window of time steps at a time, with the
hidden state carried across windows. Symbol 0 marks the end of a document: it resets the state and
is the next document's first input. The lane (batch) axis is last, so each gate is contiguous.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from longfolio.llm.batches import lengths_to_offsets, segment_sums, spans
from longfolio.llm.optimizer import Adam
from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

END_SYMBOL = 0

_SCORING_BATCH_SIZE = 512
_CACHED_VALUES = 2**15


@dataclass(frozen=True)
class GruSettings:
    """Hyperparameters: hidden and embedding size, time steps per window and training batch size."""

    hidden: int = 16
    window: int = 16
    lanes: int = 256
    seed: int = 42


class Gru:
    """A GRU in which class ``c`` covers symbols ``class_bounds[c]`` up to ``class_bounds[c + 1]``.

    All parameters are stored in the flat ``weights`` array so that model replicas can be averaged.
    """

    def __init__(
        self, class_bounds: np.ndarray, counts: np.ndarray, settings: GruSettings
    ):
        """Initialise near the unigram model of the symbol ``counts``, which must be positive."""
        dim = settings.hidden
        n_symbols = len(counts)
        n_classes = len(class_bounds) - 1
        self.settings = settings
        self._class_bounds = class_bounds
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        gate_shapes = (3 * dim, dim), (3 * dim, 1), (3 * dim, dim)
        self._shapes = [
            (n_symbols, dim),
            *gate_shapes,
            (n_classes, dim + 1),
            (n_symbols, dim + 1),
        ]
        n_params = sum(map(math.prod, self._shapes))
        self.weights = (
            np.random.default_rng(settings.seed).normal(0, 0.1, n_params).astype("f4")
        )
        _, _, gate_bias, _, w_class, w_symbol = self._parts(self.weights)
        # Spread the update gate biases so that units start with a range of memory timescales.
        gate_bias[dim : 2 * dim, 0] = np.linspace(-1, 3, dim)
        class_counts = segment_sums(counts, class_bounds)
        w_class[:, -1] = np.log(class_counts / counts.sum())
        w_symbol[:, -1] = np.log(counts / class_counts[self._class_of])

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability. Documents must end in ``END_SYMBOL``."""
        lengths = np.diff(offsets)
        n_lanes = int(np.clip(len(symbols) // lengths.max(), 1, _SCORING_BATCH_SIZE))
        positions, n_steps = _assign_to_lanes(lengths, n_lanes)
        packed = np.zeros(n_lanes * n_steps, symbols.dtype)
        packed[positions] = symbols
        log_probs = np.zeros((n_lanes, n_steps), np.float32)
        state = np.zeros((self.settings.hidden, n_lanes), self.weights.dtype)
        # A very long document reduces the lane count; use longer windows to keep the arrays large.
        window_size = self.settings.window * (_SCORING_BATCH_SIZE // n_lanes)
        for window, inputs, targets in _iter_windows(
            packed.reshape(n_lanes, n_steps), window_size
        ):
            states, _ = self._recur(inputs, state)
            output = self._output(states, targets)
            log_probs[:, window] = output.log_probabilities().reshape(targets.shape).T
            state = states[-1, :, :-1].T.copy()
        return np.add.reduceat(
            log_probs.ravel()[positions], offsets[:-1], dtype=np.float64
        )

    def learn(
        self, symbols: np.ndarray, optimizer: Adam, learning_rate: float, n_lanes: int
    ) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated documents."""
        n_lanes = int(np.clip(len(symbols) // (4 * self.settings.window), 1, n_lanes))
        state = np.zeros((self.settings.hidden, n_lanes), self.weights.dtype)
        packed = np.resize(symbols, (n_lanes, math.ceil(len(symbols) / n_lanes)))
        for _, inputs, targets in _iter_windows(packed, self.settings.window):
            grad, state = self.gradient(inputs, targets, state)
            optimizer.step(grad, learning_rate)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return a window's mean-loss gradient, truncated at ``state``, and the next state."""
        dim = self.settings.hidden
        grad = np.zeros_like(self.weights)
        _, w_input, _, w_hidden, _, _ = self._parts(self.weights)
        grad_embeddings, grad_w_input, grad_bias, grad_w_hidden, *output_grads = (
            self._parts(grad)
        )
        states, cache = self._recur(inputs, state)
        grad_states = self._output(states, targets).backpropagate(*output_grads)
        grad_states = grad_states.reshape(*inputs.shape, dim)
        grad_embedded = np.empty_like(grad_states)
        grad_hidden = np.zeros_like(state)
        grad_affine = 0
        grad_gates = np.empty((3 * dim, inputs.shape[1]), state.dtype)
        grad_reset, grad_update, grad_candidate = np.split(grad_gates, 3)
        for step in reversed(range(len(inputs))):
            embedded, prev_state, gates, hidden_proj, candidate, carry_mask = cache[
                step
            ]
            grad_hidden += grad_states[step].T
            grad_direct = grad_hidden * gates[dim:]
            np.multiply(
                grad_hidden - grad_direct, 1 - candidate * candidate, out=grad_candidate
            )
            np.multiply(grad_hidden, prev_state - candidate, out=grad_update)
            np.multiply(grad_candidate, hidden_proj, out=grad_reset)
            grad_gates[: 2 * dim] *= gates * (1 - gates)
            grad_affine += grad_gates @ embedded
            np.matmul(grad_gates.T, w_input, out=grad_embedded[step])
            grad_candidate *= gates[:dim]
            grad_w_hidden += grad_gates @ prev_state.T
            grad_hidden = (grad_direct + w_hidden.T @ grad_gates) * carry_mask
        grad_w_input[:], grad_bias[:] = grad_affine[:, :-1], grad_affine[:, -1:]
        flat_idx = np.arange(grad_embeddings.size).reshape(-1, dim).take(inputs, axis=0)
        np.add.at(grad_embeddings.ravel(), flat_idx.ravel(), grad_embedded.ravel())
        return grad / inputs.size, states[-1, :, :-1].T.copy()

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        offsets = list(accumulate(map(math.prod, self._shapes), initial=0))
        return [
            flat[a:b].reshape(shape)
            for a, b, shape in zip(offsets, offsets[1:], self._shapes)
        ]

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """Run the forward pass and return the hidden states and the cache for backpropagation.

        States have shape (step, lane, unit), with a trailing 1 on the last axis for the bias term.
        """
        dim = self.settings.hidden
        embeddings, w_input, bias, w_hidden, _, _ = self._parts(self.weights)
        embeddings = np.insert(embeddings, dim, 1, axis=1)
        w_input = np.hstack([w_input, bias])
        states = np.ones((*inputs.shape, dim + 1), state.dtype)
        cache = []
        for step, carry_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
            prev_state = state * carry_mask
            embedded = embeddings.take(inputs[step], axis=0)
            input_proj = w_input @ embedded.T
            hidden_proj = w_hidden @ prev_state
            gates = input_proj[: 2 * dim]
            candidate = input_proj[2 * dim :]
            gates += hidden_proj[: 2 * dim]
            _sigmoid_in_place(gates)
            candidate += gates[:dim] * hidden_proj[2 * dim :]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[dim:] * (prev_state - candidate)
            states[step, :, :-1] = state.T
            cache.append(
                (
                    embedded,
                    prev_state,
                    gates,
                    hidden_proj[2 * dim :],
                    candidate,
                    carry_mask,
                )
            )
        return states, cache

    def _output(self, states: np.ndarray, targets: np.ndarray) -> "_FactoredSoftmax":
        flat_states = states.reshape(-1, states.shape[2])
        symbols = targets.ravel()
        weights = self._parts(self.weights)[-2:]
        return _FactoredSoftmax(
            *weights, self._class_bounds, flat_states, self._class_of[symbols], symbols
        )


class _FactoredSoftmax:
    """A two-level softmax: first over classes, then over the symbols in each target's class."""

    def __init__(self, w_class, w_symbol, class_bounds, states, classes, symbols):
        inner_idx = np.flatnonzero((np.diff(class_bounds) > 1)[classes])
        self._inner = inner_idx = inner_idx[
            np.argsort(classes[inner_idx], kind="stable")
        ]
        inner_states = states.take(inner_idx, axis=0)
        inner_targets = symbols[inner_idx] - class_bounds[classes[inner_idx]]
        row_offsets = classes[inner_idx].searchsorted(np.arange(len(class_bounds)))
        self._members = []
        self._layers = [(w_class, states, classes)]
        for c in np.flatnonzero(np.diff(row_offsets)):
            members, rows = slice(*class_bounds[c : c + 2]), slice(
                *row_offsets[c : c + 2]
            )
            self._members.append(members)
            self._layers.append(
                (w_symbol[members], inner_states[rows], inner_targets[rows])
            )

        # Store all logits in one buffer so that a single call covers every layer.
        heights, widths = np.array(
            [(len(w), len(rows)) for w, rows, _ in self._layers]
        ).T
        offsets = lengths_to_offsets(heights * widths)
        self._all = np.empty(offsets[-1], states.dtype)
        self._odds = []
        for (weights, rows, _), start, end in zip(self._layers, offsets, offsets[1:]):
            logits = np.matmul(
                weights, rows.T, out=self._all[start:end].reshape(len(weights), -1)
            )
            logits -= logits.max(axis=0)
            self._odds.append(logits)
        targets = np.concatenate([classes, inner_targets])
        self._hits = spans(offsets[:-1], widths) + targets * np.repeat(widths, widths)
        self._target_logits = self._all[self._hits]
        _exp_in_place(self._all)

    def log_probabilities(self) -> np.ndarray:
        """Return log P(class) + log P(symbol | class) for each target."""
        totals = np.concatenate([exp_logits.sum(axis=0) for exp_logits in self._odds])
        log_probs, inner_log_probs = np.split(
            self._target_logits - np.log(totals), [self._odds[0].shape[1]]
        )
        log_probs[self._inner] += inner_log_probs
        return log_probs

    def backpropagate(
        self, grad_w_class: np.ndarray, grad_w_symbol: np.ndarray
    ) -> np.ndarray:
        """Fill in the weight gradients and return the state gradients. Overwrites ``_odds``."""
        for exp_logits in self._odds:
            exp_logits *= 1 / exp_logits.sum(axis=0)
        self._all[self._hits] -= 1
        weight_grads = [
            grad_w_class,
            *(grad_w_symbol[members] for members in self._members),
        ]
        state_grads = []
        for (weights, rows, _), grad_logits, grad_w in zip(
            self._layers, self._odds, weight_grads
        ):
            np.matmul(grad_logits, rows, out=grad_w)
            state_grads.append(grad_logits.T @ weights[:, :-1])
        grad_states = state_grads[0]
        grad_inner = np.concatenate([state_grads[0][:0], *state_grads[1:]])
        grad_states[self._inner] = grad_states.take(self._inner, axis=0) + grad_inner
        return grad_states


def _iter_windows(
    packed: np.ndarray, window_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split packed lanes into windows and yield each window's time slice, inputs and targets."""
    time_major = np.ascontiguousarray(np.insert(packed, 0, END_SYMBOL, axis=1).T)
    for start in range(0, packed.shape[1], window_size):
        window = slice(start, start + window_size)
        yield window, time_major[:-1][window], time_major[1:][window]


def _exp_in_place(values: np.ndarray) -> None:
    """Approximate exp(x) for x <= 0 to within 0.0001, as a Taylor series to the power of 256.

    These twelve passes are vectorised on every CPU, whereas ``np.exp`` is not on ARM.
    """
    for start in range(0, len(values), _CACHED_VALUES):
        chunk = values[start : start + _CACHED_VALUES]
        chunk *= 1 / 256
        chunk *= chunk * 0.5 + 1
        chunk += 1
        for _ in range(8):
            np.square(chunk, out=chunk)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _assign_to_lanes(lengths: np.ndarray, n_lanes: int) -> tuple[np.ndarray, int]:
    """Assign each document, longest first, to the least-loaded lane.

    Return each symbol's flat index in the packed array and the number of steps per lane.
    """
    load_heap = [(0, lane) for lane in range(n_lanes)]
    starts, lane_ids = np.zeros((2, len(lengths)), np.int64)
    for doc_idx in np.argsort(-lengths, kind="stable"):
        starts[doc_idx], lane_ids[doc_idx] = load, lane = load_heap[0]
        heapq.heapreplace(load_heap, (load + int(lengths[doc_idx]), lane))
    n_steps = max(load_heap)[0]
    return spans(lane_ids * n_steps + starts, lengths), n_steps
