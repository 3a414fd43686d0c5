"""A CNN text classifier: embeddings, multi-width filters, max pooling and softmax (Kim 2014).

Input is split into fixed-length windows of symbols, so any batch of texts fits in one array and
working memory is bounded regardless of text length. A position may hold several symbols, whose
embeddings are summed. Symbol 0 is padding.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from longfolio.llm.batches import lengths_to_offsets, segment_positions, spans
from longfolio.llm.optimizer import Adam
from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

# Sized so that a chunk's activations fit in the CPU cache.
_POSITIONS_PER_CHUNK = 2048


@dataclass(frozen=True)
class ConvSettings:
    """Model and training hyperparameters. ``filters`` is per width; ``batch`` counts examples."""

    widths: tuple[int, ...]
    filters: int
    dimensions: int
    window: int
    steps: int
    batch: int
    rate: float = 0.01
    embedding_rate: float = 0.01
    seed: int = 42


class ConvNet:
    """A CNN initialised from ``embeddings`` (one row per symbol); other weights start random."""

    def __init__(self, embeddings: np.ndarray, n_classes: int, settings: ConvSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        self.settings = settings
        self.width = max(settings.widths)
        self.embeddings = embeddings.astype(np.float32)
        self.embeddings[0] = 0
        # All filters are zero-padded to the maximum width.
        self._used = np.arange(self.width)[:, None, None] < widths
        noise = rng.normal(size=(self.width, settings.dimensions, len(widths)))
        self.filters = (
            noise * self._used / np.sqrt(widths * settings.dimensions)
        ).astype("f4")
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, (len(widths), n_classes)).astype(np.float32)
        self.output_bias = np.zeros(n_classes, np.float32)

    def windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each text into one or more windows; return them with per-text window offsets.

        Windows overlap by ``width - 1``, so every n-gram a filter covers lies fully within one.
        """
        stride = self.settings.window
        length = self.settings.window + self.width - 1
        counts = np.maximum(1, -(-np.diff(offsets) // stride))
        starts = np.repeat(offsets[:-1], counts) + segment_positions(counts) * stride
        padded = np.pad(symbols, ((0, length), (0, 0)))
        windows = sliding_window_view(padded, (length, symbols.shape[1]))[starts, 0]
        windows[
            np.arange(length) >= (np.repeat(offsets[1:], counts) - starts)[:, None]
        ] = 0
        return windows, lengths_to_offsets(counts)

    def peaks(self, windows: np.ndarray) -> np.ndarray:
        """Return the max-pooled activation of each filter for each window."""
        size = max(1, _POSITIONS_PER_CHUNK // self.settings.window)
        chunks = (
            windows[start : start + size] for start in range(0, len(windows), size)
        )
        return np.concatenate([self._responses(chunk).max(axis=0) for chunk in chunks])

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Compute class probabilities from max-pooled activations."""
        logits = (
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam. Each example pools the windows between consecutive ``offsets``."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        dense_optimizers = [
            Adam(w)
            for w in (self.filters, self.filter_bias, self.output, self.output_bias)
        ]
        sparse_optimizer = Adam(self.embeddings)
        counts = np.diff(offsets)
        for step in range(settings.steps):
            idx = rng.integers(len(labels), size=settings.batch)
            batch = windows[spans(offsets[idx], counts[idx])]
            rows, grad_rows, dense_grads = self.gradients(
                batch, lengths_to_offsets(counts[idx]), labels[idx]
            )
            decay = min(1.0, 2 - 2 * step / settings.steps)
            sparse_optimizer.step(grad_rows, settings.embedding_rate * decay, rows)
            for optimizer, grad in zip(dense_optimizers, dense_grads):
                optimizer.step(grad, settings.rate * decay)

    def gradients(
        self, windows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return mean cross-entropy gradients as (embedding rows, row grads, dense grads)."""
        argmax_symbols = self._winning_symbols(windows, offsets)
        inputs = self.embeddings[argmax_symbols].sum(axis=3)
        pooled = np.einsum("bfwd,wdf->bf", inputs, self.filters)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        grad_logits = self.probabilities(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = np.einsum("bfwd,bf->wdf", inputs, grad_pooled) * self._used
        grad_inputs = np.einsum("wdf,bf->bfwd", self.filters, grad_pooled)
        rows, inverse = np.unique(argmax_symbols, return_inverse=True)
        grad_rows = np.zeros((len(rows), self.settings.dimensions), np.float32)
        np.add.at(
            grad_rows, inverse.reshape(argmax_symbols.shape), grad_inputs[:, :, :, None]
        )
        grad_rows[rows == 0] = 0
        dense_grads = (
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )
        return rows, grad_rows, dense_grads

    def _winning_symbols(self, windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the max-pool argmax symbols per example and filter; only these get gradients."""
        pooled = self.peaks(windows)
        best_windows = np.array(
            [a + pooled[a:b].argmax(axis=0) for a, b in zip(offsets, offsets[1:])]
        )
        unique_windows, inverse = np.unique(best_windows, return_inverse=True)
        starts = self._responses(windows[unique_windows]).argmax(axis=0)
        starts = starts[
            inverse.reshape(best_windows.shape), np.arange(best_windows.shape[1])
        ]
        return windows[
            best_windows[:, :, None], starts[:, :, None] + np.arange(self.width)
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, window, filter)."""
        embedded = self.embeddings.take(windows[:, :, 0], axis=0)
        for channel in range(1, windows.shape[2]):
            embedded += self.embeddings.take(windows[:, :, channel], axis=0)
        filters = self.filters.reshape(-1, self.filters.shape[2])
        patches = sliding_window_view(
            embedded.reshape(len(windows), -1), len(filters), axis=1
        )
        patches = patches[:, :: self.settings.dimensions].transpose(1, 0, 2)
        return (patches.reshape(-1, len(filters)) @ filters).reshape(
            *patches.shape[:2], -1
        )
