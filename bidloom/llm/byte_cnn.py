"""A small byte-level CNN with multiple kernel widths, max pooling and a softmax output."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from bidloom.llm.texts import counts_to_offsets, ranks_within_runs

KERNEL_WIDTHS = (1, 2, 3, 4)
WINDOW_BYTES = 128

# Windows overlap by the largest kernel width minus one, so each filter is applied exactly once per byte position.
_STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into padded byte windows.

    Returns the windows, the index of each window's source text, and each window's byte count excluding overlap.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    lengths = pc.binary_length(lowercased).to_numpy()
    data = np.frombuffer(
        b"".join([*lowercased.to_numpy(zero_copy_only=False), bytes(WINDOW_BYTES)]),
        np.uint8,
    )
    window_counts = -(-lengths // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = ranks_within_runs(window_counts) * _STRIDE
    windows = sliding_window_view(data, WINDOW_BYTES)[
        counts_to_offsets(lengths)[text_indices] + window_offsets
    ]
    remaining_bytes = lengths[text_indices] - window_offsets
    return (
        _pad_windows(windows, remaining_bytes),
        text_indices,
        np.minimum(remaining_bytes, _STRIDE),
    )


class ByteCnn:
    """CNN classifier over one-hot encoded bytes. ``filters[offset, byte, filter]`` holds the convolution weights."""

    def __init__(self, n_classes: int, filters_per_width: int, seed: int):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(KERNEL_WIDTHS, filters_per_width)
        self._in_reach = (np.arange(max(KERNEL_WIDTHS))[:, None] < widths)[:, None, :]
        self.filters = (
            self._noise(max(KERNEL_WIDTHS), 256, len(widths)) * self._in_reach
        )
        self.weights = self._noise(len(widths), n_classes)
        self.bias = np.zeros(n_classes, np.float32)
        self._pair_tables = None

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        steps: int,
    ) -> None:
        """Minimise cross-entropy loss with Adam, sampling windows in proportion to ``sample_weights``.

        About half of the sampled windows are randomly truncated so that the model generalises to short texts.
        """
        parameters = (self.filters, self.weights, self.bias)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        batches = self._random.choice(
            len(windows),
            (steps, _TRAINING_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        )
        for step, indices in enumerate(batches, 1):
            batch = _pad_windows(
                windows[indices],
                self._random.integers(8, 2 * WINDOW_BYTES, size=_TRAINING_BATCH_SIZE),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(batch, labels[indices])
            for param, m, v, gradient in zip(
                parameters, first_moments, second_moments, gradients, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        self._pair_tables = None

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss with respect to the filters, weights and bias.

        Because of max pooling, each filter receives a gradient only at the position of its maximum activation.
        """
        activations = sum(
            table[windows[:, offset : offset + _STRIDE]]
            for offset, table in enumerate(self.filters)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.maximum(
            np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0], 0
        )
        grad_logits = self._softmax(pooled)
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights.T * (pooled > 0)
        grad_filters = np.zeros_like(self.filters)
        for offset, table in enumerate(grad_filters):
            input_bytes = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(
                table, (input_bytes, np.arange(max_positions.shape[1])), grad_pooled
            )
        return (
            grad_filters * self._in_reach,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = np.array_split(windows, len(windows) // _INFERENCE_BATCH_SIZE + 1)
        return self._softmax(np.concatenate([self._pool(batch) for batch in batches]))

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Convolve using byte-pair lookup tables, max pooling in the same loop to keep the data in the CPU cache."""
        if self._pair_tables is None:
            pairs = zip(self.filters[0::2], self.filters[1::2], strict=True)
            self._pair_tables = [
                (first[:, None] + second).reshape(1 << 16, -1)
                for first, second in pairs
            ]
        first_pair_table, second_pair_table = self._pair_tables
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        pooled = np.zeros((len(windows), first_pair_table.shape[1]), np.float32)
        for position in range(_STRIDE):
            activation = first_pair_table.take(pairs[position], axis=0)
            activation += second_pair_table.take(pairs[position + 2], axis=0)
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum sums in a fixed order, so a text's score does not depend on its batch.
        logits = np.einsum("wf,fc->wc", pooled, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(_PAD_BYTE)
    )
