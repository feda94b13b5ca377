"""A convolutional classifier over fixed-length windows of UTF-8 bytes.

Filters of several widths are applied to the one-hot encoded bytes of a window, followed by global max
pooling, ReLU and a softmax layer. A convolution over one-hot input is a sum of table lookups, one per
tap, so the one-hot matrix is never materialized.
"""

from collections.abc import Sequence

import numpy as np

WIDTHS = (2, 3, 4)
TAPS = max(WIDTHS)
# A window covers the receptive fields of STRIDE consecutive filter positions, so adjacent windows overlap.
STRIDE = 32
WINDOW = STRIDE + TAPS - 1
PADDING = b" "

_TRAIN_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
# Sized so that a batch's activations fit in one CPU core's cache.
_INFERENCE_BATCH_SIZE = 512

# The filters (tap, byte, filter), the softmax weights (filter, class) and their biases.
Weights = tuple[np.ndarray, np.ndarray, np.ndarray]


def train(
    texts_by_class: Sequence[Sequence[bytes]],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train the network with Adam on random windows of non-empty texts, sampling classes uniformly."""
    rng = np.random.default_rng(seed)
    num_classes = len(texts_by_class)
    tap_mask = (np.arange(TAPS)[:, None] < np.repeat(WIDTHS, filters_per_width))[
        :, None, :
    ]
    num_filters = tap_mask.shape[2]
    weights = (
        (rng.normal(0, 0.1, (TAPS, 256, num_filters)) * tap_mask).astype(np.float32),
        rng.normal(0, 0.1, (num_filters, num_classes)).astype(np.float32),
        np.zeros(num_classes, np.float32),
    )
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        labels = rng.integers(num_classes, size=_TRAIN_BATCH_SIZE)
        windows = np.array(
            [_random_window(texts_by_class[label], rng) for label in labels]
        )
        filter_grads, *output_grads = compute_gradients(weights, windows, labels)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights,
            (filter_grads * tap_mask, *output_grads),
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return weights


def _random_window(texts: Sequence[bytes], rng: np.random.Generator) -> np.ndarray:
    """Sample a window starting at a word boundary. About half are truncated to mimic the last window of a text."""
    text_frac, offset_frac, length_frac = rng.random(3)
    text = PADDING + texts[int(text_frac * len(texts))]
    offset = int(offset_frac * len(text))
    start = text.rfind(PADDING, max(0, offset - STRIDE), offset + 1)
    window = text[offset if start < 0 else start :][:WINDOW]
    if (end := window.find(PADDING, 2 + int(2 * length_frac * STRIDE))) > 0:
        window = window[:end]
    return np.frombuffer(window.ljust(WINDOW, PADDING), np.uint8)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over labeled windows."""
    filters, output, bias = weights
    activations = sum(
        filters[tap].take(windows[:, tap : tap + STRIDE], axis=0) for tap in range(TAPS)
    )
    max_positions = activations.argmax(axis=1)
    features = np.maximum(activations.max(axis=1), 0)
    logit_grads = _softmax(features @ output + bias)
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)

    # Max pooling propagates the gradient only to the bytes at each filter's argmax position.
    pooled_grads = (logit_grads @ output.T * (features > 0)).ravel()
    num_filters = filters.shape[2]
    filter_grads = np.empty_like(filters)
    for tap in range(TAPS):
        input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1).astype(
            np.int64
        )
        flat_indices = input_bytes * num_filters + np.arange(num_filters)
        filter_grads[tap] = np.bincount(
            flat_indices.ravel(), pooled_grads, 256 * num_filters
        ).reshape(256, num_filters)
    return filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)


class ByteCNN:
    """A trained model optimized for inference: each pair of adjacent taps is fused into one lookup table."""

    def __init__(self, filters: np.ndarray, output: np.ndarray, bias: np.ndarray):
        self._tables = [
            (filters[tap][:, None] + filters[tap + 1]).reshape(2**16, -1)
            for tap in range(0, TAPS, 2)
        ]
        self._output = output.astype(np.float64)
        self._bias = bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of `WINDOW` bytes."""
        logits = np.empty((len(windows), len(self._bias)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            logits[batch] = self._features(windows[batch]) @ self._output + self._bias
        return _softmax(logits)

    def _features(self, windows: np.ndarray) -> np.ndarray:
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        first_table, *other_tables = self._tables
        max_activations = np.zeros((len(windows), first_table.shape[1]), np.float32)
        for position in range(STRIDE):
            activations = first_table.take(byte_pairs[position], axis=0)
            for index, table in enumerate(other_tables, 1):
                activations += table.take(byte_pairs[position + 2 * index], axis=0)
            np.maximum(max_activations, activations, out=max_activations)
        return max_activations


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
