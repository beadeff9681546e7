"""Document quality from raw bytes: a small convolutional network in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postlytics.llm.text_arrays import utf8

#: Bytes that one filter sees at a time.
WIDTH = 4
#: Chunks are two neighbouring blocks of this many bytes, so each overlaps the next by half.
BLOCK = 64
#: A byte counts as repeating if the four bytes from it on also stand at most this many bytes earlier.
REPEAT_REACH = 32
#: Input symbols: 256 byte values, the same for repeating bytes, and padding.
PADDING, SYMBOLS = 512, 513


def symbols(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Input symbols of whole texts, each padded to full blocks (two at least), and the first block of each text."""
    data, offsets = utf8(texts)
    lengths = np.diff(offsets)
    blocks = np.maximum(2, -(-lengths // BLOCK))
    first = np.concatenate([[0], np.cumsum(blocks)])
    out = np.full(first[-1] * BLOCK + WIDTH, PADDING, np.int16)
    places = np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], lengths)
    out[places] = data
    wide = out.astype(np.uint32) & np.uint32(0xFF)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    repeats = np.zeros(len(grams), bool)
    for lag in range(2, REPEAT_REACH + 1):
        repeats[lag:] |= grams[lag:] == grams[:-lag]
    out[:-3][repeats & (out[:-3] < 256)] += 256
    return out, first


@dataclass
class QualityModel:
    """Filter weights by byte offset, symbol and filter; the output layer's weight for each filter; its intercept."""

    filters: np.ndarray
    output: np.ndarray
    intercept: float

    def _responses(self, inputs: np.ndarray) -> np.ndarray:
        count = len(inputs) - WIDTH
        total = self.filters[0][inputs[:count]]
        for offset in range(1, WIDTH):
            total += self.filters[offset][inputs[offset:offset + count]]
        return np.maximum(total, 0, out=total)

    def _pooled(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean response of every chunk, real bytes in it, and each text's largest mean by filter."""
        sums = self._responses(inputs).reshape(-1, BLOCK, self.filters.shape[2]).sum(axis=1)
        real = (inputs[:-WIDTH] != PADDING).reshape(-1, BLOCK).sum(axis=1)
        sizes = np.maximum(real[:-1] + real[1:], BLOCK // 2)
        means = (sums[:-1] + sums[1:]) / sizes[:, None]
        means[first[1:-1] - 1] = 0  # would join the end of one text to the start of the next
        return means, sizes, np.maximum.reduceat(means, first[:-1], axis=0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is good. An empty text is all padding, and is scored as such."""
        if not len(texts):
            return np.zeros(0)
        _, _, pooled = self._pooled(*symbols(texts))
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.intercept, -30, 30).astype(np.float64)))


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, filters: int = 8, epochs: int = 12,
        batch: int = 64, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Trains filters and output layer together; only the chunk that won the pooling learns from a text."""
    draw, labels = np.random.default_rng(seed), np.asarray(labels, np.float64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(draw.normal(0, 0.1, (WIDTH, SYMBOLS, filters)).astype(np.float32),
                         np.where(np.arange(filters) % 4, -1.0, 1.0).astype(np.float32), float(np.log(share / (1 - share))))
    model.filters[:, PADDING] = 0
    if not len(labels):
        return model
    inputs = [symbols(texts.slice(low, batch)) for low in range(0, len(texts), batch)]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.filters, model.output)]
    reach, step = np.arange(2 * BLOCK), 0
    for epoch in range(epochs):
        for part in draw.permutation(len(inputs)):
            step += 1
            codes, first = inputs[part]
            truth = labels[part * batch:part * batch + len(first) - 1]
            means, sizes, pooled = model._pooled(codes, first)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.intercept, -30, 30))) - truth
            slopes = [np.zeros_like(model.filters), (error @ pooled / len(truth)).astype(np.float32)]
            owner = np.repeat(np.arange(len(truth)), np.diff(first))[:len(means)]
            for f in range(filters):
                won = np.flatnonzero(means[:, f] == pooled[owner, f])
                won = won[np.unique(owner[won], return_index=True)[1]]
                places = won[:, None] * BLOCK + reach
                active = sum(model.filters[k, codes[places + k], f] for k in range(WIDTH)) > 0
                gain = (error * model.output[f] / sizes[won] / len(truth))[:, None] * active
                for k in range(WIDTH):
                    slopes[0][k, :, f] = np.bincount(codes[places + k].ravel(), weights=gain.ravel(), minlength=SYMBOLS)
            slopes[0][:, PADDING] = 0
            for value, slope, (mean, spread) in zip((model.filters, model.output), slopes, moments):
                mean += 0.1 * (slope - mean)
                spread += 0.01 * (slope ** 2 - spread)
                value -= rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * mean / (np.sqrt(spread) + 1e-7)
            model.intercept -= rate * 5 * float(error.mean())
    return model
