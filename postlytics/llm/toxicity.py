"""Toxicity scores from character n-grams: a linear classifier over naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.text_arrays import SpanHashes, distinct

#: N-grams are hashed to this many bits.
BUCKET_BITS = 20


def ngram_buckets(texts: pa.Array | pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every run of n characters (lower case, a space before and after each text), and the first of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = " " + "  ".join(texts.to_pylist()) + " "
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(lengths)])
    counts = np.maximum(lengths - n + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(ends[-1]) + np.repeat(first[:-1] - ends[:-1], counts)
    return (SpanHashes(codes).windows(n)[starts] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), ends


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket, already multiplied by its log-count ratio, and the intercept."""

    n: int
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic; each distinct n-gram counts once, and an empty text gets the base rate."""
        buckets, first = ngram_buckets(texts, self.n)
        used = self.weights[buckets] != 0
        kept = np.concatenate([[0], np.cumsum(used)])[first]
        buckets, first = distinct(buckets[used], kept)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + self.intercept, -30, 30)))


def fit(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, n: int = 4, steps: int = 60,
        least_documents: int = 5, penalty: float = 3.0, least_ratio: float = 2.0) -> ToxicityModel:
    """Fits the classifier by gradient steps on the log loss.

    Feature values are the log ratios of smoothed n-gram document counts of the two classes, so that n-grams
    typical of a class start out important. N-grams seen in fewer than `least_documents` texts, or whose ratio
    is nearer to zero than `least_ratio`, are left out. `penalty` weighs squared weights against the summed loss.
    """
    size, labels = 1 << BUCKET_BITS, np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(n, np.zeros(size, np.float32), float(np.log(rate / (1 - rate))))
    parts = []
    for low in range(0, len(texts), 256):
        buckets, first = distinct(*ngram_buckets(texts.slice(low, 256), n))
        parts.append((buckets.astype(np.int32), np.diff(first)))
    buckets = np.concatenate([p[0] for p in parts])
    owner = np.repeat(np.arange(len(labels), dtype=np.int32), np.concatenate([p[1] for p in parts]))
    seen = np.bincount(buckets, minlength=size)
    positive = np.bincount(buckets[labels[owner] > 0], minlength=size)
    ratio = np.log(((positive + 1) / (positive + 1).sum()) / ((seen - positive + 1) / (seen - positive + 1).sum()))
    ratio[(seen < least_documents) | (np.abs(ratio) < least_ratio)] = 0
    used = ratio[buckets] != 0
    buckets, owner = buckets[used], owner[used]
    values = ratio[buckets].astype(np.float32)
    rate = labels.mean()
    intercept, weights = float(np.log(rate / (1 - rate))), np.zeros(size)
    first_moment, second_moment, bias_moment = np.zeros(size), np.zeros(size), 0.0
    for step in range(1, steps + 1):
        margin = np.bincount(owner, weights=values * weights[buckets], minlength=len(labels)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(buckets, weights=values * error[owner], minlength=size) / len(labels) + penalty / len(labels) * weights
        first_moment = 0.9 * first_moment + 0.1 * slope
        second_moment = 0.99 * second_moment + 0.01 * slope ** 2
        rate_now = 0.02 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        weights -= rate_now * first_moment / (np.sqrt(second_moment) + 1e-7)
        bias_moment = 0.9 * bias_moment + 0.1 * error.mean()
        intercept -= 0.5 * bias_moment
    return ToxicityModel(n, (weights * ratio).astype(np.float32), intercept)
