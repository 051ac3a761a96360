"""Hashed word and character n-gram frequencies and linear scores over them.

Three blocks of hashed features describe a text: character trigrams, words, and
word pairs. A word equal to the one before it makes the same pair feature
whatever the word is, so runs of a repeated word look alike. Each block holds
relative frequencies, so the length of a text does not matter by itself.
"""

import numpy as np
import pyarrow as pa

from leadscope.llm.words import NOT_SPACE, Chunk, chunks, mix, words

CHARS, WORDS, PAIRS = 2048, 1024, 1024
SIZE = CHARS + WORDS + PAIRS

_TABLES = np.random.default_rng(7).integers(0, CHARS, (3, 256), dtype=np.uint16)


def features(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) of every n-gram, one pair of arrays for each block."""
    data, ends = chunk.data, np.append(chunk.offsets[1:], len(chunk.data))
    grams = _TABLES[0][data[:-2]] ^ _TABLES[1][data[1:-1]] ^ _TABLES[2][data[2:]]
    doc = np.repeat(np.arange(chunk.size), ends - chunk.offsets)[:len(grams)]
    inside = np.ones(len(grams), bool)  # a trigram may end with the closing line feed, not beyond it
    for back in (1, 2):
        last = ends - back
        inside[last[(last >= 0) & (last < len(grams))]] = False
    found = words(chunk, NOT_SPACE)
    single = CHARS + (found.hash % np.uint64(WORDS)).astype(np.int64)
    before, after = found.hash[:-1], found.hash[1:]
    pairs = np.where(before == after, np.uint64(0), np.uint64(1) + mix(before + mix(after)) % np.uint64(PAIRS - 1))
    same = found.doc[:-1] == found.doc[1:]
    return [(doc[inside], grams[inside]), (found.doc, single),
            (found.doc[1:][same], CHARS + WORDS + pairs[same].astype(np.int64))]


def frequencies(texts: pa.Array) -> np.ndarray:
    """One row of feature frequencies for each text."""
    rows = []
    for chunk in chunks(texts):
        out = np.zeros((chunk.size, SIZE), np.float32)
        for doc, feature in features(chunk):
            np.add.at(out, (doc, feature), np.float32(1))
        for a, b in ((0, CHARS), (CHARS, CHARS + WORDS), (CHARS + WORDS, SIZE)):
            out[:, a:b] /= np.maximum(out[:, a:b].sum(1, keepdims=True), 1)
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, SIZE), np.float32)


def linear_scores(chunk: Chunk, weights: np.ndarray, bias: float) -> np.ndarray:
    """``bias`` plus the product of weights and frequencies, without building the frequencies."""
    total = np.full(chunk.size, bias)
    for doc, feature in features(chunk):
        total += np.bincount(doc, weights[feature], chunk.size) / np.maximum(np.bincount(doc, minlength=chunk.size), 1)
    return total


def scaling(x: np.ndarray) -> np.ndarray:
    """Factors that bring frequent and rare features to a like size."""
    return (1 / np.sqrt(x.mean(0) + 1e-4)).astype(np.float32)


def descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam steps with a falling rate; ``gradient(w)`` is the gradient at ``w``."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
