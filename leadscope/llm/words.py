"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Every word class used here is a set of ASCII bytes plus all bytes above 0x7F,
so words can be found on bytes without decoding. A text is never cut: a chunk
holds whole texts, at least one, up to about ``CHUNK_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

SPACES = [0x20, *range(0x09, 0x0E)]
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[SPACES] = False

#: Digits, small ASCII letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Byte to byte, with A-Z made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C13)


class Words(NamedTuple):
    """Words in text order: the text each belongs to, its byte range, its hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Chunk(NamedTuple):
    """Whole texts joined by line feeds; ``offsets[i]`` is where text ``i`` starts."""

    size: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Split an Arrow string array into chunks of whole texts; null counts as empty."""
    held, size = [], 0
    for value in texts.cast(pa.large_binary()):
        text = value.as_py() or b""
        if held and size + len(text) > CHUNK_BYTES:
            yield _chunk(held)
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield _chunk(held)


def _chunk(texts: list[bytes]) -> Chunk:
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return Chunk(len(texts), np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), np.cumsum(lengths) - lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def words(chunk: Chunk, of_word: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``of_word``."""
    inside = of_word[chunk.data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    hashes = mix(np.add.reduceat(_RANDOM[chunk.data[inside]] * powers[place], first))
    return Words(np.searchsorted(chunk.offsets, start, "right") - 1, start, end, hashes)


def window_hashes(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``length`` words of one text begins, and its hash."""
    n = len(found.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(length))
    for i in range(length):
        total *= _STEP
        total += found.hash[i:i + n]
    at = np.flatnonzero(found.doc[:n] == found.doc[length - 1:])
    return at, mix(total[at])


def per_doc(doc: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of ``weights``, of the entries of each text."""
    return np.bincount(doc, weights, size)


def covered(at: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in any of the windows that begin at ``at``."""
    opened = np.bincount(at, minlength=n_words + 1) - np.bincount(at + length, minlength=n_words + 1)
    return np.cumsum(opened)[:n_words] > 0
