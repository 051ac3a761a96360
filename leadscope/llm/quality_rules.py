"""Quality rules: text statistics with fixed limits, and a learnt verdict beside them.

The verdict is a logistic regression over hashed word and character n-grams,
trained on labelled rows and calibrated on a part of them that it was not
trained on. Null and empty texts have no words and fail the length rule.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.fitting import fit_in_one_task
from leadscope.llm.frames import add_fields, label_sample
from leadscope.llm.ngrams import SIZE, descend, frequencies, linear_scores, scaling, sigmoid
from leadscope.llm.words import NOT_SPACE, chunks, covered, window_hashes, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_NOT_LINE_FEED = np.ones(256, bool)
_NOT_LINE_FEED[0x0A] = False

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 8


def _seen_before(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of their text, and which equal any other of it."""
    order = np.lexsort((values, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (values[order][1:] == values[order][:-1])
    earlier, other = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = True
    other[order[:-1][same]] = True
    return earlier, other


def text_counts(chunk) -> np.ndarray:
    """``COUNTS`` of every text, one row each."""
    found, size = words(chunk, NOT_SPACE), chunk.size
    first_bytes = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
    letters = first_bytes[found.end] - first_bytes[found.start]
    symbols = np.searchsorted(chunk.offsets, np.flatnonzero(SYMBOLS[chunk.data]), "right") - 1
    lines = words(chunk, _NOT_LINE_FEED)
    word_at = np.searchsorted(found.start, lines.start)
    full = word_at < np.searchsorted(found.start, lines.end)
    repeated, _ = _seen_before(lines.doc[full], lines.hash[full])
    at, hashes = window_hashes(found, REPEAT_WINDOW)
    _, again = _seen_before(found.doc[at], hashes)
    in_repeat = covered(at[again], REPEAT_WINDOW, len(found.doc))
    return np.stack([np.bincount(found.doc, minlength=size), np.bincount(found.doc, letters, size),
                     np.bincount(symbols, minlength=size), np.bincount(lines.doc[full][repeated], minlength=size),
                     np.bincount(found.doc[in_repeat], minlength=size)], 1).astype(np.int64)


def _fit(rows: pa.Table | None):
    """Weights, bias and calibration from the labelled sample (a constant if it has one class)."""
    y = rows["label"].to_numpy().astype(float) if rows else np.zeros(0)
    if len(set(y)) < 2:
        return np.zeros(SIZE), 4.0 if not len(y) or y[0] else -4.0, 1.0, 0.0
    x = frequencies(rows["text"].combine_chunks())
    scale = scaling(x)
    x *= scale
    own = np.arange(len(y)) % 4 != 0  # every fourth row calibrates
    balance = np.where(y == 1, 0.5 / max(1, (y[own] == 1).sum()), 0.5 / max(1, (y[own] == 0).sum())) * own

    def gradient(w):
        error = (sigmoid(x @ w[:-1].astype(np.float32) + w[-1]) - y) * balance
        return np.append(error.astype(np.float32) @ x + 1e-4 * w[:-1], error.sum())

    w = descend(gradient, SIZE + 1, 200)
    margin, target = (x @ w[:-1].astype(np.float32) + w[-1])[~own], y[~own]
    flat = np.stack([margin, np.ones_like(margin)], 1)
    slope, shift = descend(lambda c: flat.T @ (sigmoid(flat @ (c + [1, 0])) - target) / len(target) + 1e-3 * c,
                           2, 300) + [1, 0]
    return w[:-1] * scale, w[-1], slope, shift


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id",
                        text: str = "text", label: str = "quality", per_class: int = 2000):
    """Fit on about ``per_class`` labelled texts of each class among the ``usable`` ids."""
    chosen = label_sample(labels, doc_id, label, usable, per_class)
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    return fit_in_one_task(sample.select("doc_id", "text", "label"), _fit)


def judge_quality(docs: DataFrame, model, text: str = "text", min_words: int = 20, max_repeat_percent: int = 30,
                  min_probability: float = 0.5) -> DataFrame:
    """``docs`` plus the text counts, ``probability`` of good quality, ``base_failed`` and ``kept``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights, bias, slope, shift = sent.value
        counts, chance = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros(0)]
        for chunk in chunks(texts):
            counts.append(text_counts(chunk))
            chance.append(sigmoid(slope * linear_scores(chunk, weights, bias) + shift))
        return pa.StructArray.from_arrays([*np.concatenate(counts).T.copy(), pa.array(np.concatenate(chance))],
                                          [*COUNTS, "probability"])

    kind = "struct<" + "".join(f"{c}:long," for c in COUNTS) + "probability:double>"
    scored = add_fields(docs, F.arrow_udf(score, kind)(F.col(text)), [*COUNTS, "probability"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)))
