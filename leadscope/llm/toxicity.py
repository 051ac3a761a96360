"""Toxic texts, found by a support vector machine over a gapped subsequence kernel.

Two words are alike if they share letter triples in the same order, where other
letters may stand between; the wider the triple, the less it counts. So an insult
is still known when letters are inserted or an ending is added. The kernel is
evaluated against a few landmark strings (Nystrom's method), which are the word
parts that best tell toxic from clean training texts.

Labels hold for whole texts, so training picks the sentence words itself: from
each toxic text the word closest to a landmark, from clean texts their closest
words. A text is as toxic as its worst word. As the machine is linear in the
kernel features, the landmarks fold into one weight for each letter triple, and
scoring a text costs the same for any number of landmarks.

Null and empty texts have no words and get the score of a harmless word.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.fitting import fit_in_one_task
from leadscope.llm.frames import add_fields, label_sample
from leadscope.llm.ngrams import descend, sigmoid
from leadscope.llm.words import LOWER, NOT_SPACE, Chunk, chunks, words

#: Places of the second and third letter after the first, and what a letter of width costs.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.7
TRIPLES = 1 << 16
MAX_LANDMARKS = 48
SURPRISE = 18
PART_LENGTHS = range(4, 8)

_CODES = np.random.default_rng(11).integers(0, TRIPLES, (3, 256), dtype=np.uint16)
_CODES[0][[9, 10, 11, 12, 13]] = _CODES[0][32]  # any white space before a word marks its beginning


def _triples(data: np.ndarray):
    """For each gap pattern: its weight, the triples at all places, and which lie in one word."""
    one, two, three = _CODES[0][data], _CODES[1][data], _CODES[2][data]
    n, letter = len(data) - 4, NOT_SPACE[data]
    inside = [letter[1:n + 1]]
    for k in (2, 3, 4):
        inside.append(inside[-1] & letter[k:n + k])
    for a, b in GAPS:
        yield DECAY ** (b - 2), one[:n] ^ two[a:n + a] ^ three[b:n + b], inside[b - 1]


def _word_sums(chunk: Chunk, weights: np.ndarray):
    """The words of the chunk and the sum of their triples' weights."""
    found = words(chunk, NOT_SPACE)
    data = np.concatenate(([0x0A], LOWER[chunk.data], [0x0A] * 4)).astype(np.uint8)
    at = np.zeros(len(data) - 4, np.float32)
    for weight, triple, inside in _triples(data):
        at += weights[triple] * (np.float32(weight) * inside)
    total = np.concatenate(([0.0], np.cumsum(at, dtype=np.float64)))
    return found, total[found.end + 1] - total[found.start]


def _landmark(part: str) -> np.ndarray:
    """Feature weights of a landmark, scaled so that a word that holds it has the kernel value 1."""
    data = np.frombuffer((part if part[0] == " " else "\0" + part).encode() + b"\n" * 4, np.uint8)
    out = np.zeros(TRIPLES, np.float32)
    for weight, triple, inside in _triples(data):
        keep = inside if part[0] == " " else inside & (np.arange(len(inside)) > 0)
        np.add.at(out, triple[keep], np.float32(weight))
    return out / max(float(out @ out), 1e-9)


def _parts(word: str) -> set[str]:
    word = " " + word
    return {word[i:i + n] for n in PART_LENGTHS for i in range(len(word) - n + 1)}


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Word parts that occur often in toxic texts and seldom in clean ones, best first.

    Words that hold a chosen part don't count for later ones, so each insult gets
    its own landmark.
    """
    common = {w for w, n in Counter(w for text in clean for w in text).items() if n > 1 + 0.002 * len(clean)}
    uses: dict[str, set[int]] = {}  # a use is one word of one toxic text
    for use, word in enumerate(w for text in toxic for w in sorted(text - common)):
        for part in _parts(word):
            uses.setdefault(part, set()).add(use)
    least = max(3, 0.01 * len(toxic))
    uses = {p: own for p, own in uses.items() if len(own) >= least}
    in_clean = Counter(p for text in clean for w in text for p in _parts(w) if p in uses)
    ratio = len(toxic) / max(1, len(clean))
    # Keep parts whose surplus can't be chance: the log-likelihood ratio against the clean texts' rate.
    uses = {p: own for p, own in uses.items()
            if (n := len(own)) > (rate := (in_clean[p] + 1) * ratio) and n * math.log(n / rate) - n + rate > SURPRISE}
    cost = {p: 2 * in_clean[p] * ratio for p in uses}
    chosen: list[str] = []
    while len(chosen) < MAX_LANDMARKS and uses:
        best = max(uses, key=lambda p: (len(uses[p]) - cost[p], len(p), p))
        taken = uses[best]
        if len(taken) - cost[best] < least:
            break
        chosen.append(best)
        uses = {p: left for p, own in uses.items() if len(left := own - taken) - cost[p] >= least}
    return chosen


def _altered(word: str) -> list[str]:
    """The word with a sign put in at each inner place, as writers do to slip past word lists."""
    return [word[:i] + ".-*_"[i % 4] + word[i:] for i in range(2, len(word) - 1)]


def _fit(rows: pa.Table | None):
    """Weight of each letter triple, bias of a word, and the calibration of a text's worst word."""
    y = rows["label"].to_numpy() if rows else np.zeros(0)
    if len(set(y.tolist())) < 2:
        return np.zeros(TRIPLES, np.float32), 1.0, 4.0 if len(y) and y[0] else -4.0
    texts = [set((t or b"").decode().split()) for t in
             (LOWER[np.frombuffer(v.as_py() or b"", np.uint8)].tobytes()
              for v in rows["text"].combine_chunks().cast(pa.large_binary()))]
    landmarks = choose_landmarks([t for t, k in zip(texts, y) if k], [t for t, k in zip(texts, y) if not k])
    if not landmarks:
        return np.zeros(TRIPLES, np.float32), 1.0, -4.0
    phi = np.stack([_landmark(p) for p in landmarks])
    distinct = sorted(set().union(*texts))
    place = {w: i for i, w in enumerate(distinct)}

    def kernel(of: list[str]) -> np.ndarray:
        blocks = pa.array([" ".join(of[i:i + 50_000]) for i in range(0, len(of), 50_000)])
        return np.concatenate([np.stack([_word_sums(c, f)[1] for f in phi], 1) for c in chunks(blocks)])

    values, vectors = np.linalg.eigh((phi @ phi.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3 * values.max())) @ vectors.T  # inverse square root
    near = kernel(distinct)
    mapped = near @ root
    of_text = [np.fromiter((place[w] for w in t), np.int64, len(t)) for t in texts]

    closeness, w = near.max(1), None
    for _ in range(3):  # pick the words, fit, and pick again by what was learnt
        picked, target = [], []
        for own, k in zip(of_text, y):
            if len(own):
                best = own[np.argsort(-closeness[own], kind="stable")[:1 if k else 3]]
                picked.append(best)
                target.append(np.full(len(best), 1.0 if k else -1.0))
        x, t = mapped[np.concatenate(picked)], np.concatenate(target)
        insults = [distinct[i] for i in np.concatenate(picked)[t > 0] if near[i].max() > 0.9]
        if forms := [a for word in insults for a in _altered(word)]:
            x, t = np.concatenate([x, kernel(forms) @ root]), np.append(t, np.ones(len(forms)))
        x = np.append(x, np.ones((len(x), 1)), 1)
        share = np.where(t > 0, 0.5 / max(1, (t > 0).sum()), 0.5 / max(1, (t < 0).sum()))

        def gradient(w, x=x, t=t, share=share):  # of the squared hinge loss
            short = np.maximum(0, 1 - t * (x @ w))
            return -2 * (share * t * short) @ x + 1e-4 * np.append(w[:-1], 0)

        w = descend(gradient, x.shape[1], 400, 0.1)
        closeness = mapped @ w[:-1]
    worst = np.array([closeness[own].max() if len(own) else 0.0 for own in of_text]) + w[-1]
    flat = np.stack([worst, np.ones(len(y))], 1)
    slope, shift = descend(lambda c: flat.T @ (sigmoid(flat @ c) - y) / len(y) + 1e-4 * c, 2, 800, 0.1)
    return ((root @ w[:-1]) @ phi).astype(np.float32), slope, slope * w[-1] + shift


def train_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id",
                         text: str = "text", label: str = "toxic", per_class: int = 1500):
    """Fit on about ``per_class`` labelled texts of each class among the ``usable`` ids."""
    chosen = label_sample(labels, doc_id, label, usable, per_class)
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    return fit_in_one_task(sample.select("doc_id", "text", "label"), _fit)


def score_toxicity(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, the estimated probability that the text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights, slope, shift = sent.value
        parts = [np.zeros(0)]
        for chunk in chunks(texts):
            found, sums = _word_sums(chunk, weights)
            worst = np.full(chunk.size, -np.inf)
            np.maximum.at(worst, found.doc, sums)
            parts.append(sigmoid(slope * np.where(np.isinf(worst), 0.0, worst) + shift))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(parts))], ["score"])

    return add_fields(docs, F.arrow_udf(score, "struct<score:double>")(F.col(text)), ["score"])
