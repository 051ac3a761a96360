"""Text quality learnt from trusted good texts and unlabelled ones.

The unlabelled texts mix good and bad ones. The share of good ones (the class
prior) is estimated, and a linear model over hashed n-grams minimises the
non-negative unbiased risk: good texts at their weight, plus what the unlabelled
texts hold beyond them, which may not fall below zero. Labels of bad texts are
never used. Null and empty texts get a score like any other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.fitting import fit_in_one_task
from leadscope.llm.frames import add_fields, label_sample, share_below
from leadscope.llm.ngrams import SIZE, descend, frequencies, linear_scores, scaling, sigmoid
from leadscope.llm.words import chunks

#: Thresholds for the prior: the scores below which these parts of the trusted texts lie.
_LEVELS = np.linspace(0.1, 0.5, 41)


#: Share of the trusted texts that may score below 0.3.
LOST = 0.002


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the ``mixed`` ones, from scores that rank good texts higher.

    Once a threshold excludes the bad texts, the mix keeps the prior times what the
    good texts keep. That ratio is read at many thresholds; their median is the prior.
    """
    if not len(good) or not len(mixed):
        return 0.5
    ratios = [(mixed >= t).mean() / (good >= t).mean() for t in np.quantile(good, _LEVELS)]
    return float(np.clip(np.median(ratios), 0.05, 0.99))


def _fit(rows: pa.Table | None):
    trusted = rows["trusted"].to_numpy(zero_copy_only=False).astype(bool) if rows else np.zeros(0, bool)
    if not trusted.any() or trusted.all():
        return np.zeros(SIZE), 4.0 if trusted.any() else 0.0
    x = frequencies(rows["text"].combine_chunks())
    scale = scaling(x)
    x *= scale
    good, mixed = trusted / trusted.sum(), ~trusted / (~trusted).sum()

    def margins(w):
        return x @ w[:-1].astype(np.float32) + w[-1]

    def through(error, w):
        return np.append(error.astype(np.float32) @ x + 1e-3 * w[:-1], error.sum())

    # Telling trusted from unlabelled texts orders texts by quality; on texts not fitted on, that shows the prior.
    # A text may be trusted and drawn as unlabelled too, so the halves are split by id.
    ids = rows["doc_id"].combine_chunks().dictionary_encode().indices.fill_null(0).to_numpy(zero_copy_only=False)
    half, priors = ids % 2 == 0, []
    for own in (half, ~half):
        pull = (good + mixed) * own
        order = margins(descend(lambda w, pull=pull: through((sigmoid(margins(w)) - trusted) * pull, w), SIZE + 1, 60))
        priors.append(class_prior(order[trusted & ~own], order[~trusted & ~own]))
    prior = float(np.mean(priors))

    def gradient(w):
        m = margins(w)
        as_bad = np.logaddexp(0, m)  # loss of calling a text bad
        rest = mixed @ as_bad - prior * (good @ as_bad)
        p = sigmoid(m)
        bad_part = (mixed - prior * good) * p
        if rest < 0:  # the rest can't be negative: step back from overfitting
            return through(-bad_part, w)
        return through(prior * good * (p - 1) + bad_part, w)

    w = descend(gradient, SIZE + 1, 300)
    # The risk ranks texts well but says little about odds: let all but ``LOST`` of the trusted texts reach 0.3.
    floor, middle = np.quantile(margins(w)[trusted], [LOST, 0.5])
    slope = 6 / max(middle - floor, 1e-6)
    return slope * w[:-1] * scale, slope * (w[-1] - floor) + np.log(0.3 / 0.7)


def train_positive_unlabelled(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id",
                              text: str = "text", label: str = "quality", n_good: int = 2500, n_unlabelled: int = 5000):
    """Fit on about ``n_good`` texts labelled 1 and ``n_unlabelled`` texts of any kind."""
    chosen = label_sample(labels.where(F.col(label) == 1), doc_id, label, usable, n_good)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    total = max(1, docs.count())
    free = source.where(share_below(F.concat(F.lit("u"), F.col("doc_id").cast("string")), n_unlabelled / total))
    sample = (source.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.lit(True).alias("trusted"))
              .unionAll(free.select("doc_id", "text", F.lit(False).alias("trusted"))))
    return fit_in_one_task(sample, _fit)


def score_quality(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, the estimated probability of good quality."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights, bias = sent.value
        parts = [sigmoid(linear_scores(chunk, weights, bias)) for chunk in chunks(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *parts]))], ["score"])

    return add_fields(docs, F.arrow_udf(score, "struct<score:double>")(F.col(text)), ["score"])
