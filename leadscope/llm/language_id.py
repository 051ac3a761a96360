"""Language of texts by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three letters of a language, the
most frequent first. A text gets the language whose profile orders the text's own
most frequent runs most alike: the out-of-place distance adds up how far each run
stands from its place in the profile, and a run that the profile lacks counts as
one profile length.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.frames import add_fields, share_below

#: Runs in a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"
#: Bits of a code point; three fit into one key.
_BITS = 21


class Profiles(NamedTuple):
    """``ranks[i, j]``: place of ``grams[j]`` in the profile of ``languages[i]``; absent ones have the profile size."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_runs(text: str) -> np.ndarray:
    """Every run of one to three letters of the text in small letters; a word's edges count as a space in longer runs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0x20)
    edge = ~letter & np.append(False, ~letter[:-1])  # of several other characters in a row one stays
    codes = np.concatenate([[0x20], codes[~edge], [0x20]]).astype(np.int64)
    solid = codes != 0x20
    pairs = (codes[:-1] << _BITS) | codes[1:]
    triples = (pairs[:-1] << _BITS) | codes[2:]
    return np.concatenate([codes[solid], pairs[solid[:-1] | solid[1:]], triples[solid[1:-1]]])


def _most_frequent(runs: np.ndarray) -> np.ndarray:
    """The runs by falling count, equal counts by code point."""
    grams, counts = np.unique(runs, return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame, usable: Column, per_language: int = 5000, doc_id: str = "doc_id",
                   text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of all languages found in the rows that are ``usable``.

    Each language is learnt from about ``per_language`` rows, chosen by a hash of the
    id. Rows without text or language teach nothing; without any such row there are no
    profiles, and every text is of unknown language.
    """
    known = docs.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for value, n in sizes.items():
        chosen = chosen | ((F.col("lang") == value) & share_below(F.col("id"), per_language / n))

    def count(batches):
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for value in sorted(set(langs)):
                runs = [letter_runs(t) for t, of in zip(texts, langs) if of == value]
                grams, counts = np.unique(np.concatenate(runs), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([value] * len(grams), pa.string()),
                                                  "gram": grams, "n": counts.astype(np.int64)})

    counted = known.where(chosen).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = (counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place)
           .where(F.col("place") < PROFILE_SIZE).select("lang", "gram", "place").collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE_SIZE)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["place"]
    return Profiles(languages, grams, ranks)


def closest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """Language of the nearest profile and its closeness: 1 for the same order, 0 if no run is shared."""
    runs = letter_runs(text or "")
    if not len(runs) or not profiles.languages:
        return UNKNOWN, 0.0
    own = _most_frequent(runs)
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    places = profiles.ranks[:, at[known]]
    apart = np.where(places < PROFILE_SIZE, np.abs(places - np.flatnonzero(known)), PROFILE_SIZE)
    distance = apart.sum(1) + PROFILE_SIZE * (~known).sum()
    best = int(np.argmin(distance))
    return profiles.languages[best], float(1 - distance[best] / (PROFILE_SIZE * len(own)))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the closeness from 0 to 1.

    Texts that are null or hold no letter are of language ``und`` and have score 0.
    Equally near languages: the first by name. Columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [closest(t.as_py(), held.value) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return add_fields(docs, predict(F.col(text)), ["lang_pred", "score"])
