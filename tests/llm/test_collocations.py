"""Phrase mining against a plain count of every phrase; the texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from leadscope.llm.collocations import PhraseTrie, Run, find_collocations, merge

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, top):
    total, found = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang, tuple(words[i:i + size])] += 1
    candidates = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    out = []
    for (lang, words), a in candidates.items():
        inside = any(k[0] == lang and len(k[1]) > len(words) and 100 * b >= 80 * a
                     and any(k[1][i:i + len(words)] == words for i in range(len(k[1])))
                     for k, b in candidates.items())
        if not inside:
            score, _, left, right = min((2000000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k,
                                         found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words)))
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


def texts(seed=5):
    rng = random.Random(seed)
    common = ["of", "the", "New", "York", "state", "été", "in", "and", "a b", "x" * 40]
    rows = []
    for i in range(300):
        words = [rng.choice(common) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words)
        rows.append((text, rng.choice(["en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", "fr"), ("?!.", None), ("the end " * 20000, "en")]


def test_equals_plain_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("clash"))
    for top in (2000, 7):
        found = find_collocations(docs, 30, top)
        assert found.columns == COLUMNS
        assert sorted(tuple(r) for r in found.collect()) == sorted(plain(rows, 30, top))


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_trie_keeps_counts_when_it_bursts_and_spills():
    rng = np.random.default_rng(3)
    trie, runs, every = PhraseTrie(burst=50, limit=400), [], []
    for _ in range(60):
        keys = rng.integers(0, 2000, 300).astype(np.uint64) * np.uint64(1 << 45)
        every.append(keys)
        runs += trie.add(Run(*np.unique(keys, return_counts=True)))
    assert len(trie.leaves) > 16 and len(runs) > 1
    whole = merge(runs + list(trie.rest()))
    keys, counts = np.unique(np.concatenate(every), return_counts=True)
    assert (whole.keys == keys).all() and (whole.counts == counts).all()
