"""Phrases whose words stand together more often than their parts do, for each language.

Texts are read three times. The first pass counts words and word pairs by hash, the second
longer phrases whose pairs are all frequent; what is found ``least`` times or more is marked
in a filter of fixed size. The third pass counts the marked phrases by their text, so the
counts are exact: a false mark costs time, never a result.

Tasks count in a trie over hashed word ids whose leaves are sorted containers. A container
that grows too large bursts into sixteen, and when a task holds too much, its largest
subtrees leave as sorted runs, which are merged for each prefix of the trie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.frames import small_batches
from leadscope.llm.words import LOWER, Chunk, chunks, mix, words
from leadscope.session import cut_lineage

LONGEST = 4
UNKNOWN = "und"

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_ENDS
_IN_WORD[[0x20, 0x09]] = False
_GAP = re.compile("[ \t]+")

#: Bits of a key that name its prefix, half from the first word and half from the second.
PREFIX_BITS = 12
_REST = np.uint64(64 - PREFIX_BITS)
#: The filter needs the prefix and 32 more bits of a key; phrases alike in these share a mark.
_UNUSED = np.uint64(64 - PREFIX_BITS - 32)
#: Bits of the filter of frequent words and pairs: 8 MB.
FILTER_BITS = 26
_STEP = np.uint64(0x9E3779B97F4A7C13)


class Run(NamedTuple):
    """Different keys in rising order, the count of each and its text, if texts are wanted."""

    keys: np.ndarray
    counts: np.ndarray
    texts: np.ndarray | None = None

    def part(self, a: int, b: int) -> Run:
        return Run(self.keys[a:b], self.counts[a:b], None if self.texts is None else self.texts[a:b])


def merge(runs: list[Run]) -> Run:
    """One run with the counts of equal keys added up."""
    if len(runs) == 1:
        return runs[0]
    keys = np.concatenate([r.keys for r in runs])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.add.reduceat(np.concatenate([r.counts for r in runs])[order], first) if len(keys) else keys[:0]
    texts = None if runs[0].texts is None else np.concatenate([r.texts for r in runs])[order][first]
    return Run(keys[first], counts.astype(np.int64), texts)


class PhraseTrie:
    """Counts of phrases: leaves cover ranges of keys, and a full leaf bursts into sixteen smaller ranges."""

    def __init__(self, burst: int = 1 << 16, limit: int = 1 << 22) -> None:
        self.burst, self.limit = burst, limit
        self.starts = np.zeros(1, np.uint64)
        self.bits = [64]  # width of each leaf's range
        self.leaves: list[list[Run]] = [[]]
        self.sizes = [0]

    def add(self, run: Run) -> Iterator[Run]:
        """Count a run; what no longer fits is given back as sorted runs."""
        cuts = np.append(np.searchsorted(run.keys, self.starts), len(run.keys))
        for leaf in np.flatnonzero(np.diff(cuts))[::-1]:  # from the end, as a burst moves later leaves
            self.leaves[leaf].append(run.part(cuts[leaf], cuts[leaf + 1]))
            self.sizes[leaf] += int(cuts[leaf + 1] - cuts[leaf])
            if self.sizes[leaf] > self.burst:
                self._tidy(int(leaf))
        if sum(self.sizes) > self.limit:
            yield from self._spill()

    def _tidy(self, leaf: int) -> None:
        whole = merge(self.leaves[leaf])
        self.leaves[leaf], self.sizes[leaf] = [whole], len(whole.keys)
        if len(whole.keys) <= self.burst // 2 or self.bits[leaf] <= 4:
            return
        bits = self.bits[leaf] - 4
        starts = self.starts[leaf] + (np.arange(16, dtype=np.uint64) << np.uint64(bits))
        cuts = np.append(np.searchsorted(whole.keys, starts), len(whole.keys))
        parts = [whole.part(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        self.starts = np.concatenate([self.starts[:leaf], starts, self.starts[leaf + 1:]])
        self.bits[leaf:leaf + 1] = [bits] * 16
        self.leaves[leaf:leaf + 1] = [[p] if len(p.keys) else [] for p in parts]
        self.sizes[leaf:leaf + 1] = [len(p.keys) for p in parts]

    def _spill(self) -> Iterator[Run]:
        """Let the largest leaves go until half of the room is free."""
        for leaf in np.argsort(self.sizes)[::-1]:
            if sum(self.sizes) <= self.limit // 2:
                return
            yield merge(self.leaves[leaf])
            self.leaves[leaf], self.sizes[leaf] = [], 0

    def rest(self) -> Iterator[Run]:
        for held in self.leaves:
            if held:
                yield merge(held)


def _grams(chunk: Chunk, seeds: np.ndarray) -> tuple:
    """Words of a chunk, their hashes within the language, and whether each continues the piece of the one before."""
    data = LOWER[chunk.data]
    found = words(Chunk(chunk.size, data, chunk.offsets), _IN_WORD)
    piece = np.cumsum(_ENDS[data])[found.start] if len(found.start) else found.start
    return data, found, mix(found.hash ^ seeds[found.doc]), np.diff(piece) == 0


def _key(first: np.ndarray, second: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Keys led by bits of the first and second word, so that one frequent word fills no prefix alone."""
    half = np.uint64(PREFIX_BITS // 2)
    lead = ((first >> (np.uint64(64) - half)) << half) | (second >> (np.uint64(64) - half))
    return (lead << _REST) | (whole >> np.uint64(PREFIX_BITS))


def _phrases(ids: np.ndarray, joined: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the key of the phrase that begins at each word, and whether its words are all joined."""
    whole, solid = ids, np.ones(len(ids), bool)
    for size in range(1, min(LONGEST, len(ids)) + 1):
        if size > 1:
            whole = mix(whole[:-1] * _STEP + ids[size - 1:])
            solid = solid[:-1] & joined[size - 2:]
        yield size, _key(ids[:len(whole)], ids[1:len(whole) + 1] if size > 1 else mix(ids), whole), solid


def _by_prefix(run: Run) -> Iterator[tuple[int, Run]]:
    """The part of a sorted run for each prefix that it holds."""
    prefix = (run.keys >> _REST).astype(np.int32)
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(prefix) != 0)), len(prefix))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(prefix[a]), run.part(a, b)


def _counted(keys: np.ndarray) -> Run:
    return Run(*np.unique(keys, return_counts=True))


def _seeds(langs: pa.Array) -> np.ndarray:
    """A number for each text's language."""
    names = langs.dictionary_encode()
    known = np.array([int(pd.util.hash_array(np.array([n], object))[0]) for n in names.dictionary.to_pylist()], np.uint64)
    return known[names.indices.to_numpy(zero_copy_only=False)]


def _batch_chunks(batches) -> Iterator[tuple[Chunk, pa.Array]]:
    for batch in batches:
        at = 0
        for chunk in chunks(batch["text"]):
            yield chunk, batch["lang"].slice(at, chunk.size)
            at += chunk.size


def _frequent_pairs(ids: np.ndarray, joined: np.ndarray, bits: np.ndarray) -> np.ndarray:
    pairs = [keys for size, keys, _ in _phrases(ids, joined) if size == 2]
    return joined & _marked(pairs[0], bits) if pairs else joined


def mark_frequent(docs: DataFrame, least: int, sizes: tuple[int, ...], bits: np.ndarray) -> np.ndarray:
    """``bits`` and those of the hashed phrases of ``sizes`` words that occur ``least`` times or more.

    Phrases of three words or more count only if all their pairs are marked already.
    """
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def rows(runs: Iterator[Run]) -> Iterator[pa.RecordBatch]:
        """One row for each prefix of a sorted run."""
        for run in runs:
            prefixes, parts = zip(*_by_prefix(run))
            yield pa.RecordBatch.from_pydict({
                "prefix": pa.array(prefixes, pa.int32()),
                "keys": pa.array([(p.keys >> _UNUSED).astype(np.uint32).tobytes() for p in parts], pa.binary()),
                "counts": pa.array([p.counts.astype(np.uint32).tobytes() for p in parts], pa.binary())})

    def count(batches) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for chunk, langs in _batch_chunks(batches):
            _, _, ids, joined = _grams(chunk, _seeds(langs))
            if max(sizes) > 2:
                joined = _frequent_pairs(ids, joined, held.value)
            keys = [keys[solid] for size, keys, solid in _phrases(ids, joined) if size in sizes]
            if sum(map(len, keys)):
                yield from rows(trie.add(_counted(np.concatenate(keys))))
        yield from rows(trie.rest())

    def frequent(table: pa.Table) -> pa.Table:
        whole = merge([Run(np.frombuffer(k, np.uint32), np.frombuffer(c, np.uint32).astype(np.int64))
                       for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist())])
        prefix = np.uint64(table["prefix"][0].as_py()) << _REST
        slot, marks = _slot(prefix | (whole.keys[whole.counts >= least].astype(np.uint64) << _UNUSED))
        order = np.argsort(slot, kind="stable")
        slots, first = np.unique(slot[order], return_index=True)
        merged = np.bitwise_or.reduceat(marks[order], first) if len(first) else marks
        return pa.table({"slot": slots.astype(np.int32), "bits": merged.astype(np.uint64).view(np.int64)})

    runs = docs.mapInArrow(count, "prefix int, keys binary, counts binary")
    marked = runs.groupBy("prefix").applyInArrow(frequent, "slot int, bits long")
    found = marked.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    more = bits.copy()
    more[found["slot"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return more


def _slot(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = mix(keys >> _UNUSED) >> np.uint64(64 - FILTER_BITS)
    return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))


def _marked(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot, bit = _slot(keys)
    return (bits[slot] & bit) != 0


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n``: phrases of up to four words found ``least`` times or more.

    The row of size 0 holds the number of all words of the language. Takes ``text`` and ``lang``.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for sizes in ((1, 2), tuple(range(3, LONGEST + 1))):
        bits = mark_frequent(docs, least, sizes, bits)
    held = docs.sparkSession.sparkContext.broadcast(bits)
    names = ["lang", "phrase", "size", "n"]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
    schema = pa.schema([("prefix", pa.int32())] + [(c, pa.list_(k)) for c, k in zip(names, kinds)])

    def row(prefix: int, found: list[tuple[str, str, int]], counts: list[int]) -> dict:
        columns = [list(c) for c in zip(*found)] if len(found) else [[], [], []]
        return dict(zip(["prefix", *names], [prefix, *columns, counts]))

    def rows(run: Run) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row(prefix, part.texts, part.counts.tolist())
                                           for prefix, part in _by_prefix(run)], schema)

    def count(batches) -> Iterator[pa.RecordBatch]:
        trie, totals = PhraseTrie(limit=1 << 20), {}
        for chunk, langs in _batch_chunks(batches):
            of = langs.to_pylist()
            data, found, ids, joined = _grams(chunk, _seeds(langs))
            for doc, n in enumerate(np.bincount(found.doc, minlength=chunk.size).tolist()):
                totals[of[doc]] = totals.get(of[doc], 0) + n
            if not len(found.start):
                continue
            text = data.tobytes()
            for size, keys, solid in _phrases(ids, _frequent_pairs(ids, joined, held.value)):
                at = np.flatnonzero(solid)
                at = at[_marked(keys[at], held.value)]
                keys = keys[at]
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                at = at[first]
                texts = np.empty(len(keys), object)
                texts[:] = [(of[d], " ".join(_GAP.split(text[a:b].decode())), size)
                            for d, a, b in zip(found.doc[at].tolist(), found.start[at].tolist(),
                                               found.end[at + size - 1].tolist())]
                for run in trie.add(Run(keys, counts, texts)):
                    yield rows(run)
        for run in trie.rest():
            yield rows(run)
        yield pa.RecordBatch.from_pylist([row(-1, [(lang, "", 0) for lang in totals], list(totals.values()))], schema)

    def merged(table: pa.Table) -> pa.Table:
        held = pa.table([pc.list_flatten(table[c]) for c in names], names)
        whole = held.group_by(names[:3]).aggregate([("n", "sum")]).rename_columns(names)
        return whole.filter(pc.or_(pc.greater_equal(whole["n"], least), pc.equal(whole["size"], 0)))

    with small_batches(docs.sparkSession, 500):
        runs = docs.mapInArrow(count, "prefix int, lang array<string>, phrase array<string>, size array<int>, n array<long>")
        return cut_lineage(runs.groupBy("prefix").applyInArrow(merged, "lang string, phrase string, size int, n long"))


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, the closest-knit first.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and ``r`` times, give
    the lowest ``score`` = 2,000,000 a / (l + r), rounded down; of equal cuts the first. Phrases
    of which 80 % or more stand inside one longer phrase are left out. ``n`` is the number of
    words of the language. Null texts are empty; texts without a language are ``und``.
    """
    counts = count_phrases(docs, least)
    words_of = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words_of.alias("words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", joined(1, k).alias("left"), joined(k + 1, F.col("size") - k).alias("right")))
    part = counts.where("size between 1 and 3").select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(30, 0)) * 2000000 div (l + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inside = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")))))
    longer = (phrases.where("size > 2").select("lang", "a", inside.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 5 < F.col("a") * 4))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each share of a language's phrases keeps its own best, so no task ranks a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
                           ).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
