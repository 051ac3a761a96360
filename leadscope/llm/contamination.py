"""Benchmark passages inside training texts.

Every run of 13 benchmark words is a window; a shorter item is one window of its
own length. Window hashes are broadcast and looked up in each text, and each hit
is confirmed word by word. A benchmark of more than ``max_windows`` windows, or of
more than ``MAX_BYTES``, is not broadcast: a filter of fixed size drops most windows
of the texts, and the rest are joined with the benchmark's.

Null and empty texts have no words and no hits. Items without words match
nothing; items without an id mark words but are not named.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.frames import add_fields
from leadscope.llm.words import ALNUM, LOWER, Chunk, Words, chunks, per_doc, window_hashes, words
from leadscope.session import cut_lineage

_WINDOW_TYPE = "item string, length int, hash long, passage binary"
_HIT = [("first", pa.int64()), ("last", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())]
_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                     ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])
_RESULT_TYPE = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<begin:long,end:long>>>"
_LIKELY = pa.struct([*_HIT, ("hash", pa.int64()), ("passage", pa.binary())])
_LIKELY_TYPE = "array<struct<first:long,last:long,begin:long,end:long,hash:long,passage:binary>>"
#: Letters, digits and everything beyond ASCII, as ``words.ALNUM`` has them after lower-casing.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of benchmark passages and item ids that may be broadcast, and bits of the filter.
MAX_BYTES = 100_000_000
FILTER_BITS = 27


def _lowered(chunk: Chunk) -> Chunk:
    return chunk._replace(data=LOWER[chunk.data])


def _passage(chunk: Chunk, found: Words, first: int, length: int) -> bytes:
    return b" ".join(chunk.data[found.start[i]:found.end[i]].tobytes() for i in range(first, first + length))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """All windows of the benchmark: item, length in words, hash, and the words themselves."""
    def cut(batches):
        for batch in batches:
            items, row, out = batch.column("item").to_pylist(), 0, []
            for chunk in map(_lowered, chunks(batch.column("text"))):
                found = words(chunk, ALNUM)
                counts = per_doc(found.doc, chunk.size)
                first = np.cumsum(counts) - counts
                for size in {min(int(c), length) for c in counts if c}:
                    at, hashes = window_hashes(found, size)
                    for i, h in zip(at.tolist(), hashes.astype(np.int64).tolist()):
                        own = found.doc[i]
                        if min(counts[own], length) == size:
                            out.append((items[row + own], size, h, _passage(chunk, found, i, size)))
                row += chunk.size
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.binary()))],
                ["item", "length", "hash", "passage"])

    source = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return source.mapInArrow(cut, _WINDOW_TYPE).distinct()


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each possible beginning of a hash, set for those of the windows; packed, of fixed size."""
    beginning = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (beginning % 64).cast("int"))
    rows = windows.groupBy(F.shiftrightunsigned("hash", 70 - FILTER_BITS).alias("place")).agg(
        F.bit_or(bit).alias("bits")).toArrow()
    packed = np.zeros(1 << FILTER_BITS - 6, np.int64)
    packed[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return packed.view(np.uint64)


def _windows_in(texts: pa.Array, packed: np.ndarray, hashes: dict[int, np.ndarray | None]):
    """For each chunk of texts: the words of each text, and its windows that may be in the benchmark.

    ``hashes`` has the window lengths, each with the sorted hashes to look for; None: any that pass the filter.
    """
    for chunk in map(_lowered, chunks(texts)):
        found = words(chunk, ALNUM)
        own: list[list[tuple]] = [[] for _ in range(chunk.size)]
        letters = None
        for size, wanted in hashes.items():
            at, seen = window_hashes(found, size)
            beginning = seen >> np.uint64(64 - FILTER_BITS)
            likely = packed[(beginning >> np.uint64(6)).astype(np.int64)] >> (beginning & np.uint64(63)) & np.uint64(1) > 0
            at, seen = at[likely], seen[likely].astype(np.int64)
            if wanted is not None:
                same = wanted[np.minimum(np.searchsorted(wanted, seen), len(wanted) - 1)] == seen
                at, seen = at[same], seen[same]
            if letters is None and len(at):  # code points before each byte
                letters = np.cumsum((chunk.data & 0xC0) != 0x80)
            for i, h in zip(at.tolist(), seen.tolist()):
                doc = int(found.doc[i])
                base = letters[chunk.offsets[doc]]
                own[doc].append((i, i + size, int(letters[found.start[i]] - base),
                                 int(letters[found.end[i + size - 1] - 1] - base) + 1, h, _passage(chunk, found, i, size)))
        yield per_doc(found.doc, chunk.size).tolist(), own


def _union(ranges) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(set(ranges)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _summary(n_words: int, hits: list[tuple], items: set[str]) -> dict:
    """Hit words, named items and text spans of a text."""
    return {"n_words": n_words, "n_hit": sum(b - a for a, b in _union((h[0], h[1]) for h in hits)),
            "items": sorted(items), "spans": [{"begin": a, "end": b} for a, b in _union((h[2], h[3]) for h in hits)]}


def _find_by_broadcast(docs: DataFrame, windows: DataFrame, packed, text: str) -> Column:
    rows = windows.select("length", "hash", "passage", "items").toArrow()
    lengths, hashes = rows["length"].to_numpy(), rows["hash"].to_numpy()
    by_length = {size: np.sort(hashes[lengths == size]) for size in np.unique(lengths).tolist()}
    table = docs.sparkSession.sparkContext.broadcast(
        (by_length, dict(zip(rows["passage"].to_pylist(), rows["items"].to_pylist()))))

    def find(texts: pa.Array) -> pa.Array:
        by_length, items = table.value
        out = []
        for n_words, own in _windows_in(texts, packed.value, by_length):
            for n, likely in zip(n_words, own):
                hits = [h for h in likely if h[5] in items]
                out.append(_summary(n, hits, {i for passage in {h[5] for h in hits} for i in items[passage]}))
        return pa.array(out, _RESULT)

    return F.arrow_udf(find, _RESULT_TYPE)(F.col(text))


def _find_by_join(docs: DataFrame, windows: DataFrame, packed, text: str) -> tuple[DataFrame, Column]:
    """``docs`` with the hits of each text, found once for equal texts, and the result made of them."""
    lengths = dict.fromkeys(r[0] for r in windows.select("length").distinct().collect())
    names = [field.name for field in _LIKELY]

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, h)) for h in likely] for _, own in _windows_in(texts, packed.value, lengths)
                         for likely in own], pa.list_(_LIKELY))

    def merge(n_words: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array([_summary(n, [tuple(h.values()) for h in own or ()], set(named or ()))
                         for n, own, named in zip(*(c.to_pylist() for c in (n_words, hits, items)))], _RESULT)

    key = F.sha2(F.col(text), 256)
    likely = (docs.select(key.alias("__key"), F.arrow_udf(find, _LIKELY_TYPE)(F.col(text)).alias("likely"))
              .where(F.size("likely") > 0).dropDuplicates(["__key"]).select("__key", F.inline("likely")))
    found = (likely.join(windows.select("hash", "passage", "items"), ["hash", "passage"]).groupBy("__key")
             .agg(F.collect_list(F.struct(*[name for name, _ in _HIT])).alias("__hits"),
                  F.array_distinct(F.flatten(F.collect_set("items"))).alias("__items")))
    n_words = F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")
    return (docs.withColumn("__key", key).join(found, "__key", "left"),
            F.arrow_udf(merge, _RESULT_TYPE)(n_words, F.col("__hits"), F.col("__items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", length: int = 13, max_windows: int = 500_000) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside benchmark windows), ``items`` and ``spans``.

    ``items`` names the items found; ``spans`` are the hit stretches of the text in
    code points, end exclusive. Columns of these names are replaced. An empty
    benchmark hits nothing.
    """
    windows = cut_lineage(benchmark_windows(benchmark, item_id, item_text, length)
                          .groupBy("length", "hash", "passage").agg(F.array_sort(F.collect_set("item")).alias("items")))
    size = windows.agg(F.count("*").alias("n"), F.sum(
        F.length("passage") + F.aggregate("items", F.lit(0), lambda n, i: n + F.length(i))).alias("bytes")).first()
    packed = docs.sparkSession.sparkContext.broadcast(window_filter(windows))
    if size["n"] <= max_windows and (size["bytes"] or 0) <= MAX_BYTES:
        found, result = docs, _find_by_broadcast(docs, windows, packed, text)
    else:
        found, result = _find_by_join(docs, windows, packed, text)
    return add_fields(found, result, ["n_words", "n_hit", "items", "spans"]).drop("__key", "__hits", "__items")


def is_contaminated(min_percent: int = 5):
    """A text counts as contaminated if benchmark windows hold this share of its words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))
