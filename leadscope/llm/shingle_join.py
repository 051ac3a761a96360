"""Links between texts that share most of their five-word shingles.

Two texts link if their shingle sets have a Jaccard similarity of at least
``percent``. Then the sets differ in few shingles, so if the universe of shingles
is hashed into more segments than that, some segment holds the same shingles in
both (the pigeonhole principle). Each set is indexed by its non-empty segments;
the number of segments depends on the size band, and a set close to the next
smaller band is indexed there too. ``SCHEMES`` allocates the segments by cost:
few and large ones for large sets, single shingles for small sets, and for the
smallest the whole set with its one-deletion neighbourhood.

Equal sets are one node from the start. Segments shared by few nodes give all
their pairs. A segment shared by many nodes gives a star and a chain of pairs;
afterwards the nodes there that are still apart, and that have too few rare
segments to have been found by those, are compared too. As similar sets share
many segments, the rarest one that they share is among the first of both, so only
those are compared there. A parity sketch of each set (an odd sketch) rules out
most pairs without the sets: a short form of it where the nodes of a segment meet, so
that edits of one text that have grown apart never become pairs, and the long form
afterwards. All pairs left are verified on the full sets, so no link is lost and none is
wrong.

Null and empty texts have no shingles and link with nothing; a text of fewer
than five words has its whole word sequence as its one shingle.
"""

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.components import smallest_reachable
from leadscope.llm.frames import small_batches
from leadscope.llm.words import LOWER, NOT_SPACE, chunks, mix, window_hashes, words
from leadscope.session import cut_lineage, release

SHINGLE = 5
#: Least set size of each band, and shingles in a segment at the band's upper end; 0: the whole set is one
#: segment and its one-deletion neighbourhood is indexed too; 1: every shingle is a segment.
SCHEMES = [(1, 0), (8, 1), (16, 1), (32, 1), (64, 2), (128, 2)] + [(1 << k, 3.5) for k in range(8, 40)]
_STARTS = np.array([s for s, _ in SCHEMES])
#: Nodes on one segment key up to which all pairs are formed.
FEW = 6
#: Bits of a segment key. The upper ones stay empty, so that the index takes less room when it is shuffled.
KEY_BITS = np.uint64((1 << 48) - 2)
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 32
#: Words of the short form, each the parity of every fourth word.
SHORT_WORDS = [f"short{i}" for i in range(4)]
#: Keys before its own that a node shows on a common key, so that two nodes which share many become a pair once.
SHOWN = 8
#: Ids up to which a semi-join may broadcast them.
MAX_BROADCAST = 4_000_000


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text."""
    for chunk in chunks(texts):
        chunk = chunk._replace(data=LOWER[chunk.data])
        found = words(chunk, NOT_SPACE)
        counts = np.bincount(found.doc, minlength=chunk.size)
        at, hashes = window_hashes(found, SHINGLE)
        doc = found.doc[at]
        for size in range(1, SHINGLE):
            if (short := counts == size).any():
                at, whole = window_hashes(found, size)
                own = short[found.doc[at]]
                doc, hashes = np.append(doc, found.doc[at][own]), np.append(hashes, whole[own])
        order = np.argsort(doc, kind="stable")
        for own in np.split(hashes[order], np.cumsum(np.bincount(doc, minlength=chunk.size))[:-1]):
            own = np.sort(own)
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def node_of(shingles: np.ndarray) -> int:
    """One id for all texts with this shingle set; 0 if it is empty."""
    return int((np.bitwise_xor.reduce(mix(shingles)) + np.uint64(len(shingles))).astype(np.int64)) if len(shingles) else 0


def segment_keys(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For each band where a set is indexed: its segment keys, and how many of them may be overlooked.

    With the smallest sets, one key may be all that two of them share.
    """
    size, out = len(shingles), []
    own = int(np.searchsorted(_STARTS, size, "right")) - 1
    for band in (own, own - 1):
        if band < 0 or band < own and size * percent > 100 * (_STARTS[own] - 1):
            continue  # no set of the smaller band is large enough to link with this one
        load, salt = SCHEMES[band][1], np.uint64(band + 1)
        if load == 0:
            total = np.add.reduce(mix(shingles))
            keys = np.append(total, total - mix(shingles))  # the set, and the set without each shingle
        elif load == 1:
            keys = shingles
        else:
            # The hashes are sorted, so segments of equal width hold neighbours.
            place = (shingles >> np.uint64(32)) * np.uint64(np.ceil(2 * _STARTS[band] / load)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            keys = np.add.reduceat(mix(shingles), first) + place[first]
        # The last bit tells apart the two bands in which a set may be indexed.
        own_keys = mix(keys ^ mix(np.full(1, salt))) & KEY_BITS | salt & np.uint64(1)
        top = min(size, _STARTS[band + 1] - 1)  # no set of this band is larger
        differing = (100 - percent) * (size + top) // (100 + percent)
        out.append((own_keys, len(own_keys) - differing - 1 if load else 0))
    return out


def _describer(percent: int):
    """Size, node, segment keys and sketch of each text, and how many of its keys may be overlooked.

    The sketch has one bit for each of 2,048 ranges of hashes: whether an odd number
    of shingles lies there. Two sets differ in at least as many shingles as their
    sketches in bits.
    """
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for s in shingle_sets(texts):
            by_band = segment_keys(s, percent) if len(s) else [(s, 0)]
            spare = min(n for _, n in by_band)
            odd = np.bincount((s >> np.uint64(53)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
            rows.append((len(s), node_of(s), spare, np.packbits(odd.astype(bool)).view(np.int64),
                         np.concatenate([keys for keys, _ in by_band])))
        size, node, spare, sketch, keys = zip(*rows) if rows else [()] * 5
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *keys]).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(spare, pa.int64()),
             pa.array(sketch, pa.list_(pa.int64())), pa.ListArray.from_arrays(ends, pa.array(flat))],
            ["n_shingles", "node", "spare", "sketch", "keys"])
    return describe


def _short_sketch() -> list[Column]:
    """The sketch folded to four words; two sets differ in as many shingles as these in bits, too."""
    step = len(SHORT_WORDS)
    return [reduce(Column.bitwiseXOR, [F.col("sketch")[i] for i in range(at, SKETCH_WORDS, step)]).alias(name)
            for at, name in enumerate(SHORT_WORDS)]


def _may_link(words: list[tuple[Column, Column]], sizes: Column, percent: int) -> Column:
    """Whether two sketches, given word by word, leave room for a link of sets with these sizes together."""
    differing = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in words)
    return differing * (100 + percent) <= (100 - percent) * sizes


def _packed(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(t.as_buffer(), 1) for t in texts], pa.binary())


def _verifier(percent: int):
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        # A text is often in several pairs, so each one is cut into shingles once.
        coded = pa.concat_arrays([left, right]).dictionary_encode()
        texts = pa.array([zlib.decompress(t.as_buffer()) for t in coded.dictionary], pa.binary()).cast(pa.string())
        sets, at = list(shingle_sets(texts)), coded.indices.to_numpy()
        out = []
        for a, b in zip(at[:len(left)], at[len(left):]):
            both = np.concatenate((sets[a], sets[b]))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())
    return verify


def _verified(pairs: DataFrame, source: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. One text of each node is read again for its set.

    The compressed texts are shuffled, not their sets, which take many times the room.
    ``pairs`` and ``described`` are read several times, so they must be stored.
    """
    def both(of: DataFrame, *columns: str) -> DataFrame:
        sides = [of.select(F.col("node").alias(n), *[F.col(c).alias(f"{c}_{n}") for c in columns]) for n in "ab"]
        return pairs.join(sides[0], "a").join(sides[1], "b")

    def needed() -> DataFrame:
        return pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()

    spark, sizes = source.sparkSession, [F.col("n_shingles_a"), F.col("n_shingles_b")]
    # The short sketches rule out most pairs, so few pairs are shuffled with the long ones.
    for sketch, names in ((_short_sketch(), SHORT_WORDS), ([F.col("sketch")], ["sketch"])):
        sketches = _among(described.select("node", "n_shingles", *sketch), needed(), "node").dropDuplicates(["node"])
        by_word = [(F.col(f"{n}_a"), F.col(f"{n}_b")) for n in names] if len(names) > 1 else [
            (F.col("sketch_a")[i], F.col("sketch_b")[i]) for i in range(SKETCH_WORDS)]
        pairs = cut_lineage(both(sketches, "n_shingles", *names).where(
            (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & _may_link(by_word, sum(sizes), percent)).select("a", "b"))
    rows = cut_lineage(described.select("node", "row").join(needed(), "node", "left_semi")
                       .groupBy("node").agg(F.min("row").alias("row")))
    texts = _among(source, rows.select("row"), "row").select("row", F.arrow_udf(_packed, "binary")("text").alias("text"))
    texts = texts.dropDuplicates(["row"])  # rows may have the same id and text
    similar = both(rows, "row")
    for n in "ab":
        similar = similar.join(texts.select(F.col("row").alias(f"row_{n}"), F.col("text").alias(f"text_{n}")), f"row_{n}")
    similar = similar.where(F.arrow_udf(_verifier(percent), "boolean")("text_a", "text_b"))
    with small_batches(spark, 200):  # each row holds two whole texts
        return cut_lineage(similar.select("a", "b").distinct())


def _among(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids``; the ids are broadcast only if they are few."""
    return df.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids, column, "left_semi")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles, node and component_id.

    ``component_id`` is the smallest id reachable over links, the own one
    included (null if no row of the group has an id); ``node`` is the same for
    equal shingle sets.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))  # never null, unlike the id
    kind = "struct<n_shingles:long,node:long,spare:long,sketch:array<long>,keys:array<long>>"
    described = source.withColumn("_d", F.arrow_udf(_describer(percent), kind)("text"))
    with small_batches(source.sparkSession, 1000):
        with_keys = cut_lineage(described.select("doc_id", "row", "_d.*"))
    described = cut_lineage(with_keys.drop("keys"))
    nodes = described.where("node <> 0").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("spare").alias("spare"), F.min("doc_id").alias("doc_id"))

    # Copies of a text are one row in the index. Only their keys are shuffled for that.
    copied = cut_lineage(described.where("node <> 0").groupBy("node").count().where("count > 1").select("node"))
    few = F.broadcast(copied) if copied.count() <= MAX_BROADCAST else copied
    keyed = with_keys.select("node", "keys")
    single = keyed.join(few, "node", "left_anti").unionAll(keyed.join(few, "node", "left_semi").dropDuplicates(["node"]))
    index = single.select(F.explode("keys").alias("key"), "node")
    on_key, whole = Window.partitionBy("key").orderBy("node"), Window.partitionBy("key")
    shared = index.withColumns({"before": F.lag("node").over(on_key), "n": F.count("*").over(whole)}).where(
        "n > 1 and (before is null or before < node)")
    shared = cut_lineage(shared)
    release(with_keys)
    rare = shared.where(F.col("n") <= FEW)
    together = rare.select("key", F.col("node").alias("a")).join(rare.select("key", F.col("node").alias("b")), "key")
    common = cut_lineage(shared.where(F.col("n") > FEW).join(nodes.drop("doc_id"), "node"))

    # The star's centre is the node on most common keys: of edited copies, the one closest to the original.
    reach = common.groupBy("node").agg(F.count("*").alias("reach"))
    centres = common.join(reach, "node").groupBy("key").agg(F.max_by("node", F.struct("reach", "node")).alias("first"))
    later = common.join(centres, "key").where("node <> first").select(
        "node", "first", F.coalesce("before", "first").alias("before"))
    pairs = (together.where("a < b").select("a", "b")
             .unionAll(later.select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")))
             .unionAll(later.select(F.least("before", "node").alias("a"), F.greatest("before", "node").alias("b")))
             .distinct())
    pairs = cut_lineage(pairs)
    release(shared)
    links = _verified(pairs, source, described, percent)

    # Rare keys find all links of a set that has enough of them. The others also ask on as many common keys as
    # they lack, the least common first. The smaller set of a pair may differ in a few more shingles than its own
    # size tells, so it answers on so many keys more.
    on_node = Window.partitionBy("node", F.col("key").bitwiseAND(F.lit(1)))
    lacking = F.count("*").over(on_node) - F.col("spare")
    more_differing = F.floor(F.col("size") * ((100 - percent) ** 2 / (percent * (100 + percent)))) + 1
    roots = smallest_reachable(links)
    in_order = on_node.orderBy("n", "key")
    placed = (common.withColumns({"place": F.row_number().over(in_order), "lacking": lacking,
                                  "earlier": F.collect_list("key").over(in_order.rowsBetween(-SHOWN, -1))})
              .where(F.col("place") <= F.col("lacking") + more_differing)
              .withColumn("asks", F.col("place") <= F.col("lacking"))
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # On each key, all pairs of different roots have a node outside the root that holds most nodes there.
    roots_on = placed.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", "count").alias("main"), F.count("*").alias("n_roots")).where("n_roots > 1")
    placed = placed.join(roots_on, "key").select(
        "key", "node", "size", "root", "asks", "earlier", (F.col("root") != F.col("main")).alias("outside"))
    # Only the asking nodes' sketches are shuffled, a few bytes each.
    asking = placed.select("node").distinct()
    short = described.select("node", *_short_sketch()).join(asking, "node", "left_semi").dropDuplicates(["node"])
    placed = cut_lineage(placed.join(short, "node"))
    release(common)
    rest = (_pairs(placed.where("asks and outside"), placed, percent)
            .unionAll(_pairs(placed.where("asks and not outside"), placed.where("outside"), percent)).distinct())
    rest = cut_lineage(rest.join(pairs, ["a", "b"], "left_anti"))
    release(placed, pairs)
    more = _verified(rest, source, described, percent)
    roots = smallest_reachable(links.unionAll(more))

    group = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = group.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    members = group.join(smallest, "root").select("node", "component_id")
    return described.join(members, "node", "left").select(
        "doc_id", "n_shingles", "node", F.when(F.col("node") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs on the same key whose sizes, roots and short sketches allow a link; the left set is the larger.

    Nodes that also share one of the ``earlier`` keys are a pair there.
    """
    left, right = (df.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "root", "earlier", *SHORT_WORDS)])
                   for df, side in ((left, "l"), (right, "r")))
    by_word = [(F.col(f"l_{w}"), F.col(f"r_{w}")) for w in SHORT_WORDS]
    fits = ((F.col("l_node") != F.col("r_node")) & (F.col("l_size") >= F.col("r_size"))
            & (100 * F.col("r_size") >= percent * F.col("l_size")) & (F.col("l_root") != F.col("r_root"))
            & _may_link(by_word, F.col("l_size") + F.col("r_size"), percent)
            & ~F.arrays_overlap("l_earlier", "r_earlier"))
    return left.join(right, "key").where(fits).select(
        F.least("l_node", "r_node").alias("a"), F.greatest("l_node", "r_node").alias("b"))
