"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target divided by its size is the number of copies that each of its
documents should get. The whole part is given to all; the fraction is rounded by
pivotal sampling: two documents trade words until one of them has a whole number
of copies, so the words of the source stay exactly on target while each document
keeps its expected share. Trading happens inside small groups of a source; what
each group leaves over, one document at most, meets others in ever larger groups,
until one document of the source is left, which is rounded to the nearer number.

Groups and chances come from hashes of id and size, so reruns agree on any cluster.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.operators.ranking import ranks_within
from leadscope.session import cut_lineage

#: Documents that trade in one task first, and groups whose rests meet in the next round.
GROUP_ROWS = 2000
FAN_IN = 64
_ROUNDED = "doc_id {id}, source string, size long, source_size long, target double, whole long, part double, " \
           "chance double, groups long, slot long, extra long, open boolean"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[int], percent: int, most: int) -> DataFrame:
    """One row per source: source_size, n_docs, target.

    The sources in code point order, null last, take the weights in turn and share
    ``percent`` of all words. None gets more than ``most`` times its size; what it
    can't take is shared by the others.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = ranks_within(totals.withColumn("_all", F.lit(0)), "_all",
                          [F.col("source").isNull(), F.col("source")], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights) + 1)
    ranked = cut_lineage(ranked.select("source", "source_size", "n_docs", weight.alias("weight")))
    cap, level, full = F.col("source_size") * most, 0.0, -1
    while True:  # a higher level can only fill more sources
        is_full = F.col("weight") * F.lit(level) >= cap
        now = ranked.agg(F.count_if(is_full).alias("full"), F.sum("source_size").alias("all"),
                         F.sum(F.when(is_full, cap)).alias("used"), F.sum(F.when(~is_full, F.col("weight"))).alias("rest")
                         ).first()
        if now["full"] == full or not now["rest"]:
            break
        full, level = now["full"], (percent / 100 * now["all"] - (now["used"] or 0)) / now["rest"]
    target = F.least(cap.cast("double"), F.col("weight") * F.lit(float(level)))
    return ranked.select("source", "source_size", "n_docs", target.alias("target"))


def _trade(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group; at most one row stays open."""
    rows = rows.sort_values(["chance", "size"], kind="stable").reset_index(drop=True)
    part, size, chance = rows["part"].tolist(), rows["size"].tolist(), rows["chance"].tolist()
    held = None
    for i in range(len(rows)):
        if not 1e-9 < part[i] < 1 - 1e-9:
            part[i] = float(round(part[i]))
            continue
        if held is None:
            held = i
            continue
        gain = min((1 - part[held]) * size[held], part[i] * size[i])  # words that may move to the held document
        loss = min(part[held] * size[held], (1 - part[i]) * size[i])
        moved = gain if chance[i] * (gain + loss) < loss else -loss
        part[held] += moved / size[held]
        part[i] -= moved / size[i]
        still = [k for k in (held, i) if 1e-9 < part[k] < 1 - 1e-9]
        for k in (held, i):
            if k not in still:
                part[k] = float(round(part[k]))
        held = still[0] if still else None
    rows["part"], rows["open"] = part, [i == held for i in range(len(rows))]
    rows["extra"] = [0 if i == held else int(p) for i, p in enumerate(part)]
    return rows


def mix_sources(sized: DataFrame, weights: list[int] = (5, 2, 1), percent: int = 150, most: int = 2) -> DataFrame:
    """Copies of each document in the mix.

    ``sized`` has doc_id, source and size (its words). Returns these with
    source_size, target and ``copies``, one row for each input row. Documents
    without words get no copy.
    """
    sized = cut_lineage(sized.select("doc_id", "source", F.col("size").cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized, list(weights), percent, most))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_docs") / GROUP_ROWS)
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("mix")), F.lit(1 << 40))
    drawn = (sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("copies", copies).withColumns({
                 "whole": F.floor("copies"), "part": F.col("copies") - F.floor("copies"),
                 "chance": draw / F.lit(float(1 << 40)), "groups": groups,
                 "slot": F.pmod(F.xxhash64("size", "doc_id"), groups), "extra": F.lit(0).cast("long"),
                 "open": F.col("copies") > F.floor("copies")}))
    kind = _ROUNDED.format(id=dict(sized.dtypes)["doc_id"])
    names = [c.split()[0] for c in kind.split(", ")]
    rows, done = drawn.select(*names), []
    left = targets.agg(F.max(F.ceil(F.col("n_docs") / GROUP_ROWS))).first()[0] or 1
    while True:
        done.append(rows.where(~F.col("open")))
        rows = cut_lineage(rows.where("open").groupBy("source", "slot").applyInPandas(_trade, kind))
        done.append(rows.where(~F.col("open")))
        rows = rows.where("open")
        if left <= 1:
            break
        left = -(-left // FAN_IN)
        rows = rows.withColumn("slot", F.floor(F.col("slot") / FAN_IN))
    done.append(rows.withColumn("extra", (F.col("part") >= 0.5).cast("long")))
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("extra")).alias("copies"))
