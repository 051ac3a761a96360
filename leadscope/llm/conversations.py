"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn; an empty one is sound, too. Turns may be kept, given the role that
the order asks for, deleted, and turns without text may be inserted. The cheapest
edits are found by a walk over the turns that holds the best edits for each role
that may come last. Among equally cheap ones the first in the order of their
letters counts, so the result never depends on chance.

Null roles and texts are read as one space. A conversation is told by its id, null
being one too, and its turns are taken by number, nulls first, then role and text.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What keeping a truncated turn adds.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}

#: What came last: nothing, the system turn, a user turn, an assistant turn.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_SOUND_ENDS = ("", "a")
_SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class EditPaths:
    """Lists of edits that share their beginnings.

    Each list is a node linked to the list that it extends by one edit. A node also knows
    its ancestors 2, 4, 8, ... steps back and a hash of all its edits, so two lists are
    compared in logarithmic time, at the first edit in which they differ.
    """

    def __init__(self) -> None:
        self.edit, self.length, self.hash, self.back = [""], [0], [0], [[]]

    def extend(self, node: int, edit: str) -> int:
        back = [node]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(edit)) % _PRIME)
        self.back.append(back)
        return len(self.edit) - 1

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.back[node][0]
        return "".join(reversed(edits))

    def same(self, a: int, b: int) -> bool:
        """Whether both hold the same edits; equal hashes of different nodes are verified."""
        return a == b or (self.hash[a] == self.hash[b] and self.text(a) == self.text(b))

    def _cut(self, node: int, length: int) -> int:
        while self.length[node] > length:
            step = (self.length[node] - length).bit_length() - 1
            node = self.back[node][step]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in the order of text."""
        length = min(self.length[a], self.length[b])
        x, y = self._cut(a, length), self._cut(b, length)
        if self.same(x, y):
            return self.length[a] < self.length[b]
        for step in reversed(range(len(self.back[x]))):
            if step < len(self.back[x]) and not self.same(self.back[x][step], self.back[y][step]):
                x, y = self.back[x][step], self.back[y][step]
        return self.edit[x] < self.edit[y]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation.

    ``turns`` has one letter for each turn: the role's first, as a capital if the turn is
    truncated; ``x`` if it must go; ``o`` or ``O`` for any other role.
    """
    paths = EditPaths()
    best = {"": (0, 0)}

    def offer(held: dict, last: str, cost: int, node: int, edit: str) -> None:
        if last not in held or cost < held[last][0]:
            held[last] = (cost, paths.extend(node, edit))
        elif cost == held[last][0]:
            other = paths.extend(node, edit)
            if paths.before(other, held[last][1]):
                held[last] = (cost, other)

    def insert(held: dict) -> None:
        # First a user turn after any other, then an assistant turn after a user turn: more never pays.
        for last in [k for k in ("", "s", "a") if k in held]:
            offer(held, "u", held[last][0] + COST[INSERT], held[last][1], INSERT)
        offer(held, "a", held["u"][0] + COST[INSERT], held["u"][1], INSERT)

    insert(best)
    for turn in turns:
        held: dict = {}
        role, more = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
        for last, (cost, node) in best.items():
            offer(held, last, cost + COST[DELETE], node, DELETE)
            if role == "x":
                continue
            if role == _NEXT[last] or (role == "s" and last == ""):
                offer(held, role, cost + COST[KEEP] + more, node, KEEP)
            else:
                offer(held, _NEXT[last], cost + COST[REROLE] + more, node, REROLE)
        insert(held)
        best = held
    cost = min(best[end][0] for end in _SOUND_ENDS if end in best)
    first, *others = [best[end][1] for end in _SOUND_ENDS if end in best and best[end][0] == cost]
    for other in others:
        first = other if paths.before(other, first) else first
    return cost, paths.text(first)


def repaired_order(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """Each turn after the edits: place of the turn it was (none if inserted) and its new role (none if kept)."""
    out, at, last = [], 0, ""
    for edit in edits:
        at += edit != INSERT
        if edit == DELETE:
            continue
        last = turns[at - 1].lower() if edit == KEEP else _NEXT[last]
        out.append((None if edit == INSERT else at, None if edit == KEEP else ROLES[last]))
    return out


def _cheapest(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "audit"])


def _order(turns: pd.Series, audits: pd.Series) -> pd.Series:
    return pd.Series([[{"place": p, "role": r} for p, r in repaired_order(t, a)] for t, a in zip(turns, audits)])


def mark_turns(turns: DataFrame) -> DataFrame:
    """Turns in order (``place``, from 1), with their first fault: blank, duplicate or truncated.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped. A
    duplicate has the role and text of an earlier turn. Blank turns have no character but
    white space; truncated ones don't end in a full stop, exclamation or question mark.
    """
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ending = F.rtrim(F.col("text"), F.lit(_SPACES))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(in_order), initial)
    fault = (F.when(ending == "", "blank").when(F.col("repeat") > 1, "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (read.withColumn("repeat", repeat).withColumn("fault", fault)
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("new_turn", F.col("turn").isNotNull()
                        & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
            .drop("repeat"))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def audit_conversations(marked: DataFrame) -> DataFrame:
    """One row for each conversation of ``mark_turns``: its faults and its cheapest repair.

    ``gaps``: missing turn numbers between the least and the greatest. ``blank``,
    ``duplicate``, ``truncated``: turns by first fault. ``illegal``: neighbours whose roles may not
    follow each other. ``cost`` and ``audit``: the price and the letters of the edits.
    ``turns``: one letter a turn, as ``cheapest_edits`` takes them. A conversation's texts are
    never brought together here, only its letters.
    """
    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)

    letters = F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))
    return (marked.groupBy("conv_id")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
                 faults("blank"), faults("duplicate"), faults("truncated"), F.count_if("illegal").alias("illegal"),
                 F.array_join(letters["letter"], "").alias("turns"))
            .withColumn("edits", F.pandas_udf(_cheapest, "cost long, audit string")("turns"))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit",
                    "turns"))


def repaired_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    Conversations whose turns all go have no rows. Inserted turns have an empty text.
    """
    order = F.pandas_udf(_order, "array<struct<place: int, role: string>>")
    wanted = audits.select(F.col("conv_id").alias("conv"), F.posexplode(order("turns", "audit")).alias("position", "to"))
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("to.place") == F.col("place"))
    return wanted.join(marked.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("conv").alias("conv_id"), "position", F.coalesce("to.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
