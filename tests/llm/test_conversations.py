"""Conversation repair against an exhaustive search; the chat turns are made up for the test."""

import itertools
import re

import pytest

from leadscope.llm.conversations import (
    EditPaths,
    audit_conversations,
    cheapest_edits,
    mark_turns,
    repaired_order,
    repaired_turns,
)

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns: str, inserts: int = 2):
    """(cost, edits) of all repairs with up to ``inserts`` inserted turns in each place."""
    gap = [[("I", role, 2)] * 1 for role in "ua"]
    gaps = [[]] + [list(c) for n in range(1, inserts + 1) for c in itertools.product(*[[g[0] for g in gap]] * n)]

    def choices(turn):
        yield ("D", "", 3)
        if turn != "x":
            more = turn.isupper()
            yield ("K", turn.lower(), 0 + more)
            for role in "ua":
                yield ("R", role, 2 + more)

    parts = [gaps]
    for turn in turns:
        parts += [[[c] for c in choices(turn)], gaps]
    for picked in itertools.product(*parts):
        edits = [e for part in picked for e in part]
        if SOUND.fullmatch("".join(e[1] for e in edits)):
            yield sum(e[2] for e in edits), "".join(e[0] for e in edits)


def test_cheapest_edits_equal_exhaustive_search():
    for length in range(3):
        for turns in itertools.product("suaoxUA", repeat=length):
            assert cheapest_edits("".join(turns)) == min(every_repair("".join(turns))), turns
    for turns in ("uuu", "aua", "sxa", "saa", "xux", "UUa", "ass", "oAu"):
        assert cheapest_edits(turns) == min(every_repair(turns, 1)), turns


def test_long_conversations_alternate_after_repair():
    turns = "suaUxaauoxs" * 500
    cost, edits = cheapest_edits(turns)
    kept = repaired_order(turns, edits)
    roles = "".join(r[0] if r else turns[p - 1].lower() for p, r in kept)
    assert SOUND.fullmatch(roles)
    price = {"K": 0, "R": 2, "D": 3, "I": 2}
    assert cost == sum(price[e] for e in edits) + sum(turns[p - 1].isupper() for p, _ in kept if p)


def test_paths_compare_as_text(monkeypatch):
    for prime in (None, 2):  # with a prime of 2 nearly all hashes collide and must be verified
        if prime:
            monkeypatch.setattr("leadscope.llm.conversations._PRIME", prime)
        paths, nodes = EditPaths(), {"": 0}
        for size in range(1, 7):
            for letters in itertools.product("DK", repeat=size):
                text = "".join(letters)
                nodes[text] = paths.extend(nodes[text[:-1]], text[-1])
        for a, b in itertools.combinations(nodes, 2):
            assert paths.before(nodes[a], nodes[b]) == (a < b)


@pytest.fixture
def repaired(spark):
    def run(rows):
        marked = mark_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int"))
        audits = audit_conversations(marked)
        turns = repaired_turns(marked, audits).orderBy("conv_id", "position").collect()
        return ({r["conv_id"]: r.asDict() for r in audits.collect()},
                [(r["conv_id"], r["role"], r["text"]) for r in turns])
    return run


def test_faults_and_repairs(repaired):
    audits, turns = repaired([
        (1, 0, "system", "Be brief.", 9), (1, 1, "user", "Hello?", 9), (1, 1, "user", "Hello?", 9),
        (1, 4, "assistant", "Good day.\n", 9),
        (2, 0, "user", None, 9), (2, 1, "assistant", " \t", 9),
        (3, None, None, "Who?", 9), (3, 7, "assistant", "cut off", 9),
        (None, 0, "user", "Without an id.", 9), (None, 1, "assistant", "Yes.", 9)])
    faults = {k: tuple(v[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
              for k, v in audits.items()}
    assert faults == {1: (2, 0, 1, 0, 1, 3, "KKDK"), 2: (0, 2, 0, 0, 0, 6, "DD"), 3: (0, 0, 0, 1, 1, 3, "RK"),
                      None: (0, 0, 0, 0, 0, 0, "KK")}
    assert turns == [(None, "user", "Without an id."), (None, "assistant", "Yes."),
                     (1, "system", "Be brief."), (1, "user", "Hello?"), (1, "assistant", "Good day.\n"),
                     (3, "user", "Who?"), (3, "assistant", "cut off")]


def test_no_conversations(repaired):
    assert repaired([]) == ({}, [])
