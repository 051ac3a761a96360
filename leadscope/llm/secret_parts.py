"""Credentials in texts, with weak parts reported only next to their counterparts.

Assigned passwords, access identifiers and long hexadecimal runs are reported
wherever they stand. Account names, opaque strings and endpoints are too common
alone: they count only within ``reach`` characters of what completes a credential
(an account and its secret; an endpoint with both). This is an interval join of
the parts of one text, done as a merge of the parts in text order, so a text with
many parts needs no pair list and no row leaves its task.

Null and empty texts hold nothing. Offsets are in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ACCOUNT = r"""(?i:access_?key_?id|account|client_?id|username|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
ENDPOINT = r"""(?:https?|jdbc:[a-z]+|ftp|redis|mongodb|amqp)://[^\s"'<>]+"""

#: Kind, pattern, order among parts that begin together, role, and whether it stands alone.
KINDS = [("assign", ASSIGN, 0, "secret", True), ("access", ACCESS, 1, "account", True), ("hex", HEX, 2, "secret", True),
         ("account", ACCOUNT, 3, "account", False), ("opaque", OPAQUE, 4, "secret", False),
         ("endpoint", ENDPOINT, 5, "endpoint", False)]

_SPAN = "struct<start:int,rank:int,end:int,kind:string,role:string,strong:boolean>"
_FAR = -(1 << 30)
#: Lists grow by blocks of this many entries, so that an addition copies one block and not the whole list.
_BLOCK = 512


def _empty(kind: str) -> list[Column]:
    return [F.array().cast(f"array<array<{kind}>>").alias("full"), F.array().cast(f"array<{kind}>").alias("block")]


def _added(state: Column, items: Column) -> list[Column]:
    """The list in ``state`` after adding ``items``."""
    is_full = F.size(state["block"]) >= _BLOCK
    return [F.when(is_full, F.concat(state["full"], F.array(state["block"]))).otherwise(state["full"]).alias("full"),
            F.when(is_full, items).otherwise(F.concat(state["block"], items)).alias("block")]


def _listed(state: Column) -> Column:
    return F.flatten(F.concat(state["full"], F.array(state["block"])))


def _spans(pieces: Column, kind: str, rank: int, role: str, strong: bool) -> Column:
    """Spans of the odd pieces of a text that was cut around its matches."""
    def is_part(piece: Column) -> Column:
        if kind == "assign":  # the value alone must be long; a short one still uses up its text
            return F.length(F.regexp_extract(piece, ASSIGN, 1)) >= 12
        if kind == "opaque":
            return piece.rlike("[0-9]") & piece.rlike("[a-z]") & piece.rlike("[A-Z]")
        return F.lit(True)

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(strong).alias("strong"))
        return F.struct(end.alias("at"), (~state["match"]).alias("match"),
                        *_added(state, F.when(state["match"] & is_part(piece), F.array(span)).otherwise(none)))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), *_empty(_SPAN))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, _listed)).otherwise(none)


def _near(parts: Column, reach: int, forward: bool) -> Column:
    """For each part in order, whether an account and a secret lie close before it (or after, from the end)."""
    def step(state: Column, part: Column) -> Column:
        edge, other = (part["start"], part["end"]) if forward else (-part["end"], -part["start"])
        seen = F.struct(*[(edge - state[r] <= reach).alias(r) for r in ("account", "secret")],
                        (edge < state["strong"]).alias("inside"))
        return F.struct(*[F.when(part["role"] == r, F.greatest(state[r], other)).otherwise(state[r]).alias(r)
                          for r in ("account", "secret")],
                        F.when(part["strong"], F.greatest(state["strong"], other)).otherwise(state["strong"])
                        .alias("strong"), *_added(state, F.array(seen)))

    start = F.struct(*[F.lit(_FAR).alias(c) for c in ("account", "secret", "strong")],
                     *_empty("struct<account:boolean,secret:boolean,inside:boolean>"))
    return F.aggregate(parts if forward else F.reverse(parts), start, step,
                       lambda s: _listed(s) if forward else F.reverse(_listed(s)))


def find_secrets(docs: DataFrame, text: str = "text", reach: int = 200) -> DataFrame:
    """``docs`` plus ``secrets``: an array of (start, end, kind, strong) in text order."""
    # Matches are cut out at a mark; a mark that the text holds becomes another control character.
    out = docs.withColumn("__clean", F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\x01"), F.lit("\x02")))
    for kind, pattern, *_ in KINDS:
        out = out.withColumn(f"__{kind}", F.split(F.regexp_replace("__clean", pattern, "\x01$0\x01"), "\x01", -1))
    parts = F.concat(*[_spans(F.col(f"__{kind}"), kind, *rest) for kind, _, *rest in KINDS])
    out = out.withColumn("__parts", F.array_sort(parts))
    weak = F.exists("__parts", lambda p: ~p["strong"])
    out = out.withColumn("__near", F.when(weak, F.arrays_zip(
        F.col("__parts").alias("part"), _near(F.col("__parts"), reach, True).alias("before"),
        _near(F.col("__parts"), reach, False).alias("after"))))

    def counts(x: Column) -> Column:
        account = x["before"]["account"] | x["after"]["account"]
        secret = x["before"]["secret"] | x["after"]["secret"]
        role = x["part"]["role"]
        linked = F.when(role == "account", secret).when(role == "secret", account).otherwise(account & secret)
        return x["part"]["strong"] | (linked & ~x["before"]["inside"] & ~x["after"]["inside"])

    linked = F.transform(F.filter("__near", counts), lambda x: x["part"])
    found = F.transform(F.coalesce(linked, F.col("__parts")), lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), p["kind"].alias("kind"), p["strong"].alias("strong")))
    return out.withColumn("secrets", found).drop("__clean", "__parts", "__near", *[f"__{k[0]}" for k in KINDS])


def redact(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by ``[kind]``; of overlapping ones the first is named."""
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        *_added(state, F.when(fresh, F.array(F.concat(kept, F.lit("["), s["kind"], F.lit("]"))))
                                .otherwise(F.array().cast("array<string>"))))

    start = F.struct(F.lit(0).alias("at"), *_empty("string"))
    cut = F.aggregate(secrets, start, step, lambda s: F.concat(
        F.array_join(_listed(s), ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
