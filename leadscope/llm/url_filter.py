"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits a URL decides. Each URL asks for its few possible rules:
every host ending with every path beginning at a slash. A Bloom filter of 64-bit
blocks drops almost all of these questions, and an exact join answers the rest.
The filter is broadcast and has at most ``max_blocks`` rows whatever the number of
rules; with more rules it only lets more questions through to the join.

A URL without ``://`` has an empty host and path and fits no rule. Equal rules
with different verdicts block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.frames import add_fields

BITS_PER_KEY = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z made small, and path without query and fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(
        url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    small = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return small, F.substring(rest, F.length(host) + 1, F.length(rest))


def _endings(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _folders(path: Column) -> Column:
    """All beginnings of the path that end with a slash, and the empty one."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda i: F.when(i == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))))


def _bloom(key: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a key and its bits in the block."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bits = bits.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(i + 1)), F.lit(64)).cast("int")))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits


def filter_urls(urls: DataFrame, rules: DataFrame, url: str = "url", max_blocks: int = 1 << 18,
                default: str = "allow") -> DataFrame:
    """``urls`` plus ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``
    (allow or block). URLs that fit no rule get ``default`` and a null rule.
    """
    # A rule's folder is its path up to the last slash: the part that a URL can ask for.
    folder = F.regexp_extract("path", "^(.*/)?", 0)
    listed = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("key", F.concat_ws(" ", "host", folder)))
    block, bits = _bloom(F.col("key"), max_blocks)
    bloom = listed.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits"))

    host, path = url_parts(F.col(f"`{url}`"))
    parsed = add_fields(urls, F.struct(host.alias("host"), path.alias("path")), ["host", "path"])
    asked = parsed.select("host", "path").where("host <> ''").distinct().select(
        "host", "path", F.explode(_endings(F.col("host"))).alias("ending"))
    asked = asked.select("host", "path", "ending", F.explode(_folders(F.col("path"))).alias("folder"))
    block, bits = _bloom(F.concat_ws(" ", "ending", "folder"), max_blocks)
    likely = (asked.withColumns({"block": block, "want": bits})
              .join(F.broadcast(bloom), "block").where(F.col("bits").bitwiseAND(F.col("want")) == F.col("want")))
    exact = (likely.select(F.col("host").alias("u_host"), F.col("path").alias("u_path"),
                           F.concat_ws(" ", "ending", "folder").alias("key"))
             .join(listed, "key").where(F.startswith("u_path", "path")))
    length = F.struct(F.length("host") + F.length("path"), F.length("host"))
    best = exact.groupBy("u_host", "u_path").agg(F.max_by(F.struct(
        F.concat("host", F.when(F.col("path") == "", "/").otherwise(F.col("path"))).alias("rule"),
        "verdict"), length).alias("__best"))
    joined = parsed.join(best, (parsed["host"] == best["u_host"]) & (parsed["path"] == best["u_path"]), "left")
    result = F.struct(F.col("__best.rule").alias("rule"),
                      F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))
    return add_fields(joined, result, ["rule", "verdict"]).drop("u_host", "u_path", "__best")
