"""Percentile of a value within its group, exact or approximate.

Exact mid-rank percentiles need, for each distinct (group, value), how many
group members lie below it and how many equal it. A window over a whole
group would put a group -- possibly a third of all rows -- into one task, so
``value_ranks`` works on distinct values instead and splits every group
into value-range buckets:

1. count rows per distinct (group, value) (map-side combined);
2. take approximate bucket bounds per group, so each bucket holds a bounded
   share of the group's distinct values; equal values always share a bucket;
3. running sums inside each (group, bucket), plus the total of all earlier
   buckets of the group from a small per-bucket table.

Weights let "probe" rows (weight 0) ask where a value would fall in a
reference distribution without joining it: they get the same counts as a
real member would, but add nothing to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def cumulative_by_value(values: DataFrame, groups: list[str], value: str, weights: dict[str, F.Column],
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct (groups..., value): for each weight ``w``, ``eq_w`` (sum at the
    value), ``less_w`` (sum over smaller values of the group) and ``tot_w``
    (sum over the group). Rows with a null group or value are ignored.
    """
    if not groups:
        out = cumulative_by_value(values.withColumn("_all", F.lit(0)), ["_all"], value, weights, buckets)
        return out.drop("_all")
    present = F.col(value).isNotNull()
    for g in groups:
        present = present & F.col(g).isNotNull()
    counts = (values.filter(present).groupBy(*groups, value)
              .agg(*[F.sum(w).alias(f"eq_{name}") for name, w in weights.items()]))
    probs = [i / buckets for i in range(1, buckets)]
    # One row of bounds per group; AQE broadcasts it once its measured size is small.
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
    bucketed = counts.join(bounds, groups).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.select("*", *[(F.sum(f"eq_{n}").over(in_bucket) - F.col(f"eq_{n}")).alias(f"_below_{n}")
                                    for n in weights])
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(f"eq_{n}").alias(f"_bn_{n}") for n in weights])
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bn_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}") for n in weights],
        *[F.sum(f"_bn_{n}").over(whole).alias(f"tot_{n}") for n in weights])
    return ranked.join(offsets, [*groups, "_bucket"]).select(
        *groups, value,
        *[F.col(f"eq_{n}") for n in weights],
        *[(F.col(f"_off_{n}") + F.col(f"_below_{n}")).alias(f"less_{n}") for n in weights],
        *[F.col(f"tot_{n}") for n in weights])


def value_ranks(values: DataFrame, group: str, value: str, weight: str | None = None,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct (group, value): n_equal, n_less and n_group (sums of weights)."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    out = cumulative_by_value(values, [group], value, {"n": w}, buckets)
    return out.select(group, value, F.col("eq_n").cast("bigint").alias("n_equal"),
                      F.col("less_n").cast("bigint").alias("n_less"), F.col("tot_n").cast("bigint").alias("n_group"))


def percentile_in_group(leads: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """(lead_id, out): mid-rank percentile of ``value`` among leads of the same ``group``.

    pct = (leads below + (equal leads + 1) / 2) / group size; null when the
    value or the group is null.
    """
    ranks = value_ranks(leads.select(group, value), group, value)
    pct = (F.col("n_less") + (F.col("n_equal") + F.lit(1)) / F.lit(2.0)) / F.col("n_group")
    return (leads.select("lead_id", group, value)
            .join(ranks, [group, value], "left")
            .select("lead_id", pct.alias(out)))


def percentile_against(reference: DataFrame, probes: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """(lead_id, out) for each probe lead, ranked against the ``reference`` rows only.

    The value a probe would get if it alone joined its reference group:
    (below + (equal + 2) / 2) / (group size + 1); 1 for an empty group.
    """
    ref = reference.select(group, value, F.lit(1).alias("_w"))
    probe = probes.select(group, value, F.lit(0).alias("_w"))
    ranks = value_ranks(ref.unionByName(probe), group, value, "_w")
    pct = (F.col("n_less") + (F.col("n_equal") + F.lit(2)) / F.lit(2.0)) / (F.col("n_group") + F.lit(1))
    return (probes.select("lead_id", group, value)
            .join(ranks, [group, value], "left")
            .select("lead_id", pct.alias(out)))


def reference_distribution(reference: DataFrame, group: str, value: str) -> DataFrame:
    """Compact stored form of a reference distribution: (group, value, n) per distinct pair."""
    return (reference.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
            .groupBy(group, value).agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def percentile_against_stored(stored: DataFrame, probes: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """As ``percentile_against`` with the reference given as (group, value, n) counts."""
    ref = stored.select(group, value, F.col("n").alias("_w"))
    probe = probes.select(group, value, F.lit(0).cast("bigint").alias("_w"))
    ranks = value_ranks(ref.unionByName(probe), group, value, "_w")
    pct = (F.col("n_less") + (F.col("n_equal") + F.lit(2)) / F.lit(2.0)) / (F.col("n_group") + F.lit(1))
    return (probes.select("lead_id", group, value)
            .join(ranks, [group, value], "left")
            .select("lead_id", pct.alias(out)))


def approx_percentile_in_group(leads: DataFrame, group: str, value: str, out: str,
                               resolution: int = 200, accuracy: int = 10000) -> DataFrame:
    """(lead_id, out): mid-rank percentile from a quantile sketch per group.

    Each group keeps ``resolution + 1`` approximate quantiles (a bounded,
    map-side merged sketch). A value's share of smaller and of not-larger
    members is read off the sketch, and the exact mid-rank correction
    1 / (2 n) is added; the result is clipped to [0, 1]. The error is about
    1 / resolution plus the sketch's rank error.
    """
    probs = [i / resolution for i in range(resolution + 1)]
    sketch = (leads.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
              .groupBy(group)
              .agg(F.percentile_approx(value, probs, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("_n")))
    v = F.col(value)
    below = (F.size(F.filter("_q", lambda q: q < v)) - F.lit(0.5)) / F.lit(float(resolution))
    upto = (F.size(F.filter("_q", lambda q: q <= v)) - F.lit(0.5)) / F.lit(float(resolution))

    def clip(c):
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))

    est = clip((clip(below) + clip(upto)) / F.lit(2.0) + F.lit(0.5) / F.col("_n"))
    return (leads.select("lead_id", group, value)
            .join(sketch, group, "left")
            .select("lead_id", F.when(v.isNotNull() & F.col("_n").isNotNull(), est).alias(out)))


def percentiles_in_groups(leads: DataFrame, groups: list[tuple[str, str]], value: str,
                          batch_col: str | None = None) -> DataFrame:
    """(lead_id, one column per (group column, output name)): mid-rank percentiles in one pass.

    Every lead is stacked once per group column, so all group columns -- and,
    with ``batch_col``, all batches -- share one ranking computation keyed by
    (batch, output, group value).
    """
    batch = [batch_col] if batch_col else []
    outs = [out for _, out in groups]
    stacked = leads.select("lead_id", *batch, value, F.explode(F.array(*[
        F.struct(F.lit(out).alias("_out"), F.col(g).cast("string").alias("_gv")) for g, out in groups])).alias("_g"))
    stacked = stacked.select("lead_id", *batch, value, "_g._out", "_g._gv")
    keys = [*batch, "_out", "_gv"]
    cum = cumulative_by_value(stacked, keys, value, {"n": F.lit(1).cast("bigint")})
    pct = (F.col("less_n") + (F.col("eq_n") + F.lit(1)) / F.lit(2.0)) / F.col("tot_n")
    ranked = cum.select(*keys, value, pct.alias("_pct"))
    joined = stacked.join(ranked, [*keys, value], "left")
    wide = joined.groupBy("lead_id").pivot("_out", outs).agg(F.max("_pct"))
    return leads.select("lead_id").join(wide, "lead_id", "left").select("lead_id", *outs)
