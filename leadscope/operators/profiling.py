"""Profiling and data checks of the lead tables.

Every operator is one or two aggregations over the table. Wide profiles (a
share per column, co-missing counts per column pair) are single aggregates
with one expression per column or pair, then unpivoted, so the table is
scanned once whatever the number of columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.functions.columns import erfc
from leadscope.functions.frames import attach_scalars
from leadscope.operators.percentiles import value_ranks
from leadscope.operators.ranking import ranks_within
from leadscope.sources.tables import CATEGORY_COLUMNS

# Prefixes and windows of the window-aggregate columns whose missingness is profiled.
MASK_PREFIXES = ["item_views", "item_favorites", "detail_expands", "photo_swipes", "seller_page_views",
                 "search_views", "user_contacts", "chat_opens", "call_clicks"]
MASK_WINDOWS = ["1d", "7d", "30d"]
MASK_COLUMNS = [f"{p}_{w}" for p in MASK_PREFIXES for w in MASK_WINDOWS]

# Weight of positives in the fixed-weight scheme of the third ensemble family.
POSITIVE_BOOST = 2.0003405327022197


def _missing(c: str, dtype) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _unpivot(df: DataFrame, pairs: list[tuple[str, F.Column]], name_col: str, value_col: str) -> DataFrame:
    """One row per (name, value) pair of a one-row frame."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    return df.select(F.explode(arr).alias("_p")).select(f"_p.{name_col}", f"_p.{value_col}")


def dataset_summary(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Rows, distinct leads, columns, positive rate and date range of each split."""
    def one(df: DataFrame, split: str, with_target: bool) -> DataFrame:
        base = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("lead_id").cast("bigint").alias("n_leads"),
            F.min("assignment_date").alias("first_date"),
            F.max("assignment_date").alias("last_date"))
        if with_target:
            rate = df.dropDuplicates(["lead_id"]).agg(F.avg("target").alias("positive_rate"))
        else:
            rate = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("positive_rate"))
        return attach_scalars(base, rate).select(
            F.lit(split).alias("split"), "n_rows", "n_leads", F.lit(len(df.columns)).alias("n_columns"),
            "positive_rate", "first_date", "last_date")
    return one(train_rows, "train", True).unionByName(one(test_rows, "test", False))


def daily_target_rate(train: DataFrame) -> DataFrame:
    """Mean label and lead count per assignment day of distinct training leads."""
    return train.groupBy("assignment_date").agg(
        F.avg("target").alias("target_rate"), F.count(F.lit(1)).cast("bigint").alias("n_leads"))


def category_target_rate(train: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Mean label and count per non-null level of each categorical column, ranked by rate."""
    levels = train.select("target", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])).alias("_c"))
    agg = (levels.filter(F.col("_c.level").isNotNull())
           .groupBy(F.col("_c.column").alias("column"), F.col("_c.level").alias("level"))
           .agg(F.avg("target").alias("target_rate"), F.count(F.lit(1)).cast("bigint").alias("n_leads")))
    return ranks_within(agg, "column", [F.desc("target_rate"), F.desc("n_leads"), F.col("level")])


def split_user_overlap(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Distinct users of each split and of both."""
    tr = train_rows.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_tr", F.lit(1))
    te = test_rows.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_te", F.lit(1))
    both = tr.join(te, "user_id", "full_outer")
    return both.agg(
        F.count("_tr").cast("bigint").alias("n_train_users"),
        F.count("_te").cast("bigint").alias("n_test_users"),
        F.count_if(F.col("_tr").isNotNull() & F.col("_te").isNotNull()).cast("bigint").alias("n_shared"))


def missing_share(df: DataFrame) -> DataFrame:
    """Share of missing values (null or NaN) of each column with any, largest first."""
    fields = df.schema.fields
    one = df.agg(*[F.avg(_missing(f.name, f.dataType).cast("double")).alias(f"_{i}") for i, f in enumerate(fields)])
    long = _unpivot(one, [(f.name, F.col(f"_{i}")) for i, f in enumerate(fields)], "column", "share")
    w = Window.orderBy(F.desc("share"), "column")
    return long.filter(F.col("share") > 0).withColumn("rank", F.row_number().over(w))


def _mask_groups(df: DataFrame, mask_col: str, value: str) -> DataFrame:
    return df.select(F.col(mask_col).isNull().alias(f"{mask_col}_missing"), F.col(value).alias("_v"))


def median_by_missingness(df: DataFrame, mask_col: str = "item_views_30d", value: str = "user_age_days",
                          approx_accuracy: int | None = None) -> DataFrame:
    """Exact (or, with ``approx_accuracy``, sketched) median of ``value`` where ``mask_col`` is missing or not."""
    g = _mask_groups(df, mask_col, value)
    med = (F.percentile_approx("_v", 0.5, approx_accuracy) if approx_accuracy else F.median("_v"))
    return g.groupBy(f"{mask_col}_missing").agg(
        F.count("_v").cast("bigint").alias("n"), med.cast("double").alias(f"median_{value}"))


def mann_whitney(df: DataFrame, mask_col: str = "item_views_30d", value: str = "user_age_days") -> DataFrame:
    """Two-sided rank-sum test of ``value`` between rows with and without ``mask_col`` missing.

    Ranks come from counts per distinct value (``value_ranks``), so no global
    sort of the rows is needed; ties take the mean rank and enter the
    variance correction. Normal approximation with continuity correction.
    """
    g = _mask_groups(df, mask_col, value).filter(F.col("_v").isNotNull())
    flag = f"{mask_col}_missing"
    per_value = g.groupBy("_v").agg(F.count_if(F.col(flag)).alias("_n1"), F.count(F.lit(1)).alias("_n"))
    ranks = value_ranks(g.select(F.lit(0).alias("_g"), "_v"), "_g", "_v").drop("_g")
    joined = per_value.join(ranks, "_v")
    mid = F.col("n_less") + (F.col("n_equal") + F.lit(1)) / F.lit(2.0)
    t = F.col("n_equal").cast("double")
    s = joined.agg(
        F.sum("_n1").cast("double").alias("n1"),
        F.sum(F.col("_n") - F.col("_n1")).cast("double").alias("n2"),
        F.sum(F.col("_n1") * mid).alias("r1"),
        F.sum(t * t * t - t).alias("ties"))
    n1, n2 = F.coalesce(F.col("n1"), F.lit(0.0)), F.coalesce(F.col("n2"), F.lit(0.0))
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + F.lit(1.0)) / F.lit(2.0)
    sigma2 = n1 * n2 / F.lit(12.0) * ((n + F.lit(1.0))
                                      - F.coalesce(F.try_divide(F.col("ties"), n * (n - F.lit(1.0))), F.lit(0.0)))
    sigma = F.sqrt(sigma2)
    z = F.try_divide(F.greatest(u, n1 * n2 - u) - n1 * n2 / F.lit(2.0) - F.lit(0.5), sigma)
    ok = (n1 > 0) & (n2 > 0) & (sigma2 > 0)
    out = s.select(n1.alias("n1"), n2.alias("n2"), F.when(n1 > 0, u).alias("u"), F.when(ok, z).alias("z"))
    return out.select(
        F.col("n1").cast("bigint"), F.col("n2").cast("bigint"), F.coalesce("u", F.lit(0.0)).alias("u"), "z",
        F.least(F.lit(1.0), erfc(F.col("z") / F.lit(math.sqrt(2.0)))).alias("p_value"))


def missingness_correlation(df: DataFrame, columns: list[str] = MASK_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of missing-value masks; null for a constant mask.

    Spark ML's ``Correlation`` tree-aggregates the Gram matrix of the mask
    vectors across executors; only the k x k matrix reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    masks = df.select(*[_missing(c, df.schema[c].dataType).cast("double").alias(c) for c in columns])
    counts = masks.agg(F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in columns]).first()
    constant = {c for c in columns if counts[c] in (None, 0.0, float(counts["_n"]))}
    if len(constant) == len(columns):  # also any table of fewer than two rows
        return df.sparkSession.createDataFrame([(a, b, None) for a in columns for b in columns],
                                               "col_a string, col_b string, r double")
    vec = VectorAssembler(inputCols=columns, outputCol="_m").transform(masks).select("_m")
    matrix = Correlation.corr(vec, "_m", "pearson").head()[0].toArray()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = float(matrix[i][j])
            rows.append((a, b, None if math.isnan(r) or {a, b} & constant else (1.0 if i == j else max(-1.0, min(1.0, r)))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def missing_row_counts(df: DataFrame, columns: list[str] = MASK_COLUMNS) -> DataFrame:
    """Rows with all, and rows with any, of ``columns`` missing."""
    masks = [_missing(c, df.schema[c].dataType) for c in columns]
    all_m, any_m = masks[0], masks[0]
    for m in masks[1:]:
        all_m, any_m = all_m & m, any_m | m
    return df.agg(F.count_if(all_m).cast("bigint").alias("n_all"), F.count_if(any_m).cast("bigint").alias("n_any"))


def missing_without_events(train: DataFrame, events: DataFrame, columns: list[str] = MASK_COLUMNS) -> DataFrame:
    """Of rows with any missing mask column, how many have no logged event at all."""
    any_m = F.lit(False)
    for c in columns:
        any_m = any_m | _missing(c, train.schema[c].dataType)
    missing = train.filter(any_m).select("lead_id")
    logged = events.select("lead_id").distinct().withColumn("_has", F.lit(1))
    return missing.join(logged, "lead_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_missing"),
        F.count_if(F.col("_has").isNull()).cast("bigint").alias("n_without_events"))


def lead_table_checks(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Failing-row counts of the lead-table checks, per split."""
    def per_split(df: DataFrame, split: str, with_target: bool) -> DataFrame:
        checks = [
            ("lead_id_present", F.col("lead_id").isNull()),
            ("assignment_ts_present", F.col("assignment_ts").isNull()),
            ("date_matches_ts", F.coalesce(F.col("assignment_date") != F.to_date("assignment_ts"), F.lit(True))),
        ]
        if with_target:
            checks.append(("target_binary", ~F.coalesce(F.col("target").isin(0, 1), F.lit(False))))
        one = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, cond) in enumerate(checks)])
        long = _unpivot(one, [(name, F.col(f"_{i}")) for i, (name, _) in enumerate(checks)], "check", "n_failing")
        per_id = df.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.count(F.lit(1)).alias("_k"))
        unique = per_id.agg(F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).alias("n_failing"))
        unique = unique.select(F.lit("lead_id_unique").alias("check"), "n_failing")
        return long.unionByName(unique).select(F.lit(split).alias("split"), "check",
                                               F.col("n_failing").cast("bigint"))

    tr_ids = train_rows.select("lead_id").filter(F.col("lead_id").isNotNull()).distinct()
    te_ids = test_rows.select("lead_id").filter(F.col("lead_id").isNotNull()).distinct()
    shared = tr_ids.join(te_ids, "lead_id").withColumn("_shared", F.lit(True))
    both_rows = train_rows.select("lead_id").unionAll(test_rows.select("lead_id"))
    disjoint = both_rows.join(shared, "lead_id", "left").agg(
        F.count_if(F.col("_shared").isNotNull()).cast("bigint").alias("n_failing")).select(
        F.lit("both").alias("split"), F.lit("splits_disjoint").alias("check"), "n_failing")
    out = per_split(train_rows, "train", True).unionByName(per_split(test_rows, "test", False)).unionByName(disjoint)
    return out.withColumn("passed", F.col("n_failing") == 0)


def categorical_codes(train_rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Code table of each categorical column: levels in byte order, null as 'missing'."""
    levels = train_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("missing")).alias("level"))
        for c in columns])).alias("_c"))
    counts = levels.groupBy(F.col("_c.column").alias("column"), F.col("_c.level").alias("level")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    coded = ranks_within(counts, "column", [F.col("level")], out="_r")
    return coded.select("column", "level", "n_rows", (F.col("_r") - 1).cast("int").alias("code"))


def class_weights(train: DataFrame) -> DataFrame:
    """Class weights of the three ensemble families for each label present."""
    counts = train.groupBy("target").agg(F.count(F.lit(1)).cast("bigint").alias("n_leads"))
    whole = Window.partitionBy()
    with_tot = counts.select("target", "n_leads", F.sum("n_leads").over(whole).alias("_n"),
                             F.max("n_leads").over(whole).alias("_max"))
    schemes = F.array(
        F.struct(F.lit("max_ratio").alias("scheme"), (F.col("_max") / F.col("n_leads")).alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"), (F.col("_n") / (F.lit(2.0) * F.col("n_leads"))).alias("weight")),
        F.struct(F.lit("positive_boost").alias("scheme"),
                 F.when(F.col("target") == 1, F.lit(POSITIVE_BOOST)).otherwise(F.lit(1.0)).alias("weight")),
    )
    return with_tot.select("target", "n_leads", F.explode(schemes).alias("_s")).select(
        "_s.scheme", F.col("target").cast("int"), "n_leads", F.col("_s.weight").cast("double").alias("weight"))
