"""Profiling and data-check jobs over the lead tables and the event log.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadscope.operators import profiling, roles
from leadscope.sources import tables


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_leads(tables.read_train_leads(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, positive rate and date range of the training and test tables."""
    return profiling.dataset_summary(*[tables.read_all_lead_columns(spark, data_dir, name)
                                       for name in ("train_leads", "test_leads")])


def daily_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate and volume of training leads per assignment day."""
    return profiling.daily_target_rate(_train(spark, data_dir))


def category_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate and volume per level of the seven categorical columns."""
    return profiling.category_target_rate(_train(spark, data_dir))


def split_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in the training leads, the test leads and both."""
    return profiling.split_user_overlap(tables.read_train_leads(spark, data_dir),
                                        tables.read_test_leads(spark, data_dir))


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per training-lead column."""
    return profiling.missing_share(tables.distinct_leads(tables.read_all_lead_columns(spark, data_dir, "train_leads")))


def median_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median account age with and without a missing 30-day view count."""
    return profiling.median_by_missingness(_train(spark, data_dir))


def approx_median_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median account age with and without a missing 30-day view count."""
    return profiling.median_by_missingness(_train(spark, data_dir), approx_accuracy=10000)


def mann_whitney_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of account age between leads with and without a missing 30-day view count."""
    return profiling.mann_whitney(_train(spark, data_dir))


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the missing-value masks of 27 window columns."""
    return profiling.missingness_correlation(_train(spark, data_dir))


def missing_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training leads with all, and with any, of the 27 window columns missing."""
    return profiling.missing_row_counts(_train(spark, data_dir))


def missing_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of training leads with a missing window column, those with no logged event."""
    return profiling.missing_without_events(_train(spark, data_dir), tables.read_events(spark, data_dir))


def lead_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of the checks run on the lead tables before use."""
    return profiling.lead_table_checks(tables.read_train_leads(spark, data_dir), tables.read_test_leads(spark, data_dir))


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code table of each categorical lead column, learned from training leads."""
    return profiling.categorical_codes(tables.read_train_leads(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights of the training leads under the three family schemes."""
    return profiling.class_weights(_train(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature list and its categorical subset, from the two lead schemas."""
    train = spark.read.parquet(tables.table_path(data_dir, "train_leads"))
    test = spark.read.parquet(tables.table_path(data_dir, "test_leads"))
    return roles.feature_roles_frame(spark, roles.feature_roles(train.schema, test.schema))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_MASKS = profiling.MASK_COLUMNS


def _miss(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _train_distinct(cols: str = "*") -> str:
    return f"(SELECT DISTINCT {cols} FROM train_leads)"


DATASET_SUMMARY_SQL = """
SELECT 'train' AS split, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT lead_id) AS BIGINT) AS n_leads,
       (SELECT CAST(count(*) AS INT) FROM information_schema.columns WHERE table_name = 'train_leads') AS n_columns,
       (SELECT avg(target) FROM (SELECT DISTINCT lead_id, target FROM train_leads)) AS positive_rate,
       min(assignment_date) AS first_date, max(assignment_date) AS last_date
FROM train_leads
UNION ALL
SELECT 'test', CAST(count(*) AS BIGINT), CAST(count(DISTINCT lead_id) AS BIGINT),
       (SELECT CAST(count(*) AS INT) FROM information_schema.columns WHERE table_name = 'test_leads'),
       CAST(NULL AS DOUBLE), min(assignment_date), max(assignment_date)
FROM test_leads
"""

DAILY_TARGET_RATE_SQL = f"""
SELECT assignment_date, avg(target) AS target_rate, CAST(count(*) AS BIGINT) AS n_leads
FROM {_train_distinct('lead_id, assignment_date, target')} GROUP BY assignment_date
"""

CATEGORY_TARGET_RATE_SQL = "WITH l AS " + _train_distinct() + ", u AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS level, target FROM l" for c in tables.CATEGORY_COLUMNS) + """),
a AS (SELECT "column", level, avg(target) AS target_rate, CAST(count(*) AS BIGINT) AS n_leads
      FROM u WHERE level IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY target_rate DESC, n_leads DESC, encode(level))
               AS INT) AS rank FROM a
"""

SPLIT_USER_OVERLAP_SQL = """
SELECT (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM train_leads) AS n_train_users,
       (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM test_leads) AS n_test_users,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM train_leads WHERE user_id IS NOT NULL
                                              INTERSECT SELECT user_id FROM test_leads)) AS n_shared
"""


def _missing_share_sql() -> str:
    schema = tables.lead_schema(True)
    parts = []
    for f in schema.fields:
        cond = _miss(f.name) if f.dataType.typeName() == "double" else f"{f.name} IS NULL"
        parts.append(f"SELECT '{f.name}' AS \"column\", avg(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END) AS share FROM l")
    return ("WITH l AS " + _train_distinct() + ", s AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT \"column\", share, CAST(row_number() OVER (ORDER BY share DESC, \"column\") AS INT) AS rank "
            "FROM s WHERE share > 0")


MISSING_SHARE_SQL = _missing_share_sql()

_MEDIAN_BASE = f"""
WITH l AS {_train_distinct()},
g AS (SELECT {_miss('item_views_30d')} AS item_views_30d_missing,
             CASE WHEN isnan(user_age_days) THEN NULL ELSE user_age_days END AS v FROM l)
"""

MEDIAN_BY_MISSINGNESS_SQL = _MEDIAN_BASE + """
SELECT item_views_30d_missing, CAST(count(v) AS BIGINT) AS n, quantile_cont(v, 0.5) AS median_user_age_days
FROM g GROUP BY item_views_30d_missing
"""

MANN_WHITNEY_MISSINGNESS_SQL = _MEDIAN_BASE + """
, x AS (SELECT item_views_30d_missing AS is_x, v,
               count(*) OVER (ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS mid,
               count(*) OVER (PARTITION BY v) AS t
        FROM g WHERE v IS NOT NULL),
s AS (SELECT CAST(count(*) FILTER (WHERE is_x) AS DOUBLE) AS n1, CAST(count(*) FILTER (WHERE NOT is_x) AS DOUBLE) AS n2,
             sum(mid) FILTER (WHERE is_x) AS r1,
             (SELECT sum(t * t * t - t) FROM (SELECT DISTINCT v, CAST(t AS DOUBLE) AS t FROM x)) AS ties
      FROM x),
u AS (SELECT n1, n2, coalesce(r1 - n1 * (n1 + 1) / 2, 0) AS u,
             n1 * n2 / 12 * ((n1 + n2 + 1) - coalesce(ties / NULLIF((n1 + n2) * (n1 + n2 - 1), 0), 0)) AS s2
      FROM s),
z AS (SELECT n1, n2, u, CASE WHEN n1 > 0 AND n2 > 0 AND s2 > 0
                              THEN (greatest(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sqrt(s2) END AS z FROM u),
e AS (SELECT *, abs(z / sqrt(2)) AS ax, 1 / (1 + 0.3275911 * abs(z / sqrt(2))) AS tt FROM z)
SELECT CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, u, z,
       least(1.0, CASE WHEN z / sqrt(2) >= 0 THEN p ELSE 2 - p END) AS p_value
FROM (SELECT *, tt * (0.254829592 + tt * (-0.284496736 + tt * (1.421413741 + tt * (-1.453152027 + tt * 1.061405429))))
                * exp(-ax * ax) AS p FROM e)
"""

_MASK_LIST = ", ".join(_MASKS)
MISSINGNESS_CORRELATION_SQL = (
    f"WITH l AS {_train_distinct('lead_id, ' + _MASK_LIST)}, m AS ("
    + " UNION ALL ".join(f"SELECT lead_id, '{c}' AS c, CAST({_miss(c)} AS INT) AS m FROM l" for c in _MASKS)
    + """),
s AS (SELECT c, CAST(sum(m) AS DOUBLE) AS s, CAST(count(*) AS DOUBLE) AS n FROM m GROUP BY c),
p AS (SELECT a.c AS col_a, b.c AS col_b, CAST(sum(a.m * b.m) AS DOUBLE) AS sab
      FROM m a JOIN m b USING (lead_id) GROUP BY 1, 2)
SELECT col_a, col_b,
       CASE WHEN sa.s * (sa.n - sa.s) * sb.s * (sb.n - sb.s) > 0
            THEN (sa.n * sab - sa.s * sb.s) / sqrt(sa.s * (sa.n - sa.s) * sb.s * (sb.n - sb.s)) END AS r
FROM p JOIN s sa ON sa.c = p.col_a JOIN s sb ON sb.c = p.col_b
""")

MISSING_ROW_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {' AND '.join(_miss(c) for c in _MASKS)}) AS BIGINT) AS n_all,
       CAST(count(*) FILTER (WHERE {' OR '.join(_miss(c) for c in _MASKS)}) AS BIGINT) AS n_any
FROM {_train_distinct()}
"""

MISSING_WITHOUT_EVENTS_SQL = f"""
WITH m AS (SELECT lead_id FROM {_train_distinct()} WHERE {' OR '.join(_miss(c) for c in _MASKS)})
SELECT CAST(count(*) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE lead_id NOT IN (SELECT lead_id FROM lead_events)) AS BIGINT) AS n_without_events
FROM m
"""


def _checks_sql(table: str, split: str, with_target: bool) -> str:
    parts = [
        f"SELECT '{split}' AS split, 'lead_id_present' AS \"check\", count(*) FILTER (WHERE lead_id IS NULL) AS n FROM {table}",
        f"SELECT '{split}', 'assignment_ts_present', count(*) FILTER (WHERE assignment_ts IS NULL) FROM {table}",
        f"SELECT '{split}', 'lead_id_unique', coalesce(sum(k) FILTER (WHERE k > 1), 0) FROM "
        f"(SELECT lead_id, count(*) AS k FROM {table} WHERE lead_id IS NOT NULL GROUP BY lead_id)",
        f"SELECT '{split}', 'date_matches_ts', count(*) FILTER (WHERE coalesce(assignment_date <> "
        f"CAST(assignment_ts AS DATE), true)) FROM {table}",
    ]
    if with_target:
        parts.append(f"SELECT '{split}', 'target_binary', count(*) FILTER (WHERE coalesce(target NOT IN (0, 1), true)) "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


LEAD_TABLE_CHECKS_SQL = ("SELECT split, \"check\", CAST(n AS BIGINT) AS n_failing, n = 0 AS passed FROM ("
                         + _checks_sql("train_leads", "train", True) + " UNION ALL "
                         + _checks_sql("test_leads", "test", False) + """ UNION ALL
SELECT 'both', 'splits_disjoint', count(*) FROM (
  SELECT lead_id FROM train_leads UNION ALL SELECT lead_id FROM test_leads) r
WHERE lead_id IN (SELECT lead_id FROM train_leads INTERSECT SELECT lead_id FROM test_leads))""")

CATEGORICAL_CODES_SQL = "WITH u AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce({c}, 'missing') AS level FROM train_leads"
    for c in tables.CATEGORY_COLUMNS) + """),
a AS (SELECT "column", level, CAST(count(*) AS BIGINT) AS n_rows FROM u GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY encode(level)) - 1 AS INT) AS code FROM a
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT target, CAST(count(*) AS BIGINT) AS n FROM {_train_distinct('lead_id, target')} GROUP BY target),
t AS (SELECT sum(n) AS tot, max(n) AS mx FROM c)
SELECT 'max_ratio' AS scheme, CAST(target AS INT) AS target, n AS n_leads, CAST(mx AS DOUBLE) / n AS weight FROM c, t
UNION ALL SELECT 'balanced', CAST(target AS INT), n, CAST(tot AS DOUBLE) / (2 * n) FROM c, t
UNION ALL SELECT 'positive_boost', CAST(target AS INT), n,
                 CASE WHEN target = 1 THEN {profiling.POSITIVE_BOOST} ELSE 1.0 END FROM c
"""

FEATURE_ROLES_SQL = """
WITH tr AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
            WHERE table_name = 'train_leads'),
te AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'test_leads')
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INT) AS position, column_name AS feature,
       CASE WHEN data_type IN ('DOUBLE', 'FLOAT', 'INTEGER', 'BIGINT', 'SMALLINT', 'TINYINT', 'BOOLEAN',
                               'HUGEINT', 'UBIGINT', 'UINTEGER', 'USMALLINT', 'UTINYINT', 'REAL')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'categorical' END AS role
FROM tr
WHERE column_name IN (SELECT column_name FROM te)
  AND column_name NOT IN ('lead_id', 'user_id', 'assignment_ts', 'assignment_date', 'target')
"""
