"""Ranks within groups match a brute-force sort, with a hot group and a large tie."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadscope.operators.ranking import ranks_within


def test_ranks_match_sorting(spark):
    rng = random.Random(3)
    # Made-up rows: one day holds most rows; a third of the scores tie at 0; one score is null.
    rows = [("d1" if i % 10 else f"d{i % 7}", f"id{i:05d}", 0.0 if i % 3 == 0 else round(rng.random(), 3))
            for i in range(6000)]
    rows.append(("d2", "id_null", None))
    df = spark.createDataFrame(rows, "day string, lead_id string, score double").repartition(8)
    got = {r["lead_id"]: r["rank"] for r in ranks_within(df, "day", [F.desc("score"), F.col("lead_id")]).collect()}
    by: dict[str, list] = {}
    for d, i, s in rows:
        by.setdefault(d, []).append((s is None, -(s or 0.0), i))
    expected = {}
    for lst in by.values():
        for k, (_, _, i) in enumerate(sorted(lst)):
            expected[i] = k + 1
    assert got == expected
