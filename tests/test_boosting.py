"""Boosted trees: exact splits, rows dealt to any number of tasks, limits that hold."""

from __future__ import annotations

import numpy as np
import pytest

from leadscope.models import boosting
from leadscope.models.boosting import BoostParams, Forest, Layout, boost, fit_forest, probability

LAYOUT = Layout([10, 6, 8, 1], [False, False, True, False], [1, 1, 1, 1])


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(1)
    codes = np.stack([rng.integers(0, n, 600) for n in LAYOUT.sizes], 1).astype(np.uint8)
    chance = np.where(codes[:, 0] > 6, 0.8, 0.2) + np.where(np.isin(codes[:, 2], [1, 4, 6]), 0.15, -0.15)
    return codes, (rng.random(600) < chance).astype(np.int64), rng.integers(1, 1 << 60, 600)


def best_stump(codes, target, l2):
    """Gain of the best two-way split of the log loss at its start, by trying all of them."""
    rate = (target.sum() + 1 / (1 << 20)) / len(target)
    g, h = rate - target, np.full(len(target), rate * (1 - rate))

    def fit(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + l2)

    found = 0.0
    for feature, size in enumerate(LAYOUT.sizes):
        sets = range(1, 1 << size) if LAYOUT.categorical[feature] else [(2 << k) - 1 for k in range(size - 1)]
        for bins in sets:
            left = (bins >> codes[:, feature].astype(int)) & 1 == 1
            if left.any() and not left.all():
                found = max(found, fit(left) + fit(~left) - fit(left | ~left))
    return found


def test_first_split_is_the_best_one(data):
    codes, target, keys = data
    forest = boost(codes, target, keys, (1.0, 1.0), LAYOUT, BoostParams(1, 1, 0.1), 1)
    assert forest.gain[0] == pytest.approx(best_stump(codes, target, 1.0), rel=1e-3)


def test_division_and_order_of_rows_change_nothing(spark, data):
    codes, target, keys = data
    params = BoostParams(12, 4, 0.2, min_rows=5, row_share=0.8)
    alone = boost(codes, target, keys, (1.0, 2.0), LAYOUT, params, 7)
    rows = [(int(k), int(t), bytes(c)) for k, t, c in zip(keys, target, codes)][::-1]
    table = spark.createDataFrame(rows, "row_key long, target int, bins binary")
    found = Forest.from_row(fit_forest(table, 600, (1.0, 2.0), LAYOUT, params, 7, rows_per_task=200).collect()[0])
    assert found.bias == alone.bias
    for name in ("root", "feature", "bins", "child", "value"):
        assert (getattr(found, name) == getattr(alone, name)).all()


def test_limits(data):
    codes, target, keys = data
    few = boost(codes, target, keys, (1.0, 1.0), LAYOUT, BoostParams(5, 6, 0.3, leaves=4, min_rows=40), 1)
    ends = np.append(few.root[1:], len(few.feature))
    assert all((few.feature[a:b] < 0).sum() <= 4 for a, b in zip(few.root, ends))
    assert 3 not in few.feature  # a feature with a single bin never splits
    more = boost(codes, target, keys, (1.0, 1.0), LAYOUT, BoostParams(60, 4, 0.2), 1)
    loss = [-np.log(np.where(target == 1, p, 1 - p)).mean() for p in
            (probability(f.log_odds(codes)) for f in (few, more))]
    assert loss[1] < loss[0] < np.log(2)


def test_rows_of_one_class_and_no_rows(data):
    codes, target, keys = data
    same = boost(codes, np.zeros(600, np.int64), keys, (1.0, 1.0), LAYOUT, BoostParams(3, 3, 0.1), 1)
    assert (probability(same.log_odds(codes)) < 1e-6).all()
    none = boost(codes[:0], target[:0], keys[:0], (1.0, 1.0), LAYOUT, BoostParams(3, 3, 0.1), 1)
    assert (probability(none.log_odds(codes)) == 0.5).all()


@pytest.mark.parametrize("most", [8, 64, 2048])
def test_joined_features_have_the_sums_of_each_feature(data, monkeypatch, most):
    codes, target, _ = data
    monkeypatch.setattr(boosting, "MOST_COMBINED", most)
    splitter = boosting._Splitter(codes, LAYOUT, BoostParams(1, 1, 0.1, min_rows=2), lambda sums: sums)
    nodes, stats = [np.arange(0, 600, 3), np.arange(1, 600, 2)], np.stack([target * 5.0, np.arange(600.0)])
    for found, rows in zip(splitter.sums(nodes, stats), nodes):
        for sums, values in zip(found, [*stats, np.ones(600)]):
            each = [np.bincount(codes[rows, f], values[rows], LAYOUT.sizes[f]) for f in range(3)]
            assert (sums == np.concatenate(each)).all()


def test_a_fit_in_one_task_waits_for_no_other(spark, data):
    """300,000 rows by their count; a task that exchanged its sums would wait a second each time."""
    codes, target, keys = data
    table = spark.createDataFrame([(int(k), int(t), bytes(c)) for k, t, c in zip(keys, target, codes)],
                                  "row_key long, target int, bins binary").repartition(4).checkpoint()
    fit = fit_forest(table, 300_000, (1.0, 1.0), LAYOUT, BoostParams(3, 2, 0.1), 1)
    plan = fit._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert len(Forest.from_row(fit.collect()[0]).root) == 3


def test_bins_without_rows_add_nothing(data):
    codes = data[0]
    codes = codes[(codes[:, 0] % 3 == 1) & (codes[:, 2] > 2)]
    splitter = boosting._Splitter(codes, LAYOUT, BoostParams(1, 1, 0.1), lambda sums: sums)
    stats = np.stack([np.arange(float(len(codes))), np.ones(len(codes))])
    found = splitter.sums([np.arange(len(codes))], stats)[0]
    for sums, values in zip(found, stats):
        assert (sums == np.concatenate([np.bincount(codes[:, f], values, LAYOUT.sizes[f]) for f in range(3)])).all()
