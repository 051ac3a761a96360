"""Median pruning and study summaries agree with a direct replay of the rule."""

from __future__ import annotations

import statistics

import pytest

from leadscope.plans import tuning
from tests.compare import duckdb_result


def brute_force_states(rows):
    """Trial states by the median rule, replayed trial by trial."""
    by_study = {}
    for study, trial, step, value in rows:
        by_study.setdefault(study, {}).setdefault(trial, {})[step] = value
    out = {}
    for study, trials in by_study.items():
        done = []
        for trial in sorted(trials):
            steps = trials[trial]
            state, last, pruned = "failed", None, None
            seen = []
            for step in sorted(steps):
                last = step
                v = steps[step]
                if v is None or v != v:
                    state = "failed"
                    break
                seen.append(v)
                earlier = [d[step] for d in done if step in d]
                if step >= 1 and len(earlier) >= 5 and max(seen) < statistics.median(earlier):
                    state, pruned = "pruned", step
                    break
                if step == 3:
                    state = "complete"
                    break
            if state == "complete":
                done.append(steps)
            out[(study, trial)] = (state, last, pruned)
    return out


def _reports(data_dir):
    df = duckdb_result("SELECT study_id, trial_number, step, any_value(value) AS value FROM tuning_trials "
                       "GROUP BY ALL", data_dir)
    return [(int(a), int(b), int(c), None if d != d else float(d)) for a, b, c, d in df.itertuples(index=False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_states_match_direct_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = brute_force_states(_reports(data_dir))
    got = {(r["study_id"], r["trial_number"]): (r["state"], r["last_step"], r["pruned_at"])
           for r in tuning.median_pruning(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_counts_and_best(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    states = brute_force_states(_reports(data_dir))
    finals = duckdb_result("SELECT study_id, trial_number, any_value(value) AS v, any_value(params) AS p "
                           "FROM tuning_trials WHERE step = 3 GROUP BY ALL", data_dir)
    final = {(int(s), int(t)): (v, p) for s, t, v, p in finals.itertuples(index=False)}
    for r in tuning.tuning_study_summary(spark, data_dir).collect():
        mine = {k: v for k, v in states.items() if k[0] == r["study_id"]}
        assert r["n_trials"] == len(mine)
        assert r["n_complete"] + r["n_pruned"] + r["n_failed"] == r["n_trials"]
        assert r["n_pruned"] == sum(1 for v in mine.values() if v[0] == "pruned")
        complete = [(final[k][0], -k[1], k) for k, v in mine.items() if v[0] == "complete"]
        if not complete:
            assert r["best_trial"] is None
            continue
        best = max(complete)
        assert r["best_trial"] == best[2][1] and r["best_value"] == best[0]
        assert r["best_params"] == final[best[2]][1]
