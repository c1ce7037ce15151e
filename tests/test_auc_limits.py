"""Alerts on days with a low AUC, against counts over all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from driftlens.plans.evaluation_jobs import all_days_labelled_scores, auc_limit_alerts, log_days


def auc(rows):
    good, bad = [r.score for r in rows if r.label], [r.score for r in rows if not r.label]
    if good and bad:
        return pytest.approx(sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad), abs=1e-6)


@pytest.mark.parametrize("limit", [0.65, 0.5])
def test_alerts_and_their_busiest_users(spark, data_dir, tmp_path, limit):
    root = f"{data_dir}/sf0.001"
    days = defaultdict(list)
    for r in all_days_labelled_scores(spark, root).collect():
        if r.score is not None:
            days[r.dt].append(r)
    want = {}
    for (day,) in log_days(spark, root).collect():
        rows, whole = days[day], auc(days[day])
        if whole is None or whole.expected < limit:
            users = Counter(r.id for r in rows)
            top = min(users, key=lambda u: (-users[u], u), default=None)
            share = pytest.approx(100 * users[top] / len(rows), abs=0.0051) if rows else None
            want[day] = (whole, top, share, auc([r for r in rows if r.id != top]))
    got = {r.dt: tuple(r)[1:] for r in auc_limit_alerts(spark, root, limit, output=f"{tmp_path}/out").collect()}
    assert got == want and want
