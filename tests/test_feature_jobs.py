"""Feature-log jobs against their reference SQL."""

from __future__ import annotations

from driftlens.plans import feature_jobs as fj


def test_severity_trend_streaks_follow_the_alert_days(spark, sf001):
    rows = fj.feature_drift_severity_trend(spark, sf001).collect()
    alerts = {(r.dt, r.feature) for r in fj.all_pair_alerts_of_log(spark, sf001).collect()}
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r.feature, []).append(r)
    assert by_feature
    for feature, seq in by_feature.items():
        streak = 0
        for r in sorted(seq, key=lambda r: r.dt):
            assert r.alerting == ((r.dt, feature) in alerts)
            streak = streak + 1 if r.alerting else 0
            assert r.alert_streak == streak
            if not r.alerting:
                assert r.severity is None and r.missing_change_pct is None
