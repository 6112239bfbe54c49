"""Check that multi-baseline drift detection matches running each baseline separately."""

import pytest

from dockpulse.plans.monitoring.by_baseline import drift_status_by_baseline
from dockpulse.plans.monitoring.daily import demand_feature_drift
from dockpulse.settings import Monitoring


def test_monthly_baselines_and_fallback_to_overall(
    spark, small_data, workspace, out_dir
):
    # The training data covers two Junes but only one December.
    settings = Monitoring(min_baseline_rows=1000)
    status_df = drift_status_by_baseline(
        spark, small_data, out_dir, [0, 6, 12], settings
    )
    overall, june, december = sorted(status_df.collect())
    assert december[1:] == overall[1:]

    june_only_rows = demand_feature_drift(
        spark, small_data, Monitoring(baseline_month=6)
    ).collect()
    drifted = sorted(row.feature for row in june_only_rows if row.drifted)
    assert (june.baseline_month, june.drifted_features) == (6, ",".join(drifted))
    assert june.baseline_rows == max(row.n_baseline for row in june_only_rows)
    assert june.drift_share == len(drifted) / 40 >= 5 / 40
    assert june.status == ("CRITICAL" if len(drifted) >= 20 else "WARNING")

    _, june_report, december_report = workspace.latest_report("drift_by_baseline")[
        "baselines"
    ]
    details = june_report["data_drift"]["feature_details"]
    p_values = {name: detail["drift_score"] for name, detail in details.items()}
    assert p_values == {row.feature: row.p_value for row in june_only_rows}
    assert "too few training rows" in december_report["alerts"][-1]


def test_rejects_invalid_month(spark, small_data):
    with pytest.raises(ValueError, match="between 0 and 12"):
        drift_status_by_baseline(spark, small_data, months=[13])
