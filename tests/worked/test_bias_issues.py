"""Tests for bias issues before and after mitigation, on two predictions that differ by hour."""

import pytest

from dockpulse.plans.evaluation.bias_issues import bias_issue_comparison
from tests.worked.rows import at, make_predictions

EVEN, UNEVEN = 11.0, 13.0


@pytest.mark.parametrize(
    ("before", "after", "outcome", "reduction", "percentage"),
    [
        (UNEVEN, EVEN, "resolved", 1, 100.0),
        (EVEN, UNEVEN, "new", -1, 0.0),
        (UNEVEN, UNEVEN, "remains", 0, 0.0),
    ],
)
def test_mitigation_outcomes(
    spark,
    make_data,
    expect,
    workspace,
    out_dir,
    before,
    after,
    outcome,
    reduction,
    percentage,
):
    predictions = make_predictions(
        "target_hour actual baseline_predicted predicted",
        (at(1), 10.0, EVEN, EVEN),
        (at(2), 10.0, before, after),
        (at(3), 10.0, float("nan"), 500.0),
    )
    result = bias_issue_comparison(
        spark, make_data(prediction_log=predictions + predictions[:1]), out_dir
    )
    expected_cv = {EVEN: 0.0, UNEVEN: 2**0.5 / 2}
    expect(
        result.filter("outcome != 'none'"),
        "dimension baseline_cv mitigated_cv outcome reduction reduction_pct",
        (
            "hour",
            expected_cv[before],
            expected_cv[after],
            outcome,
            reduction,
            percentage,
        ),
    )
    assert workspace.latest_report("bias_issues")["reduction"] == reduction
