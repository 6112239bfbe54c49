"""Tests that model explanations are consistent with the model's predictions."""

import pytest

from dockpulse.operators.trees import GBTConfig, fit
from dockpulse.plans.models import attribution

# A single tree can fit this demand exactly: 10 * rides_last_hour - 8 * is_rainy.
USED_FEATURE_EXPRS = {"rides_last_hour": "id % 5", "is_rainy": "id div 5 % 2"}


def test_recent_rides_have_highest_shapley_attribution(spark, tiny_data):
    ranked_features = attribution.model_shapley_attributions(
        spark, tiny_data, model=GBTConfig(5, 5)
    ).collect()
    assert ranked_features[0].feature in ("rides_last_hour", "rides_rolling_3h")
    assert sum(row.share for row in ranked_features) == pytest.approx(1)
