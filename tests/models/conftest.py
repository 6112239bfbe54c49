"""Shared fixtures for the model job tests."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from dockpulse.operators import trees


@pytest.fixture
def large_forests(monkeypatch):
    """Treat every forest as too large to collect to the driver."""
    monkeypatch.setattr(trees, "_FEW_LEAVES", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("gathered a forest")
    )
