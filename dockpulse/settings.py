"""Dates and thresholds shared between jobs. Inconsistent settings raise ``ValueError``."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise


def _require_ascending(settings: object, *field_names: str) -> None:
    for lower, higher in pairwise(field_names):
        if not getattr(settings, lower) < getattr(settings, higher):
            raise ValueError(
                f"{type(settings).__name__}: {lower} must come before {higher}"
            )


@dataclass(frozen=True)
class DateSplits:
    """Start date of each dataset split; a split ends where the next one starts."""

    train_start: date = date(2024, 1, 1)
    validation_start: date = date(2025, 8, 1)
    test_start: date = date(2025, 10, 1)
    production_start: date = date(2025, 12, 1)

    def __post_init__(self) -> None:
        _require_ascending(
            self, "train_start", "validation_start", "test_start", "production_start"
        )


@dataclass(frozen=True)
class AlertThresholds:
    """Warning and critical thresholds for a metric."""

    warning: float
    critical: float

    def __post_init__(self) -> None:
        _require_ascending(self, "warning", "critical")


@dataclass(frozen=True)
class Monitoring:
    """Drift detection thresholds and minimum sample sizes.

    ``baseline_month`` sets the calendar month used as the baseline, or 0 for the full training set;
    it defaults to the month of the current data. Features at warning level trigger retraining once
    their count reaches ``warnings_to_retrain``; by default they never do.
    """

    splits: DateSplits = DateSplits()
    psi: AlertThresholds = AlertThresholds(0.1, 0.25)
    js_distance: AlertThresholds = AlertThresholds(0.1, 0.2)
    mean_shift_pct: AlertThresholds = AlertThresholds(15, 25)
    std_shift_pct: AlertThresholds = AlertThresholds(20, 35)
    drift_share: AlertThresholds = AlertThresholds(0.3, 0.5)
    out_of_range_pct: AlertThresholds = AlertThresholds(5, 10)
    significance: float = 0.05
    r2_drop: float = 0.05
    mae_rise_pct: float = 25
    max_plausible_rides: float = 500
    min_baseline_rows: int = 500
    min_current_rows: int = 100
    drifted_features_to_warn: int = 5
    warnings_to_retrain: int | None = None
    baseline_month: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.significance < 1:
            raise ValueError("Monitoring: significance must lie between 0 and 1")
        if self.baseline_month not in (None, *range(13)):
            raise ValueError("Monitoring: baseline_month must lie between 0 and 12")


@dataclass(frozen=True)
class RetrainingLimits:
    """Per-area rate limits for drift-triggered retraining."""

    cooldown_hours: int = 24
    per_week: int = 3
    history_length: int = 50


@dataclass(frozen=True)
class PromotionRules:
    """Criteria for registering a model and for promoting it over the production model."""

    min_r2: float = 0.65
    max_mae: float = 120
    max_added_issues: int = 2
    r2_gain_with_lower_mae: float = 0.01
    r2_gain_alone: float = 0.02

    def __post_init__(self) -> None:
        if not 0 <= self.min_r2 <= 1:
            raise ValueError("PromotionRules: min_r2 must lie between 0 and 1")
        _require_ascending(self, "r2_gain_with_lower_mae", "r2_gain_alone")


@dataclass(frozen=True)
class StockLevels:
    """Bike inventory levels that planning assumes for every station."""

    low: int = 3
    high: int = 17
    capacity: int = 20
    margin: int = 2
    unknown_start: int = 10

    def __post_init__(self) -> None:
        _require_ascending(self, "low", "high", "capacity")
