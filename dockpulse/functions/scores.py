"""Aggregate regression metrics and labels for predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import column, is_constant

MAX_PLAUSIBLE_RIDES = 1000


class ErrorMetrics:
    """Aggregate error metrics over rows where both actual and predicted values are non-null."""

    def __init__(
        self, actual: str = "actual", predicted: Column | str = "predicted"
    ) -> None:
        self.error = column(predicted) - F.col(actual)
        self.absolute = F.abs(self.error)
        self._actual = F.when(column(predicted).isNotNull(), F.col(actual))

    def bias(self) -> Column:
        """Return the mean error, which is positive when the model overpredicts."""
        return F.avg(self.error)

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return F.avg(self.absolute)

    def rmse(self) -> Column:
        """Return the root mean squared error."""
        return F.sqrt(self._mse())

    def mape(self, offset: float = 1.0) -> Column:
        """Return the mean absolute percentage error; ``offset`` avoids dividing by zero rides."""
        return 100 * F.avg(F.try_divide(self.absolute, self._actual + offset))

    def r2(self) -> Column:
        """Return the coefficient of determination, or null if the actual values are constant."""
        unexplained = F.try_divide(self._mse(), F.var_pop(self._actual))
        return F.when(~is_constant(self._actual), 1 - unexplained)

    def finite_r2(self, single_row: float | None = None) -> Column:
        """Like ``r2``, but constant actual values score 1 if predicted exactly and 0 otherwise."""
        perfect_fit = (F.max(self.absolute) == 0).cast("double")
        has_multiple_rows = F.count(self.error) > 1
        return F.when(has_multiple_rows, F.coalesce(self.r2(), perfect_fit)).otherwise(
            single_row
        )

    def _mse(self) -> Column:
        return F.avg(self.error * self.error)


def grade(r2: Column) -> Column:
    """Map an R2 score to a quality label."""
    return (
        F.when(r2 > 0.8, "EXCELLENT")
        .when(r2 > 0.7, "GOOD")
        .when(r2 > 0.6, "FAIR")
        .otherwise("NEEDS IMPROVEMENT")
    )


def demand_level(rides: Column) -> Column:
    """Bucket predicted hourly rides into demand levels."""
    return (
        F.when(rides < 50, "low")
        .when(rides < 150, "moderate")
        .when(rides < 300, "high")
        .otherwise("very high")
    )


def plausibility_warning(rides: Column) -> Column:
    """Return 'negative' or 'high' for an out-of-range prediction, otherwise null."""
    return F.when(rides < 0, "negative").when(rides > MAX_PLAUSIBLE_RIDES, "high")
