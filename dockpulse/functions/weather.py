"""Weather features and demand adjustments. Inputs are in degrees Celsius and millimetres."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import flag

COLD_THRESHOLD_C = 10
HOT_THRESHOLD_C = 25
HEAVY_RAIN_THRESHOLD_MM = 10


def weather_flags() -> dict[str, Column]:
    """Build weather condition flags from the ``temp_avg`` and ``prcp`` columns."""
    temperature = F.col("temp_avg")
    precipitation = F.col("prcp")
    return {
        "is_rainy": flag(precipitation > 0),
        "is_heavy_rain": flag(precipitation > HEAVY_RAIN_THRESHOLD_MM),
        "is_cold": flag(temperature < COLD_THRESHOLD_C),
        "is_hot": flag(temperature > HOT_THRESHOLD_C),
    }


def demand_multiplier(temperature: Column, precipitation: Column) -> Column:
    """Return the weather adjustment factor for baseline demand as an exact decimal."""
    temperature_factor = (
        F.when(temperature < 5, Decimal("0.6"))
        .when(temperature < 10, Decimal("0.8"))
        .when(temperature > 30, Decimal("0.85"))
        .otherwise(Decimal(1))
    )
    precipitation_factor = (
        F.when(precipitation > 0.5, Decimal("0.5"))
        .when(precipitation > 0.1, Decimal("0.7"))
        .otherwise(Decimal(1))
    )
    return temperature_factor * precipitation_factor


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """Convert degrees Celsius to Fahrenheit."""
    return celsius * 9 / 5 + 32


def mm_to_inches(millimetres: Column) -> Column:
    """Convert millimetres to inches."""
    return millimetres / 25.4
