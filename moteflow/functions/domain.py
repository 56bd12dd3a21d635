"""Value domains of the building-sensor data and small lookups over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor type codes and their names; any code other than 0-2 reads as movement.
TEMPERATURE, HUMIDITY, LIGHT, MOVEMENT = 0, 1, 2, 3
SENSOR_TYPES = (TEMPERATURE, HUMIDITY, LIGHT, MOVEMENT)
TYPE_NAMES = {0: "Temperature", 1: "Humidity", 2: "Light", 3: "Movement"}

# The 19 municipality postal codes of the city, in their listed order.
MUNICIPALITY_CODES = (
    1000, 1030, 1040, 1050, 1060, 1070, 1080, 1081, 1082, 1083,
    1090, 1140, 1150, 1160, 1170, 1180, 1190, 1200, 1210,
)

PRIVACY_CLASSES = ("public", "private")

# Trailing-period presets, in days: month and year are fixed lengths.
STATS_PERIOD_DAYS = (1, 2, 7, 30, 365)
SLOT_PERIOD_DAYS = (30, 365)

# Every slot number a reading can get: 0-95, and -1 for exactly midnight when
# midnight is not wrapped into the last slot.
SLOTS_PER_DAY_RANGE = (-1, 95)

# A slot whose mean temperature is below this runs at nighttime temperature.
NIGHT_THRESHOLD = 19.5


def type_name(code: Column) -> Column:
    """Display name of a sensor type code."""
    return (
        F.when(code == 0, "Temperature")
        .when(code == 1, "Humidity")
        .when(code == 2, "Light")
        .otherwise("Movement")
    )


def normal_privacy(privacy: Column) -> Column:
    """Trimmed, lower-cased privacy class; null unless public or private."""
    p = F.lower(F.trim(privacy))
    return F.when(p.isin(*PRIVACY_CLASSES), p)


def day_night_label(mean: Column, threshold: float = NIGHT_THRESHOLD) -> Column:
    """'nighttime' for a mean below the threshold, otherwise 'daytime'."""
    return F.when(mean < threshold, F.lit("nighttime")).when(mean >= threshold, F.lit("daytime"))


def check_period(days: int, allowed: tuple[int, ...]) -> int:
    if days not in allowed:
        raise ValueError(f"period_days must be one of {allowed}, got {days}")
    return days
