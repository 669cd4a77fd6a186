"""Column functions for speed, acceleration, rotation, position and calendar features.

All are plain Spark expressions (whole-stage codegen, no Python per row).  A null input
propagates through the arithmetic; flags are 0 when they cannot be decided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds used by the feature and scoring steps.  The harsh thresholds compare the
# km/h change between consecutive readings, whatever the time between them.
HARSH_BRAKE = -3.0
HARSH_ACCEL = 3.0
SHARP_TURN = 2.0
GRAVITY = 9.8
EARTH_RADIUS_M = 6371000.0
# Speed bands, km/h: [0,30] very_slow, (30,50] slow, (50,80] normal, (80,120] fast,
# (120,300] very_fast; anything else has no band.
SPEED_BANDS = ((30.0, "very_slow"), (50.0, "slow"), (80.0, "normal"), (120.0, "fast"),
               (300.0, "very_fast"))
# Hours of the day: 0-6 night, 7-12 morning, 13-18 afternoon, 19-23 evening.
TIME_PERIODS = ((6, "night"), (12, "morning"), (18, "afternoon"), (23, "evening"))
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
WEEKEND_DAYS = (5, 6)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def harsh_braking(change: Column, threshold: float = HARSH_BRAKE) -> Column:
    return flag(change < threshold)


def harsh_acceleration(change: Column, threshold: float = HARSH_ACCEL) -> Column:
    return flag(change > threshold)


def speed_category(speed: Column) -> Column:
    """Speed band label; null outside [0, 300] or for a null speed."""
    expr = F.when((speed < 0.0) | (speed > SPEED_BANDS[-1][0]), F.lit(None).cast("string"))
    for upper, label in SPEED_BANDS:
        expr = expr.when(speed <= upper, F.lit(label))
    return expr


def norm3(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of a 3-vector; null if any axis is null."""
    return F.sqrt(x * x + y * y + z * z)


def total_acceleration(x: Column, y: Column, z: Column) -> Column:
    return norm3(x, y, z)


def linear_acceleration(x: Column, y: Column, z: Column, gravity: float = GRAVITY) -> Column:
    """Acceleration with gravity taken off the vertical axis."""
    return norm3(x, y, z - F.lit(gravity))


def sharp_turn(angular_velocity: Column, threshold: float = SHARP_TURN) -> Column:
    return flag(angular_velocity > threshold)


def hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def month(ts: Column) -> Column:
    return F.month(ts)


def time_period(hour_col: Column) -> Column:
    expr = F.when((hour_col >= 0) & (hour_col <= TIME_PERIODS[0][0]), F.lit(TIME_PERIODS[0][1]))
    for upper, label in TIME_PERIODS[1:]:
        expr = expr.when(hour_col <= upper, F.lit(label))
    return expr


def is_weekend(day: Column) -> Column:
    return flag(day.isin(*WEEKEND_DAYS))


def is_rush_hour(hour_col: Column) -> Column:
    return flag(hour_col.isin(*RUSH_HOURS))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; 0 (not null) when any input is null.

    The inner term is clamped to [0, 1] so rounding never pushes ``asin`` out of range.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    dist = F.lit(radius) * (F.lit(2.0) * F.asin(F.sqrt(a)))
    missing = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(missing, F.lit(0.0)).otherwise(dist)


def in_range(c: Column, lo: float, hi: float) -> Column:
    """True inside [lo, hi], null for a null value."""
    return (c >= lo) & (c <= hi)


def speed_violation(speed: Column, limit: Column) -> Column:
    """km/h over the limit, 0 when under; null when an input is null."""
    d = speed - limit
    return F.when(d < 0, F.lit(0.0)).otherwise(d.cast("double"))


def speed_violation_ratio(speed: Column, limit: Column) -> Column:
    """Overshoot as a share of the limit; null for a null input or a zero limit."""
    return F.try_divide(speed_violation(speed, limit), limit.cast("double"))


def violation_component(speed: Column, limit: Column) -> Column:
    """Speeding component of the risk score, in [0, 1].

    The ratio clamped to [0, 1]; with a zero limit, 1 when moving and null otherwise.
    """
    ratio = speed_violation_ratio(speed, limit)
    clamped = F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)
    zero_limit = F.when(speed > 0, F.lit(1.0))
    return F.when(limit == 0, zero_limit).otherwise(clamped)


def driving_stability(speed_std: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + speed_std)
