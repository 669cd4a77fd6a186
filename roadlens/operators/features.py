"""Per-reading telemetry features: speed, acceleration, rotation, calendar, movement, rolling.

Each ``add_*`` function takes a frame and the series window ``w`` (see
``roadlens.operators.sequence``) and adds its columns in one ``withColumns`` layer.
``derive_features`` applies the groups whose input columns exist, then trailing rolling
statistics over every eligible numeric column, all on one shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import kinematics as K
from roadlens.operators.sequence import BLOCK, ENT_KEY, ENT_NULL, POS, Series, over_series, trailing
from roadlens.session import ship_package

SPEED_WINDOW = 5
ACC_WINDOW = 10
POSITION_WINDOW = 20
ROLLING_WINDOW = 10
ARRAY_VALUES = 1 << 15  # values whose rolling statistics are computed at once


def lag_diff(c: str, w: WindowSpec):
    """Value minus the previous row's value; null on the first row or if either is null."""
    return F.col(c) - F.lag(c).over(w)


def add_speed_features(df: DataFrame, w: WindowSpec, speed: str = "speed_kmh") -> DataFrame:
    out = df.withColumns({
        "speed_change": lag_diff(speed, w),
        "speed_variance": F.var_samp(speed).over(trailing(w, SPEED_WINDOW)),
        "speed_std": F.stddev_samp(speed).over(trailing(w, SPEED_WINDOW)),
    })
    return out.withColumns({
        "harsh_braking": K.harsh_braking(F.col("speed_change")),
        "harsh_acceleration": K.harsh_acceleration(F.col("speed_change")),
        "speed_category": K.speed_category(F.col(speed)),
    })


def add_acceleration_features(df: DataFrame, w: WindowSpec) -> DataFrame:
    x, y, z = F.col("acc_x"), F.col("acc_y"), F.col("acc_z")
    out = df.withColumns({
        "total_acceleration": K.total_acceleration(x, y, z),
        "linear_acceleration": K.linear_acceleration(x, y, z),
    })
    return out.withColumns({
        "acc_jerk": lag_diff("total_acceleration", w),
        "acc_variance": F.var_samp("total_acceleration").over(trailing(w, ACC_WINDOW)),
    })


def add_rotation_features(df: DataFrame) -> DataFrame:
    out = df.withColumn("total_angular_velocity",
                        K.norm3(F.col("gyro_x"), F.col("gyro_y"), F.col("gyro_z")))
    return out.withColumn("sharp_turn", K.sharp_turn(F.col("total_angular_velocity")))


def add_calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    t = F.col(ts)
    out = df.withColumns({"hour": K.hour(t), "day_of_week": K.day_of_week(t), "month": K.month(t)})
    return out.withColumns({
        "time_period": K.time_period(F.col("hour")),
        "is_weekend": K.is_weekend(F.col("day_of_week")),
        "is_rush_hour": K.is_rush_hour(F.col("hour")),
    })


def add_movement_features(df: DataFrame, w: WindowSpec) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.withColumns({
        "lat_diff": lag_diff("latitude", w),
        "lon_diff": lag_diff("longitude", w),
        "distance_moved": K.haversine(F.lag("latitude").over(w), F.lag("longitude").over(w), lat, lon),
        "position_variance_lat": F.var_samp("latitude").over(trailing(w, POSITION_WINDOW)),
        "position_variance_lon": F.var_samp("longitude").over(trailing(w, POSITION_WINDOW)),
    })


def rolling_columns(columns: Sequence[str], w: WindowSpec, size: int = ROLLING_WINDOW) -> dict:
    """Trailing mean, sample std, min, max and range of each column over ``size`` rows."""
    frame = trailing(w, size)
    out = {}
    for c in columns:
        lo, hi = F.min(c).over(frame), F.max(c).over(frame)
        out.update({
            f"{c}_rolling_mean": F.avg(c).over(frame),
            f"{c}_rolling_std": F.stddev_samp(c).over(frame),
            f"{c}_rolling_min": lo.cast("double"),
            f"{c}_rolling_max": hi.cast("double"),
            f"{c}_rolling_range": (hi - lo).cast("double"),
        })
    return out


def _trailing_stats(values: np.ndarray, known: np.ndarray, size: int) -> list[np.ndarray]:
    """Counts, means, sample deviations, minima and maxima over each row and the ``size - 1`` before it.

    Both arrays have a row per column.  Values are added oldest first, so that equal values
    have a deviation of exactly zero.
    """
    count, total, mean, squares = (np.zeros(values.shape) for _ in range(4))
    low, high = np.full(values.shape, np.nan), np.full(values.shape, -np.inf)
    for back in range(min(size, values.shape[1]) - 1, -1, -1):
        end = values.shape[1] - back
        x, use = values[:, :end], known[:, :end]
        n, to = count[:, back:], np.s_[:, back:]
        n += use
        total[to] += np.where(use, x, 0.0)
        delta = np.where(use, x - mean[to], 0.0)
        part = delta / np.maximum(n, 1.0)
        mean[to] += part
        squares[to] += delta * (delta - part)
        low[to] = np.fmin(low[to], np.where(use, x, np.nan))
        high[to] = np.maximum(high[to], np.where(use, x, -np.inf))  # NaN counts as the largest number
    return [count, total / count, np.sqrt(squares / (count - 1)), low, high]


def add_rolling_columns(df: DataFrame, columns: Sequence[str], size: int = ROLLING_WINDOW) -> DataFrame:
    """The columns of ``rolling_columns`` for many columns at once, computed on a block's arrays.

    ``df`` is a frame that ``over_series`` hands to its steps.  A window expression would
    go over its rows again for every row and statistic.
    """
    ship_package(df.sparkSession)
    columns = list(columns)
    stats = ("mean", "std", "min", "max", "range")
    schema = T.StructType([*df.schema.fields, *[T.StructField(f"{c}_rolling_{s}", T.DoubleType())
                                                for c in columns for s in stats]])

    def added(block: pa.Table) -> pa.Table:
        place = block.column(POS).to_numpy()
        if (place[1:] < place[:-1]).any():
            block = block.take(pa.array(np.argsort(place)))
        out, names = list(block.columns), list(block.column_names)
        together = max(1, ARRAY_VALUES // max(block.num_rows, 1))
        for start in range(0, len(columns), together):
            part = columns[start:start + together]
            taken = [block.column(c).combine_chunks().cast(pa.float64(), safe=False) for c in part]
            known = np.stack([x.is_valid().to_numpy(zero_copy_only=False) for x in taken])
            values = np.stack([x.fill_null(0.0).to_numpy(zero_copy_only=False) for x in taken])
            with np.errstate(all="ignore"):
                count, mean, std, low, high = _trailing_stats(values, known, size)
                spread = high - low
            for i, c in enumerate(part):
                out += [pa.array(x[i], mask=count[i] < needed) for x, needed in (
                    (mean, 1), (std, 2), (low, 1), (high, 1), (spread, 1))]
                names += [f"{c}_rolling_{s}" for s in stats]
        return pa.Table.from_arrays(out, names=names)

    return df.groupBy(ENT_NULL, ENT_KEY, BLOCK).applyInArrow(added, schema)


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def derive_features(df: DataFrame, spec: Series, window_size: int = ROLLING_WINDOW,
                    exclude: Sequence[str] = ("target",), keep_position: bool = False) -> DataFrame:
    """Every feature group whose inputs exist, then rolling statistics; all rows kept.

    Groups are chosen from the schema: speed (``speed_kmh`` or ``speed``), acceleration
    (three ``acc_*`` columns), rotation (three ``gyro_*`` columns), calendar
    (``timestamp``) and movement (``latitude`` and ``longitude``).  Rolling statistics
    cover every numeric column, derived ones included, except ``exclude`` and the
    series key and tie-breakers.  With ``keep_position``, later steps over the same series
    find each row's place in it.
    """
    cols = set(df.columns)
    speed = "speed_kmh" if "speed_kmh" in cols else ("speed" if "speed" in cols else None)
    has_acc = sum(c.startswith("acc_") for c in cols) >= 3
    has_gyro = sum(c.startswith("gyro_") for c in cols) >= 3
    has_time = spec.time in cols
    has_pos = {"latitude", "longitude"} <= cols
    reach = max([SPEED_WINDOW if speed else 1, ACC_WINDOW if has_acc else 1,
                 POSITION_WINDOW if has_pos else 1]) - 1
    lookback = reach + window_size - 1
    skip = set(exclude) | set(spec.tiebreak) | ({spec.entity} if spec.entity else set())

    def steps(frame: DataFrame, w: WindowSpec) -> DataFrame:
        if speed:
            frame = add_speed_features(frame, w, speed)
        if has_acc:
            frame = add_acceleration_features(frame, w)
        if has_gyro:
            frame = add_rotation_features(frame)
        if has_time:
            frame = add_calendar_features(frame, spec.time)
        if has_pos:
            frame = add_movement_features(frame, w)
        source = [c for c in _numeric(frame) if c not in skip and not c.startswith("_")]
        return add_rolling_columns(frame, source, window_size)

    return over_series(df, spec, lookback, steps, keep_position)


def score_columns(df: DataFrame, w: WindowSpec, freq_rows: int = 50) -> DataFrame:
    """Harsh-event frequencies, speed violation, stability and composite risk per row.

    The risk is the mean of the components whose inputs exist: each event frequency
    divided by ``freq_rows`` and the clamped violation ratio; safety is 1 - risk.
    """
    cols = set(df.columns)
    frame = trailing(w, freq_rows)
    out = df
    if "speed_kmh" in cols and "speed_change" not in cols:
        out = add_speed_features(out, w)
    if "total_angular_velocity" not in cols and {"gyro_x", "gyro_y", "gyro_z"} <= cols:
        out = add_rotation_features(out)
    new, parts = {}, []
    events = (("harsh_braking", "harsh_braking_freq"), ("harsh_acceleration", "harsh_accel_freq"),
              ("sharp_turn", "sharp_turn_freq"))
    for flag_col, name in events:
        if flag_col in out.columns:
            new[name] = F.sum(flag_col).over(frame).cast("long")
            parts.append(F.col(name) / float(freq_rows))
    has_violation = {"speed_kmh", "speed_limit"} <= cols
    if has_violation:
        s, lim = F.col("speed_kmh"), F.col("speed_limit")
        new["speed_violation"] = K.speed_violation(s, lim)
        new["speed_violation_ratio"] = K.speed_violation_ratio(s, lim)
        new["_violation_part"] = K.violation_component(s, lim)
    if "speed_std" in out.columns:
        new["driving_stability"] = K.driving_stability(F.col("speed_std"))
    out = out.withColumns(new)
    if has_violation:
        parts.append(F.col("_violation_part"))
    if parts:
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        out = out.withColumn("composite_risk_score", total / float(len(parts)))
        out = out.withColumn("safety_score", F.lit(1.0) - F.col("composite_risk_score"))
    return out.drop("_violation_part")


SCORE_LOOKBACK = 50
