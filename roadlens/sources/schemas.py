"""Declared schemas of the telemetry and policy tables.

Reading with a declared schema keeps types stable across files and avoids an inference
pass over the data.  Timestamps are zone-less wall-clock times (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DRIVE_READINGS = _schema(
    ("reading_id", L), ("user_id", L), ("device_id", S), ("timestamp", TS), ("ingested_at", TS),
    ("speed_kmh", D), ("speed_limit", L), ("acc_x", D), ("acc_y", D), ("acc_z", D),
    ("gyro_x", D), ("gyro_y", D), ("gyro_z", D), ("latitude", D), ("longitude", D),
    ("road_type", S), ("weather", S), ("target", L),
)

GPS_FIXES = _schema(
    ("user_id", L), ("timestamp", TS), ("latitude", D), ("longitude", D), ("altitude", D),
    ("speed_kmh", D),
)

ACCEL_SAMPLES = _schema(
    ("user_id", L), ("timestamp", TS), ("acc_x", D), ("acc_y", D), ("acc_z", D),
    ("gyro_x", D), ("gyro_y", D), ("gyro_z", D),
)

SPEED_SAMPLES = _schema(
    ("user_id", L), ("timestamp", TS), ("speed_kmh", D), ("speed_limit", L), ("road_type", S),
    ("weather", S),
)

# Policy codes: ps_ind_01..07 and ps_car_01..15 are integer codes, ps_reg_01..03 and
# ps_calc_01..20 are real values.
POLICY_FEATURES = (
    [f"ps_ind_{i:02d}" for i in range(1, 8)]
    + [f"ps_reg_{i:02d}" for i in range(1, 4)]
    + [f"ps_car_{i:02d}" for i in range(1, 16)]
    + [f"ps_calc_{i:02d}" for i in range(1, 21)]
)


def _policy_type(name: str) -> T.DataType:
    return L if name.startswith(("ps_ind_", "ps_car_")) else D


POLICY_TRAIN = _schema(("id", L), ("target", L), *[(c, _policy_type(c)) for c in POLICY_FEATURES])
POLICY_TEST = _schema(("id", L), *[(c, _policy_type(c)) for c in POLICY_FEATURES])

TABLES: dict[str, T.StructType] = {
    "drive_readings": DRIVE_READINGS,
    "gps_fixes": GPS_FIXES,
    "accel_samples": ACCEL_SAMPLES,
    "speed_samples": SPEED_SAMPLES,
    "policy_train": POLICY_TRAIN,
    "policy_test": POLICY_TEST,
}

SENSOR_TABLES = ("drive_readings", "gps_fixes", "accel_samples", "speed_samples")
POLICY_TABLES = ("policy_train", "policy_test")
