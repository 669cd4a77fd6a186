"""Table profiles, validation checks and data-quality scores as tidy report frames.

Each table is profiled by one aggregate job (counts, nulls, byte sizes, variances) plus
one distinct count for duplicates.  Reports are unions of small per-table frames: one
row per table, check or column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.LongType, T.DoubleType, T.TimestampNTZType, T.TimestampType)
# Validation rules: columns a sensor table must have, with the names that also answer
# for them, and the range checks.
SENSOR_REQUIRED = ("acceleration_x", "acceleration_y", "acceleration_z", "gyro_x", "gyro_y", "gyro_z",
                   "speed", "latitude", "longitude")
ALIASES = {"acceleration_x": ("acc_x",), "acceleration_y": ("acc_y",), "acceleration_z": ("acc_z",),
           "speed": ("speed_kmh",)}
SENSOR_RANGES = (("latitude", -90.0, 90.0), ("longitude", -180.0, 180.0), ("speed", 0.0, 300.0))
LABEL_NAMES = ("target", "safe_score", "risk_score", "accident")
MISSING_LIMIT = 0.5
CARDINALITY_LIMIT = 0.8


def _is_null(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def resolve(df: DataFrame, name: str) -> str | None:
    """The column answering for ``name`` (itself or an alias), if any."""
    for candidate in (name, *ALIASES.get(name, ())):
        if candidate in df.columns:
            return candidate
    return None


def duplicate_rows(df: DataFrame) -> int:
    """Rows beyond the first of each identical group (nulls equal)."""
    return df.count() - df.distinct().count()


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, nulls, numeric / text kind and logical bytes, with the table's shape."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = f.name
        aggs.append(F.count_if(_is_null(df, c)).alias(f"{c}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).cast("long").alias(f"{c}__bytes"))
        elif isinstance(f.dataType, FIXED_WIDTH):
            aggs.append((F.count(F.col(c)) * 8).cast("long").alias(f"{c}__bytes"))
        else:
            aggs.append((F.count(F.col(c)) * F.lit(f.dataType.defaultSize)).cast("long").alias(f"{c}__bytes"))
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        numeric = isinstance(f.dataType, T.NumericType)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"`{f.name}__nulls`").alias("nulls"), F.lit(numeric).alias("is_numeric"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_string"),
            F.col(f"`{f.name}__bytes`").alias("logical_bytes")))
    out = wide.select(F.col("__rows").alias("table_rows"), F.explode(F.array(*rows)).alias("_r"))
    return out.select(F.lit(table).alias("table_name"), "table_rows",
                      F.lit(len(df.columns)).cast("int").alias("table_columns"), "_r.*")


def missing_report(df: DataFrame, table: str) -> DataFrame:
    prof = column_profile(df, table)
    ratio = F.try_divide(F.col("nulls").cast("double"), F.col("table_rows"))
    return prof.select("table_name", "column_name", "nulls", ratio.alias("ratio"),
                       (ratio > MISSING_LIMIT).alias("issue"))


def duplicate_report(df: DataFrame, table: str) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("rows"))
    dup = F.col("rows") - F.lit(df.distinct().count())
    return counts.select(F.lit(table).alias("table_name"), "rows", dup.alias("duplicates"),
                         F.try_divide(dup.cast("double"), F.col("rows")).alias("ratio"), (dup > 0).alias("issue"))


def _check(table: str, check: str, column: str | None, observed: Column, passed: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                    F.lit(column).cast("string").alias("column_name"), observed.cast("double").alias("observed"),
                    passed.alias("passed"))


def validation_checks(df: DataFrame, table: str, kind: str) -> DataFrame:
    """Every check for one table: missing and duplicates always, then sensor or driving checks."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_is_null(df, c)).alias(f"{c}__nulls") for c in df.columns]
    ranges = []
    if kind == "sensor":
        for name, lo, hi in SENSOR_RANGES:
            c = resolve(df, name)
            if c is not None:
                x = F.col(c)
                aggs.append(F.count_if(x.isNotNull() & ((x < lo) | (x > hi))).alias(f"{name}__range"))
                ranges.append(name)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if kind == "driving":
        aggs += [F.count_distinct(c).alias(f"{c}__distinct") for c in strings]
    wide = df.agg(*aggs).withColumn("__distinct_rows", F.lit(df.distinct().count()))
    rows_ = F.col("__rows")
    checks = []
    for c in df.columns:
        share = F.try_divide(F.col(f"`{c}__nulls`").cast("double"), rows_)
        checks.append(_check(table, "missing", c, share, ~(F.coalesce(share, F.lit(0.0)) > MISSING_LIMIT)))
    dups = rows_ - F.col("__distinct_rows")
    checks.append(_check(table, "duplicates", None, dups, dups == 0))
    if kind == "sensor":
        for name in SENSOR_REQUIRED:
            if resolve(df, name) is None:
                checks.append(_check(table, "required", name, F.lit(1.0), F.lit(False)))
        for name in ranges:
            n = F.col(f"`{name}__range`")
            checks.append(_check(table, "ranges", name, n, n == 0))
    if kind == "driving":
        has_label = any(c in df.columns for c in LABEL_NAMES)
        checks.append(_check(table, "label", None, F.lit(1.0 if has_label else 0.0), F.lit(has_label)))
        for c in strings:
            share = F.try_divide(F.col(f"`{c}__distinct`").cast("double"), rows_)
            checks.append(_check(table, "cardinality", c, share, ~(F.coalesce(share, F.lit(0.0)) > CARDINALITY_LIMIT)))
    return wide.select(F.explode(F.array(*checks)).alias("_c")).select("_c.*")


def quality_record(df: DataFrame, table: str) -> DataFrame:
    """One row: samples, features, null and duplicate ratios, and the 0-100 quality score.

    score = 40 (1 - null cell ratio) + 30 (1 - duplicate ratio) + 30 min(v / 10, 1), with
    v the mean sample variance of the numeric columns (0 without any).
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = [F.count(F.lit(1)).alias("samples")]
    aggs += [F.count_if(_is_null(df, c)).alias(f"{c}__nulls") for c in df.columns]
    aggs += [F.var_samp(F.col(c).cast("double")).alias(f"{c}__var") for c in numeric]
    wide = df.agg(*aggs).withColumn("__distinct_rows", F.lit(df.distinct().count()))
    cells = F.col("samples") * len(df.columns)
    nulls = sum((F.col(f"`{c}__nulls`") for c in df.columns[1:]), F.col(f"`{df.columns[0]}__nulls`"))
    null_ratio = F.try_divide(nulls.cast("double"), cells.cast("double"))
    dup_ratio = F.try_divide((F.col("samples") - F.col("__distinct_rows")).cast("double"), F.col("samples"))
    variance = F.lit(0.0)
    if numeric:
        vars_ = F.filter(F.array(*[F.col(f"`{c}__var`") for c in numeric]), lambda v: v.isNotNull())
        total = F.aggregate(vars_, F.lit(0.0), lambda acc, v: acc + v)
        variance = F.coalesce(F.try_divide(total, F.size(vars_).cast("double")), F.lit(0.0))
    score = (40 * (1 - null_ratio) + 30 * (1 - dup_ratio)
             + 30 * F.least(variance / 10.0, F.lit(1.0)))
    return wide.select(F.lit(table).alias("table_name"), "samples",
                       F.lit(len(df.columns)).cast("long").alias("features"),
                       null_ratio.alias("null_ratio"), dup_ratio.alias("duplicate_ratio"),
                       score.alias("quality_score"))
