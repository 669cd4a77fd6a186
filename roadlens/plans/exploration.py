"""Exploratory statistics: label balance, correlations, distribution shape, sensor summaries.

Every statistic runs over the whole table (no sampling) as one partial-aggregate job;
only per-column results (a handful of numbers per column) ever reach the driver, and
only where a later step needs them to choose columns or bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import kinematics as K
from roadlens.operators import stats as S
from roadlens.operators.quantiles import quantile_dict
from roadlens.sources.schemas import POLICY_FEATURES, TABLES
from roadlens.sources.tables import load_table

LABEL = "target"
READING_VALUE_COLUMNS = ["speed_kmh", "speed_limit", "acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y",
                         "gyro_z", "latitude", "longitude"]


def _policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "policy_train")


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("id", LABEL)]


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------- labels

def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null label and their share of all rows."""
    df = _policy(spark, data_dir).select(LABEL)
    total = F.sum("rows").over(Window.partitionBy())
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    out = counts.withColumn("share", F.col("rows") / total)
    return out.filter(F.col(LABEL).isNotNull()).select(LABEL, "rows", "share")


CLASS_DISTRIBUTION_SQL = """
SELECT target, count(*) AS rows, count(*) / (SELECT count(*) FROM policy_train) AS share
FROM policy_train WHERE target IS NOT NULL GROUP BY target
"""


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives / positives and an imbalance band (severe > 10, moderate > 5)."""
    df = _policy(spark, data_dir)
    c = df.agg(F.count_if(F.col(LABEL) == 0).alias("negatives"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    ratio = F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double"))
    out = c.withColumn("ratio", F.when(F.col("positives") > 0, ratio))
    band = F.when(F.col("ratio") > 10, "severe").when(F.col("ratio") > 5, "moderate").when(
        F.col("ratio").isNotNull(), "balanced")
    return out.withColumn("band", band)


CLASS_IMBALANCE_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE target = 0) AS negatives, count(*) FILTER (WHERE target = 1) AS positives
           FROM policy_train)
SELECT negatives, positives, CASE WHEN positives > 0 THEN negatives / positives END AS ratio,
       CASE WHEN positives = 0 THEN NULL WHEN negatives / positives > 10 THEN 'severe'
            WHEN negatives / positives > 5 THEN 'moderate' ELSE 'balanced' END AS band
FROM c
"""


# ---------------------------------------------------------------- describe and quantiles

def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric policy column."""
    df = _policy(spark, data_dir)
    return S.describe(df, S.numeric_columns(df))


def _policy_columns_all() -> list[str]:
    return ["id", LABEL, *POLICY_FEATURES]


DESCRIBE_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM policy_train"
    for c in _policy_columns_all()])


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading value column: quartiles, 1.5 IQR fences and the count strictly outside."""
    df = load_table(spark, data_dir, "drive_readings")
    cols = READING_VALUE_COLUMNS
    q = S.quantile_table(df, cols, [0.25, 0.75], ["q1", "q3"])
    fences = q.select("column_name", "q1", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}
    counts = []
    for c in cols:
        lo, hi = bounds[c]
        if lo is None:
            counts.append(F.lit(0).cast("long").alias(f"{c}__outliers"))
        else:
            x = F.col(c).cast("double")
            counts.append(F.count_if((x < lo) | (x > hi)).alias(f"{c}__outliers"))
    out = S.unpivot_stats(df.agg(*counts), cols, ["outliers"])
    return fences.join(out, "column_name").select("column_name", "q1", "q3", "lower", "upper", "outliers")


IQR_OUTLIER_REPORT_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM drive_readings WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) "
    f"AS outliers FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM drive_readings)"
    for c in READING_VALUE_COLUMNS])


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate q25, q50, q75 and q95 of every reading value column (bounded memory)."""
    df = load_table(spark, data_dir, "drive_readings")
    return S.approx_quantile_table(df, READING_VALUE_COLUMNS, [0.25, 0.5, 0.75, 0.95],
                                   ["q25", "q50", "q75", "q95"])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per reading column; near-unique text columns flagged."""
    df = load_table(spark, data_dir, "drive_readings")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.approx_count_distinct(c, 0.02).alias(f"{c}__approx_distinct") for c in df.columns]
    wide = df.agg(*aggs)
    strings = set(S.string_columns(df))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__approx_distinct`").alias("approx_distinct"),
                     (F.col(f"`{c}__approx_distinct`") / F.col("__rows") > 0.8 if c in strings
                      else F.lit(None).cast("boolean")).alias("high_cardinality"))
            for c in df.columns]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# ---------------------------------------------------------------- correlation

def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each policy feature with the label, on pairwise-complete rows."""
    df = _policy(spark, data_dir)
    return S.correlations_with(df, _features(df), LABEL)


def _corr_sql(a: str, b: str, table: str = "policy_train") -> str:
    return (f"(SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) "
            f"THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END FROM "
            f"(SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM {table} "
            f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL))")


TARGET_CORRELATION_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, {_corr_sql(c, LABEL)} AS r, "
    f"(SELECT count(*) FROM policy_train WHERE {c} IS NOT NULL AND target IS NOT NULL) AS pairs"
    for c in POLICY_FEATURES])


def top_correlated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features most correlated with the label by |r|, sign kept, ranked 1..k."""
    return S.rank_by_abs(target_correlation(spark, data_dir), k)


TOP_CORRELATED_SQL = f"""
WITH c AS ({TARGET_CORRELATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS INTEGER) AS rank, column_name, r
FROM c ORDER BY abs(r) DESC NULLS LAST, column_name LIMIT 10
"""


def correlation_matrix(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Pairwise r among the k features most correlated with the label, plus the label."""
    df = _policy(spark, data_dir)
    top = [r["column_name"] for r in S.rank_by_abs(S.correlations_with(df, _features(df), LABEL), k)
           .orderBy("rank").collect()]
    return S.correlation_pairs(df, [*top, LABEL])


# ---------------------------------------------------------------- distribution shape

def upper_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: mean, median, upper IQR fence and the count strictly above it."""
    df = _policy(spark, data_dir)
    feats = _features(df)
    means = S.unpivot_stats(df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in feats]),
                            feats, ["mean"])
    q = S.quantile_table(df, feats, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    stats = means.join(q, "column_name").select(
        "column_name", "mean", "median", (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    fence = {r["column_name"]: r["upper_fence"] for r in stats.select("column_name", "upper_fence").collect()}
    counts = [(F.count_if(F.col(c).cast("double") > fence[c]) if fence[c] is not None
               else F.lit(0).cast("long")).alias(f"{c}__above") for c in feats]
    above = S.unpivot_stats(df.agg(*counts), feats, ["above"])
    return stats.join(above, "column_name")


UPPER_OUTLIERS_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper_fence, "
    f"(SELECT count(*) FROM policy_train p2 WHERE p2.{c} > (SELECT quantile_cont({c}, 0.75) + 1.5 * "
    f"(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) FROM policy_train)) AS above FROM policy_train"
    for c in POLICY_FEATURES])


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased skewness, excess kurtosis and a skew band per feature."""
    df = _policy(spark, data_dir)
    m = S.moments(df, _features(df))
    return m.select("column_name", "skewness", "kurtosis", S.skew_band(F.col("skewness")).alias("band"))


def _moment_sql(c: str) -> str:
    return (f"(SELECT count(x) AS n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, "
            f"avg(power(x - mu, 4)) AS m4, min(x) AS lo, max(x) AS hi FROM "
            f"(SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM policy_train "
            f"WHERE {c} IS NOT NULL))")


DISTRIBUTION_SHAPE_SQL = _union_sql([
    f"SELECT '{c}' AS column_name, sk AS skewness, ku AS kurtosis, "
    f"CASE WHEN abs(sk) > 2 THEN 'severe' WHEN abs(sk) > 1 THEN 'moderate' WHEN sk IS NOT NULL THEN 'mild' END AS band "
    f"FROM (SELECT CASE WHEN lo < hi THEN m3 / power(m2, 1.5) END AS sk, "
    f"CASE WHEN lo < hi THEN m4 / (m2 * m2) - 3 END AS ku FROM {_moment_sql(c)})"
    for c in POLICY_FEATURES])


def normality_test(spark: SparkSession, data_dir: str, alpha: float = 0.001) -> DataFrame:
    """D'Agostino-Pearson K2 per feature over all non-null values; non-normal when p < alpha."""
    df = _policy(spark, data_dir)
    m = S.moments(df, _features(df))
    k2, p = S.dagostino_k2(F.col("n"), F.col("skewness"), F.col("kurtosis"))
    ok = (F.col("n") >= 8) & F.col("skewness").isNotNull()
    return m.select("column_name", "n", F.when(ok, k2).alias("statistic"), F.when(ok, p).alias("p_value")
                    ).withColumn("non_normal", F.col("p_value") < alpha)


# ---------------------------------------------------------------- sensor summaries

def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of GPS speed from its minimum to maximum, empty bins included."""
    return S.histogram(load_table(spark, data_dir, "gps_fixes"), "speed_kmh", bins, spark)


HISTOGRAM_SQL = """
WITH v AS (SELECT speed_kmh AS x FROM gps_fixes WHERE speed_kmh IS NOT NULL),
e0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
e AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM e0),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM e),
b AS (SELECT x, least(greatest(CAST(floor((x - lo) / w) AS INTEGER) + 1, 1), 50) AS b0, lo, w FROM v, w),
f AS (SELECT CASE WHEN b0 > 1 AND x < lo + (b0 - 1) * w THEN b0 - 1
                  WHEN b0 < 50 AND x >= lo + b0 * w THEN b0 + 1 ELSE b0 END AS bin FROM b),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, CASE WHEN g.bin = 50 THEN hi ELSE lo + g.bin * w END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""


def gps_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude spans in degrees, and x 111 as rough kilometres."""
    df = load_table(spark, data_dir, "gps_fixes")
    out = df.agg((F.max("latitude") - F.min("latitude")).alias("lat_span"),
                 (F.max("longitude") - F.min("longitude")).alias("lon_span"))
    return out.select("lat_span", "lon_span", (F.col("lat_span") * 111).alias("lat_km"),
                      (F.col("lon_span") * 111).alias("lon_km"))


GPS_EXTENT_SQL = """
SELECT max(latitude) - min(latitude) AS lat_span, max(longitude) - min(longitude) AS lon_span,
       (max(latitude) - min(latitude)) * 111 AS lat_km, (max(longitude) - min(longitude)) * 111 AS lon_km
FROM gps_fixes
"""


def speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and sample standard deviation of GPS speed."""
    df = load_table(spark, data_dir, "gps_fixes")
    return df.agg(F.avg("speed_kmh").alias("mean"), F.max("speed_kmh").alias("max"),
                  F.stddev_samp("speed_kmh").alias("std"))


SPEED_SUMMARY_SQL = "SELECT avg(speed_kmh) AS mean, max(speed_kmh) AS max, stddev_samp(speed_kmh) AS std FROM gps_fixes"


def speed_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of GPS fixes faster than 80 and 120 km/h."""
    df = load_table(spark, data_dir, "gps_fixes")
    c = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("speed_kmh") > 80).alias("over_80"),
               F.count_if(F.col("speed_kmh") > 120).alias("over_120"))
    return c.select("over_80", F.try_divide(F.col("over_80"), F.col("n")).alias("share_over_80"),
                    "over_120", F.try_divide(F.col("over_120"), F.col("n")).alias("share_over_120"))


SPEED_EXCEEDANCE_SQL = """
SELECT count(*) FILTER (WHERE speed_kmh > 80) AS over_80, count(*) FILTER (WHERE speed_kmh > 80) / count(*) AS share_over_80,
       count(*) FILTER (WHERE speed_kmh > 120) AS over_120, count(*) FILTER (WHERE speed_kmh > 120) / count(*) AS share_over_120
FROM gps_fixes
"""


def acceleration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and max of total acceleration; mean and deviation of gravity-free."""
    df = load_table(spark, data_dir, "accel_samples")
    x, y, z = F.col("acc_x"), F.col("acc_y"), F.col("acc_z")
    t = df.select(K.total_acceleration(x, y, z).alias("t"), K.linear_acceleration(x, y, z).alias("l"))
    return t.agg(F.avg("t").alias("total_mean"), F.stddev_samp("t").alias("total_std"),
                 F.max("t").alias("total_max"), F.avg("l").alias("linear_mean"),
                 F.stddev_samp("l").alias("linear_std"))


ACCELERATION_SUMMARY_SQL = """
WITH t AS (SELECT sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z) AS t,
                  sqrt(acc_x*acc_x + acc_y*acc_y + (acc_z - 9.8)*(acc_z - 9.8)) AS l FROM accel_samples)
SELECT avg(t) AS total_mean, stddev_samp(t) AS total_std, max(t) AS total_max, avg(l) AS linear_mean,
       stddev_samp(l) AS linear_std FROM t
"""


def high_acceleration_events(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Samples whose total acceleration is strictly above its q-quantile: threshold, count, share."""
    df = load_table(spark, data_dir, "accel_samples")
    t = df.select(K.total_acceleration(F.col("acc_x"), F.col("acc_y"), F.col("acc_z")).alias("t"))
    threshold = S.quantile_values(t, ["t"], [q])["t"][0]
    th = F.lit(threshold).cast("double")
    return t.agg(F.count_if(F.col("t") > th).alias("events"), F.count(F.lit(1)).alias("n")).select(
        th.alias("threshold"), "events", F.try_divide(F.col("events"), F.col("n")).alias("share"))


HIGH_ACCELERATION_EVENTS_SQL = """
WITH t AS (SELECT sqrt(acc_x*acc_x + acc_y*acc_y + acc_z*acc_z) AS t FROM accel_samples),
q AS (SELECT quantile_cont(t, 0.95) AS th FROM t)
SELECT th AS threshold, count(*) FILTER (WHERE t > th) AS events, count(*) FILTER (WHERE t > th) / count(*) AS share
FROM t, q GROUP BY th
"""


# ---------------------------------------------------------------- looking at rows

def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n training policies with the smallest id, in id order."""
    return _policy(spark, data_dir).orderBy("id").limit(n)


PREVIEW_SQL = "SELECT * FROM policy_train ORDER BY id LIMIT 5"


def sample_fixed(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of min(rows, n) policies without replacement.

    Each row gets a seeded 64-bit hash of its id; the n smallest hashes form the sample,
    found by a distributed top-n, so the choice does not depend on partitioning.
    """
    from roadlens.operators.sampling import hash_sample
    return hash_sample(_policy(spark, data_dir), n, seed, key=("id",))


# ---------------------------------------------------------------- sensor feeds

SENSOR_FEEDS = ("gps_fixes", "accel_samples", "speed_samples")


def sensor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every measured column of the sensor feeds."""
    out = None
    for feed in SENSOR_FEEDS:
        df = load_table(spark, data_dir, feed)
        found = S.describe(df, S.numeric_columns(df, exclude=["user_id"])).select(F.lit(feed).alias("feed"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def _feed_columns(feed: str) -> list[str]:
    return [f.name for f in TABLES[feed].fields if isinstance(f.dataType, T.NumericType) and f.name != "user_id"]


def _feed_stats_sql(feed: str, c: str, source: str = "") -> str:
    return (f"SELECT '{feed}' AS feed, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
            f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
            f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max "
            f"FROM {source or feed}")


SENSOR_DESCRIBE_SQL = _union_sql([_feed_stats_sql(feed, c) for feed in SENSOR_FEEDS for c in _feed_columns(feed)])


def sensor_feed_profile(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """``sensor_describe`` with total acceleration, and a histogram of every column from its least to its greatest value.

    Besides the quartiles, a feed is read twice: once for all columns' statistics, once for their histograms.
    """
    out = None
    for feed in SENSOR_FEEDS:
        df = load_table(spark, data_dir, feed)
        if feed == "accel_samples":
            df = df.withColumn("total_acceleration",
                               K.total_acceleration(F.col("acc_x"), F.col("acc_y"), F.col("acc_z")))
        rows = S.describe(df, S.numeric_columns(df, exclude=["user_id"])).collect()  # a row per column
        stats = spark.createDataFrame(rows, "column_name string, count long, mean double, std double, min double, "
                                            "q25 double, q50 double, q75 double, max double")
        bounds = {r["column_name"]: (r["min"], r["max"]) for r in rows if r["count"]}
        shapes = S.histograms(df, bounds, bins) if bounds else spark.createDataFrame(
            [], "column_name string, histogram array<long>")
        found = stats.join(shapes, "column_name", "left").select(F.lit(feed).alias("feed"), "*")
        out = found if out is None else out.unionByName(found)
    return out


# ---------------------------------------------------------------- drift

def policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy feature, how far the policies to score moved from the training policies' deciles."""
    train, test = _policy(spark, data_dir), load_table(spark, data_dir, "policy_test")
    columns = _features(train)
    deciles = quantile_dict(train, columns, [k / 10 for k in range(1, 10)], actual=True)
    edges = {c: sorted({edge for edge in found if edge is not None}) for c, found in deciles.items()}
    return S.stability_index(train, test, columns, edges)


def _drift_sql(c: str) -> str:
    edges = ", ".join(f"quantile_disc({c}, {k / 10})" for k in range(1, 10))
    place = f"CASE WHEN {c} IS NULL THEN -1 ELSE len(list_filter((SELECT list_distinct([{edges}]) FROM policy_train), lambda e: e < {c})) END"
    share = "greatest(coalesce({0}.n, 0) / (SELECT count(*) FROM {1}), 0.0001)"
    p, q = share.format("a", "policy_train"), share.format("b", "policy_test")
    return (f"SELECT '{c}' AS column_name, sum(({q} - {p}) * ln({q} / {p})) AS psi "
            f"FROM (SELECT {place} AS bin, count(*) AS n FROM policy_train GROUP BY 1) a "
            f"FULL JOIN (SELECT {place} AS bin, count(*) AS n FROM policy_test GROUP BY 1) b USING (bin)")


POLICY_DRIFT_SQL = _union_sql([_drift_sql(c) for c in POLICY_FEATURES])
