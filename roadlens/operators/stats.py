"""Column statistics as tidy frames: one row per column (or per column pair).

All statistics of a frame are computed in one aggregate job with partial aggregation,
then unpivoted.  Exact quantiles interpolate linearly at position ``p (n - 1)`` like
pandas and DuckDB's ``quantile_cont``; they come from ``operators.quantiles``, which
narrows sketch brackets instead of gathering a column's values in one task.
``approx_quantile_table`` is the one-pass, bounded-memory alternative.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.quantiles import exact_quantiles, joined_batches, quantile_dict
from roadlens.session import ship_package


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def unpivot_stats(wide: DataFrame, columns: Sequence[str], stats: Sequence[str],
                  name: str = "column_name") -> DataFrame:
    """Turn a one-row frame with ``{column}__{stat}`` fields into one row per column."""
    rows = [F.struct(F.lit(c).alias(name), *[F.col(f"`{c}__{s}`").alias(s) for s in stats])
            for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                   names: Sequence[str]) -> DataFrame:
    """Exact interpolated quantiles per column: ``column_name`` and one column per prob.

    Every column has a row; quantiles of a column without values are null.
    """
    spark = df.sparkSession
    found = quantile_dict(df, columns, probs)
    schema = T.StructType([T.StructField("column_name", T.StringType(), False),
                           *[T.StructField(n, T.DoubleType(), True) for n in names]])
    return spark.createDataFrame([(c, *found[c]) for c in columns], schema)


def approx_quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy); values are actual column values."""
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"{c}__q")
                    for c in columns])
    out = unpivot_stats(wide, columns, ["q"])
    return out.select("column_name", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def quantile_values(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """The same exact quantiles collected as ``{column: [q...]}`` (small: one list per column)."""
    return quantile_dict(df, columns, probs)


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """``{column: (q1, q3, lower, upper)}``; all None for an all-null column."""
    out = {}
    for c, (q1, q3) in quantile_values(df, columns, [0.25, 0.75]).items():
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            out[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def spreads(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """``{column: (mean, population deviation, minimum, maximum)}``; all None for an all-null column.

    Hundreds of aggregates in one query are too many for Spark to compile, so each task adds
    up its columns as arrays, and a row per task and column is put together afterwards.
    """
    columns = list(columns)
    if not columns:
        return {}
    ship_package(df.sparkSession)

    def partial(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in joined_batches(parts):
            found = []
            for slot, column in enumerate(held.columns):
                x = column.drop_null().to_numpy()
                if len(x):
                    with np.errstate(all="ignore"):
                        total = x.sum()
                        found.append((slot, len(x), total, np.square(x - total / len(x)).sum(), np.fmin.reduce(x), x.max()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)],
                                                 names=["slot", "n", "total", "squares", "low", "high"])

    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = numbers.mapInArrow(partial, "slot long, n long, total double, squares double, low double, high double")
    own = Window.partitionBy("slot")
    apart = F.col("total") / F.col("n") - F.col("mean")
    rows = parts.withColumn("mean", F.sum("total").over(own) / F.sum("n").over(own)).groupBy("slot").agg(
        F.first("mean").alias("mean"), F.sqrt(F.sum(F.col("squares") + F.col("n") * apart * apart) / F.sum("n")).alias("std"),
        F.min("low").alias("low"), F.max("high").alias("high")).collect()
    found = {columns[r["slot"]]: (r["mean"], r["std"], r["low"], r["high"]) for r in rows}
    return {c: found.get(c, (None,) * 4) for c in columns}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    out = unpivot_stats(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    quartiles = quantile_table(df, columns, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return out.join(quartiles, "column_name").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _pair_aggs(a: str, b: str, tag: str) -> list[Column]:
    """Aggregates for Pearson r of ``a`` and ``b`` over rows where both are non-null."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return [F.count(x).alias(f"{tag}__n"), F.covar_samp(x, y).alias(f"{tag}__cov"),
            F.stddev_samp(x).alias(f"{tag}__sx"), F.stddev_samp(y).alias(f"{tag}__sy"),
            (F.min(x) == F.max(x)).alias(f"{tag}__cx"), (F.min(y) == F.max(y)).alias(f"{tag}__cy")]


def _pearson(tag: str) -> Column:
    n, cov = F.col(f"`{tag}__n`"), F.col(f"`{tag}__cov`")
    sx, sy = F.col(f"`{tag}__sx`"), F.col(f"`{tag}__sy`")
    flat = F.coalesce(F.col(f"`{tag}__cx`"), F.lit(True)) | F.coalesce(F.col(f"`{tag}__cy`"), F.lit(True))
    return F.when((n >= 2) & ~flat, F.try_divide(cov, sx * sy))


def correlations_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each feature with ``target`` on pairwise-complete rows, and the pair count."""
    aggs = []
    for c in features:
        aggs += _pair_aggs(c, target, c)
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), _pearson(c).alias("r"), F.col(f"`{c}__n`").alias("pairs"))
            for c in features]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strict lower triangle of Pearson r among ``columns``: (col_a earlier, col_b later, r)."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_aggs(a, b, f"p{i}")
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), _pearson(f"p{i}").alias("r"))
            for i, (a, b) in enumerate(pairs)]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def rank_by_abs(corr: DataFrame, k: int) -> DataFrame:
    """Top ``k`` rows by |r| descending (nulls last), ties by column name; rank 1..k.

    ``corr`` has one row per column, so this sorts a handful of rows.
    """
    top = corr.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("column_name").asc()).limit(k)
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("column_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "r")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, biased skewness and excess kurtosis per column; null at zero spread."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.skewness(x).alias(f"{c}__skew"),
                 F.kurtosis(x).alias(f"{c}__kurt"), (F.min(x) == F.max(x)).alias(f"{c}__flat")]
    out = unpivot_stats(df.agg(*aggs), columns, ["n", "skew", "kurt", "flat"])
    flat = F.coalesce(F.col("flat"), F.lit(True))
    return out.select("column_name", "n",
                      F.when(~flat, F.col("skew")).alias("skewness"),
                      F.when(~flat, F.col("kurt")).alias("kurtosis"))


def skew_band(skew: Column) -> Column:
    a = F.abs(skew)
    return F.when(a > 2, "severe").when(a > 1, "moderate").when(a.isNotNull(), "mild")


def dagostino_k2(n: Column, skew: Column, kurt_excess: Column) -> tuple[Column, Column]:
    """D'Agostino-Pearson omnibus statistic and its chi-square(2) p-value.

    Uses the 1990 D'Agostino, Belanger and D'Agostino transforms of the biased sample
    skewness (Z1) and kurtosis (Z2); ``p = exp(-K2 / 2)``.
    """
    n = n.cast("double")
    g, b = skew, kurt_excess + 3.0
    y = g * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = 1.0 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2.0 / (w2 - 1))
    z1 = delta * F.asinh(y / alpha)
    mean_b = 3.0 * (n - 1) / (n + 1)
    var_b = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b - mean_b) / F.sqrt(var_b)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    term = (1 - 2.0 / a) / (1 + x * F.sqrt(2.0 / (a - 4)))
    z2 = (1 - 2.0 / (9 * a) - F.cbrt(term)) / F.sqrt(2.0 / (9 * a))
    k2 = z1 * z1 + z2 * z2
    return k2, F.exp(-k2 / 2.0)


def histogram(df: DataFrame, column: str, bins: int, spark) -> DataFrame:
    """Equal-width bins from min to max; bin b holds [lo + (b-1)w, lo + bw), the last also hi.

    A constant column spans value +/- 0.5.  Empty bins are listed with count 0.  The two
    bounds come back to the driver as scalars; the counting is one partial aggregate.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    ext = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if ext["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = ext["lo"], ext["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins

    def lower(b: Column) -> Column:
        return F.lit(lo) + (b - 1) * F.lit(w)

    guess = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    b0 = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    fixed = (F.when((b0 > 1) & (F.col("x") < lower(b0)), b0 - 1)
             .when((b0 < bins) & (F.col("x") >= lower(b0 + 1)), b0 + 1)
             .otherwise(b0))
    counts = vals.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin", lower(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.orderBy("bin")


def histograms(df: DataFrame, bounds: dict[str, tuple[float, float]], bins: int) -> DataFrame:
    """``column_name`` and ``histogram``: counts of ``bins`` equal-width bins of every column, in one pass.

    ``bounds`` gives each column's least and greatest value.  A bin holds its lower edge, the
    last one both; a constant column spans its value +/- 0.5.  Nulls are in no bin.
    """
    spans = {c: (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi) for c, (lo, hi) in bounds.items()}
    names = F.array(*[F.lit(c) for c in spans])
    places = [F.when(F.col(c).isNotNull(),
                     F.least(F.floor((F.col(c).cast("double") - lo) / ((hi - lo) / bins)), F.lit(bins - 1)))
              for c, (lo, hi) in spans.items()]
    counts = (df.select(F.posexplode(F.array(*places)).alias("column", "bin")).filter(F.col("bin").isNotNull())
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    by_bin = F.map_from_entries(F.collect_list(F.struct(F.col("bin").cast("int"), "n")))  # at most a row per bin
    filled = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                         lambda b: F.coalesce(F.try_element_at(F.col("by_bin"), b), F.lit(0)))
    return counts.groupBy("column").agg(by_bin.alias("by_bin")).select(
        F.element_at(names, F.col("column") + 1).alias("column_name"), filled.alias("histogram"))


def stability_index(before: DataFrame, after: DataFrame, columns: Sequence[str], edges: dict[str, list[float]],
                    least_share: float = 1e-4) -> DataFrame:
    """``column_name`` and ``psi``: how far each column's shares per bin moved from ``before`` to ``after``.

    A column's bins reach up to and including each of its ``edges``, then beyond the last
    one; nulls are a bin of their own.  Shares below ``least_share`` count as that.
    """
    n_before, n_after = before.count(), after.count()

    def binned(df: DataFrame, is_after: int) -> DataFrame:
        places = [F.when(F.col(c).isNull(), F.lit(-1)).otherwise(_edges_below(F.col(c), edges[c])) for c in columns]
        return df.select(F.posexplode(F.array(*places)).alias("column", "bin"), F.lit(is_after).alias("after"))

    counts = binned(before, 0).unionByName(binned(after, 1)).groupBy("column", "bin").agg(
        F.sum(1 - F.col("after")).alias("before"), F.sum("after").alias("after"))
    p, q = (F.greatest(F.col(c) / F.lit(float(max(n, 1))), F.lit(least_share))
            for c, n in (("before", n_before), ("after", n_after)))
    names = F.array(*[F.lit(c) for c in columns])
    return counts.groupBy("column").agg(F.sum((q - p) * F.log(q / p)).alias("psi")).select(
        F.element_at(names, F.col("column") + 1).alias("column_name"), "psi")


def _edges_below(x: Column, edges: Sequence[float]) -> Column:
    """How many of the ascending ``edges`` lie below ``x``."""
    below = F.lit(0)
    for edge in edges:
        below = below + (x > edge).cast("int")
    return below
