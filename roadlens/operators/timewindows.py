"""Event-time windows: tumbling window aggregates and trailing time-range frames.

Tumbling windows are plain grouped aggregates on (entity, length, window start), so
they get map-side partial aggregation and spread a busy vehicle over many keys.
Trailing frames ("the last 300 seconds") run as range windows inside fixed time blocks;
rows near the start of a block are copied in from the block before, so every frame is
complete and no window partition is larger than one block of one vehicle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.sequence import event_micros

MICROS = 1_000_000


def window_start(ts: Column, seconds: Column | int, origin: str) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts``, aligned to ``origin``."""
    origin_ts = F.lit(origin).cast(T.TimestampNTZType())
    offset = F.timestamp_diff("MICROSECOND", origin_ts, ts)
    length = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("long") * MICROS
    start = F.floor(offset / length) * length
    return F.timestamp_add("MICROSECOND", start, origin_ts)


def tumbling(df: DataFrame, entity: str, ts: str, lengths: Sequence[int], origin: str,
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per entity, window length and window start (every length in one pass)."""
    exploded = df.withColumn("window_seconds", F.explode(F.array(*[F.lit(int(s)) for s in lengths])))
    keyed = exploded.withColumn("window_start", window_start(F.col(ts), F.col("window_seconds"), origin))
    return keyed.groupBy(entity, "window_seconds", "window_start").agg(*aggs)


def trailing_time(df: DataFrame, entity: str, ts: str, key: str, lengths: Sequence[int],
                  aggs: dict, block_seconds: int = 3600) -> DataFrame:
    """Range-frame aggregates over ``[t - L, t]`` per entity for every L in ``lengths``.

    ``aggs`` maps an output name pattern containing ``{L}`` to a function of the window
    spec returning a Column (e.g. ``{"mean_{L}s": lambda w: F.avg("speed_kmh").over(w)}``).
    Rows with a null time lie in no frame; they are spread over separate buckets and the
    caller decides what they show.
    """
    longest = max(lengths)
    if longest > block_seconds:
        raise ValueError("block_seconds must be at least the longest frame")
    block = block_seconds * MICROS
    us = event_micros(F.col(ts))
    own = F.floor(us / block)
    near_next = (us - own * block) >= (block - longest * MICROS)
    null_bucket = -(F.pmod(F.xxhash64(F.col(key)), F.lit(4096)) + 1)
    buckets = F.when(F.col(ts).isNull(), F.array(null_bucket)).when(
        near_next, F.array(own, own + 1)).otherwise(F.array(own))
    staged = (df.withColumn("_us", us)
              .withColumn("_own", F.when(F.col(ts).isNull(), null_bucket).otherwise(own))
              .withColumn("_tb", F.explode(buckets)))
    base = Window.partitionBy(entity, "_tb").orderBy("_us")
    cols = {}
    for length in lengths:
        w = base.rangeBetween(-length * MICROS, Window.currentRow)
        for pattern, fn in aggs.items():
            cols[pattern.format(L=length)] = fn(w)
    out = staged.withColumns(cols).filter(F.col("_tb") == F.col("_own"))
    return out.drop("_us", "_own", "_tb")
