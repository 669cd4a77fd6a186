"""Skew-safe ordered series: row positions, trailing row frames and forward fill.

Trailing frames that count rows ("this reading and the 49 before it") need the rows of a
series in order.  ``Window.partitionBy(vehicle)`` would send each vehicle to one task, so a
single busy vehicle (a 10 Hz test logger, or one series holding a large share of the
table) would become one giant task.  Instead:

1. Each row gets a *chunk*: its vehicle plus a fixed-length time bucket.  A chunk is small
   because a device can only log so many rows per bucket.  Rows without a time are cut
   by their tie-break key instead.
2. A small aggregate counts rows per chunk; a window over that small table gives each
   chunk's start offset, and a ``row_number`` inside the chunk gives every row its exact
   0-based position in its series.
3. Positions are cut into fixed-size blocks.  The last ``lookback`` rows of a block are
   copied into the next block, so every frame reaching ``lookback`` rows back is complete
   inside one block.  Windows then run on ``partitionBy(vehicle, block)`` - bounded groups
   however skewed the vehicles are - and the copies are dropped afterwards.

A series that spans the whole table has no chunks: its rows are sorted in ranges, and a
range's rows start where those before it end.

Sessions are added up within each block; a session that crosses into the next block is put
together from its parts.

Forward fill has no bound on how far back it reaches, so it fills inside each block and
takes the rest from a small per-block table of last seen values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "1970-01-01 00:00:00"
NULL_TIME_CHUNK = 1 << 62
ENT_NULL, ENT_KEY, CHUNK, POS, BLOCK, OWN = "_ent_null", "_ent_key", "_chunk", "_pos", "_blk", "_own_blk"
HELPERS = (ENT_NULL, ENT_KEY, CHUNK, POS, BLOCK, OWN)


@dataclass(frozen=True)
class Series:
    """How rows form ordered series.

    ``entity`` names the series key (``None``: the whole table is one series).  Rows are
    ordered by the ``prefix`` columns (of whole-table series), then ``time``, then the
    ``tiebreak`` columns, all ascending with nulls last; together they should make the order unique (rows tied on
    all of them must be interchangeable).  ``time`` is a timestamp cut into
    ``chunk_seconds`` buckets, or - with ``numeric_shift`` set - an integral order key
    cut by dropping its low ``numeric_shift`` bits.  ``chunk_seconds``, ``numeric_shift``
    and ``block_rows`` size the pieces the work is split into, and ``partitions`` (default:
    the session's setting) is the number of tasks they are dealt to; they change the plan,
    never the result.
    """

    entity: str | None = "user_id"
    time: str = "timestamp"
    tiebreak: tuple[str, ...] = field(default_factory=tuple)
    prefix: tuple[str, ...] = field(default_factory=tuple)
    chunk_seconds: int = 3600
    numeric_shift: int | None = None
    block_rows: int = 1 << 16
    partitions: int | None = None

    def order(self) -> list[Column]:
        keys = [*self.prefix, self.time, *self.tiebreak]
        return [F.col(c).asc_nulls_last() for c in keys]


def event_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, with no time-zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast(T.TimestampNTZType()), ts)


def _dealt(df: DataFrame, spec: Series, piece: str) -> DataFrame:
    """The rows dealt by series and ``piece`` to ``spec.partitions`` tasks, if that is set."""
    return df.repartition(spec.partitions, ENT_NULL, ENT_KEY, piece) if spec.partitions else df


def _with_entity(df: DataFrame, spec: Series) -> DataFrame:
    if spec.entity is None:
        return df.withColumns({ENT_NULL: F.lit(False), ENT_KEY: F.lit(0).cast("long")})
    dtype = df.schema[spec.entity].dataType
    ent = F.col(spec.entity)
    return df.withColumns({ENT_NULL: ent.isNull(), ENT_KEY: F.coalesce(ent, F.lit(0).cast(dtype))})


def _null_time_chunk(df: DataFrame, spec: Series) -> Column:
    """Chunk of a row without a time value, so such rows do not all share one chunk.

    They are ordered by the tie-break columns, so an integral first tie-break is cut into
    ranges of 65,536 values (nulls last), which keeps chunk order equal to row order.
    Without tie-break columns such rows are interchangeable and are spread by a hash.
    With another kind of tie-break they stay in one chunk per series.
    """
    base = F.lit(NULL_TIME_CHUNK)
    if spec.tiebreak and isinstance(df.schema[spec.tiebreak[0]].dataType, T.IntegralType):
        sub = F.coalesce(F.shiftright(F.col(spec.tiebreak[0]).cast("long"), 16), F.lit(1 << 48))
        return base + sub
    if not spec.tiebreak:
        return base + F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(4096))
    return base


def _chunk(df: DataFrame, spec: Series) -> Column:
    t = F.col(spec.time)
    if spec.numeric_shift is not None:
        bucket = F.shiftright(t.cast("long"), spec.numeric_shift)
    else:
        bucket = F.floor(event_micros(t) / (spec.chunk_seconds * 1_000_000))
    bucket = F.when(t.isNull(), _null_time_chunk(df, spec)).otherwise(bucket)
    return bucket


def with_positions(df: DataFrame, spec: Series) -> DataFrame:
    """Add the exact 0-based position of each row in its series, plus the entity helpers.

    Positions that an earlier step kept (``over_series`` with ``keep_position``) are used
    again, which saves sorting and moving wide rows once more.
    """
    if POS in df.columns:
        return _with_entity(df, spec)
    if spec.entity is None:
        return _table_positions(df, spec)
    keyed = _dealt(_with_entity(df, spec).withColumn(CHUNK, _chunk(df, spec)), spec, CHUNK)
    part = [ENT_NULL, ENT_KEY]
    counts = keyed.groupBy(*part, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*part).orderBy(CHUNK)
    starts = counts.select(*part, CHUNK, (F.sum("_n").over(running) - F.col("_n")).alias("_start"))
    joined = keyed.join(starts, [*part, CHUNK])
    in_chunk = Window.partitionBy(*part, CHUNK).orderBy(*spec.order())
    return (joined.withColumn(POS, F.col("_start") + F.row_number().over(in_chunk) - 1)
            .drop("_start", CHUNK))


def _table_positions(df: DataFrame, spec: Series) -> DataFrame:
    """Positions in a series that spans the whole table, from counts per range of its order.

    The rows are sorted in ranges of nearly equal size, one per partition, and checkpointed, so
    that both the counts and the rows' places come from the same ranges.
    """
    ranges = (_with_entity(df, spec).repartitionByRange(*spec.order()).sortWithinPartitions(*spec.order())
              .checkpoint(eager=True))
    # The identifier holds the partition in its upper bits and the row's place in the lower 33.
    placed = ranges.withColumn("_place", F.monotonically_increasing_id()).withColumn(
        "_range", F.shiftright("_place", 33))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over a row per partition
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (placed.join(F.broadcast(starts), "_range").withColumn(POS, F.col("_start") + place)
            .drop("_place", "_range", "_start"))


def block_window(spec: Series) -> WindowSpec:
    """Window over one block of one series, in series order."""
    return Window.partitionBy(ENT_NULL, ENT_KEY, BLOCK).orderBy(POS)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """Frame of the current row and up to ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def over_series(df: DataFrame, spec: Series, lookback: int,
                steps: Callable[[DataFrame, WindowSpec], DataFrame],
                keep_position: bool = False) -> DataFrame:
    """Run window ``steps`` that look at most ``lookback`` rows back, skew-safely.

    ``steps(frame, w)`` receives the blocked frame and the block window ``w`` and adds
    columns with window functions over ``w`` (``F.lag(c).over(w)``,
    ``F.avg(c).over(trailing(w, 10))``, ...).  Nested windows add their reaches:
    a 10-row mean of a 5-row variance needs ``lookback = 9 + 4``.
    """
    if lookback < 0 or lookback >= spec.block_rows:
        raise ValueError("lookback must be in [0, block_rows)")
    positioned = with_positions(df, spec)
    size = spec.block_rows
    own = F.floor(F.col(POS) / size)
    offset = F.col(POS) - own * size
    blocks = F.when(offset >= size - lookback, F.array(own, own + 1)).otherwise(F.array(own))
    blocked = positioned.withColumn(OWN, own).withColumn(BLOCK, F.explode(blocks))
    out = steps(blocked, block_window(spec)).filter(F.col(BLOCK) == F.col(OWN))
    return out.drop(*[c for c in HELPERS if not (c == POS and (keep_position or POS in df.columns))])


def forward_fill(df: DataFrame, spec: Series, columns: Sequence[str],
                 fallback: dict[str, Column] | None = None) -> DataFrame:
    """Replace nulls by the latest earlier non-null value of the same series.

    Values still missing (nothing earlier in the series) take ``fallback[c]`` when given.
    Works block by block: a fill inside the block, then the last value of the nearest
    earlier block that has one, taken from a per-block summary table.
    """
    fallback = fallback or {}
    positioned = with_positions(df, spec)
    part = [ENT_NULL, ENT_KEY]
    blocked = _dealt(positioned.withColumn(BLOCK, F.floor(F.col(POS) / spec.block_rows)), spec, BLOCK)
    upto = block_window(spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = blocked.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(upto) for c in columns})
    lasts = blocked.groupBy(*part, BLOCK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_last_{c}") for c in columns])
    before = Window.partitionBy(*part).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(*part, BLOCK,
                         *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}")
                           for c in columns])
    joined = filled.join(carry, [*part, BLOCK], "left")
    out = joined.withColumns({
        c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}"),
                      *([fallback[c]] if c in fallback else [])).cast(df.schema[c].dataType)
        for c in columns})
    helpers = [f"_in_{c}" for c in columns] + [f"_carry_{c}" for c in columns]
    return out.drop(*helpers, *[c for c in HELPERS if c not in df.columns])


def sessions(df: DataFrame, spec: Series, gap_seconds: float, totals: dict[str, Column],
             previous: Sequence[str] = ()) -> DataFrame:
    """Cut each series where more than ``gap_seconds`` pass between two rows; a row per session.

    Returns the series key, ``session`` (from 1 in each series), ``start`` and ``end`` times,
    ``rows``, and the sum of each of ``totals``, which may use ``previous_<column>``: the
    value in the session's previous row, null in its first.  Rows need a time value.
    """
    def steps(frame: DataFrame, w: WindowSpec) -> DataFrame:
        passed = event_micros(F.col(spec.time)) - event_micros(F.lag(spec.time).over(w))
        frame = frame.withColumn("_starts", F.coalesce(passed > gap_seconds * 1_000_000, F.lit(True)))
        own_start = (F.col("_starts") & (F.col(BLOCK) == F.col(OWN))).cast("long")
        return frame.withColumns({
            "_in_block": F.sum(own_start).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            **{f"previous_{c}": F.when(~F.col("_starts"), F.lag(c).over(w)) for c in previous}})

    rows = over_series(df, spec, 1, steps, keep_position=True)
    key = [spec.entity] if spec.entity else []
    parts = rows.groupBy(*key, F.floor(F.col(POS) / spec.block_rows).alias(BLOCK), "_in_block").agg(
        F.min(spec.time).alias("start"), F.max(spec.time).alias("end"), F.count(F.lit(1)).alias("rows"),
        *[F.sum(total).alias(name) for name, total in totals.items()])
    # A block's rows before its first start go on with the last session of the blocks before.
    so_far = Window.partitionBy(*key).orderBy(BLOCK, "_in_block")
    numbered = parts.withColumn("session", F.sum((F.col("_in_block") > 0).cast("long")).over(so_far))
    return numbered.groupBy(*key, "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"),
        *[F.sum(name).alias(name) for name in totals])
