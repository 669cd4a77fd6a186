"""Exact interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps one count per distinct value in a single buffer per
group, so a measured double column of a large table ends up whole in one final task.
Here the exact answer is found by narrowing instead:

1. One aggregate per key (a column, or a column within a group) counts the values and
   builds a bounded-memory sketch (``percentile_approx``) at a fixed grid of
   probabilities.  For each rank the quantile needs (``floor`` and ``ceil`` of
   ``p (n - 1)``), the grid values around it, widened by twice the sketch's rank error,
   bracket the value at that rank.
2. While a bracket may still hold more than ``max_bracket`` distinct values, one more
   pass counts the rows below the new bracket exactly and sketches the rows inside it.
   Each pass shrinks a bracket by a factor of several hundred.
3. A last pass counts each distinct value inside the brackets (rows below a bracket
   count under one marker).  A running sum over each bracket, a group of bounded size,
   gives the exact values at the wanted ranks.  They are interpolated like pandas,
   DuckDB's ``quantile_cont`` and Spark's ``percentile``.

A bracket that fails its check (the sketch outside its documented error) is rerun over
its key's whole range, so the answer is always exact.  Quantiles of a whole frame's columns
are narrowed by the bits of the numbers instead, without a sketch (``quantile_dict``).  Every step is a partial hash
aggregate or a join with the small per-key bracket table; nothing reaches the driver
except one bound and a failure count.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import ship_package

GRID = 1000
ACCURACY = 10000
MAX_BRACKET = 1_000_000
SHARE_UNIT = 1_000_000
FIRST_BITS, MORE_BITS = 16, 8  # of a double, by which the passes over a whole frame narrow its ranges
LAST_BRACKETS = 8  # so many full brackets may be left for the last pass, over all columns
BATCH_VALUES = 1 << 23
COLUMN, VALUE, TARGET = "_qcol", "_qval", "_qt"


def _keys(groups: Sequence[str]) -> list[str]:
    return [*groups, COLUMN]


def long_values(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Non-null values of ``columns`` as (groups..., column index, double value) rows."""
    if len(columns) == 1:
        out = df.select(*groups, F.lit(0).alias(COLUMN), F.col(columns[0]).cast("double").alias(VALUE))
    else:
        items = F.array(*[F.struct(F.lit(i).alias(COLUMN), F.col(c).cast("double").alias(VALUE))
                          for i, c in enumerate(columns)])
        out = df.select(*groups, F.explode(items).alias("_e")).select(*groups, f"_e.{COLUMN}", f"_e.{VALUE}")
    return out.filter(F.col(VALUE).isNotNull())


def _sketch(x: Column) -> Column:
    return F.percentile_approx(x, [k / GRID for k in range(GRID + 1)], ACCURACY)


def _bracket(sketch: Column, rows: Column, local_rank: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """New (low, high) from a grid sketch of ``rows`` values and a rank among them."""
    slack = 2.0 * rows / ACCURACY + 1.0
    k_lo = F.floor(F.try_divide((local_rank - slack) * GRID, rows))
    k_hi = F.ceil(F.try_divide((local_rank + slack) * GRID, rows))
    new_low = F.when(k_lo >= 1, F.try_element_at(sketch, (k_lo + 1).cast("int"))).otherwise(low)
    new_high = F.when(k_hi <= GRID - 1, F.try_element_at(sketch, (k_hi + 1).cast("int"))).otherwise(high)
    return new_low, new_high


def _targets(probs: Sequence[float], actual: bool) -> Column:
    """Array of (target index, rank) for each prob's floor and ceil position."""
    n1 = F.col("_n") - 1
    items = []
    for i, p in enumerate(probs):
        if actual:
            share = round(p * SHARE_UNIT)  # whole numbers: the smallest rank with a share of p at or below it
            rank = F.call_function("div", F.col("_n") * share + (SHARE_UNIT - 1), F.lit(SHARE_UNIT).cast("long")) - 1
            items.append(F.struct(F.lit(2 * i).alias(TARGET), F.greatest(rank, F.lit(0)).cast("long").alias("r")))
            continue
        pos = n1.cast("double") * F.lit(float(p))
        items += [F.struct(F.lit(2 * i).alias(TARGET), F.floor(pos).cast("long").alias("r")),
                  F.struct(F.lit(2 * i + 1).alias(TARGET), F.ceil(pos).cast("long").alias("r"))]
    return F.array(*items)


def _materialize(df: DataFrame) -> DataFrame:
    """Keep a small per-key table (rows = keys x targets) for the passes that follow.

    It is persisted rather than checkpointed: it is tiny, and after a lost executor it is
    rebuilt from one bounded aggregate.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _hold(held: list[DataFrame], df: DataFrame) -> DataFrame:
    out = _materialize(df)
    held.append(out)
    return out


def _join_brackets(values: DataFrame, cand: DataFrame, keys: list[str]) -> DataFrame:
    """Each value row with the targets whose current bracket contains it."""
    wide = cand.groupBy(*keys).agg(F.collect_list(F.struct(TARGET, "lo", "hi", "new_lo", "new_hi")).alias("_b"))
    joined = values.join(wide, keys)
    x = F.col(VALUE)
    inside = F.filter("_b", lambda s: (s["lo"].isNull() | (x >= s["lo"])) & (s["hi"].isNull() | (x <= s["hi"])))
    return joined.select(*keys, VALUE, F.explode(inside).alias("_s")).select(
        *keys, VALUE, F.col(f"_s.{TARGET}").alias(TARGET), "_s.new_lo", "_s.new_hi")


def _refine(values: DataFrame, cand: DataFrame, keys: list[str]) -> DataFrame:
    """One narrowing pass: exact count below the new bracket and a sketch inside it."""
    rows = _join_brackets(values, cand, keys)
    x = F.col(VALUE)
    in_new = (F.col("new_lo").isNull() | (x >= F.col("new_lo"))) & (F.col("new_hi").isNull() | (x <= F.col("new_hi")))
    stats = rows.groupBy(*keys, TARGET).agg(
        F.count_if(F.col("new_lo").isNotNull() & (x < F.col("new_lo"))).alias("_below_add"),
        F.count_if(in_new).alias("_m"), _sketch(F.when(in_new, x)).alias("_s"))
    nxt = cand.join(stats, [*keys, TARGET], "left")
    below = F.col("below") + F.coalesce(F.col("_below_add"), F.lit(0))
    m = F.coalesce(F.col("_m"), F.lit(0))
    ok = (below <= F.col("r")) & (below + m > F.col("r"))
    lo = F.when(ok, F.col("new_lo")).otherwise(F.col("lo"))
    hi = F.when(ok, F.col("new_hi")).otherwise(F.col("hi"))
    below = F.when(ok, below).otherwise(F.col("below"))
    new_lo, new_hi = _bracket(F.col("_s"), m.cast("double"), (F.col("r") - below).cast("double"), lo, hi)
    return nxt.select(*keys, TARGET, "r", "_n", below.alias("below"), lo.alias("lo"), hi.alias("hi"),
                      F.when(ok, new_lo).otherwise(F.col("new_lo")).alias("new_lo"),
                      F.when(ok, new_hi).otherwise(F.col("new_hi")).alias("new_hi"))


def _resolve(values: DataFrame, cand: DataFrame, keys: list[str]) -> DataFrame:
    """Exact value at each target's rank from the distinct values inside its bracket."""
    rows = _join_brackets(values, cand, keys)
    x = F.col(VALUE)
    above = F.col("new_hi").isNotNull() & (x > F.col("new_hi"))
    marked = rows.filter(~above).select(
        *keys, TARGET, F.when(F.col("new_lo").isNull() | (x >= F.col("new_lo")), x).alias("_v"))
    counts = marked.groupBy(*keys, TARGET, "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, TARGET).orderBy(F.col("_v").asc_nulls_first())
    ranked = counts.join(cand.select(*keys, TARGET, "r", "below"), [*keys, TARGET]).withColumn(
        "_cum", F.col("below") + F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    got = ranked.groupBy(*keys, TARGET).agg(
        F.min(F.when(F.col("_v").isNotNull() & (F.col("_cum") > F.col("r")), F.col("_v"))).alias("_val"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_c"))).alias("_marker"),
        F.max("_cum").alias("_total"), F.first("r").alias("r"), F.first("below").alias("below"))
    ok = (F.col("below") + F.coalesce(F.col("_marker"), F.lit(0)) <= F.col("r")) & (F.col("_total") > F.col("r"))
    return got.select(*keys, TARGET, F.when(ok, F.col("_val")).alias("_val"))


def _widen(cand: DataFrame) -> DataFrame:
    none = F.lit(None).cast("double")
    return cand.select(*[c for c in cand.columns if c not in ("below", "lo", "hi", "new_lo", "new_hi")],
                       F.lit(0).cast("long").alias("below"), none.alias("lo"), none.alias("hi"),
                       none.alias("new_lo"), none.alias("new_hi"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    groups: Sequence[str] = (), held: list[DataFrame] | None = None,
                    actual: bool = False) -> DataFrame:
    """Exact interpolated quantiles of each column (per group when ``groups`` is given).

    Returns ``(*groups, column_name, n, q)`` with ``q`` the array of quantiles in
    ``probs`` order; a (group, column) without values has no row.  With ``actual``, a
    quantile is the smallest value with at least that share of the values at or below it.  The small per-key
    tables it persists are appended to ``held`` when given, so a caller that has
    collected the result can release them.
    """
    held = held if held is not None else []
    inner = [f"_qg{i}" for i in range(len(groups))]
    flags = [f"_qn{i}" for i in range(len(groups))]
    keyed = df.select(*[F.col(g).isNull().alias(f) for g, f in zip(groups, flags)],
                      *[F.coalesce(F.col(g), F.lit(0).cast(df.schema[g].dataType)).alias(k)
                        for g, k in zip(groups, inner)], *columns)
    keys = _keys([*flags, *inner])
    values = long_values(keyed, columns, [*flags, *inner])
    base = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), _sketch(F.col(VALUE)).alias("_s"))
    none = F.lit(None).cast("double")
    cand = base.select(*keys, "_n", "_s", F.explode(_targets(probs, actual)).alias("_t")).select(
        *keys, "_n", "_s", F.col(f"_t.{TARGET}").alias(TARGET), F.col("_t.r").alias("r"))
    new_lo, new_hi = _bracket(F.col("_s"), F.col("_n").cast("double"), F.col("r").cast("double"), none, none)
    cand = _hold(held, cand.select(*keys, TARGET, "r", "_n", F.lit(0).cast("long").alias("below"),
                                    none.alias("lo"), none.alias("hi"), new_lo.alias("new_lo"),
                                    new_hi.alias("new_hi")))
    largest = cand.agg(F.max("_n")).first()[0] or 0
    shrink = 1.0 / GRID + 4.0 / ACCURACY
    rounds = 0
    bound = largest * shrink
    while bound > MAX_BRACKET:
        rounds += 1
        bound *= shrink
    for _ in range(rounds):
        cand = _hold(held, _refine(values, cand, keys))
    found = _hold(held, _resolve(values, cand, keys))
    failed = found.filter(F.col("_val").isNull())
    if failed.limit(1).count():
        retry = cand.join(failed.select(*keys, TARGET), [*keys, TARGET], "left_semi")
        redo = _resolve(values, _widen(retry), keys)
        found = found.join(failed.select(*keys, TARGET), [*keys, TARGET], "left_anti").unionByName(redo)
    picked = found.join(cand.select(*keys, TARGET, "_n"), [*keys, TARGET])
    per_key = picked.groupBy(*keys).agg(F.first("_n").alias("n"),
                                       F.map_from_entries(F.collect_list(F.struct(TARGET, "_val"))).alias("_m"))
    quant = []
    for i, p in enumerate(probs):
        lo_v = F.try_element_at(F.col("_m"), F.lit(2 * i))
        if actual:
            quant.append(lo_v)
            continue
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        hi_v = F.try_element_at(F.col("_m"), F.lit(2 * i + 1))
        lower, higher = F.floor(pos), F.ceil(pos)
        quant.append(F.when(lower == higher, lo_v).otherwise((higher - pos) * lo_v + (pos - lower) * hi_v))
    names = F.array(*[F.lit(c) for c in columns])
    restored = [F.when(~F.col(f), F.col(k)).alias(g) for g, f, k in zip(groups, flags, inner)]
    return per_key.select(*restored, F.element_at(names, F.col(COLUMN) + 1).alias("column_name"),
                          "n", F.array(*quant).alias("q"))


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given doubles, NaN last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.int64)  # one NaN, one zero
    return np.where(bits < 0, ~bits, bits | np.int64(-1 << 63)).view(np.uint64)


def _value_of(bits: int) -> float:
    """The double that ``_ordered_bits`` turned into ``bits``."""
    raw = bits ^ (1 << 63) if bits >> 63 else bits ^ ((1 << 64) - 1)
    return struct.unpack("<d", raw.to_bytes(8, "little"))[0]


def _counted(df: DataFrame, columns: list[str], ranges: dict[int, list[int]], known: int, more: int) -> DataFrame:
    """Rows per ``slot`` and ``digit``: how the values within each range spread over its parts.

    A range is all doubles that share their first ``known`` bits; ``ranges`` lists them by
    column, and slots number them.  ``digit`` holds the next ``more`` bits.  ``low`` and
    ``high`` are the bits of the least and greatest value of a part.
    """
    rest = 64 - known

    def counts(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in joined_batches(parts):
            found, slot = [], 0
            for column, prefixes in zip(held.columns, ranges.values()):
                x = np.sort(_ordered_bits(column.drop_null().to_numpy()))
                for prefix in prefixes:
                    if known:
                        first, last = prefix << rest, (prefix << rest) + (1 << rest) - 1
                        own = x[np.searchsorted(x, np.uint64(first)):np.searchsorted(x, np.uint64(last), "right")]
                    else:
                        own = x
                    if len(own):
                        digit = (own >> np.uint64(rest - more)) & np.uint64((1 << more) - 1)
                        starts = np.flatnonzero(np.concatenate([[True], digit[1:] != digit[:-1]]))
                        ends = np.append(starts[1:], len(own))
                        found.append((np.full(len(starts), slot), digit[starts].view(np.int64), ends - starts,
                                      own[starts].view(np.int64), own[ends - 1].view(np.int64)))
                    slot += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)],
                                                 names=["slot", "digit", "n", "low", "high"])

    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in ((i, columns[i]) for i in ranges)])
    # The order of unsigned bits is that of signed ones with the first bit flipped.
    flip = F.lit(-1 << 63).cast("long")
    return numbers.mapInArrow(counts, "slot long, digit long, n long, low long, high long").groupBy("slot", "digit").agg(
        F.sum("n").alias("n"), F.min(F.col("low").bitwiseXOR(flip)).bitwiseXOR(flip).alias("low"),
        F.max(F.col("high").bitwiseXOR(flip)).bitwiseXOR(flip).alias("high"))


def joined_batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches, joined up to ``BATCH_VALUES`` values, so that common values are counted once for many rows."""
    held, values = [], 0
    for part in parts:
        held.append(part)
        values += part.num_rows * part.num_columns
        if values >= BATCH_VALUES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, values = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _ranks(n: int, probs: Sequence[float], actual: bool) -> list[tuple[int, int]]:
    """For each prob, the ranks of the values around it."""
    if actual:  # whole numbers: the smallest rank with a share of p at or below it
        at = [max(0, -(-n * round(p * SHARE_UNIT) // SHARE_UNIT) - 1) for p in probs]
        return [(r, r) for r in at]
    return [(math.floor((n - 1) * float(p)), math.ceil((n - 1) * float(p))) for p in probs]


def _values_at_ranks(df: DataFrame, columns: list[str], probs: Sequence[float],
                     actual: bool) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """Each column's number of values, and the value at each (column, rank) that ``probs`` need."""
    sizes: dict[int, int] = {}
    values: dict[tuple[int, int], float] = {}
    ranges, known = {i: [0] for i in range(len(columns))}, 0
    open_ranks: dict[tuple[int, int], list[tuple[int, int]]] = {}  # (column, range): (rank, rank within the range)
    left = 0
    while ranges:
        if not known:
            more = FIRST_BITS
        else:  # few enough rows left: their values can be told apart at once
            more = MORE_BITS if left > LAST_BRACKETS * MAX_BRACKET else 64 - known
        counts = _counted(df, columns, ranges, known, more).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            slots = [(i, prefix) for i, prefixes in ranges.items() for prefix in prefixes]
            if not known:
                sizes = {r["slot"]: r["n"] for r in counts.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
                open_ranks = {(i, 0): [(r, r) for r in sorted({r for pair in _ranks(n, probs, actual) for r in pair})]
                              for i, n in sizes.items()}
            wanted = [(s, rank, within) for s, key in enumerate(slots) for rank, within in open_ranks.get(key, [])]
            upto = Window.partitionBy("slot").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            parts = counts.withColumn("upto", F.sum("n").over(upto))
            targets = df.sparkSession.createDataFrame(wanted, "slot long, rank long, within long")
            found = parts.join(F.broadcast(targets), "slot").filter(
                (F.col("upto") > F.col("within")) & (F.col("upto") - F.col("n") <= F.col("within"))).collect()
        finally:
            counts.unpersist()
        ranges, open_ranks, left, known = {}, {}, 0, known + more
        for r in found:
            column, prefix = slots[r["slot"]]
            if r["low"] == r["high"]:
                values[column, r["rank"]] = _value_of(r["low"] % (1 << 64))
                continue
            key = column, (prefix << more) + r["digit"]
            if key not in open_ranks:
                ranges.setdefault(column, []).append(key[1])
                left += r["n"]
            open_ranks.setdefault(key, []).append((r["rank"], r["within"] - (r["upto"] - r["n"])))
    return sizes, values


def quantile_dict(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                  actual: bool = False) -> dict[str, list]:
    """``{column: [quantile per prob]}`` over the whole frame; ``None``s for an empty column.

    The values are those of ``exact_quantiles``, found by narrowing the ranges of all
    columns together: a pass counts how a range's values spread over its parts, and the
    next one looks only into the parts that hold a wanted rank.
    """
    columns = list(columns)
    if not columns:
        return {}
    ship_package(df.sparkSession)
    sizes, values = _values_at_ranks(df, columns, probs, actual)
    out = {}
    for i, c in enumerate(columns):
        quantiles = []
        for p, (lower, higher) in zip(probs, _ranks(sizes[i], probs, actual) if i in sizes else []):
            low, high, place = values[i, lower], values[i, higher], (sizes[i] - 1) * float(p)
            quantiles.append(low if lower == higher else (higher - place) * low + (place - lower) * high)
        out[c] = quantiles or [None] * len(probs)
    return out
