"""Rolling statistics on a block's arrays against window expressions over the same rows."""

import pytest
from pyspark.sql import functions as F

from roadlens.operators import features as X
from roadlens.operators.sequence import POS, Series, over_series


@pytest.mark.parametrize("block_rows", [16, 1 << 16])
def test_arrays_give_the_same_statistics_as_windows(spark, block_rows):
    rows = [(i, i % 3 or None, i // 7, None if i % 5 == 0 or i < 40 else [0.1, i / 7, float("nan")][i % 11 % 3], i % 4)
            for i in range(300)]
    df = spark.createDataFrame(rows, "reading_id long, user_id long, at long, x double, n long").repartition(5)
    spec = Series(time="at", tiebreak=("reading_id",), numeric_shift=3, block_rows=block_rows)
    windows = over_series(df, spec, 9, lambda f, w: f.withColumns(X.rolling_columns(["x", "n"], w)))
    arrays = over_series(df, spec, 9, lambda f, w: X.add_rolling_columns(f, ["x", "n"]))
    assert arrays.schema.names == windows.schema.names
    assert arrays.count() == 300 and arrays.exceptAll(windows).count() == 0
    assert arrays.filter(F.col("x_rolling_mean").isNull()).count() > 0


def test_kept_positions_are_used_again(spark):
    """Steps that follow find each row's place in its series, even when its time is no longer there."""
    df = spark.createDataFrame([(i, i % 2, 100 - i, float(i)) for i in range(60)],
                               "reading_id long, user_id long, at long, x double")
    spec = Series(time="at", tiebreak=("reading_id",), numeric_shift=3, block_rows=16)
    placed = over_series(df, spec, 1, lambda f, w: f, keep_position=True).withColumn("at", F.lit(0).cast("long"))
    later = over_series(placed, spec, 1, lambda f, w: f.withColumn("change", X.lag_diff("x", w)))
    assert POS in later.columns
    assert {r.change for r in later.filter("reading_id < 58").collect()} == {-2.0}
