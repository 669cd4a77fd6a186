"""Exact distributed quantiles against NumPy's linear interpolation on rows built here.

The rows mix a continuous column, a column of few repeated values, nulls and a null
group key.  The small bracket bound forces the narrowing passes to run as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import roadlens.operators.quantiles as Q

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 20000
    pdf = pd.DataFrame({"g": rng.integers(0, 4, n).astype(float), "a": rng.normal(size=n),
                        "b": rng.integers(0, 5, n).astype(float), "c": np.round(rng.exponential(3, n), 1)})
    pdf.loc[rng.random(n) < 0.1, "a"] = np.nan
    pdf.loc[rng.random(n) < 0.05, "g"] = np.nan
    pdf.loc[pdf.g == 3, "c"] = np.nan
    df = spark.createDataFrame(pdf).select(*[F.nanvl(c, F.lit(None)).alias(c) for c in "gabc"])
    return pdf, df


@pytest.mark.parametrize("max_bracket", [Q.MAX_BRACKET, 40])
def test_global_quantiles_match_numpy(frame, max_bracket, monkeypatch):
    monkeypatch.setattr(Q, "MAX_BRACKET", max_bracket)
    pdf, df = frame
    got = Q.quantile_dict(df, ["a", "b", "c"], PROBS)
    for c in "abc":
        expected = np.quantile(pdf[c].dropna().to_numpy(), PROBS)
        assert np.allclose(got[c], expected, rtol=1e-12, atol=1e-12), c


@pytest.mark.parametrize("max_bracket", [Q.MAX_BRACKET, 40])
def test_grouped_quantiles_match_numpy(frame, max_bracket, monkeypatch):
    monkeypatch.setattr(Q, "MAX_BRACKET", max_bracket)
    pdf, df = frame
    rows = Q.exact_quantiles(df, ["a", "c"], PROBS, groups=["g"]).collect()
    seen = set()
    for r in rows:
        sub = pdf[pdf.g.isna()] if r["g"] is None else pdf[pdf.g == r["g"]]
        values = sub[r["column_name"]].dropna().to_numpy()
        assert r["n"] == len(values)
        assert np.allclose(r["q"], np.quantile(values, PROBS)), (r["g"], r["column_name"])
        seen.add((r["g"], r["column_name"]))
    # group 3 has no values in c, so it has no row for c; every other pair is present
    assert (3.0, "c") not in seen
    assert len(seen) == 5 * 2 - 1


def test_empty_and_single_value_columns(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "x double, y double")
    got = Q.quantile_dict(df, ["x", "y"], [0.25, 0.5])
    assert got == {"x": [1.0, 1.0], "y": [None, None]}


@pytest.mark.parametrize("max_bracket", [Q.MAX_BRACKET, 1])
def test_many_columns_are_narrowed_together(spark, max_bracket, monkeypatch):
    """No column's values are sorted or spilled as rows, whatever their signs and sizes."""
    monkeypatch.setattr(Q, "MAX_BRACKET", max_bracket)
    monkeypatch.setattr(Q, "exact_quantiles", None)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({f"c{i}": rng.normal(size=500) * 10.0 ** (i - 20) - (i % 3) for i in range(40)})
    pdf["c0"], pdf["c1"] = np.where(pdf["c0"] < 0, -0.0, 0.0), np.where(pdf["c1"] < 0, -np.inf, 1e-310)
    got = Q.quantile_dict(spark.createDataFrame(pdf), list(pdf.columns), [0.25, 0.5], actual=True)
    for c in pdf.columns:
        assert got[c] == list(np.quantile(pdf[c], [0.25, 0.5], method="inverted_cdf")), c
