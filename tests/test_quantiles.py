"""Exact quantiles against a brute-force version, including skew and weights."""

import math
import random

import numpy as np
import pytest

from achatlake.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


def brute(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    lo, hi = v[math.floor(h)], v[math.ceil(h)]
    return lo + (h - math.floor(h)) * (hi - lo)


@pytest.mark.parametrize("buckets", [2, 4, 16, 1 << 16])
def test_exact_matches_brute_force(spark, buckets):
    rng = random.Random(7)
    values = [round(rng.uniform(0, 500), 2) for _ in range(1500)]
    values += [7.5] * 800          # one value holding a third of the rows
    values += [1e6, 2.5e6, 0.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    n, got = exact_quantiles(df, "x", PROBS, buckets=buckets)
    assert n == len(values)
    for p, g in zip(PROBS, got):
        assert g == pytest.approx(brute(values, p), rel=1e-12, abs=1e-12)


def test_weights_equal_expanded_rows(spark):
    pairs = [(1.0, 3), (2.0, 1), (10.0, 5), (4.5, 2)]
    expanded = [v for v, w in pairs for _ in range(w)]
    df = spark.createDataFrame(pairs, "x double, w long")
    _, got = exact_quantiles(df, "x", [0.1, 0.5, 0.9], weight="w", buckets=4)
    assert got == pytest.approx([brute(expanded, p) for p in [0.1, 0.5, 0.9]])


def test_empty_single_and_nulls(spark):
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == (0, [None])
    one = spark.createDataFrame([(3.25,), (None,)], "x double")
    assert exact_quantiles(one, "x", [0.0, 0.99]) == (1, [3.25, 3.25])


def test_approx_rank_error_within_bound(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(4, 1, 20000), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = approx_quantiles(df, "x", [0.5, 0.99], relative_error=1e-3).collect()[0]
    n = len(values)
    for p, q in zip([0.5, 0.99], row.qs):
        below, above = int((values < q).sum()), int((values > q).sum())
        assert below <= (p + 0.001) * n and above <= (1 - p + 0.001) * n
