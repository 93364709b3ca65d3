"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` merges a map of every distinct value in a single
task. ``exact_quantiles`` instead narrows the value range in a few passes:
each pass is an ordinary grouped aggregate (per-bucket count, minimum and
maximum, combined map-side) whose result has at most ``buckets`` rows per
open range, which is all the driver ever receives. A range is settled when
it holds a single value. As its lowest and highest value never share a bucket,
every pass gets closer.

Quantiles are linearly interpolated: with values sorted ascending
v[0..n-1] and h = p * (n - 1), the result is
v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from achatlake.session import checkpoint_root

DEFAULT_BUCKETS = 1 << 16


def _values(df: DataFrame, column: str, weight: str | None) -> DataFrame:
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (df.select(F.col(column).cast("double").alias("x"), w.alias("w"))
              .where(F.col("x").isNotNull() & ~F.isnan("x") & (F.col("w") > 0)))


# First pass: buckets of constant ratio 2^(1/8) on each side of zero, ordered
# by (sign group, k). Both parts are non-decreasing in the value, so the
# buckets partition the values in order, and their number is bounded by the
# double exponent range (about 50,000) whatever the data.
_LOG_STEPS = 8
_K_LIMIT = 20_000


def _log_bucket():
    x = F.col("x")
    k = F.least(F.greatest(F.floor(F.log2(F.abs(x)) * F.lit(float(_LOG_STEPS))), F.lit(-_K_LIMIT)),
                F.lit(_K_LIMIT))
    group = F.when(x < 0, F.lit(0)).when(x == 0, F.lit(1)).otherwise(F.lit(2))
    key = F.when(x < 0, -k).when(x == 0, F.lit(0)).otherwise(k)
    return group, key


def _first_pass(values: DataFrame) -> list[tuple]:
    """Per log bucket, in value order: (group, k, weight, min, max)."""
    group, key = _log_bucket()
    rows = (values.groupBy(group.alias("g"), key.alias("k"))
                  .agg(F.sum("w").alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
                  .collect())
    return sorted((r["g"], r["k"], r["c"], r["mn"], r["mx"]) for r in rows)


def _locate(rows: list[tuple], ranks: Sequence[int]) -> dict:
    """Per rank, the (lo, hi) bucket holding it, with the weight below it."""
    ranges: dict[tuple[float, float], dict] = {}
    for r in ranks:
        cum = 0
        for _, _, c, mn, mx in rows:
            if cum + c > r:
                entry = ranges.setdefault((mn, mx), {"below": cum, "count": c, "ranks": set()})
                entry["ranks"].add(r)
                break
            cum += c
    return ranges


def _interpolate(lo_val: float, hi_val: float, h: float) -> float:
    frac = h - math.floor(h)
    return lo_val + frac * (hi_val - lo_val)


def select_ranks(values: DataFrame, open_ranges: dict[tuple[float, float], dict],
                 buckets: int = DEFAULT_BUCKETS) -> dict[int, float]:
    """Values at 0-based ranks of a (x, w) frame.

    Each open range maps (lo, hi) to ``below`` (the weight of values under
    lo), ``count`` (the weight inside) and the ranks it holds. Ranges of
    different ranks are either identical or disjoint, so one aggregate per
    pass serves all of them.
    """
    found: dict[int, float] = {}
    while open_ranges:
        for lo, hi in [key for key in open_ranges if key[0] == key[1]]:
            found.update(dict.fromkeys(open_ranges.pop((lo, hi))["ranks"], lo))
        if open_ranges:
            open_ranges = _refine(values, open_ranges, buckets)
    return found


def _range_id(ranges: list[tuple[float, float]]):
    expr = None
    for i, (lo, hi) in enumerate(ranges):
        cond = F.col("x").between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _refine(values: DataFrame, large: dict, buckets: int) -> dict:
    keys = list(large)
    rid = _range_id(keys)
    lo_expr = F.element_at(F.array(*[F.lit(k[0]) for k in keys]), F.col("rid") + 1)
    hi_expr = F.element_at(F.array(*[F.lit(k[1]) for k in keys]), F.col("rid") + 1)
    bucket = F.least(
        F.floor((F.col("x") - lo_expr) / (hi_expr - lo_expr) * F.lit(float(buckets))),
        F.lit(buckets - 1)).cast("int")
    hist = (values.withColumn("rid", rid)
                  .where(F.col("rid").isNotNull())
                  .withColumn("b", bucket)
                  .groupBy("rid", "b")
                  .agg(F.sum("w").alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
                  .collect())
    per_range: dict[int, list] = {}
    for row in hist:
        per_range.setdefault(row["rid"], []).append((row["b"], row["c"], row["mn"], row["mx"]))
    nxt: dict[tuple[float, float], dict] = {}
    for i, key in enumerate(keys):
        st = large[key]
        rows = sorted(per_range.get(i, []))
        for r in st["ranks"]:
            target = r - st["below"]
            cum = 0
            for _, c, mn, mx in rows:
                if cum + c > target:
                    sub = (mn, mx)
                    entry = nxt.setdefault(sub, {"below": st["below"] + cum, "count": c, "ranks": set()})
                    entry["ranks"].add(r)
                    break
                cum += c
    return nxt


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    weight: str | None = None,
                    buckets: int = DEFAULT_BUCKETS,
                    persist: bool = True) -> tuple[int, list[float | None]]:
    """Row count and linearly interpolated quantiles of a numeric column.

    Nulls and NaN are ignored. ``weight`` names an optional count column, so
    a pre-aggregated (value, count) table gives the same answer as its rows.
    ``persist`` keeps the value column cached between passes; turn it off
    when ``df`` is already cached. Returns ``(n, [q...])`` with ``None``
    quantiles when there are no values.
    """
    values = _values(df, column, weight)
    if persist:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = _first_pass(values)
        n = sum(r[2] for r in rows)
        if n == 0:
            return 0, [None for _ in probs]
        positions = [p * (n - 1) for p in probs]
        ranks = sorted({int(math.floor(h)) for h in positions} | {int(math.ceil(h)) for h in positions})
        found = select_ranks(values, _locate(rows, ranks), buckets)
        return n, [_interpolate(found[int(math.floor(h))], found[int(math.ceil(h))], h) for h in positions]
    finally:
        if persist:
            values.unpersist()


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """One-row frame of approximate quantiles (n_rows, then one column per p).

    Each value is an element of the column whose rank is within
    ``relative_error * n`` of the exact rank (Greenwald-Khanna sketch,
    merged map-side), so memory stays bounded at any input size.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    qs = F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy)
    return (df.where(F.col(column).isNotNull())
              .agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("qs")))


def quantiles_by_step(values: DataFrame, prob: float) -> DataFrame:
    """An exact quantile for each of many overlapping sets of values, all from one sorted copy.

    ``values`` has a number ``x`` and a struct ``stretch`` with the ``first`` and ``last`` step in which it counts.
    Returns ``step``, ``n`` and ``q``, interpolated as above; steps without values are left out.

    Distinct values are range-partitioned. Counts by partition and step tell in which partition each wanted rank
    lies, and only there values are counted up. What is broadcast has two rows for each step.
    """
    checkpoint_root(values.sparkSession)
    counted = (values.where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("x", "stretch").agg(F.count("*").alias("n"))
               .repartitionByRange("x").checkpoint(eager=True).withColumn("part", F.spark_partition_id()))
    runs = F.sequence("stretch.first", "stretch.last")
    parts = (counted.groupBy("part", "stretch").agg(F.sum("n").alias("n")).withColumn("step", F.explode(runs))
             .groupBy("step", "part").agg(F.sum("n").alias("n")))
    by_step = Window.partitionBy("step")
    parts = parts.withColumns({
        "below": F.sum("n").over(by_step.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"),
        "total": F.sum("n").over(by_step)}).withColumn("at", F.lit(prob) * (F.col("total") - 1))
    wanted = (parts.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))))
              .where((F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("n")))
              .select("step", "total", "at", "rank", "below", F.col("part").alias("in_part")))
    reached = F.sum("n").over(Window.partitionBy("step", "rank").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    found = (counted.join(F.broadcast(wanted), (F.col("part") == F.col("in_part"))
                          & F.col("step").between(F.col("stretch.first"), F.col("stretch.last")))
             .withColumn("reached", F.col("below") + reached)
             .where("reached > rank")
             .groupBy("step", "total", "at", "rank").agg(F.min("x").alias("x")))
    low, high = F.min_by("x", "rank"), F.max_by("x", "rank")
    return found.groupBy("step", F.col("total").alias("n"), "at").agg(
        (low + (F.col("at") - F.floor("at")) * (high - low)).alias("q")).drop("at")
