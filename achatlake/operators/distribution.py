"""Histogram and box-plot figures of a numeric column."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.operators.quantiles import exact_quantiles


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width frequency table from the minimum to the maximum.

    With lo the minimum, hi the maximum and w = (hi - lo) / bins, a value x
    goes to bin floor((x - lo) / w) + 1, capped at ``bins`` so that hi lands
    in the last bin; when lo equals hi every row is in bin 1. Only non-empty
    bins are returned. The value column is computed once and cached for the
    two passes (bounds, then a map-side-combined count per bin); the result
    has at most ``bins`` rows.
    """
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, n bigint"
    values = (df.select(F.col(column).cast("double").alias("__x"))
                .where(F.col("__x").isNotNull())
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        lo, hi = values.agg(F.min("__x"), F.max("__x")).first()
        if lo is None:
            return spark.createDataFrame([], schema)
        width = (hi - lo) / bins
        if hi == lo:
            bin_expr = F.lit(1)
        else:
            bin_expr = F.least(F.floor((F.col("__x") - F.lit(lo)) / F.lit(width)) + F.lit(1), F.lit(bins))
        counts = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect()
    finally:
        values.unpersist()
    rows = [(r["bin"], lo + (r["bin"] - 1) * width, lo + r["bin"] * width, r["n"]) for r in counts]
    return spark.createDataFrame(rows, schema)


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count in one row.

    q1, median and q3 are exact interpolated quantiles; whisker_low is the
    smallest value at least q1 - whisker * iqr and whisker_high the largest
    at most q3 + whisker * iqr; n_outliers counts values outside them. The
    value column is computed once and cached for the quantile passes and the
    final aggregate.
    """
    spark = df.sparkSession
    schema = ("q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, n_outliers bigint")
    values = (df.select(F.col(column).cast("double").alias("__x"))
                .where(F.col("__x").isNotNull() & ~F.isnan("__x"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _, (q1, med, q3) = exact_quantiles(values, "__x", [0.25, 0.5, 0.75], persist=False)
        if q1 is None:
            return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
        iqr = q3 - q1
        inside = F.col("__x").between(F.lit(q1 - whisker * iqr), F.lit(q3 + whisker * iqr))
        row = values.agg(F.min(F.when(inside, F.col("__x"))),
                         F.max(F.when(inside, F.col("__x"))),
                         F.count_if(~inside)).first()
    finally:
        values.unpersist()
    return spark.createDataFrame([(q1, med, q3, row[0], row[1], int(row[2]))], schema)
