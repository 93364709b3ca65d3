"""Keep-first deduplication and duplicate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in ascending ``order``.

    Planned as a window group limit: every map task keeps only its first row
    per key before the shuffle, so a key holding a large share of the rows
    costs no more than any other key after the exchange. The result never
    depends on how the input is split because ``order`` decides.
    """
    rank_col = "__keep_first_rank"
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def keep_first_counted(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       count_name: str = "__copies") -> DataFrame:
    """Like :func:`keep_first`, plus the number of rows each key had.

    Planned as a grouped minimum over a struct led by the order columns,
    combined map-side, so a hot key is reduced before the shuffle. Counting
    here lets a job observe both the kept rows and the rows before
    deduplication in the stage that writes them, where Spark applies each
    task's metrics exactly once.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*order, *[c for c in rest if c not in order]))
    grouped = df.groupBy(*keys).agg(first.alias("__first"), F.count(F.lit(1)).alias(count_name))
    return grouped.select(*keys, *[F.col(f"__first.{c}") for c in rest], count_name)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a non-null key, distinct keys, and rows beyond the first.

    Distinct keys are counted by grouping on the key first, which aggregates
    map-side, so a hot key is collapsed before it is shuffled.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    keyed = df.where(not_null)
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_with_key"),
                        F.count(F.lit(1)).alias("distinct_keys"))
                   .withColumn("duplicates", F.col("rows_with_key") - F.col("distinct_keys")))
