"""Ordering, numbering and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from achatlake.functions.money import exact_sum

LOCAL_INDEX_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rn",
                total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without gathering them in one task.

    Rows are range-partitioned on the order, sorted within each partition and
    checkpointed to the shared checkpoint folder, so partition membership and
    order are fixed on storage. ``monotonically_increasing_id`` then carries
    the partition index in its upper bits and the position inside the
    partition in its lower bits; each partition's offset is the sum of the
    sizes of the partitions before it. The sizes form a table with one row
    per partition, which is all that reaches the driver. ``total``
    optionally names a column holding the overall row count.
    """
    from achatlake.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    mask = (1 << LOCAL_INDEX_BITS) - 1
    ranged = (df.repartitionByRange(n_parts, *cols)
                .sortWithinPartitions(*cols)
                .checkpoint(eager=True)
                .withColumn("__mid", F.monotonically_increasing_id()))
    pid = F.shiftright("__mid", LOCAL_INDEX_BITS)
    sizes = dict(ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect())
    n_slots = max(sizes) + 1 if sizes else 1
    offsets, running = [], 0
    for p in range(n_slots):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (pid + 1).cast("int"))
    out = ranged.withColumn(name, offset + F.col("__mid").bitwiseAND(F.lit(mask)) + F.lit(1))
    if total:
        out = out.withColumn(total, F.lit(running).cast("long"))
    return out.drop("__mid")


def rank_small(df: DataFrame, order: Sequence[Column | str], name: str = "rang") -> DataFrame:
    """Number the rows of a small, already aggregated frame in one window.

    Only for frames whose size is bounded by construction, such as one row
    per day of a ten-year span or one row per listed collection.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def share_of_total(df: DataFrame, measure: str, name: str = "part_pct") -> DataFrame:
    """Each row's percentage of the column total; null when the total is 0.

    ``df`` is a summary (one row per group). It is checkpointed to the
    shared checkpoint folder first, so the total (a scalar subquery handed to
    every task as a value) and the rows read the same stored copy instead of
    recomputing the summary, and no row moves to a single task.
    """
    from achatlake.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    total = stored.agg(exact_sum(measure)).scalar()
    return stored.withColumn(name, F.try_divide(F.col(measure) * F.lit(100.0), total))
