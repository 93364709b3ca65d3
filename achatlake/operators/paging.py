"""Pages and previews of a large table in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.operators.ranking import number_rows


def paginate(df: DataFrame, key: str, skip: int = 0, limit: int = 1000) -> DataFrame:
    """Rows skip+1 .. skip+limit in ascending ``key``; ``limit`` 0 means all.

    Adds ``position`` (1-based over the whole table) and ``page_size`` (rows
    returned, the same on every row). Rows are numbered by range partitions,
    so a page far down costs as much as the first one and no task gets it all.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    numbered = number_rows(df, [F.col(key).asc()], name="position", total="__total")
    upper = F.col("__total") if not limit else F.least(F.col("__total"), F.lit(skip + limit))
    page_size = F.greatest(upper - F.lit(skip), F.lit(0))
    return (numbered.where((F.col("position") > skip) & (F.col("position") <= upper))
                    .withColumn("page_size", page_size.cast("long"))
                    .drop("__total"))


def preview(df: DataFrame, key: str, n: int = 100, count_name: str = "n_loaded") -> DataFrame:
    """The ``n`` rows with the smallest key, each with the table's row count.

    The head is a per-task top-k; the count is a scalar subquery.
    """
    return df.orderBy(F.col(key).asc()).limit(n).withColumn(count_name, df.agg(F.count(F.lit(1))).scalar())
