"""Stored intermediate tables and running totals that never gather one group in one task."""

from __future__ import annotations

import math
import os
import pathlib
import tempfile
import zipfile
from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import achatlake
from achatlake.session import work_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and return the written copy.

    Later reads are cheap, and a lost executor costs a reread, not a recomputation.
    """
    path = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Column that tells rows apart whose other columns may be null or repeated.
ROW_KEY = "_row_key"


def with_row_keys(rows: DataFrame, purpose: str) -> DataFrame:
    """Each row as a struct ``document``, with a text in ``ROW_KEY`` that no other row has, the same at every read.

    Take the struct apart with :func:`fields`. Rows of stored files go by their place there. Others, such as the result of a join, are stored first.
    """
    place = F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    try:
        placed = rows.select(F.struct("*").alias("document"), place.alias(ROW_KEY))
    except AnalysisException as error:
        if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
    else:
        # A join or an explode can repeat a file's rows.
        if placed.groupBy(ROW_KEY).count().where("count > 1").isEmpty():
            return placed
    return stored(rows.select(F.struct("*").alias("document"),
                              F.monotonically_increasing_id().cast("string").alias(ROW_KEY)), purpose)


def fields(names: Sequence[str], **changed: Column) -> list[Column]:
    """The columns ``names`` out of the struct ``document``, whatever they are called. ``changed`` replaces some."""
    return [changed.get(n, F.col("document")[n]).alias(n) for n in names]


def bucket_count(n_rows: int) -> int:
    """As many buckets as rows in each, so neither rows nor buckets of a key outgrow a task."""
    return max(1, math.isqrt(n_rows))


def running_totals(rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str | Column],
                   value: str) -> DataFrame:
    """Add ``before``, the group's total of ``value`` in earlier rows, and ``total``, over the whole group.

    Rows are ordered by ``bucket``, then ``order``. Each bucket is summed first; its offset then enters
    the bucket as an extra leading row, so a group with most of the rows still spreads over all tasks.
    ``rows`` is read twice and should be a stored table.
    """
    sums = rows.groupBy(*groups, bucket).agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*groups)
    offsets = sums.select(
        *groups, bucket, F.lit(0).alias("_is_row"),
        (F.sum("_sum").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sum"))
        .alias("_add"),
        F.sum("_sum").over(whole).alias("_total"))
    marked = rows.withColumns({"_is_row": F.lit(1), "_add": F.col(value), "_total": F.lit(None).cast("long")})
    so_far = (Window.partitionBy(bucket, *groups).orderBy("_is_row", *order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (offsets.unionByName(marked, allowMissingColumns=True)
            .repartition(bucket)
            .withColumns({"before": F.sum("_add").over(so_far) - F.col("_add"),
                          "total": F.first("_total", ignorenulls=True).over(so_far)})
            .where("_is_row = 1")
            .drop("_is_row", "_add", "_total"))


@lru_cache(maxsize=None)
def _package_sent(application: str) -> None:
    """Send this package's sources to the executors, once for each Spark application."""
    package = pathlib.Path(achatlake.__file__).resolve().parent
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="achatlake-code-")), "achatlake-code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    SparkContext.getOrCreate().addPyFile(archive)


def send_package(rows: DataFrame) -> None:
    """Make this package importable in the Python workers that will process ``rows``."""
    _package_sent(rows.sparkSession.sparkContext.applicationId)
