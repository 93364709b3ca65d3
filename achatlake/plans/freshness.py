"""Publish log and data freshness.

The log has one row per published collection write. Freshness ("refresh
time") is the data's age: the reading time minus the end of the latest
write of that collection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from achatlake.config import (CHECKED_COLLECTIONS, DEFAULT_PREFIX, NO_METADATA_ERROR,
                              STATUS_COLLECTIONS, as_of_text)
from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum
from achatlake.operators.ranking import rank_small

DURATION_SCALE = 9


def typed_log(log_text: DataFrame) -> DataFrame:
    """Parse the log's ISO text times and measure each write's gap.

    Expects the landed text columns (log_id, collection, write_start,
    write_end, duration_seconds, record_count, timestamp).
    """
    start = D.parse_log_time("write_start")
    end = D.parse_log_time("write_end")
    return log_text.select(
        "log_id", "collection",
        start.alias("write_start"), end.alias("write_end"),
        D.parse_log_time("timestamp").alias("logged_at"),
        D.elapsed_seconds(start, end).alias("gap_seconds"),
        "duration_seconds", "record_count")


def latest_write(log: DataFrame) -> DataFrame:
    """Newest row per collection by write end, then logged_at, then log_id.

    A grouped max over a struct whose leading fields are the ordering: it is
    combined map-side, so a collection with most of the log rows still costs
    one row per task before the shuffle.
    """
    newest = (log.groupBy("collection")
                 .agg(F.max(F.struct(
                     F.col("write_end").alias("we"), F.col("logged_at").alias("la"),
                     F.col("log_id").alias("id"), F.col("write_start").alias("ws"),
                     F.col("duration_seconds").alias("d"), F.col("record_count").alias("rc")))
                  .alias("m")))
    return newest.select(
        "collection", F.col("m.id").alias("log_id"), F.col("m.ws").alias("write_start"),
        F.col("m.we").alias("write_end"), F.col("m.d").alias("duration_seconds"),
        F.col("m.rc").alias("record_count"))


def names_frame(spark: SparkSession, names: Sequence[str], prefix: str) -> DataFrame:
    """The requested collections: a small, parameter-sized table."""
    return spark.createDataFrame([(n, prefix + n) for n in names],
                                 "collection string, full_collection_name string")


def refresh_status(log: DataFrame, counts: DataFrame, as_of: str | None = None,
                   names: Sequence[str] = STATUS_COLLECTIONS,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per requested collection: live count, last write and data age.

    ``log`` is the typed log (see :func:`typed_log`); ``counts`` has
    (collection, doc_count). Without a log row the error is reported and the
    write columns are null.
    """
    spark = log.sparkSession
    read_ts = D.clock(as_of_text(as_of))
    wanted = names_frame(spark, names, prefix)
    latest = (latest_write(log.join(F.broadcast(wanted.select(F.col("full_collection_name").alias("collection"))),
                                    "collection", "left_semi"))
              .select(F.col("collection").alias("full_collection_name"), "write_end", "duration_seconds",
                      F.lit(True).alias("__logged")))
    live = (counts.join(F.broadcast(wanted.select(F.col("full_collection_name").alias("collection"))),
                        "collection", "left_semi")
                  .groupBy(F.col("collection").alias("full_collection_name"))
                  .agg(F.sum("doc_count").alias("doc_count")))
    joined = (wanted.join(latest, "full_collection_name", "left")
                    .join(live, "full_collection_name", "left"))
    has_log = F.col("__logged").isNotNull()
    return joined.select(
        "collection", "full_collection_name",
        F.col("write_end").alias("write_timestamp"),
        read_ts.alias("read_timestamp"),
        F.when(has_log, D.elapsed_seconds(F.col("write_end"), read_ts)).alias("refresh_time_seconds"),
        F.when(has_log, F.col("duration_seconds")).alias("write_duration_seconds"),
        F.coalesce("doc_count", F.lit(0)).cast("long").alias("record_count"),
        F.when(~has_log, F.lit(NO_METADATA_ERROR)).alias("error"))


def refresh_summary(status: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum age over rows without error."""
    ok = status.where(F.col("error").isNull())
    return ok.agg(F.count(F.lit(1)).alias("n_collections"),
                  F.avg("refresh_time_seconds").alias("avg_refresh"),
                  F.min("refresh_time_seconds").alias("min_refresh"),
                  F.max("refresh_time_seconds").alias("max_refresh"))


def refresh_ranking(status: DataFrame) -> DataFrame:
    """Collections without error, freshest first (rank 1), ties by name.

    The status has one row per requested name, so one ordered window fits.
    """
    ok = status.where(F.col("error").isNull()).select(
        "collection", "refresh_time_seconds", "write_duration_seconds")
    ranked = rank_small(ok, [F.col("refresh_time_seconds").asc(), F.col("collection").asc()], "rang")
    return ranked.withColumn("rang", F.col("rang").cast("int"))


def refresh_check(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The freshness check's two outputs: the ranking and the summary."""
    return refresh_ranking(status), refresh_summary(status)


def publish_volume_daily(log: DataFrame) -> DataFrame:
    """Writes, documents and write time per day of write end and collection."""
    return (log.groupBy(F.col("write_end").cast("date").alias("day"), "collection")
               .agg(F.count(F.lit(1)).alias("n_writes"),
                    F.sum("record_count").alias("docs_written"),
                    exact_sum("duration_seconds", DURATION_SCALE).alias("write_seconds"),
                    F.max("duration_seconds").alias("max_duration_seconds")))


__all__ = ["typed_log", "latest_write", "refresh_status", "refresh_summary",
           "refresh_ranking", "publish_volume_daily", "CHECKED_COLLECTIONS"]
