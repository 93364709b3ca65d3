"""Keep the newest publish-log row per collection as log rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from achatlake.plans.freshness import latest_write, typed_log
from achatlake.schemas import REFRESH_LOG_TEXT
from achatlake.sources.lake import VersionedTable


def latest_table(state_root: str) -> VersionedTable:
    return VersionedTable(f"{state_root.rstrip('/')}/latest_write")


def start_latest_write(spark: SparkSession, log_dir: str, state_root: str, checkpoint: str,
                       max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Maintain latest_write over a stream of landed log files.

    The per-collection maximum (by write end, then logged time, then log id)
    is a streaming aggregate whose state lives in the checkpoint; it is
    order-insensitive, so late and out-of-order rows are handled. Each
    micro-batch stores the complete result as a new table version.
    """
    table = latest_table(state_root)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.commit(spark, batch)

    stream = (spark.readStream.schema(REFRESH_LOG_TEXT)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(log_dir))
    writer = (latest_write(typed_log(stream)).writeStream
              .outputMode("complete")
              .foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_write(spark: SparkSession, state_root: str) -> DataFrame | None:
    return latest_table(state_root).read(spark)
