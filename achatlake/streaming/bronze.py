"""Append newly landed purchase files to the bronze table, exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from achatlake.schemas import BRONZE_ACHATS


def start_bronze_append(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str,
                        schema=BRONZE_ACHATS, max_files_per_trigger: int = 1000,
                        available_now: bool = True) -> StreamingQuery:
    """Stream landing Parquet files into a bronze Parquet table.

    The file sink commits each micro-batch in its ``_spark_metadata`` log
    together with the source offsets in ``checkpoint``: a restarted job
    resumes after the last committed batch, and readers of ``bronze_path``
    see only committed files, so every landed row appears exactly once.
    """
    stream = (spark.readStream.schema(schema)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(landing_dir))
    writer = (stream.writeStream.format("parquet")
                    .option("path", bronze_path)
                    .option("checkpointLocation", checkpoint)
                    .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
