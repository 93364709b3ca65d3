"""Read a stored table by its name's format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from achatlake.sources.csv import read_csv


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed CSV when the name ends in ``.csv``, Parquet otherwise."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
