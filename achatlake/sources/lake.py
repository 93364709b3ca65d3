"""Folder layout of a lake: one Parquet table per layer and name.

    <root>/bronze/<table>/        landed rows, unchanged
    <root>/silver/<table>/        cleaned rows (plus their file order)
    <root>/gold/<table>/          star schema and metrics
    <root>/published/<collection>/  JSON document collections
    <root>/published/_refresh_metadata/  append-only publish log
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

REFRESH_LOG_NAME = "_refresh_metadata"
MANIFEST_SCHEMA = "version bigint, facts string"


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    @property
    def store(self) -> str:
        """Folder of the published document collections."""
        return f"{self.root.rstrip('/')}/published"

    @property
    def refresh_log(self) -> str:
        return f"{self.store}/{REFRESH_LOG_NAME}"

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))


class VersionedTable:
    """A table replaced by whole versions, for jobs that read and rewrite it.

    Version n lives in ``<path>/version=<n>``; ``<path>/_versions`` is an
    append-only list of committed versions, each with facts about what it
    was built from, so that a table and its facts change together. A crash before the list is
    appended leaves an uncommitted folder that the next commit overwrites,
    so readers only ever see committed versions.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._version: int | None = None
        self._rows: int | None = None

    @property
    def manifest(self) -> str:
        return f"{self.path}/_versions"

    def current_version(self, spark: SparkSession) -> int | None:
        if self._version is not None:
            return self._version
        try:
            row = spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).agg({"version": "max"}).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row[0] is None else int(row[0])

    def facts(self, spark: SparkSession, version: int | None = None) -> dict:
        """What a version, by default the current one, was committed with; empty if there is none."""
        version = self.current_version(spark) if version is None else version
        if version is None:
            return {}
        row = spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).where(f"version = {version}").first()
        return json.loads(row["facts"] or "{}")

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        v = self.current_version(spark) if version is None else version
        if v is None:
            return None
        return spark.read.parquet(f"{self.path}/version={v}")

    @property
    def rows(self) -> int | None:
        """Rows of the version committed last by this object."""
        return self._rows

    def commit(self, spark: SparkSession, df: DataFrame, **facts) -> int:
        """Write ``df`` as the next version and record it with ``facts``; returns it.

        The version number is remembered after the first lookup, so one
        writer object does not re-read the list for every commit.
        """
        from pyspark.sql import Observation
        from pyspark.sql import functions as F
        current = self.current_version(spark)
        nxt = 0 if current is None else current + 1
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.path}/version={nxt}")
        spark.createDataFrame([(nxt, json.dumps(facts))], MANIFEST_SCHEMA).write.mode("append").parquet(self.manifest)
        self._version, self._rows = nxt, int(obs.get["n"])
        return nxt
