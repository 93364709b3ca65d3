"""The purchase fact stored by month, for month-pruned reads, and in key order, for pages."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from achatlake.plans.star import FACT_COLUMNS
from achatlake.schemas import FACT_ACHATS


def write_fact_by_month(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace ``path`` with the fact, one folder per annee_mois value.

    Rows are range-partitioned on (annee_mois, id_achat) before writing, so
    each task holds a contiguous slice of one or two months: a month with a
    large share of the rows is spread over many tasks, and each task writes
    few files.
    """
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (fact.repartitionByRange(n, "annee_mois", "id_achat")
         .write.mode("overwrite").partitionBy("annee_mois").parquet(path))


def read_fact_month(spark: SparkSession, path: str, mois: str) -> DataFrame:
    """Read only the folder of one month (partition pruning)."""
    return (spark.read.schema(FACT_ACHATS).parquet(path)
                 .where(F.col("annee_mois") == F.lit(mois))
                 .select(*FACT_COLUMNS))


# ---------------------------------------------------------------- pages of the stored fact

def write_paged(fact: DataFrame, path: str, key: str = "id_achat") -> None:
    """Replace ``path`` with the fact in key order, and a directory of its files for :func:`read_page`.

    The directory has a row for each file: its name, first key, and the number of rows in it and before it.
    """
    rows, directory = f"{path}/rows", f"{path}/directory"
    fact.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(rows)
    files = (fact.sparkSession.read.schema(fact.schema).parquet(rows)
             .groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min(key).alias("first_key"), F.count("*").alias("n_rows")))
    before = F.sum("n_rows").over(Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_rows")
    files.withColumn("before", before).coalesce(1).write.mode("overwrite").parquet(directory)


def read_page(spark: SparkSession, path: str, schema: StructType, skip: int = 0, limit: int = 1000,
              key: str = "id_achat") -> DataFrame:
    """Rows skip+1 to skip+limit in key order, with their ``position``, wherever in the table they are.

    Only files that hold a part of the page are read. ``limit`` 0 stands for all rows from there on.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    wanted = F.col("before") + F.col("n_rows") > skip
    if limit:
        wanted &= F.col("before") < skip + limit
    files = spark.read.parquet(f"{path}/directory").where(wanted).collect()
    if not files:
        return spark.createDataFrame([], schema).withColumn("position", F.lit(0).cast("long"))
    before = F.create_map(*(F.lit(v) for f in files for v in (f["file"], f["before"])))
    place = F.row_number().over(Window.partitionBy("_file").orderBy(key))
    page = (spark.read.schema(schema).parquet(*(unquote(f["file"]) for f in files))
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("position", F.try_element_at(before, F.col("_file")) + place).drop("_file")
            .where(F.col("position") > skip))
    return page.where(F.col("position") <= skip + limit) if limit else page
