"""The outlier bound as it stood after each landing day, from stored quantile sketches.

Each day's row keeps a sketch of all amounts landed up to then. A new day is sketched alone and merged with the last
one, so earlier purchases are never read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from achatlake.config import OUTLIER_FACTOR, OUTLIER_QUANTILE
from achatlake.plans.silver import AMOUNT, parsed_population

# Values that a sketch keeps at its top level. The rank error is below 0.1 percent, and a sketch below 200 KB.
SKETCH_SIZE = 8192
SCHEMA = "landing_day date, n_rows bigint, p99 double, upper_bound double, sketch binary"


def add_landing_days(bronze: DataFrame, path: str) -> DataFrame:
    """Add a row to the table at ``path`` for each landing day of ``bronze`` after those it has.

    Of ``bronze`` only rows landed after the last stored day are read. A day is complete when it is added: rows
    that land on it later, or repeat it, change nothing. Days without a purchase that the outlier rule sees have no
    row. Returns the whole table: ``n_rows`` purchases landed by the end of ``landing_day``, their ``p99`` (one of
    the amounts) and the ``upper_bound`` that follows from it.
    """
    spark = bronze.sparkSession
    last = _read(spark, path).orderBy(F.desc("landing_day")).limit(1).collect()
    if last:
        bronze = bronze.where(F.col("ingested_at") >= F.lit(last[0]["landing_day"]).cast("timestamp_ntz")
                              + F.make_dt_interval(F.lit(1)))
    days = (parsed_population(bronze.withColumn("landing_day", F.col("ingested_at").cast("date")), carry=["landing_day"])
            .groupBy("landing_day").agg(F.count("*").alias("n_rows"),
                                        F.kll_sketch_agg_double(AMOUNT, F.lit(SKETCH_SIZE)).alias("sketch")))
    earlier = spark.createDataFrame([(r["landing_day"], r["n_rows"], r["sketch"]) for r in last],
                                    "landing_day date, n_rows bigint, sketch binary")
    # There is a row for each day only, so one ordered window adds them up.
    so_far = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.unionByName(earlier).select("landing_day", F.sum("n_rows").over(so_far).alias("n_rows"),
                                            F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    if last:
        sums = sums.where(F.col("landing_day") > F.lit(last[0]["landing_day"]))
    p99 = F.kll_sketch_get_quantile_double("sketch", F.lit(OUTLIER_QUANTILE))
    (sums.withColumn("p99", p99).withColumn("upper_bound", OUTLIER_FACTOR * F.col("p99"))
     .select("landing_day", "n_rows", "p99", "upper_bound", "sketch").write.mode("append").parquet(path))
    return _read(spark, path).drop("sketch")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; empty before its first day."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)
