"""What the layer jobs move and write stays small beside the rows themselves."""

import glob
import os

from achatlake.operators.dedup import keep_first_counted
from achatlake.plans import jobs
from achatlake.sources.lake import Lake


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_first_row_carries_its_place_once(spark):
    rows = spark.createDataFrame([(1, "b", 1, "x"), (1, "a", 2, "y"), (2, "a", 1, None)], "id int, file string, line int, v string")
    first = keep_first_counted(rows, ["id"], ["file", "line"], "n")
    assert sorted(map(tuple, first.collect())) == [(1, "a", 2, "y", 2), (2, "a", 1, None, 1)]
    assert plan(first).count("file, file#") == 1  # its name and its value


def test_stored_layers_are_compressed_well(spark, scratch):
    rows = spark.range(1000)
    jobs._write_counted(rows, Lake(scratch).path("gold", "t"))
    assert glob.glob(f"{scratch}/gold/t/*.zstd.parquet")
