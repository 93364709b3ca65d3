"""Format dispatch, renaming, type dispatch, and date functions."""

import datetime as dt

from pyspark.sql import functions as F

from achatlake.functions import dates as D
from achatlake.operators.projection import select_rename
from achatlake.plans.silver import to_silver
from achatlake.sources.csv import write_csv
from achatlake.sources.formats import read_table

import fixtures as fx


def test_read_table_by_extension(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    write_csv(df, f"{scratch}/t.csv")
    df.write.parquet(f"{scratch}/t.parquet")
    assert [tuple(r) for r in read_table(spark, f"{scratch}/t.csv").collect()] == [("1", "a")]
    assert [tuple(r) for r in read_table(spark, f"{scratch}/t.parquet").collect()] == [(1, "a")]


def test_select_rename_orders_and_renames(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a long, b double, c string")
    out = select_rename(df, {"c": "produit", "b": "ca_total"})
    assert out.columns == ["produit", "ca_total"] and tuple(out.first()) == ("x", 2.0)


def test_to_silver_dispatches_by_type(spark):
    ba = fx.bronze_achats(spark)
    assert to_silver(ba, "achats", fx.AS_OF).count() == 7
    assert to_silver(fx.bronze_clients(spark), "clients", fx.AS_OF).count() == 5
    assert to_silver(ba, "other").count() == ba.count()


def test_date_functions(spark):
    df = spark.createDataFrame([("2024-12-30",), ("2024-1-5",), ("2024-02-30",), ("2024-06-01T23:59:59",)],
                               "t string")
    rows = df.select(D.parse_datetime("t").alias("ts")).select(
        "ts", D.week_label(D.to_date("ts")).alias("w"), D.month_label("ts").alias("m")).collect()
    assert rows[0].w == "2024-12-30/2025-01-05" and rows[0].m == "2024-12"
    assert rows[1].ts is None and rows[2].ts is None
    assert rows[3].ts == dt.datetime(2024, 6, 1, 23, 59, 59)
    log = spark.createDataFrame([("2024-01-01T10:00:00", "2024-01-01T11:00:00.25")], "a string, b string")
    gap = log.select(D.elapsed_seconds(D.parse_log_time("a"), D.parse_log_time("b"))).first()[0]
    assert gap == 3600.25
    assert log.select(D.parse_log_time(F.lit("2024-01-01 10:00:00"))).first()[0] is None


def test_number_check_equals_the_pattern(spark):
    import re

    from achatlake.functions.values import NUMBER_PATTERN, is_number_text
    texts = ["0", "12", "-0.00", "007", "1.5", "-1.25", "", "-", ".", "5.", ".5", "-.5", "-5.", "5-", "--5",
             "5.5.5", "1e5", "NaN", "12,50", " 12", "12 ", "+12", "abc", "0.-5", "١٢", "1.2.", "-0", "5\n", "5\r\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", is_number_text("t").alias("ok")).collect()}
    for t in texts:
        want = None if t is None else bool(re.fullmatch(NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z"), t, flags=re.ASCII))
        assert bool(got[t]) == bool(want), t
