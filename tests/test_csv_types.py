"""Column types follow from all values of a CSV table, wherever they stand."""

import pytest

from achatlake.sources.csv import infer_types, read_csv_inferred, write_csv


@pytest.mark.parametrize("values, expected", [
    (["1", "-2", None, "NA", "", "+3"], ("bigint", 3)),
    ([str(2**63 - 1), str(-2**63)], ("bigint", 2)),
    (["1", str(2**63)], ("double", 2)),
    (["1", "2.5", "1e-3", ".5", "5.", "nan"], ("double", 5)),
    (["1", "1e"], ("string", 2)),
    (["1", " 2"], ("string", 2)),
    (["2024-01-01"], ("string", 1)),
    (["Infinity"], ("string", 1)),
    (["1", "٣"], ("string", 2)),
    ([None, "null", "N/A"], ("string", 0)),
    ([], ("string", 0)),
])
def test_narrowest_type_of_all_values(spark, values, expected):
    text = spark.createDataFrame([(v,) for v in values], "`a.b` string")
    assert [tuple(t) for t in infer_types(text)] == [("a.b", *expected)]


def test_one_text_in_the_last_row_changes_the_type(spark, scratch):
    numbers = spark.range(20_000).selectExpr("string(id) as n", "string(id / 4) as d", "'x\n' || id as t")
    write_csv(numbers, f"{scratch}/numbers")
    rows, types = read_csv_inferred(spark, f"{scratch}/numbers")
    assert [t.data_type for t in types] == ["bigint", "double", "string"]
    assert rows.dtypes == [("n", "bigint"), ("d", "double"), ("t", "string")]
    assert rows.selectExpr("sum(n)", "sum(d)", "count(t)").first() == (199_990_000, 199_990_000 / 4, 20_000)
    write_csv(numbers.union(spark.createDataFrame([("20000", "x", None)], "n string, d string, t string")), f"{scratch}/text")
    assert [tuple(t) for t in read_csv_inferred(spark, f"{scratch}/text")[1]] == [
        ("n", "bigint", 20_001), ("d", "string", 20_001), ("t", "string", 20_000)]
