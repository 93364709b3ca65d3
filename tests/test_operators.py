"""Operators against brute-force versions, and invariance to partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from achatlake.operators.dedup import count_duplicates, keep_first
from achatlake.operators.distribution import histogram
from achatlake.operators.paging import paginate, preview
from achatlake.operators.ranking import number_rows, share_of_total


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(1)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(5)
    got = {r.k: r.rn for r in number_rows(df, ["k"], partitions=6).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_number_rows_total_and_descending(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "k long, m double")
    rows = number_rows(df, [F.col("m").desc(), F.col("k").asc()], name="rang", total="n").collect()
    expected = sorted(range(50), key=lambda i: (-(i % 7), i))
    assert [r.k for r in sorted(rows, key=lambda r: r.rang)] == expected
    assert {r.n for r in rows} == {50}


def test_keep_first_ignores_partitioning(spark):
    # Rows equal in (source_file, line_no) are whole copies, as in landed data.
    rows = [(i % 40, f"f{(i * 7) % 5}", 1000 - i, i) for i in range(600)]
    rows += [(None, "f0", 1, -1), (3, "f0", 0, -2), (3, "f0", 0, -2)]
    df = spark.createDataFrame(rows, "id long, source_file string, line_no long, payload long")
    expected = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in expected or (r[1], r[2]) < expected[r[0]][:2]:
            expected[r[0]] = (r[1], r[2], r[3])
    for parts in (1, 3, 11):
        got = keep_first(df.where("id is not null").repartition(parts), ["id"], ["source_file", "line_no"])
        assert {r.id: (r.source_file, r.line_no, r.payload) for r in got.collect()} == expected
        assert got.count() == len(expected)


def test_count_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k long")
    r = count_duplicates(df, ["k"]).collect()[0]
    assert (r.rows_with_key, r.distinct_keys, r.duplicates) == (6, 3, 3)


def test_histogram_law_and_equal_values(spark):
    vals = [float(v) for v in range(101)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = histogram(df, "x", bins=10).collect()
    assert sum(r.n for r in rows) == 101
    assert max(r.bin for r in rows) == 10
    same = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert [(r.bin, r.n) for r in histogram(same, "x").collect()] == [(1, 4)]


def _by_id(r):
    return r.id


def test_paginate_at_any_depth(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 301)], "id long, v long").repartition(4)
    for skip, limit, n in ((20, 30, 30), (290, 30, 10), (0, 1, 1)):
        page = sorted(paginate(df, "id", skip=skip, limit=limit).collect(), key=_by_id)
        assert [(r.id, r.position, r.page_size) for r in page] == [(i, i, n) for i in range(skip + 1, skip + n + 1)]
    assert paginate(df, "id", skip=400, limit=10).count() == 0
    assert paginate(df, "id", skip=0, limit=0).count() == 300
    with pytest.raises(ValueError):
        paginate(df, "id", skip=-1)


def test_preview_and_shares(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 11)], "id long, m double")
    rows = preview(df, "id", n=3).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3] and {r.n_loaded for r in rows} == {10}
    shares = share_of_total(df, "m").collect()
    assert sum(r.part_pct for r in shares) == pytest.approx(100.0)
    zero = spark.createDataFrame([("a", 0.0)], "k string, m double")
    assert share_of_total(zero, "m").collect()[0].part_pct is None


def test_keep_first_counted_matches_keep_first(spark):
    from achatlake.operators.dedup import keep_first_counted
    # Rows equal in (source_file, line_no) are whole copies, as in landed data.
    rows = [(i % 17, f"f{i % 3}", 500 - i, float(i)) for i in range(300)] + [(4, "f0", 1, -1.0)] * 3
    df = spark.createDataFrame(rows, "id long, source_file string, line_no long, v double")
    plain = {tuple(r) for r in keep_first(df, ["id"], ["source_file", "line_no"]).collect()}
    counted = keep_first_counted(df, ["id"], ["source_file", "line_no"], "n").collect()
    assert {tuple(r)[:4] for r in counted} == plain
    assert sum(r.n for r in counted) == len(rows)
