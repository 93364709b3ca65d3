"""CSV and document round trips, including awkward text."""

import datetime as dt

import pytest

from achatlake.schemas import CLIENTS
from achatlake.sources.csv import read_csv, write_csv

# Made-up customer rows with quotes, commas, spaces, accents, empty text,
# nulls, a line break and a very long name.
ROWS = [
    (1, 'Hal "H", Jr', "hal@example.com", dt.date(2022, 1, 1), "France"),
    (2, "  padded  ", " x@y.z ", dt.date(2023, 2, 3), None),
    (3, "", "e@x.org", dt.date(2023, 2, 4), ""),
    (4, "Zoë Ñúñez", "zoe@example.com", dt.date(2023, 2, 5), "España"),
    (5, "two\nlines", "t@x.org", dt.date(2023, 2, 6), " NA"),
    (6, "é" * 3000, "long@x.org", dt.date(2023, 2, 7), "UK"),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ROWS, CLIENTS)
    path = f"{scratch}/clients_csv"
    write_csv(df.limit(2), path)
    write_csv(df, path)  # the second write replaces the first
    back = read_csv(spark, path, CLIENTS).collect()
    assert sorted(tuple(r) for r in back) == sorted(ROWS)
    text = read_csv(spark, path).collect()
    assert {r.id_client for r in text} == {str(r[0]) for r in ROWS}
