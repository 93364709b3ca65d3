"""Merges that stop half-way, clocks that move on, and batches without a valid row."""

import datetime as dt

import pytest

from achatlake.plans import silver
from achatlake.schemas import BRONZE_ACHATS

WHEN = dt.datetime(2026, 1, 1)


def landed(spark, rows, file="f1"):
    """Purchases from (id, day, amount), made up for the test."""
    return spark.createDataFrame([(i, 7, day, amount, "Lampe", file, n, WHEN) for n, (i, day, amount) in enumerate(rows)],
                                 BRONZE_ACHATS)


def rows(df):
    return sorted(map(str, df.collect()))


def rebuilt(batches, as_of):
    every = batches[0]
    for b in batches[1:]:
        every = every.unionByName(b)
    return silver.clean_achats(every, as_of)


def test_default_clock_is_the_current_time(spark):
    today = dt.datetime.now().date().isoformat()
    assert silver.clean_achats(landed(spark, [(1, today, "3.00")])).count() == 1


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_texts_with_a_line_break_at_the_end_are_no_dates_or_numbers(spark, end):
    good = (1, "2026-01-05", "3.00")
    bad = [(2, "2026-01-05" + end, "3.00"), (3, "2026-01-05", "3.00" + end)]
    assert silver.clean_achats(landed(spark, [good, *bad]), "2026-07-01 00:00:00").count() == 1
