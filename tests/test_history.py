"""KPIs by run equal those of single runs over the rows landed by then."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from achatlake.operators.quantiles import quantiles_by_step
from achatlake.plans import metrics, silver
from achatlake.plans.history import _runs_before, kpis_by_run
from achatlake.schemas import BRONZE_ACHATS


def single_run(bronze, clock):
    seen = bronze.where(F.col("ingested_at") <= F.lit(clock).cast("timestamp_ntz"))
    return (seen.count(), *metrics.kpis(silver.clean_achats(seen, clock)).first())


def check(bronze, clocks, some=None):
    rows = {str(r.run_clock): tuple(r)[1:] for r in kpis_by_run(bronze, clocks).collect()}
    assert sorted(rows) == sorted(clocks)
    for clock in some or clocks:
        got, want = ([math.nan if v is None else v for v in row] for row in (rows[clock], single_run(bronze, clock)))
        assert got == pytest.approx(want, rel=1e-9, nan_ok=True), clock


def test_copies_bounds_and_ages_change_between_runs(spark):
    """Made-up purchases: later copies come first in file order, and the outlier bound rises and falls."""
    chance, rows = random.Random(8), []
    for i in range(400):
        landed = dt.datetime(2025, 1, 1) + dt.timedelta(days=chance.randrange(100))
        day = chance.choice([landed, landed + dt.timedelta(days=9), dt.datetime(2015, 1, 20) + dt.timedelta(days=i % 60)])
        amount = chance.choice(["10", "12.5", "20", "500", "900", "-1", "x"]) if i % 9 else str(chance.randrange(5000))
        rows.append((chance.randrange(90), chance.randrange(20), str(day.date()), amount, "p", f"f{chance.randrange(9)}", i, landed))
    clocks = [f"2025-{m:02}-{d:02} 00:00:00" for m in (1, 2, 3, 4) for d in (1, 11, 21)] + ["2024-12-01 00:00:00"]
    check(spark.createDataFrame(rows, BRONZE_ACHATS), clocks)


def test_without_a_clock_the_run_is_now(spark):
    row = kpis_by_run(spark.createDataFrame([], BRONZE_ACHATS)).first()
    assert abs(row.run_clock - dt.datetime.now()) < dt.timedelta(minutes=5)
    assert tuple(row)[1:] == (0, 0.0, 0, None, 0, None, None, None, None, None, None)


def test_a_time_is_compared_with_few_clocks(spark):
    days = [F.lit(dt.datetime(2025, 1, d)).cast("timestamp_ntz") for d in range(1, 9)]
    rows = spark.createDataFrame([(t,) for t in (None, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 3, 1),
                                                 dt.datetime(2026, 1, 1))], "t timestamp_ntz")
    assert [r[0] for r in rows.select(_runs_before("t", days)).collect()] == [0, 0, 2, 3, 8]
    assert [r[0] for r in rows.select(_runs_before("t", days, or_equal=True)).collect()] == [0, 0, 3, 3, 8]
    unread = F.raise_error(F.lit("compared with every clock")).cast("timestamp_ntz")
    early = rows.where("t < '2025-01-04'").select(_runs_before("t", [*days[:7], unread]))
    assert [r[0] for r in early.collect()] == [0, 2, 3]


def test_quantiles_of_overlapping_stretches(spark):
    chance = random.Random(9)
    rows = [(chance.choice([1.5, float(chance.randrange(300)), None]), tuple(sorted(chance.choices(range(5), k=2))))
            for _ in range(900)]
    values = spark.createDataFrame(rows, "x double, stretch struct<first int, last int>")
    got = {r.step: (r.n, r.q) for r in quantiles_by_step(values, 0.9).collect()}
    for step in range(5):
        own = sorted(x for x, (a, b) in rows if x is not None and a <= step <= b)
        at = 0.9 * (len(own) - 1)
        low, high = own[int(at)], own[min(int(at) + 1, len(own) - 1)]
        assert got[step] == (len(own), pytest.approx(low + (at - int(at)) * (high - low)))
