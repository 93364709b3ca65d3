"""Publish log and data age, with values worked out by hand."""

import datetime as dt

import pytest

from achatlake.config import NO_METADATA_ERROR
from achatlake.plans import freshness
from achatlake.schemas import REFRESH_LOG_TEXT, STORE_COLLECTIONS

AS_OF = "2025-01-01 11:00:02"
AT = dt.datetime(2025, 1, 1, 11, 0, 2)
# Made-up log rows: kpis twice, agg_jour logged twice with the same end, one run with another prefix.
LOG = [
    ("01", "gold_kpis", "2025-01-01T09:59:58.5", "2025-01-01T10:00:00", 1.5, 1, "2025-01-01T10:00:00.1"),
    ("02", "gold_kpis", "2025-01-01T11:00:00", "2025-01-01T11:00:00.25", 0.25, 1, "2025-01-01T11:00:00.3"),
    ("03", "gold_agg_jour", "2025-01-01T10:59:50", "2025-01-01T10:59:52", 2.0, 30, "2025-01-01T10:59:53"),
    ("04", "gold_agg_jour", "2025-01-01T10:59:50", "2025-01-01T10:59:52", 2.1, 31, "2025-01-01T10:59:54"),
    ("05", "dev_kpis", "2025-01-01T11:00:01", "2025-01-01T11:00:01.5", 0.5, 9, "2025-01-01T11:00:01.6"),
]
COUNTS = [("gold_kpis", 1, AT), ("gold_agg_jour", 31, AT), ("gold_ca_par_produit", 12, AT), ("dev_kpis", 9, AT)]
NAMES = ["kpis", "agg_jour", "ca_par_produit", "fact_achats"]


@pytest.fixture(scope="module")
def log(spark):
    return freshness.typed_log(spark.createDataFrame(LOG, REFRESH_LOG_TEXT))


@pytest.fixture(scope="module")
def status(spark, log):
    return freshness.refresh_status(log, spark.createDataFrame(COUNTS, STORE_COLLECTIONS), AS_OF, NAMES, "gold_")


def test_latest_write_is_the_last_to_end_then_the_last_logged(log):
    rows = {r.collection: (r.log_id, r.record_count) for r in freshness.latest_write(log).collect()}
    assert rows == {"gold_kpis": ("02", 1), "gold_agg_jour": ("04", 31), "dev_kpis": ("05", 9)}


def test_status_has_the_age_or_an_error(status):
    rows = {r.collection: tuple(r)[1:] for r in status.collect()}
    assert rows == {
        "kpis": ("gold_kpis", dt.datetime(2025, 1, 1, 11, 0, 0, 250_000), AT, 1.75, 0.25, 1, None),
        "agg_jour": ("gold_agg_jour", dt.datetime(2025, 1, 1, 10, 59, 52), AT, 10.0, 2.1, 31, None),
        "ca_par_produit": ("gold_ca_par_produit", None, AT, None, None, 12, NO_METADATA_ERROR),
        "fact_achats": ("gold_fact_achats", None, AT, None, None, 0, NO_METADATA_ERROR)}


def test_summary_and_ranking_leave_out_errors(status):
    assert tuple(freshness.refresh_summary(status).first()) == (2, 5.875, 1.75, 10.0)
    assert [tuple(r)[:3] for r in freshness.refresh_ranking(status).select(
        "rang", "collection", "refresh_time_seconds").orderBy("rang").collect()] == [(1, "kpis", 1.75), (2, "agg_jour", 10.0)]


def test_daily_volume(log):
    rows = {r.collection: tuple(r)[2:] for r in freshness.publish_volume_daily(log).collect()}
    assert rows == {"gold_kpis": (2, 2, 1.75, 1.5), "gold_agg_jour": (2, 61, 4.1, 2.1), "dev_kpis": (1, 9, 0.5, 0.5)}
