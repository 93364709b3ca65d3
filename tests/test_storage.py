"""Pages of a stored fact, and buyer counts from stored sketches."""

import pytest
from pyspark.sql import functions as F

from achatlake import reports
from achatlake.functions import dates as D
from achatlake.plans import metrics, storage


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return reports.fact_achats(spark, f"{data_dir}/sf0.001")


def test_pages_come_from_few_files(spark, fact, scratch):
    ids = sorted(r[0] for r in fact.select("id_achat").collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several small files
    try:
        storage.write_paged(fact, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{scratch}/directory").count()
    assert files > 3
    for skip, limit in ((0, 10), (len(ids) // 2, 25), (len(ids) - 5, 100), (len(ids), 10), (7, 0)):
        page = storage.read_page(spark, scratch, fact.schema, skip, limit)
        rows = page.orderBy("position").collect()
        want = ids[skip:skip + limit] if limit else ids[skip:]
        assert [(r.position, r.id_achat) for r in rows] == list(enumerate(want, skip + 1))
        if limit and rows:
            assert len(page.inputFiles()) <= 2
    whole = storage.read_page(spark, scratch, fact.schema, 0, 0).drop("position")
    assert whole.exceptAll(fact).isEmpty() and fact.exceptAll(whole).isEmpty()
    with pytest.raises(ValueError):
        storage.read_page(spark, scratch, fact.schema, -1)


def test_pages_of_an_empty_table(spark, fact, scratch):
    storage.write_paged(fact.limit(0), scratch)
    assert storage.read_page(spark, scratch, fact.schema).isEmpty()


def test_buyers_of_any_period_come_from_daily_sketches(fact):
    daily = metrics.daily_buyers(fact).cache()
    for period in (D.month_label, D.week_label):
        exact = {r.p: r.n for r in fact.groupBy(period("date_achat").alias("p")).agg(F.count_distinct("id_client").alias("n")).collect()}
        exact["all"] = fact.select("id_client").distinct().count()
        found = {r.p: r for r in metrics.buyers_by(daily, period("date"), "p").collect()}
        assert set(found) == set(exact)
        assert all(abs(found[p].nb_clients_approx - n) <= max(2, 0.03 * n) for p, n in exact.items())
        assert found["all"].nb_achats == fact.count()
    exact = {r.date: (r.ca_total, r.nb_achats, r.nb_clients) for r in metrics.agg_jour(fact).collect()}
    for r in metrics.agg_jour_approx_clients(daily).collect():
        assert (r.ca_total, r.nb_achats) == exact[r.date][:2] and abs(r.nb_clients_approx - exact[r.date][2]) <= 1
