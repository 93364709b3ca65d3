"""Known answers on the hand-sized fixture."""

import datetime as dt
import math

import pytest
from achatlake.plans import metrics, silver, star

import fixtures as fx


@pytest.fixture(scope="module")
def tables(spark):
    bc, ba = fx.bronze_clients(spark), fx.bronze_achats(spark)
    clients = silver.clean_clients(bc, fx.AS_OF)
    achats_ordered = silver.clean_achats_ordered(ba, fx.AS_OF)
    fact = star.fact_achats(achats_ordered, clients).cache()
    return {"bc": bc, "ba": ba, "clients": clients, "achats_ordered": achats_ordered, "fact": fact}


def test_clean_clients_keeps_first_valid_copy(tables):
    rows = {r.id_client: r for r in tables["clients"].collect()}
    assert sorted(rows) == [1, 2, 4, 7, 8]
    assert rows[2].pays == "Germany"
    assert rows[4].pays is None and rows[8].pays is None
    assert rows[7].date_inscription == dt.date(2022, 5, 5)
    assert rows[8].nom == 'Hal "H", Jr'


def test_clean_achats_and_bound(tables):
    bound = silver.outlier_bound(silver.outlier_population(tables["ba"]))
    assert bound.n_rows == 11
    assert math.isclose(bound.p99, 941.1, rel_tol=1e-12)
    rows = {r.id_achat: r for r in tables["achats_ordered"].collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 11]
    assert rows[3].montant == 200.0 and rows[3].produit == "Phone"
    assert rows[5].produit is None


def test_cleaning_report_counts(tables):
    report = {r.table_name: r for r in silver.cleaning_report(tables["bc"], tables["ba"], fx.AS_OF).collect()}
    c, a = report["clients"], report["achats"]
    assert (c.rows_read, c.removed_by_rules, c.duplicates, c.kept) == (10, 4, 1, 5)
    assert (a.rows_read, a.removed_by_rules, a.duplicates, a.kept) == (13, 5, 1, 7)


def test_kpis(tables):
    k = metrics.kpis(tables["fact"]).collect()
    assert len(k) == 1
    k = k[0]
    assert k.ca_total == 1000.0 and k.nb_achats_total == 7 and k.nb_clients_uniques == 5
    assert math.isclose(k.panier_moyen, 142.857142857, rel_tol=1e-9)
    assert k.montant_moyen_par_client == 200.0
    assert math.isclose(k.taux_croissance_mensuel, 100.0)
    assert k.montant_median == 100.0
    assert math.isclose(k.montant_std, 138.409331, rel_tol=1e-8)
    assert (k.montant_min, k.montant_max) == (0.0, 420.0)


def test_kpis_on_empty_fact(tables):
    k = metrics.kpis(tables["fact"].limit(0)).collect()
    assert len(k) == 1
    k = k[0]
    assert (k.ca_total, k.nb_achats_total, k.nb_clients_uniques) == (0.0, 0, 0)
    assert k.panier_moyen is None and k.montant_median is None and k.taux_croissance_mensuel is None


def test_growth_needs_two_months(tables):
    one = tables["fact"].where("id_achat = 1")
    assert metrics.kpi_monthly_growth(one).collect()[0][0] is None


def test_rollups(tables):
    fact = tables["fact"]
    jour = {r.date: r for r in metrics.agg_jour(fact).collect()}
    assert len(jour) == 6
    assert (jour[dt.date(2025, 3, 1)].ca_total, jour[dt.date(2025, 3, 1)].nb_achats,
            jour[dt.date(2025, 3, 1)].nb_clients) == (500.0, 2, 2)
    semaine = {r.semaine: (r.ca_total, r.nb_achats, r.nb_clients) for r in metrics.agg_semaine(fact).collect()}
    assert semaine == {
        "2015-03-16/2015-03-22": (150.0, 1, 1),
        "2024-12-30/2025-01-05": (150.0, 2, 1),
        "2025-01-06/2025-01-12": (200.0, 1, 1),
        "2025-02-24/2025-03-02": (500.0, 2, 2),
        "2025-03-10/2025-03-16": (0.0, 1, 1),
    }
    mois = {r.mois: (r.ca_total, r.nb_achats, r.nb_clients) for r in metrics.agg_mois(fact).collect()}
    assert mois == {"2015-03": (150.0, 1, 1), "2024-12": (100.0, 1, 1),
                    "2025-01": (250.0, 2, 2), "2025-03": (500.0, 3, 3)}


def test_country_and_product(tables):
    fact = tables["fact"]
    pays = [(r.pays, r.ca_total, r.nb_achats, r.nb_clients) for r in metrics.ca_par_pays(fact).collect()]
    assert pays == [("Italy", 420.0, 1, 1), ("Germany", 350.0, 2, 1), ("France", 150.0, 2, 1)]
    shares = {r.produit: r.part_pct for r in metrics.revenue_share(metrics.ca_par_produit(fact), "produit").collect()}
    assert shares == {"Tablet": 42.0, "Phone": 30.0, "Monitor": 15.0, "Mouse": 13.0}


def test_dimensions(tables):
    prods = sorted((r.id_produit, r.produit) for r in star.dim_produits(tables["achats_ordered"]).collect())
    assert prods == [(1, "Phone"), (2, "Mouse"), (3, None), (4, "Tablet"), (5, "Monitor")]
    dates = {r.date: r for r in star.dim_dates(tables["fact"]).collect()}
    d = dates[dt.date(2024, 12, 30)]
    assert (d.id_date, d.jour_semaine, d.annee, d.semaine, d.trimestre) == (2, "Monday", 2024, 1, 4)


def test_distribution(tables):
    box = metrics.amount_box_stats(tables["fact"]).collect()[0]
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.n_outliers) == \
        (65.0, 100.0, 175.0, 0.0, 200.0, 1)
    hist = {r.bin: r for r in metrics.amount_histogram(tables["fact"]).collect()}
    assert sorted(hist) == [1, 6, 10, 12, 18, 24, 50]
    assert all(r.n == 1 for r in hist.values())
    assert math.isclose(hist[6].lower, 42.0) and math.isclose(hist[6].upper, 50.4)


def test_fact_keeps_orphans_and_count(tables):
    fact = tables["fact"]
    assert fact.count() == tables["achats_ordered"].count()
    orphan = fact.where("id_achat = 4").collect()[0]
    assert orphan.nom is None and orphan.pays is None
    assert fact.where("id_achat = 1").collect()[0].annee_semaine == "2024-12-30/2025-01-05"


def test_null_amount_tokens_and_bad_numbers(spark):
    # Made-up landed purchase lines with malformed amounts and ids.
    lines = [(1, 1, "2025-01-01", "abc", "Mouse"), (2, 1, "2025-01-01", "NaN", "Mouse"),
             (3, 1, "2025-01-01", "12,50", "Mouse"), (4, 1, "2025-01-01", "-0.00", "Mouse"),
             (5, 1, "2025-01-01", "7", "Mouse"), (6, 1, "N/A", "5.00", "Mouse")]
    ba = fx.bronze_achats(spark, lines)
    kept = sorted(r.id_achat for r in silver.outlier_population(ba).collect())
    assert kept == [4, 5]


def test_bound_on_numeric_amounts_keeps_large_values(spark):
    # Made-up amounts, including values Spark would print in E notation.
    amounts = [float(v) for v in range(1, 100)] + [2.5e7, 3.0e7]
    df = spark.createDataFrame([(v,) for v in amounts], "montant double")
    bound = silver.outlier_bound(df)
    assert bound.n_rows == len(amounts)
    text = spark.createDataFrame([(f"{v:.2f}",) for v in amounts], "montant string")
    assert silver.outlier_bound(text) == bound


def test_single_measures(tables):
    fact = tables["fact"]
    assert tuple(metrics.kpi_totals(fact).first()) == (1000.0, 7, 1000.0 / 7)
    assert tuple(metrics.kpi_distinct_clients(fact).first()) == (5,)
    assert tuple(metrics.kpi_revenue_per_client(fact).first()) == (200.0,)
    assert tuple(metrics.kpi_distribution(fact).first()) == (100.0, pytest.approx(138.409331), 0.0, 420.0)
    assert tuple(metrics.kpi_distribution(fact.limit(0)).first()) == (None,) * 4


def test_series_and_distinct_values(tables):
    series = metrics.time_series(metrics.agg_mois(tables["fact"]), "month").orderBy("rang").collect()
    assert [(r.rang, r.periode, r.ca_total, r.nb_achats) for r in series] == [
        (1, "2015-03", 150.0, 1), (2, "2024-12", 100.0, 1), (3, "2025-01", 250.0, 2), (4, "2025-03", 500.0, 3)]
    found = {tuple(r) for r in star.distinct_values(tables["achats_ordered"]).collect()}
    assert found == {("produit", p) for p in ("Phone", "Mouse", "Tablet", "Monitor", None)} | {
        ("date", d) for d in ("2015-03-19", "2024-12-30", "2025-01-05", "2025-01-06", "2025-03-01", "2025-03-15")}
