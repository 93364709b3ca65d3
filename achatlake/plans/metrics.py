"""Gold metrics over the purchase fact: KPIs, time rollups and breakdowns."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum, exact_total, money
from achatlake.operators.distribution import box_stats, histogram
from achatlake.operators.measures import measures_by, with_basket
from achatlake.operators.quantiles import approx_quantiles, exact_quantiles
from achatlake.operators.ranking import number_rows, rank_small, share_of_total
from achatlake.schemas import KPIS

MEASURES = ("ca_total", "panier_moyen", "nb_achats", "nb_clients")


# ---------------------------------------------------------------- KPIs

def kpi_totals(fact: DataFrame) -> DataFrame:
    """Revenue (0 when empty), purchase count and average basket."""
    return (fact.agg(exact_total("montant").alias("ca_total"),
                     F.count(F.lit(1)).alias("nb_achats_total"))
                .withColumn("panier_moyen",
                            F.try_divide(F.col("ca_total"), F.col("nb_achats_total").cast("double"))))


def kpi_distinct_clients(fact: DataFrame) -> DataFrame:
    """Distinct buying customers, orphans included."""
    return fact.agg(F.count_distinct("id_client").alias("nb_clients_uniques"))


def customer_sales(achats: DataFrame, clients: DataFrame, *periods: Column) -> DataFrame:
    """Exact revenue and count per buying customer (and period), with the customer's country.

    Purchases are summed before the join, so a customer with a large share of them joins as one row.
    """
    sales = achats.groupBy("id_client", *periods).agg(F.sum(money("montant")).alias("ca"),
                                                      F.count(F.lit(1)).alias("nb_achats"))
    return sales.join(clients.select("id_client", "pays"), "id_client", "left")


def revenue_per_client(sales: DataFrame) -> DataFrame:
    """Revenue, count, basket and country per buying customer."""
    named = sales.withColumn("ca_total", F.col("ca").cast("double"))
    return with_basket(named).select("id_client", "ca_total", "nb_achats", "panier_moyen", "pays")


def country_measures(sales: DataFrame, *periods: str) -> DataFrame:
    """The four measures per known country (and period) over the sales of each customer."""
    known = sales.where(F.col("pays").isNotNull())
    return with_basket(known.groupBy(*periods, "pays").agg(
        exact_sum("ca").alias("ca_total"), F.sum("nb_achats").alias("nb_achats"),
        F.count(F.lit(1)).alias("nb_clients"))).select(*periods, "pays", *MEASURES)


def kpi_revenue_per_client(fact: DataFrame) -> DataFrame:
    """Average over buying customers of their total spend.

    That average is the exact total over the number of distinct customers,
    which needs no per-customer table.
    """
    return fact.agg(F.try_divide(exact_sum("montant"),
                                 F.nullif(F.count_distinct("id_client"), F.lit(0)).cast("double"))
                    .alias("montant_moyen_par_client"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(D.month_start("date_achat").alias("month")).agg(exact_sum("montant").alias("ca"))


def kpi_monthly_growth(fact: DataFrame) -> DataFrame:
    """Growth in percent of the last month with purchases over the one before.

    Months are at most 121 (the ten-year window), so the last two are taken
    from an array of (month, revenue) in one small aggregate.
    """
    months = monthly_revenue(fact)
    ordered = months.agg(F.collect_list(F.struct("month", "ca")).alias("m"))
    return ordered.select(growth_of_last(F.col("m")).alias("taux_croissance_mensuel"))


def growth_of_last(months: Column) -> Column:
    """Growth in percent from the last but one to the last of an array of (month, revenue), in any order."""
    ordered = F.sort_array(months, asc=False)
    last, prev = F.get(ordered, F.lit(0))["ca"], F.get(ordered, F.lit(1))["ca"]
    return F.try_divide((last - prev) * F.lit(100.0), F.nullif(prev, F.lit(0.0)))


def kpi_distribution(fact: DataFrame) -> DataFrame:
    """Exact median, sample standard deviation, minimum and maximum."""
    amounts = fact.select("montant").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, (median,) = exact_quantiles(amounts, "montant", [0.5], persist=False)
        rest = amounts.agg(F.stddev_samp("montant"), F.min("montant"), F.max("montant")).first()
    finally:
        amounts.unpersist()
    return fact.sparkSession.createDataFrame([(median, *rest)], "montant_median double, montant_std double, "
                                                                "montant_min double, montant_max double")


def kpis(fact: DataFrame) -> DataFrame:
    """The single-row KPI table, also for an empty fact.

    The exact median needs a few passes over the amounts, so the three
    columns the KPIs read are computed once and cached for all passes: the
    median search, one aggregate for totals, distinct customers and the
    distribution, and a small monthly aggregate for growth. The result is
    one row, returned as a small local frame.
    """
    spark = fact.sparkSession
    cols = fact.select("id_client", "montant", "date_achat").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, (median,) = exact_quantiles(cols, "montant", [0.5], persist=False)
        main = cols.agg(
            exact_total("montant").alias("ca_total"),
            F.count(F.lit(1)).alias("nb_achats_total"),
            F.count_distinct("id_client").alias("nb_clients_uniques"),
            F.stddev_samp("montant").alias("montant_std"),
            F.min("montant").alias("montant_min"),
            F.max("montant").alias("montant_max"),
        ).first()
        growth = kpi_monthly_growth(cols).first()[0]
    finally:
        cols.unpersist()
    n, clients, total = main["nb_achats_total"], main["nb_clients_uniques"], main["ca_total"]
    row = (total, n, total / n if n else None, clients, total / clients if clients else None,
           growth, median, main["montant_std"], main["montant_min"], main["montant_max"])
    return spark.createDataFrame([row], KPIS)


# ---------------------------------------------------------------- rollups

def agg_jour(fact: DataFrame) -> DataFrame:
    """The four measures per day with purchases."""
    return measures_by(fact, [F.col("date_achat").alias("date")]).select("date", *MEASURES)


def agg_semaine(fact: DataFrame) -> DataFrame:
    """The four measures per Monday-to-Sunday week (distinct buyers per week)."""
    return measures_by(fact, [F.col("annee_semaine").alias("semaine")]).select("semaine", *MEASURES)


def agg_mois(fact: DataFrame) -> DataFrame:
    """The four measures per calendar month (distinct buyers per month)."""
    return measures_by(fact, [F.col("annee_mois").alias("mois")]).select("mois", *MEASURES)


def ca_par_pays(fact: DataFrame) -> DataFrame:
    """The four measures per known country of a stored fact, highest revenue first."""
    return by_revenue(measures_by(fact.where(F.col("pays").isNotNull()), ["pays"]).select("pays", *MEASURES))


def by_revenue(summary: DataFrame) -> DataFrame:
    """Countries in order of revenue, highest first."""
    return summary.orderBy(F.col("ca_total").desc(), F.col("pays").asc())


def ca_par_produit(fact: DataFrame) -> DataFrame:
    """Revenue, count and basket per named product, highest revenue first."""
    out = measures_by(fact.where(F.col("produit").isNotNull()), ["produit"], distinct_customers=False)
    return (out.select("produit", "ca_total", "nb_achats", "panier_moyen")
               .orderBy(F.col("ca_total").desc(), F.col("produit").asc()))


def agg_mois_produit(fact: DataFrame) -> DataFrame:
    """Revenue, count and basket per month and named product."""
    out = measures_by(fact.where(F.col("produit").isNotNull()),
                      [F.col("annee_mois").alias("mois"), "produit"], distinct_customers=False)
    return out.select("mois", "produit", "ca_total", "nb_achats", "panier_moyen")


def revenue_share(summary: DataFrame, key: str) -> DataFrame:
    """Each row's percentage of the summary's total revenue."""
    return share_of_total(summary.select(key, "ca_total"), "ca_total", "part_pct")


def rank_by_revenue(summary: DataFrame, key: str, name: str = "rang") -> DataFrame:
    """Rank rows 1, 2, ... by revenue descending, ties by key ascending."""
    ranked = number_rows(summary, [F.col("ca_total").desc(), F.col(key).asc()], name=name)
    return ranked.withColumn(name, F.col(name).cast("int"))


GRAINS = ("day", "week", "month")


def _period(grain: str):
    """The period label and the period's first day, from its rollup."""
    if grain == "day":
        return D.iso_date("date"), F.col("date")
    if grain == "week":
        return F.col("semaine"), F.to_date(F.substring("semaine", 1, 10))
    return F.col("mois"), F.to_date(F.concat(F.col("mois"), F.lit("-01")))


def time_series(rollup: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and count per period of a rollup, numbered in time order.

    Periods are bounded by the ten-year window (at most 3,651 days), so one
    ordered window numbers them.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    label, start = _period(grain)
    series = rollup.select(label.alias("periode"), start.alias("period_start"), "ca_total", "nb_achats")
    ranked = rank_small(series, [F.col("period_start").asc()], "rang")
    return ranked.withColumn("rang", F.col("rang").cast("int"))


# ---------------------------------------------------------------- distribution

def amount_histogram(fact: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(fact, "montant", bins)


def amount_box_stats(fact: DataFrame) -> DataFrame:
    return box_stats(fact, "montant")


def median_approx(fact: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Approximate quartiles (rank error at most relative_error * n)."""
    q = approx_quantiles(fact, "montant", [0.25, 0.5, 0.75], relative_error)
    return q.select("n_rows", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                    F.col("qs")[2].alias("q3"))


# Registers of a buyer sketch, as a power of two. The standard error is 0.8 percent, and a sketch takes 16 KB at most.
SKETCH_BITS = 14


def daily_buyers(fact: DataFrame) -> DataFrame:
    """Revenue, purchase count and a sketch of the buyers for each day, to be stored.

    Sketches of days add up to those of weeks, months or all time, which distinct counts do not.
    """
    return fact.groupBy(F.col("date_achat").alias("date")).agg(
        exact_sum("montant").alias("ca_total"), F.count(F.lit(1)).alias("nb_achats"),
        F.hll_sketch_agg("id_client", F.lit(SKETCH_BITS)).alias("clients"))


def buyers_by(daily: DataFrame, period: Column, name: str) -> DataFrame:
    """Approximate distinct buyers and exact purchases by period, and over all days (period ``all``)."""
    rolled = daily.withColumn(name, period).rollup(name).agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("nb_clients_approx"), F.sum("nb_achats").alias("nb_achats"),
        F.grouping(name).alias("__all"))
    return rolled.select(F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col(name)).alias(name),
                         "nb_clients_approx", "nb_achats")


def agg_jour_approx_clients(daily: DataFrame) -> DataFrame:
    """Daily rollup with approximate distinct buyers."""
    return with_basket(daily).select("date", "ca_total", "panier_moyen", "nb_achats",
                                     F.hll_sketch_estimate("clients").alias("nb_clients_approx"))
