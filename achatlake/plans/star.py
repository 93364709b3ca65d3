"""Star schema: the purchase fact and its customer, product and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum
from achatlake.operators.ranking import number_rows, rank_small
from achatlake.plans.silver import ACHATS_COLUMNS, CLIENTS_COLUMNS

CUSTOMER_COLUMNS = ("nom", "email", "date_inscription", "pays")
FACT_COLUMNS = ACHATS_COLUMNS + CUSTOMER_COLUMNS + ("annee_mois", "annee_semaine")


def fact_join(achats: DataFrame, clients: DataFrame, key: str = "id_client",
              suffix: str = "_client") -> DataFrame:
    """Left-join purchases to customers; purchases without a customer stay.

    Customer columns that collide with a purchase column (other than the
    key) get ``suffix``. Both sides are large, so this is a shuffle join on
    the customer id; adaptive execution splits a customer with a very large
    share of purchases into several tasks.
    """
    left_cols = [c for c in achats.columns if c != key]
    right = clients.select(key, *[F.col(c).alias(c + suffix if c in left_cols else c)
                                  for c in clients.columns if c != key])
    joined = achats.join(right, key, "left")
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*achats.columns, *right_cols)


def with_period_labels(df: DataFrame, date_col: str = "date_achat") -> DataFrame:
    """Add annee_mois (yyyy-MM) and annee_semaine (Monday/Sunday)."""
    return df.withColumns({
        "annee_mois": D.month_label(date_col),
        "annee_semaine": D.week_label(date_col),
    })


def fact_achats(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """The stored purchase fact: the join plus month and week labels."""
    joined = fact_join(achats.select(*ACHATS_COLUMNS), clients.select(*CLIENTS_COLUMNS))
    return with_period_labels(joined).select(*FACT_COLUMNS)


def fact_of_some(some: DataFrame, clients: DataFrame) -> DataFrame:
    """The fact rows of a small part of the purchases, with the other columns of ``some``.

    Only the customers of these purchases reach the join.
    """
    buyers = clients.join(some.select("id_client"), "id_client", "left_semi")
    others = [c for c in some.columns if c not in ACHATS_COLUMNS]
    return with_period_labels(fact_join(some, buyers.select(*CLIENTS_COLUMNS))).select(*FACT_COLUMNS, *others)


def dim_clients(clients: DataFrame) -> DataFrame:
    """Every clean customer, with or without purchases."""
    return clients.select(*CLIENTS_COLUMNS)


def dim_produits(achats_ordered: DataFrame) -> DataFrame:
    """Distinct products (null included) numbered by first appearance.

    A product's place is the smallest file position among the kept purchase
    rows carrying it. The distinct products are numbered by range
    partitions, so even a very long product tail is never gathered in one
    task.
    """
    firsts = (achats_ordered.groupBy("produit")
              .agg(F.min(F.struct("_src", "_line")).alias("__first")))
    numbered = number_rows(firsts, [F.col("__first").asc()], name="id_produit")
    return numbered.select(F.col("id_produit").cast("long"), "produit")


def distinct_dates(achats: DataFrame, date_col: str = "date_achat") -> DataFrame:
    return achats.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()


def calendar_table(dates: DataFrame) -> DataFrame:
    """Calendar parts of each date in a frame with a ``date`` column."""
    return dates.select("date", *[c.alias(n) for n, c in D.calendar_parts("date").items()])


def dim_dates(achats: DataFrame) -> DataFrame:
    """Distinct purchase dates with calendar parts, numbered by date.

    The dates lie within the ten-year purchase window, so there are at most
    3,651 of them and one ordered window suffices.
    """
    numbered = rank_small(calendar_table(distinct_dates(achats)), [F.col("date").asc()], "id_date")
    return numbered.withColumn("id_date", F.col("id_date").cast("long"))


def period_labels(achats: DataFrame) -> DataFrame:
    """Month and week labels of each distinct purchase date."""
    return with_period_labels(distinct_dates(achats), "date").select("date", "annee_mois", "annee_semaine")


def distinct_values(achats: DataFrame) -> DataFrame:
    """Distinct products and distinct dates as (kind, value) text rows."""
    products = achats.select(F.lit("produit").alias("kind"), F.col("produit").alias("value")).distinct()
    days = distinct_dates(achats).select(F.lit("date").alias("kind"), D.iso_date("date").alias("value"))
    return products.unionByName(days)


def orphan_achats(achats: DataFrame, clients: DataFrame) -> DataFrame:
    """Purchases whose customer is not a clean customer, per customer id."""
    sales = achats.groupBy("id_client").agg(F.count(F.lit(1)).alias("nb_achats"),
                                            exact_sum("montant").alias("ca_total"))
    return sales.join(clients.select("id_client"), "id_client", "left_anti")
