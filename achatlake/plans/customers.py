"""How customers behave and change over time: churn, retention and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from achatlake.config import as_of_text
from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum, money
from achatlake.plans.silver import CLIENTS_COLUMNS, INTERNAL_ORDER, valid_clients


def churn_by_country(achats: DataFrame, clients: DataFrame, as_of: str | None = None,
                     days: int = 365) -> DataFrame:
    """Per known country, the buying customers and those without a purchase in the last ``days`` days."""
    last = achats.groupBy("id_client").agg(F.max("date_achat").alias("last"))
    oldest = F.date_sub(D.clock(as_of_text(as_of)).cast("date"), days)
    return (last.join(clients.where(F.col("pays").isNotNull()).select("id_client", "pays"), "id_client")
            .groupBy("pays")
            .agg(F.count(F.lit(1)).alias("nb_clients"),
                 F.count_if(F.col("last") < oldest).alias("nb_clients_perdus")))


def cohort_retention(achats: DataFrame) -> DataFrame:
    """Buyers and revenue per month of first purchase and months since then.

    Purchases are summed per customer and month first, so the windows see at most one row for each month
    of the ten-year purchase window.
    """
    monthly = (achats.groupBy("id_client", D.month_start("date_achat").alias("month"))
               .agg(F.sum(money("montant")).alias("spent"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("id_client"))))
    since = F.months_between("month", "cohort").cast("int")
    cohorts = (monthly.groupBy("cohort", since.alias("mois_ecoules"))
               .agg(F.count(F.lit(1)).alias("nb_clients"), exact_sum("spent").alias("ca_total")))
    at_start = F.max(F.when(F.col("mois_ecoules") == 0, F.col("nb_clients"))).over(Window.partitionBy("cohort"))
    return cohorts.select(D.month_label("cohort").alias("cohorte"), "mois_ecoules", "nb_clients", "ca_total",
                          (F.lit(100.0) * F.col("nb_clients") / at_start).alias("taux_retention"))


def client_versions(bronze: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each version of a customer in file order, with the dates from and to which it held.

    Rows that repeat the one before are dropped within each file first. What is left of a customer are
    its changes and one row a file, however often it was sent.
    """
    values = CLIENTS_COLUMNS[1:]
    rows = valid_clients(bronze, as_of, carry=["ingested_at"]).withColumn("_values", F.struct(*values))

    def changes(rows: DataFrame, *groups: str) -> DataFrame:
        before = F.lag("_values").over(Window.partitionBy(*groups).orderBy(*INTERNAL_ORDER, "ingested_at"))
        return rows.withColumn("_before", before).where(~F.col("_values").eqNullSafe(F.col("_before")))

    in_order = Window.partitionBy("id_client").orderBy(*INTERNAL_ORDER, "ingested_at")
    versions = changes(changes(rows, "id_client", "_src"), "id_client").withColumns({
        "version": F.row_number().over(in_order),
        "valid_from": F.col("ingested_at").cast("date"),
        "valid_to": F.lead(F.col("ingested_at").cast("date")).over(in_order),
        "is_current": F.lead(F.lit(True)).over(in_order).isNull()})
    return versions.select("id_client", "version", *values, "valid_from", "valid_to", "is_current")
