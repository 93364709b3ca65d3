"""The four purchase measures and other grouped sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.functions.money import exact_sum


def with_basket(df: DataFrame, total: str = "ca_total", count: str = "nb_achats",
                name: str = "panier_moyen") -> DataFrame:
    """Average basket = revenue / purchase count (null for no purchases)."""
    return df.withColumn(name, F.try_divide(F.col(total), F.col(count).cast("double")))


def measures_by(df: DataFrame, keys: Sequence[Column | str], amount: str = "montant",
                customer: str = "id_client", distinct_customers: bool = True) -> DataFrame:
    """Group by ``keys`` and compute revenue, basket, count and distinct buyers.

    Distinct customers are counted per group by Spark's two-level plan (group
    by key and customer first, map-side), which keeps a customer with a very
    large share of purchases from piling up in one task.
    """
    aggs = [exact_sum(amount).alias("ca_total"), F.count(F.lit(1)).alias("nb_achats")]
    if distinct_customers:
        aggs.append(F.count_distinct(F.col(customer)).alias("nb_clients"))
    return with_basket(df.groupBy(*keys).agg(*aggs))
