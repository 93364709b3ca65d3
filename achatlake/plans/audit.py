"""What happened to the landed rows: repeated loads, late arrivals, rejects and ignored corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from achatlake.config import MAX_AGE_DAYS, as_of_text
from achatlake.functions import dates as D
from achatlake.functions.money import exact_sum
from achatlake.functions.values import is_null_token, parse_number
from achatlake.operators.dedup import keep_first
from achatlake.plans.silver import INTERNAL_ORDER, OutlierBound, valid_achats

ROW_ID = ("_file", "_row")


def duplicate_loads(bronze: DataFrame, table_name: str) -> DataFrame:
    """Landing files with lines that were loaded more than once, and how often."""
    lines = bronze.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("copies").alias("n_rows"),
                 F.min("copies").alias("min_copies"), F.max("copies").alias("max_copies"))
            .where("max_copies > 1")
            .select(F.lit(table_name).alias("table_name"), "source_file", "n_lines", "n_rows",
                    "min_copies", "max_copies"))


def amount_by_landing_delay(bronze: DataFrame, as_of: str | None, bound: OutlierBound) -> DataFrame:
    """Clean purchases and their revenue by days from purchase to landing."""
    valid, _ = valid_achats(bronze, as_of, bound, carry=["ingested_at"])
    kept = keep_first(valid, ["id_achat"], list(INTERNAL_ORDER))
    delay = F.date_diff(F.col("ingested_at").cast("date"), "date_achat")
    return kept.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("nb_achats"),
                                                       exact_sum("montant").alias("ca_total"))


def ignored_corrections(valid: DataFrame) -> DataFrame:
    """Purchases whose latest valid row differs from the first one, which cleaning keeps.

    Both rows are found by one grouped minimum and maximum, so repeats of an id are reduced before the
    shuffle.
    """
    values = ("id_client", "date_achat", "montant", "produit")
    row = F.struct(*INTERNAL_ORDER, *values)
    ends = valid.groupBy("id_achat").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"first.{name}").eqNullSafe(F.col(f"last.{name}"))
    return ends.where(~same).select(
        "id_achat", F.col("first.montant").alias("montant"), F.col("last.montant").alias("montant_dernier"),
        (F.col("last.montant") - F.col("first.montant")).alias("ecart"),
        F.col("first.produit").alias("produit"), F.col("last.produit").alias("produit_dernier"))


# ---------------------------------------------------------------- rejects

def client_fault(as_of: str | None) -> Column:
    """The first rule that a landed customer row fails; null when it passes all."""
    signed_up = D.parse_datetime("date_inscription")
    missing = (F.col("id_client").isNull() | is_null_token("nom") | is_null_token("email")
               | is_null_token("date_inscription"))
    return (F.when(missing, "missing")
            .when(~F.col("email").contains("@"), "email")
            .when(signed_up.isNull(), "date")
            .when(signed_up > D.clock(as_of_text(as_of)), "future"))


def achat_fault(as_of: str | None, bound: OutlierBound) -> Column:
    """The first rule that a landed purchase row fails; null when it passes all."""
    as_of = as_of_text(as_of)
    amount, bought = parse_number("montant"), D.parse_datetime("date_achat")
    missing = (F.col("id_achat").isNull() | F.col("id_client").isNull() | is_null_token("date_achat")
               | amount.isNull())
    return (F.when(missing, "missing")
            .when(amount < 0, "negative")
            .when(amount > F.lit(bound.upper_bound).cast("double"), "outlier")
            .when(bought.isNull(), "date")
            .when(bought > D.clock(as_of), "future")
            .when(bought < D.days_before(as_of, MAX_AGE_DAYS), "too_old"))


def rejected_rows(bronze: DataFrame, key: str, fault: Column) -> DataFrame:
    """Every landed row that cleaning does not keep, with the ``reason``.

    ``bronze`` names each stored row by ``_file`` and ``_row``, so that of equal copies all but one are
    duplicates. Only ids that occur more than once are joined, against one row each.
    """
    judged = bronze.withColumn("reason", fault)
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    firsts = (valid.groupBy(key)
              .agg(F.min(F.struct("source_file", "line_no", *ROW_ID)).alias("_kept"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    is_kept = (F.col("_kept._file") == F.col("_file")) & (F.col("_kept._row") == F.col("_row"))
    repeats = valid.join(firsts, key).where(~is_kept).drop("_kept").withColumn("reason", F.lit("duplicate"))
    return judged.where(F.col("reason").isNotNull()).unionByName(repeats).drop(*ROW_ID)
