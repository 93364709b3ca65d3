"""Silver rules: validate, type and deduplicate the landed rows.

Purchases pass, in order: required fields (null tokens and non-numeric
amounts count as missing), non-negative amount, the outlier bound (twice the
99th percentile of the amounts left at that point, repeats and badly dated
rows included), the date window [as_of - 3650 days, as_of], and first row per
id in file order (source_file, line_no). Customers pass required fields, an
'@' in the e-mail, a sign-up date not after the clock, and first row per id.

File order is carried as the internal columns ``_src`` and ``_line`` so that
later steps (product numbering, merges) can use it; the public frames drop
them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.config import (MAX_AGE_DAYS, OUTLIER_FACTOR, OUTLIER_QUANTILE, as_of_text)
from achatlake.functions import dates as D
from achatlake.functions.values import is_null_token, null_if_token, parse_number
from achatlake.operators.dedup import keep_first, keep_first_counted
from achatlake.operators.quantiles import exact_quantiles

ORDER = ("source_file", "line_no")
INTERNAL_ORDER = ("_src", "_line")

ACHATS_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit")
CLIENTS_COLUMNS = ("id_client", "nom", "email", "date_inscription", "pays")


# ---------------------------------------------------------------- purchases

AMOUNT = "__amount"
PARSED_TS = "__ts"


def _parsed(bronze: DataFrame, date_col: str = "date_achat") -> DataFrame:
    """Bronze rows plus the amount and date parsed once each."""
    return bronze.withColumns({AMOUNT: parse_number("montant"), PARSED_TS: D.parse_datetime(date_col)})


def _required(parsed: DataFrame) -> DataFrame:
    return parsed.where(
        F.col("id_achat").isNotNull()
        & F.col("id_client").isNotNull()
        & ~is_null_token("date_achat")
        & F.col(AMOUNT).isNotNull())


def _population(parsed: DataFrame) -> DataFrame:
    # A non-negative amount is present, so the amount's null check is implied.
    return parsed.where(
        F.col("id_achat").isNotNull()
        & F.col("id_client").isNotNull()
        & ~is_null_token("date_achat")
        & (F.col(AMOUNT) >= F.lit(0.0)))


def achats_required(bronze: DataFrame) -> DataFrame:
    """Rows with id_achat, id_client, a date text and a numeric amount."""
    return _required(_parsed(bronze)).select(*bronze.columns)


def non_negative(bronze: DataFrame, column: str = "montant") -> DataFrame:
    """Rows whose amount text is a number >= 0 (so '-0.00' stays)."""
    return bronze.where(parse_number(column) >= F.lit(0.0))


def outlier_population(bronze: DataFrame) -> DataFrame:
    """The rows the outlier rule sees: required fields and amount >= 0."""
    return _population(_parsed(bronze)).select(*bronze.columns)


def parsed_population(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The same rows with their amount and time parsed (``AMOUNT``, ``PARSED_TS``), and the columns in ``carry``."""
    return _population(_parsed(bronze)).select("id_achat", "id_client", AMOUNT, PARSED_TS, *ORDER, *carry)


@dataclass(frozen=True)
class OutlierBound:
    n_rows: int
    p99: float | None
    upper_bound: float | None


def outlier_bound(population: DataFrame, quantile: float = OUTLIER_QUANTILE,
                  factor: float = OUTLIER_FACTOR, column: str = "montant",
                  weight: str | None = None) -> OutlierBound:
    """Exact interpolated quantile of the amounts and the bound it implies.

    ``column`` may hold the landed text (parsed here) or numbers already.
    """
    is_text = dict(population.dtypes)[column] == "string"
    amount = parse_number(column) if is_text else F.col(column).cast("double")
    amounts = population.select(amount.alias(AMOUNT), *([F.col(weight)] if weight else []))
    n, (q,) = exact_quantiles(amounts, AMOUNT, [quantile], weight=weight)
    return OutlierBound(n, q, None if q is None else factor * q)


def within_bound(df: DataFrame, bound: OutlierBound, column: str = "montant") -> DataFrame:
    """Rows whose numeric amount is at most the bound (inclusive)."""
    if bound.upper_bound is None:
        return df.where(F.lit(False))
    return df.where(parse_number(column) <= F.lit(bound.upper_bound))


def not_future(df: DataFrame, column: str, as_of: str | None = None) -> DataFrame:
    """Rows whose date parses and is not after the clock."""
    return df.where(D.parse_datetime(column) <= D.clock(as_of_text(as_of)))


def max_age(df: DataFrame, column: str, as_of: str | None = None,
            days: int = MAX_AGE_DAYS) -> DataFrame:
    """Rows whose date parses and is at least the clock minus ``days``."""
    return df.where(D.parse_datetime(column) >= D.days_before(as_of_text(as_of), days))


def typed_achats(bronze: DataFrame) -> DataFrame:
    """Typed form of every purchase row; nothing is dropped."""
    return _parsed(bronze).select(
        "id_achat", "id_client",
        D.to_date(PARSED_TS).alias("date_achat"),
        F.col(AMOUNT).alias("montant"),
        null_if_token("produit").alias("produit"),
        "source_file", "line_no")


def valid_achats(bronze: DataFrame, as_of: str | None = None,
                 bound: OutlierBound | None = None,
                 carry: Sequence[str] = ()) -> tuple[DataFrame, OutlierBound]:
    """Typed purchase rows passing every rule, before deduplication.

    Keeps the file order as ``_src``/``_line``. The outlier bound is computed
    here unless given (for example when merging into a stored table).
    ``carry`` names landed columns to keep beside the typed ones.
    """
    as_of = as_of_text(as_of)
    if bound is None:
        bound = outlier_bound(outlier_population(bronze))
    if bound.upper_bound is None:
        kept = _population(_parsed(bronze)).where(F.lit(False))
    else:
        kept = (_population(_parsed(bronze))
                .where((F.col(AMOUNT) <= F.lit(bound.upper_bound))
                       & (F.col(PARSED_TS) >= D.days_before(as_of, MAX_AGE_DAYS))
                       & (F.col(PARSED_TS) <= D.clock(as_of))))
    typed = kept.select(
        "id_achat", "id_client",
        D.to_date(PARSED_TS).alias("date_achat"),
        F.col(AMOUNT).alias("montant"),
        null_if_token("produit").alias("produit"),
        F.col("source_file").alias("_src"), F.col("line_no").alias("_line"), *carry)
    return typed, bound


def clean_achats_ordered(bronze: DataFrame, as_of: str | None = None,
                         bound: OutlierBound | None = None) -> DataFrame:
    """Silver purchases with their file order (``_src``, ``_line``)."""
    valid, _ = valid_achats(bronze, as_of, bound)
    return keep_first(valid, ["id_achat"], list(INTERNAL_ORDER))


def clean_achats(bronze: DataFrame, as_of: str | None = None) -> DataFrame:
    """Silver purchases: one row per kept id_achat."""
    return clean_achats_ordered(bronze, as_of).select(*ACHATS_COLUMNS)


# ---------------------------------------------------------------- customers

def with_email(bronze: DataFrame) -> DataFrame:
    """Rows whose e-mail is present and contains '@'."""
    return bronze.where(F.col("email").isNotNull() & F.col("email").contains("@"))


def valid_clients(bronze: DataFrame, as_of: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Typed customer rows passing every rule, before deduplication, with the landed columns in ``carry``."""
    as_of = as_of_text(as_of)
    parsed = bronze.withColumn(PARSED_TS, D.parse_datetime("date_inscription"))
    kept = parsed.where(
        F.col("id_client").isNotNull()
        & ~is_null_token("nom") & ~is_null_token("email") & ~is_null_token("date_inscription")
        & F.col("email").contains("@")
        & (F.col(PARSED_TS) <= D.clock(as_of)))
    return kept.select(
        "id_client", "nom", "email",
        D.to_date(PARSED_TS).alias("date_inscription"),
        null_if_token("pays").alias("pays"),
        F.col("source_file").alias("_src"), F.col("line_no").alias("_line"), *carry)


def clean_clients_ordered(bronze: DataFrame, as_of: str | None = None) -> DataFrame:
    """Grouped rather than ranked, so that Spark knows ids are unique and drops joins that need no customer data."""
    return keep_first_counted(valid_clients(bronze, as_of), ["id_client"], list(INTERNAL_ORDER)).drop("__copies")


def clean_clients(bronze: DataFrame, as_of: str | None = None) -> DataFrame:
    """Silver customers: one row per kept id_client."""
    return clean_clients_ordered(bronze, as_of).select(*CLIENTS_COLUMNS)


def to_silver(bronze: DataFrame, table_type: str, as_of: str | None = None) -> DataFrame:
    """Apply the rules of a table type ('clients' or 'achats').

    Any other type passes through unchanged.
    """
    if table_type == "clients":
        return clean_clients(bronze, as_of)
    if table_type == "achats":
        return clean_achats(bronze, as_of)
    return bronze


# ---------------------------------------------------------------- reporting

def stage_counts(table_name: str, raw: DataFrame, valid: DataFrame, key: str) -> DataFrame:
    """Rows read, removed by rules, before dedup, duplicates and kept.

    ``kept`` is the number of distinct keys among the valid rows, which is
    exactly the deduplicated row count.
    """
    per_key = valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    passed = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("before_dedup"),
                         F.count(F.lit(1)).alias("kept"))
    return passed.select(
        F.lit(table_name).alias("table_name"),
        raw.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
        (raw.agg(F.count(F.lit(1))).scalar() - F.col("before_dedup")).alias("removed_by_rules"),
        "before_dedup",
        (F.col("before_dedup") - F.col("kept")).alias("duplicates"),
        "kept")


def cleaning_report(bronze_clients: DataFrame, bronze_achats: DataFrame,
                    as_of: str | None = None) -> DataFrame:
    """Stage counts of both tables. Law: read = removed + duplicates + kept."""
    valid_a, _ = valid_achats(bronze_achats, as_of)
    return (stage_counts("clients", bronze_clients, valid_clients(bronze_clients, as_of), "id_client")
            .unionByName(stage_counts("achats", bronze_achats, valid_a, "id_achat")))
