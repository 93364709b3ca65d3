"""Run-wide constants: the default clock, null tokens and publish names."""

from __future__ import annotations

import datetime as _dt

# Default clock of the reports over landed tables: all date rules compare against this instant, so
# that reports reproduce. Jobs, streams and the command line go by the current time instead.
DEFAULT_AS_OF = "2026-07-01 00:00:00"

# Texts that mean "missing" in landed files (exact match, no trimming).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Purchases older than this many days before the clock are rejected.
MAX_AGE_DAYS = 3650

# Outlier rule: keep amounts up to FACTOR times the QUANTILE of amounts.
OUTLIER_QUANTILE = 0.99
OUTLIER_FACTOR = 2.0

# Prefix of published collection names.
DEFAULT_PREFIX = "gold_"

# The nine stored gold tables, in publish order.
GOLD_TABLES = (
    "fact_achats",
    "dim_clients",
    "dim_produits",
    "dim_dates",
    "kpis",
    "agg_jour",
    "agg_semaine",
    "agg_mois",
    "ca_par_pays",
)

# Collections whose freshness is reported by default (the nine gold tables
# plus the product summary).
STATUS_COLLECTIONS = GOLD_TABLES + ("ca_par_produit",)

# Collections summarised by the freshness check.
CHECKED_COLLECTIONS = (
    "kpis",
    "fact_achats",
    "ca_par_pays",
    "dim_clients",
    "dim_produits",
    "agg_jour",
)

NO_METADATA_ERROR = "No write metadata found"


def as_of_text(as_of: str | _dt.datetime | None) -> str:
    """A clock value as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text; None is the current time."""
    if as_of is None:
        as_of = _dt.datetime.now()
    if isinstance(as_of, _dt.datetime):
        return as_of.isoformat(sep=" ")
    return str(as_of).replace("T", " ")
