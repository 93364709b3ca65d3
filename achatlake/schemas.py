"""Declared schemas of every layer."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Bronze: landed rows, text as typed, plus where and when they landed.
BRONZE_CLIENTS = _schema(
    ("id_client", LongType()), ("nom", StringType()), ("email", StringType()),
    ("date_inscription", StringType()), ("pays", StringType()),
    ("source_file", StringType()), ("line_no", LongType()), ("ingested_at", TimestampNTZType()))

BRONZE_ACHATS = _schema(
    ("id_achat", LongType()), ("id_client", LongType()), ("date_achat", StringType()),
    ("montant", StringType()), ("produit", StringType()),
    ("source_file", StringType()), ("line_no", LongType()), ("ingested_at", TimestampNTZType()))

# Silver.
CLIENTS = _schema(
    ("id_client", LongType()), ("nom", StringType()), ("email", StringType()),
    ("date_inscription", DateType()), ("pays", StringType()))

ACHATS = _schema(
    ("id_achat", LongType()), ("id_client", LongType()), ("date_achat", DateType()),
    ("montant", DoubleType()), ("produit", StringType()))

# Gold.
FACT_ACHATS = _schema(
    ("id_achat", LongType()), ("id_client", LongType()), ("date_achat", DateType()),
    ("montant", DoubleType()), ("produit", StringType()), ("nom", StringType()),
    ("email", StringType()), ("date_inscription", DateType()), ("pays", StringType()),
    ("annee_mois", StringType()), ("annee_semaine", StringType()))

DIM_CLIENTS = CLIENTS

DIM_PRODUITS = _schema(("id_produit", LongType()), ("produit", StringType()))

DIM_DATES = _schema(
    ("date", DateType()), ("jour", IntegerType()), ("mois", IntegerType()),
    ("annee", IntegerType()), ("jour_semaine", StringType()), ("semaine", IntegerType()),
    ("trimestre", IntegerType()), ("id_date", LongType()))

KPIS = _schema(
    ("ca_total", DoubleType()), ("nb_achats_total", LongType()), ("panier_moyen", DoubleType()),
    ("nb_clients_uniques", LongType()), ("montant_moyen_par_client", DoubleType()),
    ("taux_croissance_mensuel", DoubleType()), ("montant_median", DoubleType()),
    ("montant_std", DoubleType()), ("montant_min", DoubleType()), ("montant_max", DoubleType()))


def _measures(first: str, first_type) -> StructType:
    return _schema((first, first_type), ("ca_total", DoubleType()), ("panier_moyen", DoubleType()),
                   ("nb_achats", LongType()), ("nb_clients", LongType()))


AGG_JOUR = _measures("date", DateType())
AGG_SEMAINE = _measures("semaine", StringType())
AGG_MOIS = _measures("mois", StringType())
CA_PAR_PAYS = _measures("pays", StringType())

CA_PAR_PRODUIT = _schema(
    ("produit", StringType()), ("ca_total", DoubleType()), ("nb_achats", LongType()),
    ("panier_moyen", DoubleType()))

GOLD_SCHEMAS = {
    "fact_achats": FACT_ACHATS,
    "dim_clients": DIM_CLIENTS,
    "dim_produits": DIM_PRODUITS,
    "dim_dates": DIM_DATES,
    "kpis": KPIS,
    "agg_jour": AGG_JOUR,
    "agg_semaine": AGG_SEMAINE,
    "agg_mois": AGG_MOIS,
    "ca_par_pays": CA_PAR_PAYS,
    "ca_par_produit": CA_PAR_PRODUIT,
}

# Publish log: one row per written collection.
REFRESH_LOG = _schema(
    ("collection", StringType()), ("write_start", TimestampNTZType()),
    ("write_end", TimestampNTZType()), ("duration_seconds", DoubleType()),
    ("record_count", LongType()), ("logged_at", TimestampNTZType()))

# Publish log as landed text (ISO times).
REFRESH_LOG_TEXT = _schema(
    ("log_id", StringType()), ("collection", StringType()), ("write_start", StringType()),
    ("write_end", StringType()), ("duration_seconds", DoubleType()),
    ("record_count", LongType()), ("timestamp", StringType()))

STORE_COLLECTIONS = _schema(
    ("collection", StringType()), ("doc_count", LongType()), ("checked_at", TimestampNTZType()))

LANDED = {
    "bronze_clients": BRONZE_CLIENTS,
    "bronze_achats": BRONZE_ACHATS,
    "refresh_log": REFRESH_LOG_TEXT,
    "store_collections": STORE_COLLECTIONS,
}


def conform(df, schema: StructType):
    """Select and cast a frame to a declared schema, in its column order."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
