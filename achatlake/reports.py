"""Report entry points: each reads the landed tables under ``root`` and
returns one DataFrame.

These are the functions a scheduler or notebook calls. Each composes the
plans of this package into one Spark job graph; ``as_of`` is the run's clock
(``yyyy-MM-dd HH:mm:ss``), so results are reproducible.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from achatlake.config import (CHECKED_COLLECTIONS, DEFAULT_AS_OF, DEFAULT_PREFIX,
                              MAX_AGE_DAYS, STATUS_COLLECTIONS)
from achatlake.functions import dates as D
from achatlake.functions.records import to_json_records as _to_json_records
from achatlake.operators.dedup import count_duplicates as _count_duplicates
from achatlake.operators.dedup import keep_first
from achatlake.operators.paging import paginate as _paginate
from achatlake.operators.paging import preview as _preview
from achatlake.operators.quantiles import approx_quantiles
from achatlake.plans import audit, customers, daily_bounds, freshness, history, metrics, silver, star, storage
from achatlake.sources import landing

_log = logging.getLogger(__name__)

class Inputs:
    """The landed tables of one folder and the silver/gold frames built on them.

    Frames are built lazily and shared, so a report that needs both the
    fact and the ordered purchases computes the outlier bound only once.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._cache: dict[str, object] = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def bronze_clients(self) -> DataFrame:
        return self._get("bc", lambda: landing.bronze_clients(self.spark, self.root))

    @property
    def bronze_achats(self) -> DataFrame:
        return self._get("ba", lambda: landing.bronze_achats(self.spark, self.root))

    @property
    def bound(self) -> silver.OutlierBound:
        return self._get("bound", lambda: silver.outlier_bound(silver.outlier_population(self.bronze_achats)))

    @property
    def achats_ordered(self) -> DataFrame:
        return self._get("ao", lambda: silver.clean_achats_ordered(self.bronze_achats, self.as_of, self.bound))

    @property
    def achats(self) -> DataFrame:
        return self.achats_ordered.select(*silver.ACHATS_COLUMNS)

    @property
    def clients(self) -> DataFrame:
        return self._get("cc", lambda: silver.clean_clients(self.bronze_clients, self.as_of))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: star.fact_achats(self.achats, self.clients))

    def sales(self, *periods) -> DataFrame:
        """Purchases summed per customer (and period), with the customer's country."""
        return metrics.customer_sales(self.achats, self.clients, *periods)

    @property
    def log(self) -> DataFrame:
        return self._get("log", lambda: freshness.typed_log(landing.refresh_log(self.spark, self.root)))

    @property
    def counts(self) -> DataFrame:
        return self._get("counts", lambda: landing.store_collections(self.spark, self.root))


# ---------------------------------------------------------------- bronze rules

def drop_null_required(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows with both ids, a date text and a numeric amount."""
    return silver.achats_required(landing.bronze_achats(spark, root))


def filter_email(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose e-mail contains '@'."""
    return silver.with_email(landing.bronze_clients(spark, root))


def filter_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows whose amount is a number >= 0."""
    return silver.non_negative(landing.bronze_achats(spark, root))


def amount_p99(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99th percentile of the amounts the outlier rule sees, and 2x it."""
    b = Inputs(spark, root).bound
    return spark.createDataFrame([(b.n_rows, b.p99, b.upper_bound)],
                                 "n_rows bigint, p99 double, upper_bound double")


def amount_p99_approx(spark: SparkSession, root: str, relative_error: float = 1e-4) -> DataFrame:
    """Approximate 99th percentile (rank error <= relative_error * n) and 2x it."""
    pop = silver.outlier_population(landing.bronze_achats(spark, root))
    amounts = pop.select(silver.parse_number("montant").alias("montant"))
    q = approx_quantiles(amounts, "montant", [0.99], relative_error)
    return q.select("n_rows", F.col("qs")[0].alias("p99"), (F.col("qs")[0] * 2.0).alias("upper_bound"))


def outlier_bound_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The approximate outlier bound as it stood after each landing day."""
    return daily_bounds.add_landing_days(landing.bronze_achats(spark, root),
                                         _new_lake(spark, "daily-bounds").path("silver", "outlier_bounds"))


def filter_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-rule population rows whose amount is at most the bound."""
    inputs = Inputs(spark, root)
    return silver.within_bound(silver.outlier_population(inputs.bronze_achats), inputs.bound)


def filter_not_future(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchase rows whose date parses and is not after the clock."""
    return silver.not_future(landing.bronze_achats(spark, root), "date_achat", as_of)


def filter_max_age(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   days: int = MAX_AGE_DAYS) -> DataFrame:
    """Purchase rows no older than ``days`` before the clock."""
    return silver.max_age(landing.bronze_achats(spark, root), "date_achat", as_of, days)


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct purchase date text, parsed and rendered as ISO date."""
    texts = landing.bronze_achats(spark, root).select(F.col("date_achat").alias("date_text")) \
        .where(F.col("date_text").isNotNull()).distinct()
    ts = D.parse_datetime("date_text")
    return texts.select("date_text", ts.alias("parsed_at"), D.to_date(ts).alias("parsed_date"),
                        D.iso_date(D.to_date(ts)).alias("date_iso"))


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed form of every purchase row."""
    return silver.typed_achats(landing.bronze_achats(spark, root))


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per key in each raw table."""
    clients = _count_duplicates(landing.bronze_clients(spark, root), ["id_client"])
    achats = _count_duplicates(landing.bronze_achats(spark, root), ["id_achat"])
    return (clients.select(F.lit("clients").alias("table_name"), "*")
            .unionByName(achats.select(F.lit("achats").alias("table_name"), "*")))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First raw purchase row per id in file order, before validation."""
    raw = landing.bronze_achats(spark, root).where(F.col("id_achat").isNotNull())
    return keep_first(raw, ["id_achat"], list(silver.ORDER))


# ---------------------------------------------------------------- silver

def clean_clients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Inputs(spark, root, as_of).clients


def clean_achats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Inputs(spark, root, as_of).achats


def cleaning_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, root, as_of)
    valid_a, _ = silver.valid_achats(inputs.bronze_achats, as_of, inputs.bound)
    return (silver.stage_counts("clients", inputs.bronze_clients,
                                silver.valid_clients(inputs.bronze_clients, as_of), "id_client")
            .unionByName(silver.stage_counts("achats", inputs.bronze_achats, valid_a, "id_achat")))


# ---------------------------------------------------------------- star schema

def dim_clients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return star.dim_clients(Inputs(spark, root, as_of).clients)


def fact_join(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, root, as_of)
    return star.fact_join(inputs.achats, inputs.clients)


def fact_achats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the purchase fact, and return the stored table."""
    return _stored(Inputs(spark, root, as_of).fact, _new_lake(spark, "fact").path("gold", "fact_achats"))


def dim_produits(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return star.dim_produits(Inputs(spark, root, as_of).achats_ordered)


def dim_dates(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return star.dim_dates(Inputs(spark, root, as_of).achats)


def distinct_values(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return star.distinct_values(Inputs(spark, root, as_of).achats)


def calendar_parts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar parts of each distinct clean customer sign-up date."""
    clients = Inputs(spark, root, as_of).clients
    dates = clients.select(F.col("date_inscription").alias("date")).distinct()
    return star.calendar_table(dates)


def period_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return star.period_labels(Inputs(spark, root, as_of).achats)


def orphan_achats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, root, as_of)
    return star.orphan_achats(inputs.achats, inputs.clients)


# ---------------------------------------------------------------- metrics

def kpi_totals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpi_totals(Inputs(spark, root, as_of).fact)


def kpi_distinct_clients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpi_distinct_clients(Inputs(spark, root, as_of).fact)


def kpi_revenue_per_client(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpi_revenue_per_client(Inputs(spark, root, as_of).fact)


def kpi_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpi_distribution(Inputs(spark, root, as_of).fact)


def kpi_monthly_growth(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpi_monthly_growth(Inputs(spark, root, as_of).fact)


def kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.kpis(Inputs(spark, root, as_of).fact)


# Midnight of the first day of each month from August 2023 to July 2026.
MONTHLY_RUNS = tuple(f"{2023 + m // 12}-{m % 12 + 1:02}-01 00:00:00" for m in range(7, 43))


def scheduled_runs(spark: SparkSession, root: str, clocks=MONTHLY_RUNS) -> DataFrame:
    """The KPI row that a run at each clock reports. Without clocks, that of a run now."""
    return history.kpis_by_run(landing.bronze_achats(spark, root), clocks or (None,))


def revenue_per_client(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.revenue_per_client(Inputs(spark, root, as_of).sales())


def agg_jour(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.agg_jour(Inputs(spark, root, as_of).fact)


def agg_semaine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.agg_semaine(Inputs(spark, root, as_of).fact)


def agg_mois(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.agg_mois(Inputs(spark, root, as_of).fact)


def _countries(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return metrics.country_measures(Inputs(spark, root, as_of).sales())


def ca_par_pays(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.by_revenue(_countries(spark, root, as_of))


def ca_par_produit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.ca_par_produit(Inputs(spark, root, as_of).fact)


def agg_mois_pays(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.country_measures(
        Inputs(spark, root, as_of).sales(D.month_label("date_achat").alias("mois")), "mois")


def agg_mois_produit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.agg_mois_produit(Inputs(spark, root, as_of).fact)


def revenue_share_produit(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.revenue_share(metrics.ca_par_produit(Inputs(spark, root, as_of).fact), "produit")


def revenue_share_pays(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.revenue_share(_countries(spark, root, as_of), "pays")


def sort_by_revenue(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Country summary ranked by revenue, highest first, ties by country."""
    ranked = metrics.rank_by_revenue(_countries(spark, root, as_of), "pays")
    return ranked.select("rang", "pays", *metrics.MEASURES)


def time_series(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                grain: str = "month") -> DataFrame:
    fact = Inputs(spark, root, as_of).fact
    rollup = {"day": metrics.agg_jour, "week": metrics.agg_semaine, "month": metrics.agg_mois}[grain](fact)
    return metrics.time_series(rollup, grain)


def amount_histogram(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     bins: int = 50) -> DataFrame:
    return metrics.amount_histogram(Inputs(spark, root, as_of).fact, bins)


def amount_box_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.amount_box_stats(Inputs(spark, root, as_of).fact)


def kpi_median_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.median_approx(Inputs(spark, root, as_of).fact)


def kpi_distinct_clients_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct buyers per month and overall, from stored sketches of the days."""
    return metrics.buyers_by(_daily_buyers(spark, root, as_of), D.month_label("date"), "mois")


def agg_jour_approx_clients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily rollup with approximate distinct buyers, from the same sketches."""
    return metrics.agg_jour_approx_clients(_daily_buyers(spark, root, as_of))


def _daily_buyers(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return _stored(metrics.daily_buyers(Inputs(spark, root, as_of).fact),
                   _new_lake(spark, "daily-buyers").path("gold", "daily_buyers"))


# ---------------------------------------------------------------- customers over time

def client_churn_by_country(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            days: int = 365) -> DataFrame:
    """Buying customers per country, and those who stopped buying."""
    inputs = Inputs(spark, root, as_of)
    return customers.churn_by_country(inputs.achats, inputs.clients, as_of, days)


def cohort_retention(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Buyers and revenue per month of first purchase and months since then."""
    return customers.cohort_retention(Inputs(spark, root, as_of).achats)


def dim_clients_history(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store every version of every customer, and return the stored table."""
    versions = customers.client_versions(landing.bronze_clients(spark, root), as_of)
    return _stored(versions, _new_lake(spark, "clients-history").path("gold", "dim_clients_history"))


# ---------------------------------------------------------------- landed rows under audit

def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Landing files loaded more than once, wholly or in part."""
    return (audit.duplicate_loads(landing.bronze_clients(spark, root), "bronze_clients")
            .unionByName(audit.duplicate_loads(landing.bronze_achats(spark, root), "bronze_achats")))


def amount_by_landing_delay(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchases and revenue by days between purchase and landing."""
    inputs = Inputs(spark, root, as_of)
    return audit.amount_by_landing_delay(inputs.bronze_achats, as_of, inputs.bound)


def ignored_corrections(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchases sent again with other values, and the revenue that would change."""
    inputs = Inputs(spark, root, as_of)
    valid, _ = silver.valid_achats(inputs.bronze_achats, as_of, inputs.bound)
    return audit.ignored_corrections(valid)


def quarantine_rejects(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the landed rows that cleaning removes, whole and with the reason; return where each came from."""
    lake = _new_lake(spark, "quarantine")
    bound = Inputs(spark, root, as_of).bound
    rejects = {
        "clients": audit.rejected_rows(landing.numbered_rows(landing.bronze_clients(spark, root)), "id_client",
                                       audit.client_fault(as_of)),
        "achats": audit.rejected_rows(landing.numbered_rows(landing.bronze_achats(spark, root)), "id_achat",
                                      audit.achat_fault(as_of, bound))}
    clients, achats = (
        _stored(rows, lake.path("quarantine", name))
        .select(F.lit(name).alias("table_name"), "source_file", "line_no", "reason")
        for name, rows in rejects.items())
    return clients.unionByName(achats)


# ---------------------------------------------------------------- reading the fact

def paginate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
             skip: int = 0, limit: int = 1000) -> DataFrame:
    """A page of the fact by purchase id. Customers are joined to the page, not to all purchases."""
    inputs = Inputs(spark, root, as_of)
    return star.fact_of_some(_paginate(inputs.achats, "id_achat", skip, limit), inputs.clients)


def stored_fact_page(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     skip: int = 2000, limit: int = 1000) -> DataFrame:
    """Store the fact in purchase id order, then read a page of it from the few files that hold it."""
    fact = Inputs(spark, root, as_of).fact
    path = _new_lake(spark, "paged-fact").path("gold", "fact_achats_paged")
    storage.write_paged(fact, path)
    return storage.read_page(spark, path, fact.schema, skip, limit)


def preview(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 100) -> DataFrame:
    """The first ``n`` fact rows by purchase id, with the number of all."""
    inputs = Inputs(spark, root, as_of)
    first = star.fact_of_some(_preview(inputs.achats, "id_achat", n), inputs.clients)
    return first.select("id_achat", "id_client", "date_achat", "montant", "produit", "pays", "n_loaded")


def to_json_records(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each country summary row as one JSON object with explicit nulls."""
    summary = _countries(spark, root, as_of)
    return summary.select("pays", _to_json_records(summary).alias("doc"))


# ---------------------------------------------------------------- freshness

def refresh_log_typed(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).log


def latest_write(spark: SparkSession, root: str) -> DataFrame:
    return freshness.latest_write(Inputs(spark, root).log)


def refresh_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   prefix: str = DEFAULT_PREFIX, names=STATUS_COLLECTIONS) -> DataFrame:
    inputs = Inputs(spark, root, as_of)
    return freshness.refresh_status(inputs.log, inputs.counts, as_of, names, prefix)


def refresh_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    prefix: str = DEFAULT_PREFIX, names=CHECKED_COLLECTIONS) -> DataFrame:
    return freshness.refresh_summary(refresh_status(spark, root, as_of, prefix, names))


def refresh_ranking(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    prefix: str = DEFAULT_PREFIX, names=STATUS_COLLECTIONS) -> DataFrame:
    return freshness.refresh_ranking(refresh_status(spark, root, as_of, prefix, names))


def refresh_time_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        prefix: str = DEFAULT_PREFIX, names=CHECKED_COLLECTIONS) -> DataFrame:
    """The freshness check: ranked data age of the checked collections.

    It also logs the summary (count, mean, minimum and maximum age) of the
    same collections.
    """
    ranking, summary = freshness.refresh_check(refresh_status(spark, root, as_of, prefix, names))
    s = summary.first()
    _log.info("refresh time over %s collections: mean %s s, min %s s, max %s s",
              s["n_collections"], s["avg_refresh"], s["min_refresh"], s["max_refresh"])
    return ranking


def publish_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return freshness.publish_volume_daily(Inputs(spark, root).log)


# ---------------------------------------------------------------- stored layers
# These run the layer jobs into a new folder under the shared checkpoint
# folder (spark.checkpoint.dir) and report on what was stored.

def _new_lake(spark: SparkSession, purpose: str):
    from achatlake.session import work_folder
    from achatlake.sources.lake import Lake
    return Lake(work_folder(spark, purpose))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land both raw tables as the bronze layer; rows landed per table."""
    from achatlake.plans import jobs
    return jobs.bronze_ingest(spark, root, _new_lake(spark, "bronze-ingest"))


def silver_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store both silver tables; the cleaning report."""
    from achatlake.plans import jobs
    lake = _new_lake(spark, "silver-job")
    jobs.bronze_ingest(spark, root, lake)
    return jobs.silver_job(spark, lake, as_of)


def gold_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the nine gold tables; row count of each."""
    from achatlake.plans import jobs
    lake = _new_lake(spark, "gold-job")
    jobs.bronze_ingest(spark, root, lake)
    jobs.silver_job(spark, lake, as_of)
    return jobs.gold_job(spark, lake)


def _published_lake(spark: SparkSession, root: str, as_of: str, purpose: str):
    from achatlake.plans import jobs
    lake = _new_lake(spark, purpose)
    jobs.bronze_ingest(spark, root, lake)
    jobs.silver_job(spark, lake, as_of)
    jobs.gold_job(spark, lake)
    return lake


def publish_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Publish the nine gold tables; outcome per table."""
    from achatlake.plans import jobs
    lake = _published_lake(spark, root, as_of, "publish")
    return jobs.publish_tables(spark, lake, prefix)


def refresh_log_append(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Publish once and return the log rows that run appended."""
    import uuid

    from achatlake.plans import jobs
    lake = _published_lake(spark, root, as_of, "refresh-log")
    run_id = uuid.uuid4().hex
    jobs.publish_tables(spark, lake, prefix, run_id=run_id)
    return (jobs.read_refresh_log(spark, lake).where(F.col("run_id") == run_id)
            .select("collection", "write_start", "write_end", "duration_seconds", "record_count", "logged_at"))


def end_to_end_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Run every layer in order; status per layer."""
    from achatlake.plans import jobs
    return jobs.end_to_end_job(spark, root, _new_lake(spark, "end-to-end"), as_of, prefix)


def table_row_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row count of every stored table, bronze through gold."""
    from achatlake.config import GOLD_TABLES
    lake = _published_lake(spark, root, as_of, "row-counts")
    tables = ([("bronze", "bronze_clients", "bronze_clients"), ("bronze", "bronze_achats", "bronze_achats"),
               ("silver", "clean_clients", "clients"), ("silver", "clean_achats", "achats")]
              + [("gold", t, t) for t in GOLD_TABLES])
    parts = [lake.read(spark, layer if layer != "bronze" else "bronze", stored)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name, stored in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_published(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   prefix: str = DEFAULT_PREFIX, name: str = "ca_par_pays") -> DataFrame:
    """Read a published gold collection back by its short name."""
    from achatlake.plans import jobs
    from achatlake.schemas import GOLD_SCHEMAS
    from achatlake.sources.documents import read_collection
    lake = _published_lake(spark, root, as_of, "scan-published")
    if name in jobs.GOLD_TABLES:
        jobs.publish_tables(spark, lake, prefix, tables=[name])
    return read_collection(spark, lake.store, prefix + name, GOLD_SCHEMAS.get(name, GOLD_SCHEMAS["ca_par_pays"]))


def sink_documents(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace a collection with the fact, then read it back."""
    from achatlake.schemas import FACT_ACHATS
    from achatlake.sources.documents import read_collection, write_collection
    store = _new_lake(spark, "documents").store
    write_collection(Inputs(spark, root, as_of).fact, store, "fact_achats")
    return read_collection(spark, store, "fact_achats", FACT_ACHATS)


def sink_csv(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the silver customers as headed CSV (twice: the second replaces
    the first) and read them back with their declared types."""
    from achatlake.schemas import CLIENTS
    from achatlake.sources.csv import read_csv, write_csv
    path = _new_lake(spark, "csv").path("silver", "clients_csv")
    clients = Inputs(spark, root, as_of).clients
    write_csv(clients, path)
    write_csv(clients, path)
    return read_csv(spark, path, CLIENTS)


def fact_partitioned_write(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           mois: str = "2026-06") -> DataFrame:
    """Store the fact by month, then read back only one month."""
    from achatlake.plans.storage import read_fact_month, write_fact_by_month
    path = _new_lake(spark, "fact-by-month").path("gold", "fact_achats_by_month")
    write_fact_by_month(Inputs(spark, root, as_of).fact, path)
    return read_fact_month(spark, path, mois)
