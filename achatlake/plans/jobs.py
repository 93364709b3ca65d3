"""Layer jobs: bronze ingest, silver, gold and publish, and the whole run.

Each job reads its input layer, writes its output layer (replacing the
previous copy) and returns a small status frame. Row counts come from
``DataFrame.observe`` on the write itself, so nothing is read twice to count
it. Writing each layer also cuts the lineage, so a lost executor only
recomputes from the last stored layer.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from achatlake.config import DEFAULT_PREFIX, GOLD_TABLES, as_of_text
from achatlake.operators.dedup import keep_first_counted
from achatlake.plans import metrics, silver, star
from achatlake.schemas import GOLD_SCHEMAS
from achatlake.sources import landing
from achatlake.session import work_folder
from achatlake.sources.documents import apply_changes, write_collection
from achatlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Appends to one folder share its staging folder, so only one may run at a time.
_LOG_LOCK = Lock()

LAYERS = ("bronze", "silver", "gold", "publish")


def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


# ---------------------------------------------------------------- bronze

def bronze_ingest(spark: SparkSession, landing_root: str, lake: Lake) -> DataFrame:
    """Land both raw tables unchanged as the bronze layer.

    Every row and value is kept as landed (repeats included); file order
    stays recoverable from source_file and line_no, so the rows may be
    spread over several files (see ``landing.evenly_sized``). Returns
    (table_name, rows).
    """
    out = []
    for name in ("bronze_clients", "bronze_achats"):
        rows = _write_counted(landing.evenly_sized(landing.read_landed(spark, landing_root, name)),
                              lake.path("bronze", name))
        out.append((name, rows))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def bronze_ingest_csv(spark: SparkSession, csv_folders: dict[str, str], lake: Lake) -> DataFrame:
    """Land raw headed CSV files as the bronze layer.

    ``csv_folders`` maps 'bronze_clients' and 'bronze_achats' to their
    landing folders. Values stay text as written; each row keeps its file
    name and line number. Returns (table_name, rows).
    """
    out = []
    for name, folder in csv_folders.items():
        rows = _write_counted(landing.evenly_sized(landing.read_landed_csv_table(spark, folder, name)),
                              lake.path("bronze", name))
        out.append((name, rows))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def read_bronze(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    from achatlake.schemas import LANDED, conform
    return conform(lake.read(spark, "bronze", name), LANDED[name])


# ---------------------------------------------------------------- silver

def silver_job(spark: SparkSession, lake: Lake, as_of: str | None = None) -> DataFrame:
    """Clean both bronze tables and store them as silver tables.

    The stored tables carry the file order of each kept row (``_src``,
    ``_line``) after the public columns; it numbers products in gold and
    decides merges. Returns the cleaning report; its counts are observed in
    the stage that writes each table (or read from the stored bronze), so a
    re-run map stage after a lost executor cannot count rows twice.
    """
    as_of = as_of_text(as_of)
    bc = read_bronze(spark, lake, "bronze_clients")
    ba = read_bronze(spark, lake, "bronze_achats")
    bound = silver.outlier_bound(silver.outlier_population(ba))
    report = []
    for table, raw, key in (("clients", bc, "id_client"), ("achats", ba, "id_achat")):
        if table == "clients":
            valid = silver.valid_clients(raw, as_of)
        else:
            valid, _ = silver.valid_achats(raw, as_of, bound)
        kept_df = keep_first_counted(valid, [key], list(silver.INTERNAL_ORDER), "__copies")
        obs = Observation()
        counted = kept_df.observe(obs, F.count(F.lit(1)).alias("kept"),
                                  F.coalesce(F.sum("__copies"), F.lit(0)).alias("before"))
        counted.drop("__copies").write.mode("overwrite").option("compression", "zstd").parquet(
            lake.path("silver", table))
        kept, before = int(obs.get["kept"]), int(obs.get["before"])
        rows_read = raw.count()
        report.append((table, rows_read, rows_read - before, before, before - kept, kept))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, removed_by_rules bigint, before_dedup bigint, "
                "duplicates bigint, kept bigint")


def read_silver(spark: SparkSession, lake: Lake, name: str, ordered: bool = False) -> DataFrame:
    df = lake.read(spark, "silver", name)
    cols = silver.CLIENTS_COLUMNS if name == "clients" else silver.ACHATS_COLUMNS
    return df.select(*cols, *(silver.INTERNAL_ORDER if ordered else ()))


# ---------------------------------------------------------------- gold

def gold_builders(fact: DataFrame, clients: DataFrame, achats_ordered: DataFrame) -> dict:
    """How to build each of the eight gold tables derived from the fact."""
    return {
        "dim_clients": lambda: star.dim_clients(clients),
        "dim_produits": lambda: star.dim_produits(achats_ordered),
        "dim_dates": lambda: star.dim_dates(fact),
        "kpis": lambda: metrics.kpis(fact),
        "agg_jour": lambda: metrics.agg_jour(fact),
        "agg_semaine": lambda: metrics.agg_semaine(fact),
        "agg_mois": lambda: metrics.agg_mois(fact),
        "ca_par_pays": lambda: metrics.ca_par_pays(fact),
    }


def gold_tables(fact: DataFrame, clients: DataFrame, achats_ordered: DataFrame) -> dict[str, DataFrame]:
    """The eight gold tables derived from a (stored) fact and silver tables."""
    return {name: build() for name, build in gold_builders(fact, clients, achats_ordered).items()}


def gold_job(spark: SparkSession, lake: Lake, parallelism: int = 4) -> DataFrame:
    """Build and store the nine gold tables from the silver tables.

    The fact is written once and every other table is derived from the
    stored copy, so the join runs once. The eight derived tables are small
    aggregates written to separate folders, so up to ``parallelism`` of them
    run as concurrent Spark jobs and share the cluster. Returns
    (table_name, row_count).
    """
    clients = read_silver(spark, lake, "clients")
    achats_ordered = read_silver(spark, lake, "achats", ordered=True)
    counts = {"fact_achats": _write_counted(star.fact_achats(achats_ordered, clients),
                                            lake.path("gold", "fact_achats"))}
    fact = lake.read(spark, "gold", "fact_achats")

    def store(item):
        name, build = item
        return name, _write_counted(build().select(*GOLD_SCHEMAS[name].fieldNames()), lake.path("gold", name))

    builders = gold_builders(fact, clients, achats_ordered)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts.update(dict(pool.map(store, builders.items())))
    return spark.createDataFrame([(n, counts[n]) for n in GOLD_TABLES], "table_name string, row_count bigint")


# ---------------------------------------------------------------- publish

def _now() -> dt.datetime:
    return dt.datetime.now()


def _append_log(spark: SparkSession, lake: Lake, row: tuple) -> None:
    """Append one log row; a failure to log only warns."""
    try:
        df = spark.createDataFrame(
            [row], "run_id string, collection string, write_start timestamp_ntz, write_end timestamp_ntz, "
                   "duration_seconds double, record_count bigint, logged_at timestamp_ntz")
        with _LOG_LOCK:
            df.write.mode("append").parquet(lake.refresh_log)
    except Exception as err:  # logging must never fail a publish
        log.warning("could not log the write of %s: %s", row[1], err)


def publish_table(spark: SparkSession, lake: Lake, table: str, prefix: str, run_id: str) -> tuple:
    """Replace one collection with a gold table and log the write."""
    collection = prefix + table
    df = lake.read(spark, "gold", table).select(*GOLD_SCHEMAS[table].fieldNames())
    obs = Observation()
    start = _now()
    t0 = time.perf_counter()
    write_collection(df.observe(obs, F.count(F.lit(1)).alias("n")), lake.store, collection)
    elapsed = time.perf_counter() - t0
    end = start + dt.timedelta(seconds=elapsed)
    count = int(obs.get["n"])
    _append_log(spark, lake, (run_id, collection, start, end,
                              (end - start) / dt.timedelta(microseconds=1) / 1e6, count, _now()))
    return table, collection, count, None


def publish_changes(spark: SparkSession, lake: Lake, new: DataFrame, table: str, key: str,
                    prefix: str = DEFAULT_PREFIX, run_id: str | None = None) -> DataFrame:
    """Bring a published collection up to date by writing only changed documents, and log the publish.

    ``new`` is the table as it should be, with a unique ``key``. Returns the changed documents with what
    happened to each. The log row counts them; read the collection with ``documents.read_current``.
    """
    start, began = _now(), time.perf_counter()
    changes = apply_changes(new, lake.store, prefix + table, key, work_folder(spark, "changes"))
    end = start + dt.timedelta(seconds=time.perf_counter() - began)
    _append_log(spark, lake, (run_id or uuid.uuid4().hex, prefix + table, start, end, (end - start).total_seconds(),
                              changes.count(), _now()))
    return changes


def publish_tables(spark: SparkSession, lake: Lake, prefix: str = DEFAULT_PREFIX,
                   tables=GOLD_TABLES, run_id: str | None = None) -> DataFrame:
    """Publish gold tables as prefix + name; one failure does not stop the rest.

    Returns (table_name, collection, record_count, error).
    """
    run_id = run_id or uuid.uuid4().hex

    def publish(table: str) -> tuple:
        try:
            return publish_table(spark, lake, table, prefix, run_id)
        except Exception as err:  # reported per table, the others continue
            return table, prefix + table, None, f"{type(err).__name__}: {err}"

    # Collections are separate folders, so their writes run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        out = list(pool.map(publish, tables))
    return spark.createDataFrame(out, "table_name string, collection string, record_count bigint, error string")


def read_refresh_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.refresh_log)


# ---------------------------------------------------------------- whole run

def end_to_end_job(spark: SparkSession, landing_root: str, lake: Lake, as_of: str | None = None,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Bronze, silver, gold and publish in order; stop at the first failed layer.

    Returns one row per layer: status 'success', 'failed' or 'skipped' and
    the number of tables the layer wrote. Publishing fails if any table does,
    after trying all of them.
    """
    as_of = as_of_text(as_of)

    def n_published(result: DataFrame) -> int:
        errors = [f"{r.collection}: {r.error}" for r in result.collect() if r.error is not None]
        if errors:
            raise RuntimeError("; ".join(errors))
        return len(GOLD_TABLES)

    steps = (
        ("bronze", lambda: bronze_ingest(spark, landing_root, lake), lambda r: 2),
        ("silver", lambda: silver_job(spark, lake, as_of), lambda r: 2),
        ("gold", lambda: gold_job(spark, lake), lambda r: 9),
        ("publish", lambda: publish_tables(spark, lake, prefix), n_published),
    )
    out, failed = [], False
    for layer, run, n_tables in steps:
        if failed:
            out.append((layer, "skipped", None))
            continue
        try:
            result = run()
            out.append((layer, "success", int(n_tables(result))))
        except Exception as err:
            log.error("layer %s failed: %s", layer, err)
            out.append((layer, "failed", None))
            failed = True
    return spark.createDataFrame(out, "layer string, status string, tables bigint")
