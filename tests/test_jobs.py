"""Layer jobs write the same tables as the lazy reports, and fail in isolation."""

import pytest
from pyspark.sql import functions as F

from achatlake import reports
from achatlake.config import DEFAULT_AS_OF, GOLD_TABLES
from achatlake.plans import jobs
from achatlake.schemas import GOLD_SCHEMAS
from achatlake.sources.lake import Lake

from compare import same_rows


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    root = f"{data_dir}/odd"
    status = jobs.end_to_end_job(spark, root, lake, DEFAULT_AS_OF).collect()
    return root, lake, status


def test_every_layer_succeeds(run):
    _, _, status = run
    assert [(r.layer, r.status, r.tables) for r in status] == [
        ("bronze", "success", 2), ("silver", "success", 2), ("gold", "success", 9), ("publish", "success", 9)]


def test_stored_gold_equals_reports(spark, run):
    root, lake, _ = run
    for name in GOLD_TABLES:
        stored = lake.read(spark, "gold", name).select(*GOLD_SCHEMAS[name].fieldNames())
        same_rows(stored.collect(), getattr(reports, name)(spark, root).collect())


def test_rerun_gives_same_tables_and_appends_log(spark, run):
    root, lake, _ = run
    before = {n: lake.read(spark, "gold", n).collect() for n in ("kpis", "dim_produits", "ca_par_pays")}
    log_rows = jobs.read_refresh_log(spark, lake).count()
    jobs.end_to_end_job(spark, root, lake, DEFAULT_AS_OF)
    for n, rows in before.items():
        same_rows(lake.read(spark, "gold", n).collect(), rows)
    log = jobs.read_refresh_log(spark, lake)
    assert log.count() == log_rows + len(GOLD_TABLES)
    assert log.where((F.col("write_start") > F.col("write_end")) | (F.col("write_end") > F.col("logged_at"))
                     | (F.col("duration_seconds") < 0)).count() == 0


def test_one_failed_table_does_not_stop_the_rest(spark, run):
    _, lake, _ = run
    status = jobs.publish_tables(spark, lake, prefix="dev_", tables=("kpis", "no_such_table", "agg_mois")).collect()
    by_table = {r.table_name: r for r in status}
    assert by_table["kpis"].error is None and by_table["kpis"].record_count == 1
    assert by_table["no_such_table"].error is not None
    assert by_table["agg_mois"].error is None


def test_failed_layer_skips_the_rest(spark, tmp_path):
    status = jobs.end_to_end_job(spark, str(tmp_path / "no-landing"), Lake(str(tmp_path / "lake"))).collect()
    assert [(r.layer, r.status) for r in status] == [
        ("bronze", "failed"), ("silver", "skipped"), ("gold", "skipped"), ("publish", "skipped")]


def test_silver_job_report_equals_cleaning_report(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    lake = Lake(str(tmp_path / "lake"))
    jobs.bronze_ingest(spark, root, lake)
    same_rows(jobs.silver_job(spark, lake, DEFAULT_AS_OF).collect(), reports.cleaning_report(spark, root).collect())
    same_rows(jobs.read_silver(spark, lake, "achats").collect(), reports.clean_achats(spark, root).collect())


def test_bronze_from_csv_files_then_silver(spark, tmp_path):
    import fixtures as fx
    from achatlake.sources.csv import write_csv
    folders = {}
    for name, df in (("bronze_clients", fx.bronze_clients(spark)), ("bronze_achats", fx.bronze_achats(spark))):
        folders[name] = str(tmp_path / name)
        text = df.select(*[F.col(c).cast("string") for c in df.columns[:5]])
        write_csv(text.coalesce(1), folders[name])
    lake = Lake(str(tmp_path / "lake"))
    counts = {r.table_name: r.rows for r in jobs.bronze_ingest_csv(spark, folders, lake).collect()}
    assert counts == {"bronze_clients": 10, "bronze_achats": 13}
    bronze = jobs.read_bronze(spark, lake, "bronze_achats")
    assert sorted(r.line_no for r in bronze.collect()) == list(range(1, 14))
    report = {r.table_name: r for r in jobs.silver_job(spark, lake, fx.AS_OF).collect()}
    assert (report["clients"].kept, report["achats"].kept) == (5, 7)
