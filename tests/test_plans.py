"""Plan shape: filters and projections reach the scan, no Python in the hot
path, and deduplication limits rows per key before the shuffle."""

from achatlake import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_rules_push_down_and_prune(spark, data_dir):
    p = plan(reports.filter_email(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(email), StringContains(email,@)]" in p


def test_silver_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(reports.agg_jour(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "bronze_achats" in line]
    assert scans
    for line in scans:
        assert "ingested_at" not in line.split("ReadSchema:")[1]


def test_no_python_evaluation_in_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("clean_achats", "fact_achats", "kpis", "agg_semaine", "amount_histogram", "refresh_status"):
        p = plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, data_dir):
    df = reports.dedup_keep_first(spark, f"{data_dir}/sf0.001")
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in logical


def test_purchase_reports_do_not_read_customers(spark, data_dir):
    """Customer ids are unique, so a join that adds nothing is dropped."""
    for report in (reports.kpi_totals, reports.agg_mois, reports.ca_par_produit):
        plan = report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "montant" in plan and "date_inscription" not in plan and "email" not in plan, report.__name__
