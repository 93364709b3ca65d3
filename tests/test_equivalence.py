"""Every report equals its plain-SQL statement run by DuckDB on the same files."""

import pytest

from achatlake import reports
from achatlake.plans.equivalent_sql import all_statements

from compare import duck, same_rows

STATEMENTS = all_statements()
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(reports, name)(spark, root)
    want = duck(root).execute(STATEMENTS[name]).fetchall()
    same_rows(got.collect(), want)
