"""Every report with a DuckDB statement returns the same rows as DuckDB on the same tables."""

import pytest

from barkeep.operators.sql import available, duckdb_statement
from barkeep.plans import reports
from tests.duckdb_check import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if hasattr(reports, n)])
def test_report_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    df = getattr(reports, name)(spark, root)
    problems = compare(df, duckdb_statement(name), root)
    assert not problems, "\n".join(problems)
