"""Check that every job with a DuckDB reference query matches it on typical, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from postloom.catalog import AREAS, get_jobs_for_area
from tests.support import assert_same_rows, run_sql


def find_jobs_with_sql():
    for area in AREAS:
        if find_spec(f"postloom.{area}.duckdb_sql"):
            statements = vars(import_module(f"postloom.{area}.duckdb_sql"))
            for name, job in get_jobs_for_area(area).items():
                if name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(on_all_data, job, sql):
    def check(spark, data_dir):
        actual = job(spark, data_dir)
        expected = run_sql(data_dir, sql)
        assert actual.columns == expected.column_names
        assert_same_rows(actual, expected)

    on_all_data(check)
