"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import duckdb
import pytest

from hirelens import compare, jobs, oracle

INPUTS = ["raw_postings", "job_pages", "seen_links", "search_requests", "fx_rates", "skill_terms", "slicer_sets"]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


#: Stream jobs read a landing folder and have tests of their own.
NAMES = [n for n in oracle.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, con, name):
    expected = con.execute(oracle.statement(name)).fetchall()
    got = getattr(jobs, name)(spark, sf001).collect()
    assert compare.diff(got, expected) is None


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    import os

    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    expected = odd_con.execute(oracle.statement(name)).fetchall()
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert compare.diff(got, expected) is None
