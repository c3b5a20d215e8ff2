"""Many small batch files that wait for a stream are taken together. All records are made up for the tests."""

import os
import tempfile

import pytest

from hirelens import schemas
from hirelens.streaming import jobs as stream_jobs

BATCHES = 20


@pytest.fixture(scope="module")
def landing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    record = dict.fromkeys(schemas.RAW_POSTINGS.fieldNames()) | {"position": 0, "work_setup": "Remote", "experience_level": "Mid Level"}
    for i in range(BATCHES):
        own = {"batch": f"b{i:02d}", "job_url": f"u{i % 15}", "job_title": f"t{i}", "company": "c", "posting_date": "2026-05-01"}
        own["scraped_at"] = f"2026-05-01T{i:02d}:00:00+00:00"
        path = f"{folder}/{i:02d}"
        spark.createDataFrame([record | own], schemas.RAW_POSTINGS).coalesce(1).write.parquet(path)
        for part in os.listdir(path):
            os.utime(f"{path}/{part}", (1_700_000_000 + i,) * 2)
    return f"{folder}/*"


@pytest.fixture
def state():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def rates(spark):
    return spark.createDataFrame([("USD", 1.0)], "currency string, units_per_usd double")


def micro_batches(folder):
    return [int(n) for n in os.listdir(f"{folder}/progress") if n.isdigit()]


def test_refresh_takes_a_backlog_at_once(spark, landing, state, rates):
    jobs = stream_jobs.incremental_refresh(spark, landing, rates, state).collect()
    assert sorted((r["job_id"], r["job_title"]) for r in jobs) == [(i + 1, f"t{i}") for i in range(15)]
    assert micro_batches(state) == [0]


def test_reports_take_a_backlog_at_once(spark, landing, state, rates):
    reports = stream_jobs.live_reports(spark, landing, rates, state).collect()
    assert [(r["item"], r["postings"]) for r in reports if r["report"] == "top_companies"] == [("c", 15)]
    assert micro_batches(state) == [0]


def test_monthly_counts_take_a_backlog_at_once(spark, landing, state):
    assert [tuple(r) for r in stream_jobs.stream_monthly_trend(spark, landing, state).collect()] == [("2026-05", 15)]
    assert micro_batches(state) == [0]


def test_hourly_counts_take_a_backlog_at_once(spark, landing, state):
    hours = stream_jobs.hourly_scrape_counts(spark, landing, state).collect()
    assert sorted((r["hour"].hour, r["records"], r["late_records"]) for r in hours) == [(i, 1, 0) for i in range(BATCHES)]
    assert micro_batches(state) == [0]
