"""Scrape counts by the hour when records come late, on batches made up for the test."""

import os
import tempfile

from hirelens import schemas
from hirelens.streaming import jobs as stream_jobs


def test_late_records_are_reported_and_change_no_closed_hour(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def deliver(name, times, file):
        rows = [{"batch": name, "position": i, "job_url": f"u{i}", "scraped_at": t} for i, t in enumerate(times)]
        path = f"{work}/landing/{file}"
        spark.createDataFrame(rows + rows[:1], schemas.RAW_POSTINGS).coalesce(1).write.parquet(path)  # one copied row
        for part in os.listdir(path):
            os.utime(f"{path}/{part}", (1_700_000_000 + len(os.listdir(f"{work}/landing")),) * 2)

    def counts():
        found = stream_jobs.hourly_scrape_counts(spark, f"{work}/landing/*", f"{work}/state").collect()
        return {r["hour"].hour: (r["records"], r["late_records"]) for r in found}

    deliver("b1", ["2026-05-01T08:10:00+00:00", "2026-05-01T10:30:00+00:00"], "1")
    assert counts() == {8: (1, 0), 10: (1, 0)}
    # The limit is now 9:30: hour 9 is still open, hour 8 is closed.
    deliver("b2", ["2026-05-01T09:05:00+00:00", "2026-05-01T08:59:00+00:00", "junk", "2026-05-01T12:00:00+00:00"], "2")
    expected = {8: (1, 1), 9: (1, 0), 10: (1, 0), 12: (1, 0)}
    assert counts() == expected
    deliver("b1", ["2026-05-01T08:10:00+00:00", "2026-05-01T10:30:00+00:00"], "3")
    assert counts() == expected
    assert counts() == expected
    state = stream_jobs.Ledger(spark, f"{work}/state")
    late = state.read("late", "batch string, position bigint, at timestamp").collect()
    assert [(r["batch"], r["position"]) for r in late] == [("b2", 1)]
    closed = state.read("closed", "hour timestamp, records bigint").collect()
    assert sorted((r["hour"].hour, r["records"]) for r in closed) == [(8, 1), (9, 1), (10, 1)]
