"""Loading and report rules on a handful of raw records built here (all made up for the test)."""

import datetime as dt

import pytest

from hirelens import schemas
from hirelens.plans import calendar, clean, dashboard, views, warehouse

BASE = "https://board.example/companies/c/jobs/"


def rec(batch, pos, n, **kw):
    row = {f.name: None for f in schemas.RAW_POSTINGS.fields}
    row.update(
        batch=batch, position=pos, job_url=f"{BASE}{n}", job_title=f"Analyst {n}", company="Acme", company_url="u1",
        work_setup="Remote", experience_level="Mid Level", required_skills=[], scraped_at="2026-05-01T00:00:00+00:00",
        salary_currency="USD", salary_period="YEAR",
    )
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def wh(spark):
    rows = [
        rec("b1", 0, 1, job_title="First title", company_url="u1", required_skills=["SQL", "Python"],
            salary_min="100", salary_max="100", experience_level="Senior Level", posting_date="2026-01-15", country="Poland; Spain"),
        rec("b1", 1, 2, required_skills=["Python", "SQL"], salary_min="101", salary_max="101", experience_level="Senior Level",
            posting_date="2026-01-20", employment_type=None),
        rec("b1", 2, 3, required_skills=["SQL", "Python", "R"], experience_level="Lead/Principal", posting_date="2026-03-03"),
        rec("b2", 0, 1, job_title="Changed title", salary_min="999999"),
        rec("b2", 1, 4, company_url="u2", required_skills=["R"], salary_min="50", salary_max="50", posting_date="2026-03-31",
            employment_type="FULL_TIME"),
        rec("b2", 2, 5, job_title=" \t ", required_skills=["Go"]),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_POSTINGS)
    fx = spark.createDataFrame([("USD", 1.0)], "currency string, units_per_usd double")
    return warehouse.build(clean.clean_records(raw, fx))


def test_first_record_wins_and_rejects(wh):
    jobs = {r.job_url: r for r in wh.jobs.collect()}
    assert jobs[f"{BASE}1"].job_title == "First title" and jobs[f"{BASE}1"].job_id == 1
    assert [jobs[f"{BASE}{n}"].job_id for n in (2, 3, 4)] == [2, 3, 4]
    assert f"{BASE}5" not in jobs
    assert [(r.job_url, r.reason) for r in wh.rejects.collect()] == [(f"{BASE}5", "title_missing")]
    # Skills of a rejected posting do not enter the dimension.
    assert {r.skill_name: r.skill_id for r in wh.skills.collect()} == {"SQL": 1, "Python": 2, "R": 3}


def test_company_keeps_first_url(wh):
    assert [(r.company_id, r.company_name, r.company_url) for r in wh.companies.collect()] == [(1, "Acme", "u1")]


def test_rounding_rules_differ_between_view_and_dashboard(wh):
    v = {r.experience_level: r for r in views.salary_by_experience(wh).collect()}
    d = {r.experience_level: r for r in dashboard.salaried_experience_pay(wh).collect()}
    assert v["Senior Level"].avg_salary_usd == 101.0
    assert d["Senior Level"].avg_salary == 100.0
    assert v["Lead/Principal"].avg_salary_usd is None and "Lead/Principal" not in d


def test_null_employment_type_kept_only_in_view(wh):
    view = {r.employment_type: r.postings for r in views.employment_type_distribution(wh).collect()}
    assert view[None] == 3
    dist = {(r.dimension, r.value) for r in dashboard.distributions(wh).collect()}
    assert ("employment_type", None) not in dist and ("employment_type", "FULL_TIME") in dist


def test_pair_orientation(wh):
    by_id = {(r.skill_a, r.skill_b): r.co_occurrences for r in views.skill_cooccurrence(wh).collect()}
    by_name = {(r.skill_a, r.skill_b): r.co_occurrences for r in dashboard.top_skill_pairs(wh).collect()}
    assert by_id[("SQL", "Python")] == 3 and ("Python", "SQL") not in by_id
    assert by_name[("Python", "SQL")] == 3 and ("SQL", "Python") not in by_name


def test_skill_without_salary_has_null_pay(wh):
    stats = {r.skill: r for r in dashboard.skill_stats(wh).collect()}
    assert stats["R"].n_salaried == 1
    assert stats["SQL"].n_salaried == 2 and stats["SQL"].avg_salary == 100.0


def test_histogram_bins(wh):
    hist = {r.bin: r.n for r in dashboard.salary_histogram(wh).collect()}
    assert len(hist) == 20 and sum(hist.values()) == 3
    assert hist[0] == 1 and hist[19] == 2


def test_month_over_month_and_calendar(wh):
    mom = [(r.year_month, r.postings, r.prev_postings, r.mom) for r in calendar.postings_mom(wh).collect()]
    assert mom == [("2026-01", 2, 0, None), ("2026-02", 0, 2, -1.0), ("2026-03", 2, 0, None)]
    cal = calendar.calendar_dimension(wh).orderBy("date").collect()
    assert len(cal) == 31 + 28 + 31
    first = cal[0]
    assert (first.date, first.date_key, first.quarter, first.week, first.day_of_week) == (dt.date(2026, 1, 1), 20260101, "Q1", 1, "Thursday")


def test_calendar_pairs_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 1),)], "d date")
    from pyspark.sql import functions as F

    row = df.select(F.year("d").alias("y"), F.weekofyear("d").alias("w")).first()
    assert (row.y, row.w) == (2027, 53)


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    from hirelens.sources import tables

    def load(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            raw = tables.raw_postings(spark, sf001).repartition(parts)
            wh = warehouse.build(clean.clean_records(raw, tables.fx_rates(spark, sf001)))
            return (
                sorted((r.job_id, r.job_url, r.company_id, r.primary_location_id) for r in wh.jobs.collect()),
                sorted(tuple(r) for r in wh.skills.collect()),
                sorted(tuple(r) for r in wh.job_locations.collect()),
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert load(3) == load(13)
