"""Physical plans: no cartesian or nested-loop joins, and Python only for HTML entity decoding."""

import pytest

from hirelens import jobs

REPORTS = [
    "clean_postings", "cleaning_report", "posting_countries_long", "currency_rates_in_use", "load_report",
    "warehouse_dimensions", "job_bridges", "jobs_enriched", "skill_demand", "top_companies", "country_demand",
    "salary_by_skill", "salary_by_experience", "monthly_trend", "skill_cooccurrence", "summary_kpis", "skill_stats",
    "company_stats", "top_job_titles", "distributions", "top_skill_pairs", "jobs_with_skills", "salary_histogram",
    "salary_describe", "top_paying_companies", "salary_box_stats", "experience_salary_corr", "search_postings",
    "filtered_jobs", "volume_measures", "salary_measures", "coverage_measures", "skill_share", "skill_kpis",
    "postings_mom", "cumulative_postings", "company_profile", "employer_concentration", "geo_concentration",
    "experience_curve", "repost_candidates", "approx_salary_quantiles", "batch_arrival_stats", "batch_quality",
    "crawl_frontier", "posting_core_fields", "retag_skills", "monthly_salary_by_level",
]
PAGE_TEXT = ["description_text", "work_setup_classes", "posting_skill_tags"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS + PAGE_TEXT)
def test_no_cross_join(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan


def test_report_scans_read_only_needed_columns(spark, sf001):
    plan = getattr(jobs, "skill_demand")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "job_description" not in plan
