"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Report jobs read the published warehouse of the folder's raw batches (built on
first use, see :func:`hirelens.plans.warehouse.open_warehouse`). Jobs that write
files put them under the session's work root (``spark.checkpoint.dir``), in a
folder named after the job and a fingerprint of its inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans import (
    analyses,
    bundles,
    calendar,
    clean,
    crawl,
    dashboard,
    executive,
    exports,
    extract,
    history,
    level_model,
    measures,
    monitoring,
    pay_models,
    positions,
    ranked,
    refresh,
    search,
    views,
)
from hirelens.plans import warehouse as wh_plan
from hirelens.sources import files, store, tables


def _wh(spark: SparkSession, tables_dir: str) -> wh_plan.Warehouse:
    return wh_plan.open_warehouse(spark, tables_dir)


def output_dir(spark: SparkSession, tables_dir: str, job: str, inputs: list[str]) -> str:
    fingerprint = store.input_fingerprint(spark, [tables.table_path(tables_dir, n) for n in inputs])
    return os.path.join(store.work_root(spark), job, fingerprint)


def _clean(spark, tables_dir):
    return _wh(spark, tables_dir).clean.select(*clean.CLEAN_COLUMNS)


# --- cleaning -----------------------------------------------------------------------


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean postings; also writes them, both long tables and the cleaning report as files."""
    cleaned = _clean(spark, tables_dir)

    def write(folder: str) -> None:
        files.write_cleaned(cleaned, clean.posting_countries_long(cleaned), clean.posting_skills_long(cleaned), folder)
        exports.write_report(cleaning_report(spark, tables_dir), f"{folder}/cleaning_report.json", single=True)

    store.write_once(spark, output_dir(spark, tables_dir, "cleaned", ["raw_postings", "fx_rates"]), write)
    return cleaned


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cleaning_report(tables.raw_postings(spark, tables_dir), _clean(spark, tables_dir))


def posting_countries_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.posting_countries_long(_clean(spark, tables_dir))


def posting_skills_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.posting_skills_long(_clean(spark, tables_dir))


def currency_rates_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.currency_rates_in_use(_clean(spark, tables_dir), tables.fx_rates(spark, tables_dir))


def retag_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.retag_skills(_clean(spark, tables_dir), tables.skill_terms(spark, tables_dir))


def batch_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.batch_arrival_stats(tables.raw_postings(spark, tables_dir))


# --- warehouse ----------------------------------------------------------------------


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).jobs


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh_plan.load_rejects(_wh(spark, tables_dir))


def warehouse_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh_plan.warehouse_dimensions(_wh(spark, tables_dir))


def job_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh_plan.job_bridges(_wh(spark, tables_dir))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh_plan.load_report(tables.raw_postings(spark, tables_dir), _wh(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh_plan.check_constraints(_wh(spark, tables_dir))


# --- report views -------------------------------------------------------------------


def jobs_enriched(spark, tables_dir):
    return views.jobs_enriched(_wh(spark, tables_dir))


def skill_demand(spark, tables_dir):
    return views.skill_demand(_wh(spark, tables_dir))


def top_companies(spark, tables_dir):
    return views.top_companies(_wh(spark, tables_dir))


def country_demand(spark, tables_dir):
    return views.country_demand(_wh(spark, tables_dir))


def salary_by_skill(spark, tables_dir):
    return views.salary_by_skill(_wh(spark, tables_dir))


def salary_by_experience(spark, tables_dir):
    return views.salary_by_experience(_wh(spark, tables_dir))


def experience_distribution(spark, tables_dir):
    return views.experience_distribution(_wh(spark, tables_dir))


def work_setup_distribution(spark, tables_dir):
    return views.work_setup_distribution(_wh(spark, tables_dir))


def employment_type_distribution(spark, tables_dir):
    return views.employment_type_distribution(_wh(spark, tables_dir))


def monthly_trend(spark, tables_dir):
    return views.monthly_trend(_wh(spark, tables_dir))


def skill_cooccurrence(spark, tables_dir):
    return views.skill_cooccurrence(_wh(spark, tables_dir))


def register_report_views(spark, tables_dir):
    return views.register_report_views(_wh(spark, tables_dir))


# --- dashboard ----------------------------------------------------------------------


def summary_kpis(spark, tables_dir):
    return dashboard.summary_kpis(_wh(spark, tables_dir))


def skill_stats(spark, tables_dir):
    return dashboard.skill_stats(_wh(spark, tables_dir))


def company_stats(spark, tables_dir):
    return dashboard.company_stats(_wh(spark, tables_dir))


def top_job_titles(spark, tables_dir):
    return dashboard.top_job_titles(_wh(spark, tables_dir))


def distributions(spark, tables_dir):
    return dashboard.distributions(_wh(spark, tables_dir))


def experience_counts_ordered(spark, tables_dir):
    return dashboard.experience_counts_ordered(_wh(spark, tables_dir))


def salaried_experience_pay(spark, tables_dir):
    return dashboard.salaried_experience_pay(_wh(spark, tables_dir))


def top_skill_pairs(spark, tables_dir):
    return dashboard.top_skill_pairs(_wh(spark, tables_dir))


def salary_values(spark, tables_dir):
    return dashboard.salary_values(_wh(spark, tables_dir))


def jobs_with_skills(spark, tables_dir):
    return dashboard.jobs_with_skills(_wh(spark, tables_dir))


def salary_histogram(spark, tables_dir):
    return dashboard.salary_histogram(_wh(spark, tables_dir))


def salary_describe(spark, tables_dir):
    return dashboard.salary_describe(_wh(spark, tables_dir))


def top_paying_skills(spark, tables_dir):
    return dashboard.top_paying_skills(_wh(spark, tables_dir))


def top_paying_companies(spark, tables_dir):
    return dashboard.top_paying_companies(_wh(spark, tables_dir))


def salary_box_stats(spark, tables_dir):
    return dashboard.salary_box_stats(_wh(spark, tables_dir))


def experience_salary_corr(spark, tables_dir):
    return dashboard.experience_salary_corr(_wh(spark, tables_dir))


def skill_demand_vs_pay(spark, tables_dir):
    return dashboard.skill_demand_vs_pay(_wh(spark, tables_dir))


def facet_values(spark, tables_dir):
    return dashboard.facet_values(_wh(spark, tables_dir))


def company_postings(spark, tables_dir, company: str = "Quorvex Staffing Group"):
    return dashboard.company_postings(_wh(spark, tables_dir), company)


def search_postings(spark, tables_dir):
    return search.search_postings(_wh(spark, tables_dir), tables.search_requests(spark, tables_dir))


def top_countries(spark, tables_dir, k: int = 20):
    return dashboard.ranked(
        views.country_demand(_wh(spark, tables_dir)),
        [dashboard.F.desc("postings"), dashboard.F.asc("country_name")],
        k,
    )


# --- report measures ----------------------------------------------------------------


def _slicers(spark, tables_dir):
    return tables.slicer_sets(spark, tables_dir)


def _facts(spark, tables_dir):
    """Per-job facts for saved filters, written once per warehouse snapshot and read back."""
    out = output_dir(spark, tables_dir, "job_facts", ["raw_postings", "fx_rates"])
    if not store.is_published(spark, out):
        store.write_parquet(measures.job_facts(_wh(spark, tables_dir)), f"{out}/facts")
        store.publish(spark, out, {"inputs": ["raw_postings", "fx_rates"]})
    return spark.read.parquet(f"{out}/facts")


def filtered_jobs(spark, tables_dir):
    return measures.filtered_jobs(_wh(spark, tables_dir), _slicers(spark, tables_dir), facts=_facts(spark, tables_dir))


def volume_measures(spark, tables_dir):
    return measures.volume_measures(_wh(spark, tables_dir), _slicers(spark, tables_dir), _facts(spark, tables_dir))


def salary_measures(spark, tables_dir):
    return measures.salary_measures(_wh(spark, tables_dir), _slicers(spark, tables_dir), _facts(spark, tables_dir))


def work_mix_measures(spark, tables_dir):
    return measures.work_mix_measures(_wh(spark, tables_dir), _slicers(spark, tables_dir), _facts(spark, tables_dir))


def coverage_measures(spark, tables_dir):
    return measures.coverage_measures(_wh(spark, tables_dir), _slicers(spark, tables_dir))


def skill_share(spark, tables_dir):
    return measures.skill_share(_wh(spark, tables_dir), _slicers(spark, tables_dir), _facts(spark, tables_dir))


def skill_kpis(spark, tables_dir):
    return measures.skill_kpis(_wh(spark, tables_dir), _slicers(spark, tables_dir), _facts(spark, tables_dir))


def postings_mom(spark, tables_dir):
    return calendar.postings_mom(_wh(spark, tables_dir))


def cumulative_postings(spark, tables_dir):
    return calendar.cumulative_postings(_wh(spark, tables_dir))


def monthly_by_experience(spark, tables_dir):
    return calendar.monthly_by_experience(_wh(spark, tables_dir))


def crosstab_postings(spark, tables_dir):
    return calendar.crosstab_postings(_wh(spark, tables_dir))


def salary_bands(spark, tables_dir):
    return calendar.salary_bands(_wh(spark, tables_dir))


def calendar_dimension(spark, tables_dir):
    return calendar.calendar_dimension(_wh(spark, tables_dir))


# --- analyses -----------------------------------------------------------------------


def skill_matrix(spark, tables_dir):
    return analyses.skill_matrix(_wh(spark, tables_dir))


def country_profile(spark, tables_dir):
    return analyses.country_profile(_wh(spark, tables_dir))


def multi_country_share(spark, tables_dir):
    return analyses.multi_country_share(_wh(spark, tables_dir))


def company_profile(spark, tables_dir):
    return analyses.company_profile(_wh(spark, tables_dir))


def skill_premium(spark, tables_dir):
    return analyses.skill_premium(_wh(spark, tables_dir))


def employer_concentration(spark, tables_dir):
    return analyses.employer_concentration(_wh(spark, tables_dir))


def geo_concentration(spark, tables_dir):
    return analyses.geo_concentration(_wh(spark, tables_dir))


def experience_curve(spark, tables_dir):
    return analyses.experience_curve(_wh(spark, tables_dir))


def salary_outliers(spark, tables_dir):
    return analyses.salary_outliers(_wh(spark, tables_dir))


def repost_candidates(spark, tables_dir):
    return analyses.repost_candidates(_wh(spark, tables_dir))


def repost_clusters(spark, tables_dir):
    return analyses.repost_clusters(_wh(spark, tables_dir))


def approx_salary_quantiles(spark, tables_dir):
    return analyses.approx_salary_quantiles(_wh(spark, tables_dir))


def approx_distinct_companies(spark, tables_dir):
    return analyses.approx_distinct_companies(_wh(spark, tables_dir))


# --- pages and crawl ----------------------------------------------------------------


def _statuses(spark, tables_dir):
    """Fetch outcomes with the parsed posting, written once per page snapshot and read back.

    Parsing HTML is the costly step of every page job; the outcome table stores the
    first JobPosting as a VARIANT column, so later jobs read typed fields from
    Parquet. The table is published with a marker, like the warehouse.
    """
    out = output_dir(spark, tables_dir, "page_outcomes", ["job_pages"])
    if not store.is_published(spark, out):
        store.write_parquet(extract.page_fetch_status(tables.job_pages(spark, tables_dir)), f"{out}/outcomes")
        store.publish(spark, out, {"inputs": [tables.table_path(tables_dir, "job_pages")]})
    return spark.read.parquet(f"{out}/outcomes")


def _write_seen(spark, tables_dir, statuses) -> str:
    out = output_dir(spark, tables_dir, "seen_links", ["job_pages", "seen_links"])
    seen = extract.updated_seen_links(tables.seen_links(spark, tables_dir), statuses)
    return store.write_once(spark, out, lambda folder: store.write_parquet(seen, f"{folder}/links")) + "/links"


def page_fetch_status(spark, tables_dir):
    """Fetch outcome per posting page; also writes the new seen set for the next crawl."""
    statuses = _statuses(spark, tables_dir)
    _write_seen(spark, tables_dir, statuses)
    return statuses.select("page_id", "link", "status")


def updated_seen_links(spark, tables_dir):
    return spark.read.parquet(_write_seen(spark, tables_dir, _statuses(spark, tables_dir)))


def posting_core_fields(spark, tables_dir):
    return extract.posting_core_fields(_statuses(spark, tables_dir))


def description_text(spark, tables_dir):
    return extract.description_text(_statuses(spark, tables_dir))


def experience_buckets(spark, tables_dir):
    return extract.experience_buckets(_statuses(spark, tables_dir))


def work_setup_classes(spark, tables_dir):
    return extract.work_setup_classes(_statuses(spark, tables_dir))


def posting_skill_tags(spark, tables_dir):
    return extract.posting_skill_tags(
        _statuses(spark, tables_dir), extract.default_vocabulary(tables.skill_terms(spark, tables_dir))
    )


def crawl_frontier(spark, tables_dir):
    return crawl.crawl_frontier(tables.job_pages(spark, tables_dir), tables.seen_links(spark, tables_dir))


def extract_postings(spark, tables_dir):
    """Raw records for every posting page; appends ok records as a batch and writes the seen set."""
    statuses = _statuses(spark, tables_dir)
    out = output_dir(spark, tables_dir, "extract", ["job_pages", "seen_links", "skill_terms"])
    vocabulary = extract.default_vocabulary(tables.skill_terms(spark, tables_dir))

    def write(folder: str) -> None:
        store.write_parquet(extract.extract_postings(statuses, vocabulary), f"{folder}/records")
        found = spark.read.parquet(f"{folder}/records").filter("status = 'ok'").drop("page_id", "status")
        found.write.mode("overwrite").partitionBy("batch").parquet(f"{folder}/raw_batches")
        seen = extract.updated_seen_links(tables.seen_links(spark, tables_dir), statuses)
        store.write_parquet(seen, f"{folder}/seen_links")

    return spark.read.parquet(f"{store.write_once(spark, out, write)}/records")


def refresh_from_pages(spark, tables_dir):
    """The jobs after unseen pages are loaded on top of the scraped batches; publishes tables and seen set together."""
    out = output_dir(spark, tables_dir, "refreshed", ["job_pages", "seen_links", "skill_terms", "raw_postings", "fx_rates"])
    if not store.is_published(spark, out):
        refresh.refresh_from_pages(
            spark,
            _wh(spark, tables_dir),
            _statuses(spark, tables_dir),
            tables.seen_links(spark, tables_dir),
            extract.default_vocabulary(tables.skill_terms(spark, tables_dir)),
            tables.fx_rates(spark, tables_dir),
            tables.raw_postings(spark, tables_dir).agg(F.max("batch")).first()[0],
            out,
        )
    return refresh.counted_jobs(wh_plan.read_version(spark, out))


# --- exports ------------------------------------------------------------------------


def export_star_schema(spark, tables_dir):
    out = output_dir(spark, tables_dir, "star", ["raw_postings", "fx_rates"])
    return exports.export_star_schema(_wh(spark, tables_dir), out)


def export_dashboard_data(spark, tables_dir):
    """Write the dashboard's data sets once per input snapshot; a row for each with its number of records."""
    out = output_dir(spark, tables_dir, "dashboard", ["raw_postings", "fx_rates"])
    wh = _wh(spark, tables_dir)
    store.write_once(spark, out, lambda folder: store.write_parquet(exports.export_dashboard_data(wh, folder), f"{folder}/records"))
    return spark.read.parquet(f"{out}/records")


def skill_trend(spark, tables_dir):
    return calendar.skill_trend(_wh(spark, tables_dir))


def monthly_salary_by_level(spark, tables_dir):
    return calendar.monthly_salary_by_level(_wh(spark, tables_dir))


def batch_quality(spark, tables_dir):
    return monitoring.batch_quality(tables.raw_postings(spark, tables_dir))


def repost_rate_by_company(spark, tables_dir):
    return analyses.repost_rate_by_company(_wh(spark, tables_dir))


def posting_lifetime(spark, tables_dir):
    return calendar.posting_lifetime(_wh(spark, tables_dir))


def posting_history(spark, tables_dir):
    return history.posting_history(tables.raw_postings(spark, tables_dir), tables.fx_rates(spark, tables_dir))


def salary_by_country_level(spark, tables_dir):
    return executive.salary_by_country_level(_wh(spark, tables_dir))


def adjusted_skill_premium(spark, tables_dir):
    return pay_models.adjusted_skill_premium(_wh(spark, tables_dir))


def salary_estimates(spark, tables_dir):
    return pay_models.salary_estimates(_wh(spark, tables_dir))


def experience_estimates(spark, tables_dir):
    return level_model.experience_estimates(_wh(spark, tables_dir))


def emerging_words(spark, tables_dir):
    return executive.emerging_words(_wh(spark, tables_dir), tables.skill_terms(spark, tables_dir))


def deduplicated_jobs(spark, tables_dir):
    """The job list without reposts; also writes the removed postings and the salaries to review."""
    wh = _wh(spark, tables_dir)

    def write(folder: str) -> None:
        listed, removed = executive.deduplicated_jobs(wh)
        store.write_parquet(listed, f"{folder}/jobs")
        store.write_parquet(removed, f"{folder}/removed")
        store.write_parquet(analyses.salary_outliers(wh), f"{folder}/salary_review")

    out = output_dir(spark, tables_dir, "deduplicated_jobs", ["raw_postings", "fx_rates"])
    return spark.read.parquet(f"{store.write_once(spark, out, write)}/jobs")


def executive_dashboard(spark, tables_dir):
    """Key figures for every choice of filters; also writes postings per skill and month for each."""
    wh = _wh(spark, tables_dir)

    def write(folder: str) -> None:
        for name, df in zip(("figures", "skills", "months"), executive.executive_dashboard(wh), strict=True):
            store.write_parquet(df, f"{folder}/{name}")

    out = output_dir(spark, tables_dir, "executive_dashboard", ["raw_postings", "fx_rates"])
    return spark.read.parquet(f"{store.write_once(spark, out, write)}/figures")


def open_postings(spark, tables_dir):
    return calendar.open_postings(_wh(spark, tables_dir))


def search_outcomes(spark, tables_dir):
    raw, requests = tables.raw_postings(spark, tables_dir), tables.search_requests(spark, tables_dir)
    return positions.search_outcomes(_wh(spark, tables_dir), raw, requests)


def pay_position(spark, tables_dir):
    return positions.pay_position(_wh(spark, tables_dir))


def board_changes(spark, tables_dir):
    return crawl.board_changes(tables.job_pages(spark, tables_dir))


def employers_by_period(spark, tables_dir):
    """Employers in every span of months; writes one sketch per country and month and reads only these."""
    wh = _wh(spark, tables_dir)
    out = output_dir(spark, tables_dir, "employer_sketches", ["raw_postings", "fx_rates"])
    store.write_once(spark, out, lambda folder: store.write_parquet(calendar.employer_sketches(wh), f"{folder}/months"))
    return calendar.employers_by_period(spark.read.parquet(f"{out}/months"))


def skill_bundles(spark, tables_dir):
    return bundles.skill_bundles(_wh(spark, tables_dir))


def ranked_search(spark, tables_dir):
    """The most relevant jobs for each search request; writes the word index once and searches only that."""
    out = output_dir(spark, tables_dir, "word_index", ["raw_postings", "fx_rates"])
    store.write_once(spark, out, lambda folder: ranked.write_index(_wh(spark, tables_dir), folder))
    return ranked.ranked_search(spark, out, tables.search_requests(spark, tables_dir))
