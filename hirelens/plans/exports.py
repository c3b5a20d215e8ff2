"""File exports for reporting tools: a CSV star schema and the dashboard's JSON data sets.

CSV tables and the two data sets with a row per job are written as folders of part files,
in parallel. CSV text holding commas or quotes is quoted, with quotes doubled, and keeps
its outer spaces. Every JSON file is one valid document.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.numeric import round_half_even
from hirelens.plans import calendar, dashboard, views
from hirelens.plans.warehouse import Warehouse
from hirelens.sources import store
from hirelens.sources.files import CSV

FACT_COLUMNS = [
    "job_id",
    "job_url",
    "job_title",
    "company_id",
    "primary_location_id",
    "city",
    "salary_min_usd_annual",
    "salary_max_usd_annual",
    "salary_avg_usd_annual",
    "salary_currency",
    "employment_type",
    "work_setup",
    "experience_level",
    "posting_date",
    "valid_through",
]


def fact_jobs(wh: Warehouse) -> DataFrame:
    """The fact table: job columns plus date_key (yyyyMMdd as an integer, null without a date)."""
    return wh.jobs.select(*FACT_COLUMNS, F.date_format("posting_date", "yyyyMMdd").cast("int").alias("date_key"))


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV).csv(path)


def export_star_schema(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the fact table, four dimensions (with the calendar) and two bridges as CSV."""
    tables = {
        "fact_jobs": fact_jobs(wh),
        "dim_companies": wh.companies,
        "dim_skills": wh.skills,
        "dim_locations": wh.locations,
        "dim_date": calendar.calendar_dimension(wh),
        "bridge_job_skills": wh.job_skills,
        "bridge_job_locations": wh.job_locations,
    }
    for name, df in tables.items():
        write_csv(df, f"{out_dir}/{name}")
    return fact_jobs(wh)


def _json_ready(df: DataFrame) -> DataFrame:
    """Doubles to 2 places (half to even) and NaN to null, so JSON never carries NaN."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = round_half_even(F.when(~F.isnan(c), c), 2)
        cols.append(c.alias(f.name))
    return df.select(*cols)


ROWS_PER_FILE = 20_000


def _as_json(df: DataFrame) -> DataFrame:
    return _json_ready(df).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))


def write_report(df: DataFrame, path: str, single: bool = False) -> int:
    """Write a report as one JSON document, in the report's order: an array, or its only row.

    For reports whose size is bounded by a limit or by the number of skills, countries or months.
    """
    rows = [r["value"] for r in _as_json(df).collect()]
    store.write_text(df.sparkSession, path, rows[0] if single else "[" + ",\n".join(rows) + "]")
    return len(rows)


def write_job_rows(df: DataFrame, item: str, path: str) -> int:
    """Write a row per job as JSON arrays of ``item``, one array for each range of job ids and file."""
    ranges = df.groupBy(F.floor(F.col("job_id") / ROWS_PER_FILE)).agg(F.sort_array(F.collect_list(F.struct("job_id", F.col(item)))).alias("rows"))
    arrays = ranges.select(F.to_json(F.col("rows")[item], {"ignoreNullFields": "false"}).alias("value"))
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    written = df.sparkSession.read.text(path, wholetext=True)
    return written.agg(F.coalesce(F.sum(F.json_array_length("value")), F.lit(0))).first()[0]


def export_dashboard_data(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the ten dashboard data sets as JSON and count their top-level records.

    ``distributions`` is a map of maps from dimension and value to postings;
    ``salary_distribution`` lists plain numbers.
    """
    reports = {
        "skills": dashboard.skill_stats(wh),
        "companies": dashboard.company_stats(wh),
        "countries": views.country_demand(wh),
        "salary_by_experience": dashboard.salaried_experience_pay(wh),
        "monthly_trend": views.monthly_trend(wh),
        "skill_pairs": dashboard.top_skill_pairs(wh),
    }
    counts = {"summary": write_report(dashboard.summary_kpis(wh), f"{out_dir}/summary.json", single=True)}
    counts |= {name: write_report(df, f"{out_dir}/{name}.json") for name, df in reports.items()}
    by_dimension: dict[str, dict] = {}
    for r in dashboard.distributions(wh).collect():
        by_dimension.setdefault(r["dimension"], {})[r["value"]] = r["postings"]
    store.write_text(wh.jobs.sparkSession, f"{out_dir}/distributions.json", json.dumps(by_dimension, ensure_ascii=False))
    counts["distributions"] = len(by_dimension)
    jobs = _json_ready(dashboard.jobs_with_skills(wh))
    counts["jobs"] = write_job_rows(jobs.select("job_id", F.struct("*").alias("job")), "job", f"{out_dir}/jobs")
    counts["salary_distribution"] = write_job_rows(_json_ready(dashboard.salary_values(wh)), "salary_usd", f"{out_dir}/salary_distribution")
    return wh.jobs.sparkSession.createDataFrame(list(counts.items()), "name string, records bigint")
