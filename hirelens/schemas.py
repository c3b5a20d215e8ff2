"""Explicit schemas of every table the library reads.

Readers always pass these schemas so that no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSTINGS = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("job_url", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("company_url", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("salary_min", T.StringType()),
        T.StructField("salary_max", T.StringType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("salary_period", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("work_setup", T.StringType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("required_skills", T.ArrayType(T.StringType())),
        T.StructField("job_description", T.StringType()),
        T.StructField("posting_date", T.StringType()),
        T.StructField("valid_through", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
    ]
)

JOB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

SEEN_LINKS = T.StructType([T.StructField("link", T.StringType())])

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("work_setup", T.StringType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("units_per_usd", T.DoubleType()),
    ]
)

SKILL_TERMS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("term_order", T.IntegerType()),
        T.StructField("in_default", T.BooleanType()),
    ]
)

_STR_ARRAY = T.ArrayType(T.StringType())

SLICER_SETS = T.StructType(
    [
        T.StructField("slicer_id", T.LongType()),
        T.StructField("countries", _STR_ARRAY),
        T.StructField("companies", _STR_ARRAY),
        T.StructField("skills", _STR_ARRAY),
        T.StructField("experience_levels", _STR_ARRAY),
        T.StructField("work_setups", _STR_ARRAY),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("primary_country_only", T.BooleanType()),
    ]
)

TABLES = {
    "raw_postings": RAW_POSTINGS,
    "job_pages": JOB_PAGES,
    "seen_links": SEEN_LINKS,
    "search_requests": SEARCH_REQUESTS,
    "fx_rates": FX_RATES,
    "skill_terms": SKILL_TERMS,
    "slicer_sets": SLICER_SETS,
}

# Seniority levels in order; the position is the level's rank (1 = most junior).
EXPERIENCE_LEVELS = [
    "Entry Level",
    "Mid Level",
    "Senior Level",
    "Lead/Principal",
    "Not Specified",
]
