"""File sources and sinks of the posting pipeline.

* Raw batches written by a scraper as one JSON array per file (``jobs_<stamp>.json``)
  are read with the raw posting schema and numbered: ``batch`` is the file name without
  extension and ``position`` the record's place in its array, which together are the
  ingest order.
* New raw batches are written as JSON Lines partitioned by batch.
* Cleaned tables are written and read as CSV with a header, quotes doubled and
  multi-line fields allowed; columns are found by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas

_RECORD = T.StructType([f for f in schemas.RAW_POSTINGS.fields if f.name not in ("batch", "position")])

CLEAN_RECORD = T.StructType(
    [
        T.StructField("job_url", T.StringType()),
        T.StructField("job_title_clean", T.StringType()),
        T.StructField("company_clean", T.StringType()),
        T.StructField("company_url", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("primary_country", T.StringType()),
        T.StructField("country_count", T.IntegerType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("salary_period", T.StringType()),
        T.StructField("salary_min_usd_annual", T.DoubleType()),
        T.StructField("salary_max_usd_annual", T.DoubleType()),
        T.StructField("salary_avg_usd_annual", T.DoubleType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("work_setup", T.StringType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("required_skills", T.ArrayType(T.StringType())),
        T.StructField("skill_count", T.IntegerType()),
        T.StructField("job_description", T.StringType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("valid_through", T.DateType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)


#: How CSV files are written and read: quotes doubled, outer spaces and line breaks kept.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True}


def read_raw_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from JSON-array batch files, with batch (file stem) and position.

    Only files named ``jobs_*.json`` are batches; each is parsed on its own task. A file
    that isn't valid JSON stops the load.
    """
    given = spark.read.schema(_RECORD).options(multiLine=True, mode="FAILFAST", pathGlobFilter="jobs_*.json").json(path)
    stem = F.regexp_replace("_metadata.file_name", r"\.json$", "")
    rows = given.select(stem.alias("batch"), F.monotonically_increasing_id().alias("_row"), *_RECORD.fieldNames())
    starts = rows.groupBy("batch").agg(F.min("_row").alias("_start"))
    numbered = rows.join(starts, "batch").withColumn("position", F.col("_row") - F.col("_start"))
    return numbered.select(*schemas.RAW_POSTINGS.fieldNames())


def write_raw_batches(raw: DataFrame, path: str) -> None:
    """Append raw records as JSON Lines, one folder per batch; a rewritten batch replaces its folder."""
    raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").json(path)


def read_raw_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_POSTINGS).json(path).select(*schemas.RAW_POSTINGS.fieldNames())


def write_cleaned(clean: DataFrame, countries_long: DataFrame, skills_long: DataFrame, path: str) -> None:
    """Write the clean table (skills joined by '; ') and both long tables as CSV."""
    flat = clean.withColumn("skills_list", F.coalesce(F.array_join("required_skills", "; "), F.lit(""))).drop("required_skills")
    for name, df in (("jobs_clean", flat), ("job_countries", countries_long), ("job_skills", skills_long)):
        df.write.mode("overwrite").options(**CSV, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX").csv(f"{path}/{name}.csv")


def _read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Named columns as text, null where empty or missing, with the row's place (``batch``, ``position``)."""
    rows = spark.read.options(**CSV).csv(path)
    found = {name.lstrip("\ufeff"): name for name in rows.columns}  # the first may carry a byte-order mark
    cells = [F.nullif(F.col(f"`{found[c]}`"), F.lit("")) if c in found else F.lit(None).cast("string") for c in columns]
    place = [F.col("_metadata.file_name").alias("batch"), F.monotonically_increasing_id().alias("position")]
    return rows.select(*place, *[cell.alias(c) for cell, c in zip(cells, columns, strict=True)])


def _listed(rows: DataFrame, item: str, name: str) -> DataFrame:
    """(job_url, name): each job's items as an array, in file order."""
    items = F.sort_array(F.collect_list(F.struct("batch", "position", item)))
    return rows.filter(F.col(item).isNotNull()).groupBy("job_url").agg(items[item].alias(name))


def read_cleaned_records(spark: SparkSession, path: str) -> DataFrame:
    """Clean records from ``jobs_clean.csv``, ``job_countries.csv`` and ``job_skills.csv`` in a folder.

    Skills and countries come from the long files, everything else from the first one, which
    has one row per ``job_url``. Empty fields are null, but an empty description is ''.
    Values that don't fit their column's type are null. ``batch`` and ``position`` follow
    the rows' order. A file may also be a folder of parts, read in name order; as fields may
    hold line breaks, each part is read by one task, so large tables should come in parts.
    Where rows end in CRLF, a CRLF inside a field becomes LF; otherwise texts are unchanged.
    """
    types = {f.name: f.dataType for f in CLEAN_RECORD if f.name not in ("required_skills", "country")}
    jobs = _read_csv(spark, f"{path}/jobs_clean.csv", list(types))
    typed = {c: F.col(c).try_cast("double").cast(t) if t == T.IntegerType() else F.col(c).try_cast(t) for c, t in types.items() if t != T.StringType()}
    jobs = jobs.withColumns(typed | {"job_description": F.coalesce("job_description", F.lit(""))})
    countries = _listed(_read_csv(spark, f"{path}/job_countries.csv", ["job_url", "country"]), "country", "countries")
    skills = _listed(_read_csv(spark, f"{path}/job_skills.csv", ["job_url", "skill"]), "skill", "required_skills")
    whole = jobs.join(countries, "job_url", "left").join(skills, "job_url", "left")
    return whole.withColumn("country", F.array_join("countries", "; ")).select("batch", "position", *CLEAN_RECORD.fieldNames())
