"""Calendar dimension and time-based report queries.

The calendar spans whole months from the earliest to the latest posting date, so
its size depends on the time span, not on the number of postings; month-level
windows (previous month, running total) run over that small month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import year_month
from hirelens.plans.dashboard import SALARY
from hirelens.plans.warehouse import Warehouse


def calendar_dimension(wh: Warehouse) -> DataFrame:
    """One row per day from the first day of the earliest posting month to the last day of the latest."""
    bounds = wh.jobs.agg(F.min("posting_date").alias("lo"), F.max("posting_date").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    days = bounds.select(F.explode(F.sequence(F.trunc("lo", "MM"), F.last_day("hi"))).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.month("date").alias("month_num"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.weekofyear("date").alias("week"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def monthly_counts_on_calendar(wh: Warehouse) -> DataFrame:
    """(year_month, postings) for every calendar month, 0 for months without postings."""
    months = calendar_dimension(wh).select("year_month").distinct()
    counts = (
        wh.jobs.filter(F.col("posting_date").isNotNull())
        .groupBy(year_month(F.col("posting_date")).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return months.join(counts, "year_month", "left").select(
        "year_month", F.coalesce(F.col("postings"), F.lit(0)).cast("long").alias("postings")
    )


def postings_mom(wh: Warehouse) -> DataFrame:
    """Change on the previous calendar month as a fraction; null when that month had none."""
    w = Window.orderBy("year_month")
    m = monthly_counts_on_calendar(wh).withColumn(
        "prev_postings", F.coalesce(F.lag("postings").over(w), F.lit(0)).cast("long")
    )
    return m.select(
        "year_month",
        "postings",
        "prev_postings",
        F.try_divide((F.col("postings") - F.col("prev_postings")).cast("double"), F.col("prev_postings")).alias("mom"),
    ).orderBy("year_month")


def cumulative_postings(wh: Warehouse) -> DataFrame:
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_counts_on_calendar(wh).withColumn("cumulative", F.sum("postings").over(w).cast("long")).orderBy(
        "year_month"
    )


def monthly_by_experience(wh: Warehouse) -> DataFrame:
    return (
        wh.jobs.filter(F.col("posting_date").isNotNull())
        .groupBy(year_month(F.col("posting_date")).alias("posting_month"), "experience_level")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def crosstab_postings(wh: Warehouse) -> DataFrame:
    """Employment type by level and level by work setup, in long form (nulls kept)."""
    a = wh.jobs.groupBy(F.col("employment_type").alias("row_value"), F.col("experience_level").alias("col_value")).agg(
        F.count(F.lit(1)).alias("postings")
    ).withColumn("crosstab", F.lit("employment_type_by_level"))
    b = wh.jobs.groupBy(F.col("experience_level").alias("row_value"), F.col("work_setup").alias("col_value")).agg(
        F.count(F.lit(1)).alias("postings")
    ).withColumn("crosstab", F.lit("level_by_setup"))
    return a.unionByName(b).select("crosstab", "row_value", "col_value", "postings")


def salary_bands(wh: Warehouse, width: float = 20000) -> DataFrame:
    band = (F.floor(F.col(SALARY) / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (
        wh.jobs.filter(F.col(SALARY).isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("postings"))
        .orderBy("band_start")
    )


def skill_trend(wh: Warehouse) -> DataFrame:
    """Postings per skill and posting month, and the skill's share of that month's dated jobs."""
    dated = wh.jobs.filter(F.col("posting_date").isNotNull()).select(
        "job_id", year_month(F.col("posting_date")).alias("posting_month")
    )
    month_jobs = dated.groupBy("posting_month").agg(F.count(F.lit(1)).alias("_jobs"))
    per = (
        wh.job_skills.join(dated, "job_id")
        .groupBy("posting_month", "skill_id")
        .agg(F.count(F.lit(1)).alias("postings"))
        .join(wh.skills, "skill_id")
        .join(month_jobs, "posting_month")
    )
    return per.select(
        "posting_month",
        F.col("skill_name").alias("skill"),
        "postings",
        F.try_divide(F.col("postings").cast("double"), F.col("_jobs")).alias("share_of_month"),
    )


def monthly_salary_by_level(wh: Warehouse) -> DataFrame:
    """Mean and exact median salary per posting month and experience level, salaried jobs only."""
    from hirelens.operators.quantiles import exact_quantiles

    sal = wh.jobs.filter(F.col("posting_date").isNotNull() & F.col(SALARY).isNotNull()).select(
        year_month(F.col("posting_date")).alias("posting_month"),
        F.coalesce("experience_level", F.lit("\u0000null")).alias("_lvl"),
        F.col(SALARY).alias("s"),
    )
    avg = sal.groupBy("posting_month", "_lvl").agg(F.avg("s").alias("avg_salary"))
    med = exact_quantiles(sal, ["posting_month", "_lvl"], "s", [0.5]).select(
        "posting_month", "_lvl", F.col("n").alias("n_salaried"), F.col("q0").alias("median_salary")
    )
    return med.join(avg, ["posting_month", "_lvl"]).select(
        "posting_month",
        F.nullif(F.col("_lvl"), F.lit("\u0000null")).alias("experience_level"),
        "n_salaried",
        "avg_salary",
        "median_salary",
    )


def posting_lifetime(wh: Warehouse) -> DataFrame:
    """How long postings stay open: days from posting_date to valid_through per experience level.

    Jobs with both dates count; n, mean, exact median, least and greatest days.
    """
    from hirelens.operators.quantiles import exact_quantiles

    both = wh.jobs.filter(F.col("posting_date").isNotNull() & F.col("valid_through").isNotNull()).select(
        F.coalesce("experience_level", F.lit("\u0000null")).alias("_lvl"),
        F.datediff("valid_through", "posting_date").cast("double").alias("days"),
    )
    stats = both.groupBy("_lvl").agg(F.avg("days").alias("avg_days"), F.min("days").alias("min_days"), F.max("days").alias("max_days"))
    med = exact_quantiles(both, ["_lvl"], "days", [0.5]).select("_lvl", "n", F.col("q0").alias("median_days"))
    return med.join(stats, "_lvl").select(
        F.nullif(F.col("_lvl"), F.lit("\u0000null")).alias("experience_level"),
        "n",
        "avg_days",
        "median_days",
        "min_days",
        "max_days",
    )


def _by_country(wh: Warehouse, jobs: DataFrame) -> DataFrame:
    """Each job once per distinct country it lists, and once with a null country for the whole board."""
    listed = wh.job_locations.join(wh.locations.select("location_id", "country_name"), "location_id").drop("location_id")
    return jobs.join(listed, "job_id").unionByName(jobs.withColumn("country_name", F.lit(None).cast("string")))


def open_postings(wh: Warehouse) -> DataFrame:
    """(day, country_name, open_postings, no_end_postings) on the calendar; a null country is the whole board.

    A posting is open from its posting date to its last valid day; one without an end is
    counted apart from its posting date on. Postings become a start and an end event, and
    counts are running sums of these, so the work does not grow with how long they stay open.
    """
    jobs = wh.jobs.filter(F.col("posting_date").isNotNull()).select("job_id", "posting_date", "valid_through")
    last = F.last_day(F.lit(jobs.agg(F.max("posting_date")).first()[0]).cast("date"))
    ends, open_ended = F.col("valid_through") >= F.col("posting_date"), F.col("valid_through").isNull()
    start = F.struct(F.col("posting_date").alias("day"), ends.cast("int").alias("opened"), F.lit(0).alias("no_end"))
    no_end = F.struct(F.col("posting_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("no_end"))
    end = F.struct(F.date_add("valid_through", 1).alias("day"), F.lit(-1).alias("opened"), F.lit(0).alias("no_end"))
    events = F.when(open_ended, F.array(no_end)).when(ends, F.array(start, end)).otherwise(F.array().cast("array<struct<day:date,opened:int,no_end:int>>"))
    changes = _by_country(wh, jobs).select("country_name", F.inline(events)).filter(F.col("day") <= last)
    changes = changes.groupBy("country_name", "day").agg(F.sum("opened").alias("opened"), F.sum("no_end").alias("no_end"))

    in_order = Window.partitionBy("country_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last)
    counts = changes.select(
        "country_name",
        F.sequence("day", until).alias("days"),
        F.sum("opened").over(in_order).alias("open_postings"),
        F.sum("no_end").over(in_order).alias("no_end_postings"),
    )
    shown = counts.filter((F.col("open_postings") > 0) | (F.col("no_end_postings") > 0))
    return shown.select(F.explode("days").alias("day"), "country_name", "open_postings", "no_end_postings")


SKETCH_LG_K = 14  # standard error 0.8 %, so one in many thousand answers is off by 5 %


def employer_sketches(wh: Warehouse) -> DataFrame:
    """(country_name, month, postings, companies): one mergeable sketch of the employers per country and posting month."""
    jobs = wh.jobs.filter(F.col("posting_date").isNotNull()).select("job_id", "company_id", year_month(F.col("posting_date")).alias("month"))
    sketch = F.hll_sketch_agg("company_id", SKETCH_LG_K)
    return _by_country(wh, jobs).groupBy("country_name", "month").agg(F.count(F.lit(1)).alias("postings"), sketch.alias("companies"))


def employers_by_period(sketches: DataFrame) -> DataFrame:
    """Postings and approximate number of employers for every span of months, from :func:`employer_sketches` alone.

    Each span extends the one before it by a month, so it takes one more merge.
    """
    so_far = Window.partitionBy("country_name").orderBy("month")
    spans = sketches.withColumn("from", F.collect_list("month").over(so_far)).withColumn("from_month", F.explode("from"))
    span = Window.partitionBy("country_name", "from_month").orderBy("month")
    return spans.select(
        "country_name",
        "from_month",
        F.col("month").alias("to_month"),
        F.sum("postings").over(span).alias("postings"),
        F.hll_sketch_estimate(F.hll_union_agg("companies").over(span)).cast("double").alias("approx_companies"),
    )
