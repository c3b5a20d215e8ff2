"""Structured Streaming jobs over scrape batches arriving as files.

Both jobs read a landing folder of raw posting files with ``readStream`` and
process it with ``foreachBatch`` under a checkpoint, so a stopped job resumes where
it left off. Files arrive oldest first, one scrape batch per file, a bounded number of
bytes per micro-batch. Within a micro-batch the first record per URL is taken in ingest
order (batch, position); across micro-batches, URLs already recorded stay as they
are (first scrape wins). A micro-batch counts once its progress file is written (see
:mod:`hirelens.streaming.ledger`), so one that is run again changes nothing.

* :func:`stream_monthly_trend` keeps posting counts per posting month.
* :func:`incremental_refresh` keeps the warehouse, assigning the next dense ids to
  new jobs and new dimension members and writing bridges for new jobs.
* :func:`live_reports` keeps report tables beside that warehouse.
* :func:`hourly_scrape_counts` counts records per hour of scraping and reports late ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.dates import parse_iso_date, parse_timestamp, year_month
from hirelens.functions.text import clean_name
from hirelens.operators.ordering import first_per_key, first_rows, place_ids
from hirelens.plans import clean as clean_plan
from hirelens.plans import warehouse
from hirelens.streaming.ledger import Ledger

URLS = "job_url string, posting_month string"
COUNTS = "posting_month string, postings bigint"


def read_batches(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Raw posting files of the landing folder as a stream, oldest file first.

    A micro-batch holds what has arrived, up to a size: every micro-batch looks up the URLs
    known so far, so a backlog of many small files must not take one for every few of them.
    It may hold several batch files: the first record per URL is taken
    by (batch, position) inside it, which is what loading the files one by one in
    batch order gives.
    """
    return (
        spark.readStream.schema(schemas.RAW_POSTINGS)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing_dir)
    )


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Handle what has arrived since the last run, and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_monthly_trend(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Run the monthly-count stream over what has arrived and return the current counts."""
    ledger = Ledger(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        known = ledger.read("urls", URLS).select("job_url")
        first = first_per_key(batch.select("job_url", "batch", "position", "job_title", "posting_date"), ["job_url"], ["batch", "position"])
        month = F.when(clean_name(F.col("job_title")).isNotNull(), year_month(parse_iso_date(F.col("posting_date"))))
        new = ledger.write(first.join(known, "job_url", "left_anti").select("job_url", month.alias("posting_month")), "urls", batch_id)
        counts = new.filter("posting_month is not null").groupBy("posting_month").agg(F.count(F.lit(1)).alias("postings"))
        ledger.write(counts, "counts", batch_id)
        ledger.commit(batch_id, {})
        ledger.merge_segment(batch_id, {"urls": URLS, "counts": COUNTS})

    _run(read_batches(spark, landing_dir), handle, f"{state_dir}/checkpoint")
    counts = ledger.read("counts", COUNTS).groupBy("posting_month").agg(F.sum("postings").alias("postings"))
    return counts.orderBy("posting_month")


TABLE_SCHEMAS = {
    "jobs": "job_id bigint, job_url string, job_title string, company_id bigint, primary_location_id bigint, city string, "
    "salary_min_usd_annual double, salary_max_usd_annual double, salary_avg_usd_annual double, salary_currency string, "
    "salary_period string, employment_type string, work_setup string, experience_level string, job_description string, "
    "posting_date date, valid_through date, scraped_at timestamp",
    "companies": "company_id bigint, company_name string, company_url string",
    "skills": "skill_id bigint, skill_name string",
    "locations": "location_id bigint, country_name string",
    "job_skills": "job_id bigint, skill_id bigint",
    "job_locations": "job_id bigint, location_id bigint",
    "rejects": "job_url string, batch string, position bigint, reason string",
}


def read_stream_warehouse(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """The warehouse tables as of the last committed micro-batch."""
    ledger = Ledger(spark, state_dir)
    return {name: ledger.read(name, schema) for name, schema in TABLE_SCHEMAS.items()}


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    fx_rates: DataFrame,
    ledger: Ledger,
    batch_id: int,
    also: Callable[[dict[str, DataFrame]], None] = lambda new: None,
) -> None:
    """Merge one micro-batch of raw records into the committed warehouse and commit it.

    ``also`` gets the warehouse's dimensions with the micro-batch's new jobs and bridge rows,
    to write more tables that are committed with them.
    """
    if ledger.is_committed(batch_id):
        return
    nxt = ledger.last()[1].get("next", dict.fromkeys(("jobs", "companies", "skills", "locations"), 1))
    current = read_stream_warehouse(spark, ledger.root)
    known_urls = current["jobs"].select("job_url").unionByName(current["rejects"].select("job_url"))

    first = first_rows(batch, ["job_url"], ["batch", "position"]).join(known_urls, "job_url", "left_anti")
    records = clean_plan.normalise(first, fx_rates).select("batch", "position", *clean_plan.CLEAN_COLUMNS)
    # Written once and read back, so the aggregate above runs once per micro-batch.
    records = ledger.write(records, "records", batch_id)
    loadable, rejects = warehouse.split_rejects(records)
    jobs_numbered = place_ids(loadable, "batch", "position", id_col="job_id", start=nxt["jobs"])
    outputs = warehouse.new_members(loadable, current, nxt) | {"rejects": rejects}
    new = {name: ledger.write(df, name, batch_id) for name, df in outputs.items()}
    known = {name: current[name].unionByName(new[name]) for name in ("companies", "skills", "locations")}
    facts = warehouse.resolve(jobs_numbered, **known)
    written = {name: ledger.write(df, name, batch_id) for name, df in zip(("jobs", "job_skills", "job_locations"), facts, strict=True)}
    also(known | written)
    added = new | written
    ledger.commit(batch_id, {"next": {name: first_free + added[name].count() for name, first_free in nxt.items()}})


def incremental_refresh(spark: SparkSession, landing_dir: str, fx_rates: DataFrame, state_dir: str) -> DataFrame:
    """Run the warehouse-refresh stream over what has arrived and return the jobs table."""
    ledger = Ledger(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, fx_rates, ledger, batch_id)
        ledger.merge_segment(batch_id, TABLE_SCHEMAS)

    _run(read_batches(spark, landing_dir), handle, f"{state_dir}/checkpoint")
    return read_stream_warehouse(spark, state_dir)["jobs"]


CHANGES = "report string, item string, item_b string, postings bigint, n_salaried bigint, total double"


def report_changes(new: dict[str, DataFrame]) -> DataFrame:
    """What new jobs add to each report: (report, item, item_b, postings, n_salaried, total salary)."""
    jobs = new["jobs"].select("*", F.col("salary_avg_usd_annual").alias("pay"))
    skills = new["job_skills"].join(new["skills"], "skill_id")
    pairs = skills.select("job_id", F.col("skill_id").alias("a"), F.col("skill_name").alias("item"))
    pairs = pairs.join(skills.select("job_id", F.col("skill_id").alias("b"), F.col("skill_name").alias("item_b")), "job_id").filter("a < b")
    reports = {
        "skill_demand": skills.withColumnRenamed("skill_name", "item").join(jobs, "job_id"),
        "skill_cooccurrence": pairs.join(jobs, "job_id"),
        "top_companies": jobs.join(new["companies"].select("company_id", F.col("company_name").alias("item")), "company_id"),
        "country_demand": new["job_locations"].join(new["locations"].select("location_id", F.col("country_name").alias("item")), "location_id").join(jobs, "job_id"),
        "experience_distribution": jobs.withColumn("item", F.col("experience_level")),
        "work_setup_distribution": jobs.withColumn("item", F.col("work_setup")),
        "employment_type_distribution": jobs.withColumn("item", F.col("employment_type")),
        "monthly_trend": jobs.filter("posting_date is not null").withColumn("item", year_month(F.col("posting_date"))),
    }
    rows = None
    for name, listed in reports.items():
        item_b = F.col("item_b") if name == "skill_cooccurrence" else F.lit(None).cast("string")
        one = listed.select(F.lit(name).alias("report"), "item", item_b.alias("item_b"), "pay")
        rows = one if rows is None else rows.unionByName(one)
    sums = [F.count(F.lit(1)).alias("postings"), F.count("pay").alias("n_salaried"), F.sum("pay").alias("total")]
    return rows.groupBy("report", "item", "item_b").agg(*sums)


def live_reports(spark: SparkSession, landing_dir: str, fx_rates: DataFrame, state_dir: str) -> DataFrame:
    """Run the warehouse-refresh stream and return all report tables, as (report, item, item_b, postings, n_salaried, avg_salary).

    Every micro-batch writes only what its new jobs add to each row; the reports are the
    sums over all finished micro-batches and equal a full recount after each of them.
    """
    ledger = Ledger(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, fx_rates, ledger, batch_id, lambda new: ledger.write(report_changes(new), "report_changes", batch_id))
        ledger.merge_segment(batch_id, TABLE_SCHEMAS | {"report_changes": CHANGES})

    _run(read_batches(spark, landing_dir), handle, f"{state_dir}/checkpoint")
    sums = [F.sum(c).alias(c) for c in ("postings", "n_salaried", "total")]
    reports = ledger.read("report_changes", CHANGES).groupBy("report", "item", "item_b").agg(*sums)
    return reports.select("report", "item", "item_b", "postings", "n_salaried", F.try_divide("total", "n_salaried").alias("avg_salary"))


HOURS = "hour timestamp, records bigint, late_records bigint"
ARRIVALS = "batch string, latest timestamp"
LATE = "batch string, position bigint, at timestamp"
CLOSED = "hour timestamp, records bigint"


def hourly_scrape_counts(spark: SparkSession, landing_dir: str, state_dir: str, delay: str = "1 hour") -> DataFrame:
    """(hour, records, late_records): records per UTC hour of their scrape time, late ones apart.

    A batch's limit is the latest scrape time of the batches before it less ``delay``. Hours
    that ended by then are closed: what still comes for them is late, is written to
    ``late`` with its batch, and never changes ``records``. Each micro-batch writes to
    ``closed`` the final counts of the hours that it closes. Copies of a record, and batches
    that arrive again, count once.
    """
    ledger = Ledger(spark, state_dir)
    hour = F.date_trunc("hour", "at")
    end = lambda column: F.timestamp_add("HOUR", F.lit(1), column)
    wait = F.expr(f"interval {delay}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        arrived = ledger.read("arrivals", ARRIVALS)
        before = F.lit(arrived.agg(F.max("latest")).first()[0]).cast("timestamp")
        records = batch.select("batch", "position", parse_timestamp(F.col("scraped_at")).alias("at")).filter("at is not null")
        records = records.distinct().join(arrived.select("batch"), "batch", "left_anti")
        latest = ledger.write(records.groupBy("batch").agg(F.max("at").alias("latest")), "arrivals", batch_id)
        earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each new batch
        limits = latest.select("batch", (F.greatest(F.max("latest").over(earlier), before) - wait).alias("limit"))
        judged = records.join(limits, "batch").withColumn("late", F.coalesce(end(hour) <= F.col("limit"), F.lit(False)))
        ledger.write(judged.filter("late").select("batch", "position", "at"), "late", batch_id)
        counts = judged.groupBy(hour.alias("hour")).agg(F.count_if(~F.col("late")).alias("records"), F.count_if("late").alias("late_records"))
        counts = ledger.write(counts, "hours", batch_id)
        now = F.greatest(F.lit(latest.agg(F.max("latest")).first()[0]).cast("timestamp"), before)
        closing = (end(F.col("hour")) <= now - wait) & F.coalesce(end(F.col("hour")) > before - wait, F.lit(True))
        known = ledger.read("hours", HOURS).unionByName(counts)
        ledger.write(known.filter(closing).groupBy("hour").agg(F.sum("records").alias("records")), "closed", batch_id)
        ledger.commit(batch_id, {})
        ledger.merge_segment(batch_id, {"hours": HOURS, "arrivals": ARRIVALS, "late": LATE, "closed": CLOSED})

    _run(read_batches(spark, landing_dir), handle, f"{state_dir}/checkpoint")
    sums = [F.sum(c).alias(c) for c in ("records", "late_records")]
    return ledger.read("hours", HOURS).groupBy("hour").agg(*sums)
