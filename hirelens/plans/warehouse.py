"""Warehouse load: clean postings into a star schema with stable surrogate ids.

Tables: ``jobs`` (fact), ``companies``, ``skills``, ``locations`` (dimensions keyed
by exact name) and the bridges ``job_skills`` and ``job_locations``. Ids are dense
from 1 in order of first appearance: postings in ingest order (each job_url at its
first record) and, within a posting, in list order. Postings without a title are
set aside as rejects.

:func:`open_warehouse` builds the tables once per input snapshot, checks their keys
and references, writes them under the session's work root and publishes them
together with one marker; later reports read the published tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions import text
from hirelens.operators.ordering import dense_ids, place_ids
from hirelens.plans import clean as clean_plan
from hirelens.sources import files, store, tables

JOB_COLUMNS = [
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
    "salary_period",
    "employment_type",
    "work_setup",
    "experience_level",
    "job_description",
    "posting_date",
    "valid_through",
    "scraped_at",
]

TABLE_NAMES = ("jobs", "companies", "skills", "locations", "job_skills", "job_locations")


@dataclass
class Warehouse:
    jobs: DataFrame
    companies: DataFrame
    skills: DataFrame
    locations: DataFrame
    job_skills: DataFrame
    job_locations: DataFrame
    rejects: DataFrame
    clean: DataFrame  # clean records with batch and position
    parts: tuple[str, ...] = ()  # the folders that hold its rows, oldest first

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def split_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable records, rejects); a record without a title would break the not-null rule."""
    loadable = records.filter(F.col("job_title_clean").isNotNull())
    rejects = records.filter(F.col("job_title_clean").isNull()).select(
        "job_url", "batch", "position", F.lit("title_missing").alias("reason")
    )
    return loadable, rejects


def skill_mentions(loadable: DataFrame, keys: tuple[str, ...] = ("batch", "position")) -> DataFrame:
    """(*keys, idx, name) for every listed skill."""
    return loadable.select(*keys, F.posexplode("required_skills").alias("idx", "name")).filter(
        F.col("name").isNotNull()
    )


def location_mentions(loadable: DataFrame, keys: tuple[str, ...] = ("batch", "position")) -> DataFrame:
    """(*keys, idx, name) for every trimmed, non-empty listed country."""
    has_country = F.col("country").isNotNull() & (F.col("country") != "")
    return (
        loadable.filter(has_country)
        .select(*keys, F.posexplode(F.split("country", ";", -1)).alias("idx", "item"))
        .select(*keys, "idx", text.trim_ws(F.col("item")).alias("name"))
        .filter(F.col("name") != "")
    )


def first_appearance(mentions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per name, the (batch, position, idx) of its first mention."""
    first = mentions.groupBy("name").agg(
        F.min(F.struct("batch", "position", "idx", *extra)).alias("_f")
    )
    return first.select(
        "name", *[F.col(f"_f.{c}").alias(c) for c in ("batch", "position", "idx", *extra)]
    )


def assign_dimension(first: DataFrame, id_col: str, start=1) -> DataFrame:
    return dense_ids(first, "batch", "position", ("idx",), id_col=id_col, start=start)


def new_members(loadable: DataFrame, known: dict[str, DataFrame] | None = None, start: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Companies, skills and locations first named by ``loadable``, without ``known`` ones; ids go on from ``start``."""
    companies = loadable.filter(F.col("company_clean").isNotNull()).select(
        "batch", "position", F.lit(0).alias("idx"), F.col("company_clean").alias("name"), "company_url"
    )
    named = {
        "companies": (first_appearance(companies, ("company_url",)), "company_id", "company_name", ["company_url"]),
        "skills": (first_appearance(skill_mentions(loadable)), "skill_id", "skill_name", []),
        "locations": (first_appearance(location_mentions(loadable)), "location_id", "country_name", []),
    }
    out = {}
    for table, (first, id_col, name_col, more) in named.items():
        if known:
            first = first.join(known[table].select(F.col(name_col).alias("name")), "name", "left_anti")
        numbered = assign_dimension(first, id_col, start[table] if start else 1)
        out[table] = numbered.select(id_col, F.col("name").alias(name_col), *more)
    return out


def build(clean_records: DataFrame) -> Warehouse:
    """All warehouse tables as lazy DataFrames from clean records."""
    loadable, rejects = split_rejects(clean_records)
    dims = new_members(loadable)
    jobs, job_skills, job_locations = resolve(place_ids(loadable, "batch", "position", id_col="job_id"), **dims)
    return Warehouse(jobs, **dims, job_skills=job_skills, job_locations=job_locations, rejects=rejects, clean=clean_records)


def resolve(jobs_numbered: DataFrame, companies: DataFrame, skills: DataFrame, locations: DataFrame):
    """Swap names for ids in numbered jobs and build both bridges."""
    jobs = (
        jobs_numbered.join(
            companies.select(F.col("company_name").alias("company_clean"), "company_id"),
            "company_clean",
            "left",
        )
        .join(
            locations.select(F.col("country_name").alias("primary_country"), F.col("location_id").alias("primary_location_id")),
            "primary_country",
            "left",
        )
        .select(F.col("job_title_clean").alias("job_title"), *[c for c in JOB_COLUMNS if c != "job_title"])
        .select(*JOB_COLUMNS)
    )
    job_skills = (
        skill_mentions(jobs_numbered, ("job_id",))
        .join(skills.select(F.col("skill_name").alias("name"), "skill_id"), "name")
        .select("job_id", "skill_id")
        .distinct()
    )
    job_locations = (
        location_mentions(jobs_numbered, ("job_id",))
        .join(locations.select(F.col("country_name").alias("name"), "location_id"), "name")
        .select("job_id", "location_id")
        .distinct()
    )
    return jobs, job_skills, job_locations


def check_constraints(wh: Warehouse) -> DataFrame:
    """Violations of the declared keys, uniqueness, not-null and reference rules.

    One row per (rule, offending key); an empty result means the tables are valid.
    """
    def dup(df: DataFrame, cols: list[str], rule: str) -> DataFrame:
        return (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(F.lit(rule).alias("rule"), F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key"))
        )

    def nulls(df: DataFrame, col: str, rule: str) -> DataFrame:
        return df.filter(F.col(col).isNull()).select(F.lit(rule).alias("rule"), F.lit(None).cast("string").alias("key"))

    def orphan(child: DataFrame, col: str, parent: DataFrame, pcol: str, rule: str) -> DataFrame:
        return (
            child.filter(F.col(col).isNotNull())
            .select(F.col(col).alias("_k"))
            .join(parent.select(F.col(pcol).alias("_k")), "_k", "left_anti")
            .select(F.lit(rule).alias("rule"), F.col("_k").cast("string").alias("key"))
        )

    checks = [
        dup(wh.jobs, ["job_id"], "jobs.pk"),
        dup(wh.jobs, ["job_url"], "jobs.job_url.unique"),
        nulls(wh.jobs, "job_url", "jobs.job_url.not_null"),
        nulls(wh.jobs, "job_title", "jobs.job_title.not_null"),
        dup(wh.companies, ["company_id"], "companies.pk"),
        dup(wh.companies, ["company_name"], "companies.name.unique"),
        nulls(wh.companies, "company_name", "companies.name.not_null"),
        nulls(wh.skills, "skill_name", "skills.name.not_null"),
        nulls(wh.locations, "country_name", "locations.name.not_null"),
        *[nulls(wh.job_skills, c, f"job_skills.{c}.not_null") for c in ("job_id", "skill_id")],
        *[nulls(wh.job_locations, c, f"job_locations.{c}.not_null") for c in ("job_id", "location_id")],
        dup(wh.skills, ["skill_id"], "skills.pk"),
        dup(wh.skills, ["skill_name"], "skills.name.unique"),
        dup(wh.locations, ["location_id"], "locations.pk"),
        dup(wh.locations, ["country_name"], "locations.name.unique"),
        dup(wh.job_skills, ["job_id", "skill_id"], "job_skills.pk"),
        dup(wh.job_locations, ["job_id", "location_id"], "job_locations.pk"),
        orphan(wh.jobs, "company_id", wh.companies, "company_id", "jobs.company_id.fk"),
        orphan(wh.jobs, "primary_location_id", wh.locations, "location_id", "jobs.primary_location_id.fk"),
        orphan(wh.job_skills, "job_id", wh.jobs, "job_id", "job_skills.job_id.fk"),
        orphan(wh.job_skills, "skill_id", wh.skills, "skill_id", "job_skills.skill_id.fk"),
        orphan(wh.job_locations, "job_id", wh.jobs, "job_id", "job_locations.job_id.fk"),
        orphan(wh.job_locations, "location_id", wh.locations, "location_id", "job_locations.location_id.fk"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


STORED = (*TABLE_NAMES, "rejects")


def load_version(spark: SparkSession, records: DataFrame, version_dir: str, manifest: dict) -> None:
    """Write clean records, then the dimensions, then facts and bridges, each stage
    reading the previous stage's written tables, so that no aggregate or id
    assignment runs twice; finally check and publish."""
    store.write_parquet(records, f"{version_dir}/clean")
    written_records = spark.read.parquet(f"{version_dir}/clean")
    lazy = build(written_records)
    for name in ("companies", "skills", "locations", "rejects"):
        store.write_parquet(lazy.table(name), f"{version_dir}/{name}")
    dims = {name: spark.read.parquet(f"{version_dir}/{name}") for name in ("companies", "skills", "locations")}
    loadable, _ = split_rejects(written_records)
    jobs, job_skills, job_locations = resolve(
        place_ids(loadable, "batch", "position", id_col="job_id"), dims["companies"], dims["skills"], dims["locations"]
    )
    for name, df in (("jobs", jobs), ("job_skills", job_skills), ("job_locations", job_locations)):
        store.write_parquet(df, f"{version_dir}/{name}")
    _check_and_publish(spark, _read_parts(spark, (version_dir,)), version_dir, manifest)


def _check_and_publish(spark: SparkSession, written: Warehouse, version_dir: str, manifest: dict) -> None:
    bad = check_constraints(written).limit(20).collect()
    if bad:
        raise ValueError(f"warehouse constraints violated: {[tuple(r) for r in bad]}")
    store.publish(spark, version_dir, manifest)


def _read_parts(spark: SparkSession, parts: tuple[str, ...]) -> Warehouse:
    tables_read = {name: spark.read.parquet(*[f"{part}/{name}" for part in parts]) for name in (*STORED, "clean")}
    return Warehouse(**tables_read, parts=parts)


def read_version(spark: SparkSession, version_dir: str) -> Warehouse:
    """A published warehouse; a version that only adds rows names the folders that it adds to."""
    before = store.read_manifest(spark, version_dir).get("adds_to", [])
    return _read_parts(spark, (*before, version_dir))


def next_ids(wh: Warehouse) -> dict[str, int]:
    """The first free id of each table that has ids."""
    keys = {"jobs": "job_id", "companies": "company_id", "skills": "skill_id", "locations": "location_id"}
    return {table: (wh.table(table).agg(F.max(key)).first()[0] or 0) + 1 for table, key in keys.items()}


def _write_changes(spark: SparkSession, before: Warehouse, records: DataFrame, folder: str, known_urls: bool) -> Warehouse:
    """Write what clean records add to a warehouse; the result has all dimensions, but only the records' jobs.

    With ``known_urls``, jobs that the warehouse has keep their ids; otherwise there are none.
    """
    store.write_parquet(records, f"{folder}/clean")
    loadable, rejects = split_rejects(spark.read.parquet(f"{folder}/clean"))
    store.write_parquet(rejects, f"{folder}/rejects")
    start, dims = next_ids(before), {name: before.table(name) for name in ("companies", "skills", "locations")}
    for name, df in new_members(loadable, dims, start).items():
        store.write_parquet(df, f"{folder}/{name}")
        dims[name] = dims[name].unionByName(spark.read.parquet(f"{folder}/{name}"))
    ids = before.jobs.select("job_url", "job_id")
    new = loadable.join(ids, "job_url", "left_anti") if known_urls else loadable
    numbered = place_ids(new, "batch", "position", id_col="job_id", start=start["jobs"])
    if known_urls:
        numbered = numbered.unionByName(loadable.join(ids, "job_url"))
    for name, df in zip(("jobs", "job_skills", "job_locations"), resolve(numbered, **dims), strict=True):
        store.write_parquet(df, f"{folder}/{name}")
    written = _read_parts(spark, (folder,))
    return replace(written, **dims)


def add_records(spark: SparkSession, before: Warehouse, records: DataFrame, version_dir: str, manifest: dict) -> None:
    """Publish a version with clean records of new URLs; only their rows are written and checked."""
    changes = _write_changes(spark, before, records, version_dir, known_urls=False)
    _check_and_publish(spark, changes, version_dir, manifest | {"adds_to": list(before.parts)})


def replace_records(spark: SparkSession, before: Warehouse, records: DataFrame, version_dir: str, manifest: dict) -> None:
    """Publish a version in which clean records replace the jobs of their URLs, which keep their ids.

    Jobs without a record stay, as do those whose new record is rejected.
    """
    changes = _write_changes(spark, before, records, f"{version_dir}/changes", known_urls=True)
    changed_jobs, changed_urls = changes.jobs.select("job_id"), changes.clean.select("job_url")
    keys = {"jobs": changed_jobs, "job_skills": changed_jobs, "job_locations": changed_jobs, "rejects": changed_urls, "clean": changed_urls}
    for name, changed in keys.items():
        kept = before.table(name).join(changed, changed.columns, "left_anti")
        store.write_parquet(kept.unionByName(changes.table(name)), f"{version_dir}/{name}")
    for name in ("companies", "skills", "locations"):
        store.write_parquet(changes.table(name), f"{version_dir}/{name}")
    _check_and_publish(spark, _read_parts(spark, (version_dir,)), version_dir, manifest)


def _published(spark: SparkSession, inputs: list[str], read_raw, fx_rates: DataFrame, root: str | None) -> Warehouse:
    """The warehouse of some inputs; its folder is named by their fingerprint, so each is loaded once."""
    base = root or os.path.join(store.work_root(spark), "warehouse")
    version_dir = f"{base}/{store.input_fingerprint(spark, inputs)}"
    if not store.is_published(spark, version_dir):
        load_version(spark, clean_plan.clean_records(read_raw(), fx_rates), version_dir, {"inputs": inputs})
    return read_version(spark, version_dir)


def open_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> Warehouse:
    """The published warehouse of the raw batches in ``tables_dir``, loading it if needed."""
    inputs = [tables.table_path(tables_dir, "raw_postings"), tables.table_path(tables_dir, "fx_rates")]
    return _published(spark, inputs, lambda: tables.raw_postings(spark, tables_dir), tables.fx_rates(spark, tables_dir), root)


def load_json_batches(spark: SparkSession, batches_dir: str, fx_rates: DataFrame, root: str | None = None) -> Warehouse:
    """The published warehouse of a folder of scrape files ``jobs_*.json``, loading it if needed."""

    def read_raw() -> DataFrame:  # parsed once, as Parquet can be read in part
        folder = f"{store.work_root(spark)}/parsed_batches/{store.input_fingerprint(spark, [batches_dir])}"
        write = lambda f: store.write_parquet(files.read_raw_json_arrays(spark, batches_dir), f"{f}/raw")
        return spark.read.parquet(f"{store.write_once(spark, folder, write)}/raw")

    return _published(spark, [batches_dir], read_raw, fx_rates, root)


def load_cleaned_csv(spark: SparkSession, csv_dir: str, root: str) -> Warehouse:
    """The warehouse of a folder of cleaned CSV files, kept in numbered versions under ``root``.

    Files that changed since the last version are loaded on top of it: known jobs keep
    their ids and get all their values anew, and jobs that the files lack stay.
    """
    given = store.input_fingerprint(spark, [csv_dir])
    number = 0
    while store.is_published(spark, f"{root}/{number}"):
        number += 1
    last = f"{root}/{number - 1}"
    if number and store.read_manifest(spark, last)["files"] == given:
        return read_version(spark, last)
    records = files.read_cleaned_records(spark, csv_dir)
    if number:
        replace_records(spark, read_version(spark, last), records, f"{root}/{number}", {"files": given})
    else:
        load_version(spark, records, f"{root}/0", {"files": given})
    return read_version(spark, f"{root}/{number}")


def load_rejects(wh: Warehouse) -> DataFrame:
    return wh.rejects.select("job_url", "batch", "position", "reason")


def warehouse_dimensions(wh: Warehouse) -> DataFrame:
    """The three dimensions in one long table: (dimension, id, name, url)."""
    return (
        wh.companies.select(F.lit("company").alias("dimension"), F.col("company_id").alias("id"), F.col("company_name").alias("name"), F.col("company_url").alias("url"))
        .unionByName(wh.skills.select(F.lit("skill").alias("dimension"), F.col("skill_id").alias("id"), F.col("skill_name").alias("name"), F.lit(None).cast("string").alias("url")))
        .unionByName(wh.locations.select(F.lit("location").alias("dimension"), F.col("location_id").alias("id"), F.col("country_name").alias("name"), F.lit(None).cast("string").alias("url")))
    )


def job_bridges(wh: Warehouse) -> DataFrame:
    return wh.job_skills.select(F.lit("skill").alias("bridge"), "job_id", F.col("skill_id").alias("ref_id")).unionByName(
        wh.job_locations.select(F.lit("location").alias("bridge"), "job_id", F.col("location_id").alias("ref_id"))
    )


def load_report(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Per batch, what loading that batch (in batch order) adds or touches.

    new_jobs: loaded job_urls first seen in the batch; updated_jobs: job_urls of the
    batch loaded from an earlier batch; new_*: dimension names first appearing in
    the batch's new jobs.
    """
    url_batches = raw.select("batch", "job_url").distinct()
    loaded = wh.clean.join(wh.rejects.select("job_url"), "job_url", "left_anti").select(
        "job_url", F.col("batch").alias("first_batch")
    )
    per_url = url_batches.join(loaded, "job_url", "left")
    jobs_part = per_url.groupBy("batch").agg(
        F.count_if(F.col("first_batch") == F.col("batch")).alias("new_jobs"),
        F.count_if(F.col("first_batch") < F.col("batch")).alias("updated_jobs"),
    )

    loadable, _ = split_rejects(wh.clean)
    company_first = first_appearance(
        loadable.filter(F.col("company_clean").isNotNull()).select(
            "batch", "position", F.lit(0).alias("idx"), F.col("company_clean").alias("name")
        )
    )
    dims = (
        company_first.select("batch", F.lit("c").alias("_d"))
        .unionByName(first_appearance(skill_mentions(loadable)).select("batch", F.lit("s").alias("_d")))
        .unionByName(first_appearance(location_mentions(loadable)).select("batch", F.lit("l").alias("_d")))
        .groupBy("batch")
        .agg(
            F.count_if(F.col("_d") == "c").alias("new_companies"),
            F.count_if(F.col("_d") == "s").alias("new_skills"),
            F.count_if(F.col("_d") == "l").alias("new_locations"),
        )
    )
    return jobs_part.join(dims, "batch", "left").select(
        "batch",
        "new_jobs",
        "updated_jobs",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("new_companies", "new_skills", "new_locations")],
    )
