"""Report measures under saved filter selections ("slicer sets").

A selection holds lists of countries, companies, skills, levels and work setups and
an inclusive date range. A job passes when every non-empty list holds it (any of
its skills, any of its countries or its primary country) and its posting date lies
in the range; a bound excludes undated jobs, and a reversed range passes nothing.

Filtering never pairs a selection with every job. Each selection is reduced to one
*driving* field, the first non-empty among companies, skills, countries, levels and
setups, or else the posting months its date range covers (a fixed key for undated
jobs when it has no range). Jobs expose one key row per value of those fields, and
selections meet jobs through an equi-join on (field, value); the join is small on
the selection side, so adaptive execution broadcasts it after checking its size.
The full predicate is applied in that join. Measures aggregate per
selection and keep selections that pass nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import year_month
from hirelens.operators.quantiles import exact_quantiles
from hirelens.plans.dashboard import SALARY, job_skill_lists
from hirelens.plans.views import jobs_enriched
from hirelens.plans.warehouse import Warehouse

_NO_DATE = "~undated"
LIST_FIELDS = ["countries", "companies", "skills", "experience_levels", "work_setups"]


def _nonempty(c: str) -> Column:
    return F.when(F.size(F.col(c)) > 0, F.col(c))


def normalise_slicers(slicers: DataFrame) -> DataFrame:
    """Slicer sets with empty lists turned into nulls (no filter)."""
    return slicers.select(
        "slicer_id",
        *[_nonempty(c).alias(c) for c in LIST_FIELDS],
        "date_from",
        "date_to",
        F.coalesce(F.col("primary_country_only"), F.lit(False)).alias("primary_country_only"),
    )


def job_facts(wh: Warehouse) -> DataFrame:
    """One row per job with the attributes every selection can test."""
    countries = (
        wh.job_locations.join(wh.locations, "location_id")
        .groupBy("job_id")
        .agg(F.collect_list("country_name").alias("countries"))
    )
    return (
        jobs_enriched(wh)
        .join(wh.jobs.select("job_id", "company_id"), "job_id")
        .join(job_skill_lists(wh), "job_id", "left")
        .join(countries, "job_id", "left")
        .select(
            "job_id",
            "company_id",
            "company_name",
            "primary_country",
            "experience_level",
            "work_setup",
            "employment_type",
            "posting_date",
            "salary_min_usd_annual",
            "salary_max_usd_annual",
            SALARY,
            F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
            F.coalesce(F.col("countries"), F.array().cast("array<string>")).alias("countries"),
        )
    )


def _job_keys() -> Column:
    """Every (kind, value) that a selection can find a job by, as an array."""
    month = F.coalesce(year_month(F.col("posting_date")), F.lit(_NO_DATE))
    key = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    single = F.array(
        key("company", F.col("company_name")),
        key("primary", F.col("primary_country")),
        key("level", F.col("experience_level")),
        key("setup", F.col("work_setup")),
        key("month", month),
    )
    skills = F.transform("skills", lambda v: key("skill", v))
    countries = F.transform("countries", lambda v: key("country", v))
    return F.array_distinct(F.concat(single, skills, countries))


def _driving_keys(sl: DataFrame, facts: DataFrame) -> DataFrame:
    """(slicer_id, kind, value): the equi-join keys that every passing job must carry."""
    bounds = facts.agg(F.min("posting_date").alias("lo"), F.max("posting_date").alias("hi"))
    lo = F.trunc(bounds.select("lo").scalar(), "MM")
    hi = F.trunc(bounds.select("hi").scalar(), "MM")
    start = F.coalesce(F.greatest(F.trunc("date_from", "MM"), lo), lo)
    stop = F.coalesce(F.least(F.trunc("date_to", "MM"), hi), hi)
    # Month bounds are resolved first: subqueries may not sit inside the array lambda below.
    sl = sl.withColumn("_start", start).withColumn("_stop", stop)
    months = F.when(
        F.col("_start").isNotNull() & F.col("_stop").isNotNull() & (F.col("_start") <= F.col("_stop")),
        F.transform(
            F.sequence(F.col("_start"), F.col("_stop"), F.expr("INTERVAL 1 MONTH")),
            lambda d: F.date_format(d, "yyyy-MM"),
        ),
    ).otherwise(F.array().cast("array<string>"))
    undated = F.when(F.col("date_from").isNull() & F.col("date_to").isNull(), F.array(F.lit(_NO_DATE))).otherwise(
        F.array().cast("array<string>")
    )
    choice = (
        F.when(F.col("companies").isNotNull(), F.struct(F.lit("company").alias("kind"), F.col("companies").alias("vals")))
        .when(F.col("skills").isNotNull(), F.struct(F.lit("skill").alias("kind"), F.col("skills").alias("vals")))
        .when(
            F.col("countries").isNotNull(),
            F.struct(
                F.when(F.col("primary_country_only"), F.lit("primary")).otherwise(F.lit("country")).alias("kind"),
                F.col("countries").alias("vals"),
            ),
        )
        .when(
            F.col("experience_levels").isNotNull(),
            F.struct(F.lit("level").alias("kind"), F.col("experience_levels").alias("vals")),
        )
        .when(F.col("work_setups").isNotNull(), F.struct(F.lit("setup").alias("kind"), F.col("work_setups").alias("vals")))
        .otherwise(F.struct(F.lit("month").alias("kind"), F.concat(months, undated).alias("vals")))
    )
    return (
        sl.select("slicer_id", choice.alias("c"))
        .select("slicer_id", F.col("c.kind").alias("kind"), F.col("c.vals").alias("vals"), F.explode_outer(F.col("c.vals")).alias("value"))
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def _contains(arr: str, value: Column) -> Column:
    return F.coalesce(F.array_contains(F.col(arr), value), F.lit(False))


def _overlaps(arr: str, values: Column) -> Column:
    return F.coalesce(F.arrays_overlap(F.col(arr), values), F.lit(False))


def passes(ignore_skills: bool = False) -> Column:
    """The full selection predicate over a (selection, job facts) row."""
    country_ok = F.when(F.col("primary_country_only"), _contains("countries_f", F.col("primary_country"))).otherwise(
        _overlaps("countries_f", F.col("countries"))
    )
    conds = [
        F.col("companies").isNull() | _contains("companies", F.col("company_name")),
        F.col("countries_f").isNull() | country_ok,
        F.col("experience_levels").isNull() | _contains("experience_levels", F.col("experience_level")),
        F.col("work_setups").isNull() | _contains("work_setups", F.col("work_setup")),
        F.col("date_from").isNull() | F.coalesce(F.col("posting_date") >= F.col("date_from"), F.lit(False)),
        F.col("date_to").isNull() | F.coalesce(F.col("posting_date") <= F.col("date_to"), F.lit(False)),
    ]
    if not ignore_skills:
        conds.append(F.col("skills_f").isNull() | _overlaps("skills_f", F.col("skills")))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def passing_jobs(facts: DataFrame, slicers: DataFrame, ignore_skills: bool = False) -> DataFrame:
    """``slicer_id`` and the job's facts for every selection and each job passing it, each pair once.

    Jobs carry their facts into the join with the selections' keys, so the whole
    predicate is applied there and only passing pairs go on. A job that meets a selection
    through several skills or countries is kept at the first of them that the selection lists.
    """
    sl = normalise_slicers(slicers)
    if ignore_skills:
        sl = sl.withColumn("skills", F.lit(None).cast("array<string>"))
    attrs = sl.withColumnRenamed("countries", "countries_f").withColumnRenamed("skills", "skills_f")
    wanted = _driving_keys(sl, facts).join(attrs, "slicer_id")
    several = F.when(F.col("kind") == "skill", F.col("skills")).when(F.col("kind") == "country", F.col("countries"))
    first = several.isNull() | (F.col("value") == F.get(F.array_intersect("vals", several), F.lit(0)))
    keyed = facts.withColumn("_k", F.explode(_job_keys())).withColumns({"kind": F.col("_k.kind"), "value": F.col("_k.value")})
    return keyed.join(wanted, ["kind", "value"]).filter(passes(ignore_skills) & first).select("slicer_id", *facts.columns)


def filtered_jobs(wh: Warehouse, slicers: DataFrame, ignore_skills: bool = False, facts: DataFrame | None = None) -> DataFrame:
    """(slicer_id, job_id) for every selection and each job passing it, each pair once."""
    facts = facts if facts is not None else job_facts(wh)
    return passing_jobs(facts, slicers, ignore_skills).select("slicer_id", "job_id")


def _with_all_slicers(slicers: DataFrame, per: DataFrame, fill: dict) -> DataFrame:
    out = slicers.select("slicer_id").join(per, "slicer_id", "left")
    for col, value in fill.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def volume_measures(wh: Warehouse, slicers: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    facts = facts if facts is not None else job_facts(wh)
    per = (
        passing_jobs(facts, slicers)
        .groupBy("slicer_id")
        .agg(F.count(F.lit(1)).alias("total_jobs"), F.count_distinct("company_id").alias("total_companies"))
    )
    return _with_all_slicers(slicers, per, {"total_jobs": 0, "total_companies": 0})


def salary_measures(wh: Warehouse, slicers: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    facts = facts if facts is not None else job_facts(wh)
    passing = passing_jobs(facts, slicers)
    per = passing.groupBy("slicer_id").agg(
        F.count(SALARY).alias("jobs_with_salary"),
        F.try_divide(F.count(SALARY), F.count(F.lit(1))).alias("salary_coverage"),
        F.avg(SALARY).alias("avg_salary"),
        F.min("salary_min_usd_annual").alias("min_salary"),
        F.max("salary_max_usd_annual").alias("max_salary"),
    )
    med = exact_quantiles(passing, ["slicer_id"], SALARY, [0.5]).select("slicer_id", F.col("q0").alias("median_salary"))
    out = _with_all_slicers(slicers, per.join(med, "slicer_id", "left"), {"jobs_with_salary": 0})
    return out.select("slicer_id", "jobs_with_salary", "salary_coverage", "avg_salary", "median_salary", "min_salary", "max_salary")


def work_mix_measures(wh: Warehouse, slicers: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    facts = facts if facts is not None else job_facts(wh)
    passing = passing_jobs(facts, slicers)
    n = F.count(F.lit(1))
    per = passing.groupBy("slicer_id").agg(
        F.count_if(F.col("work_setup") == "Remote").alias("remote_jobs"),
        F.try_divide(F.count_if(F.col("work_setup") == "Remote"), n).alias("pct_remote"),
        F.count_if(F.col("work_setup") == "Hybrid").alias("hybrid_jobs"),
        F.try_divide(F.count_if(F.col("employment_type") == "FULL_TIME"), n).alias("full_time_pct"),
    )
    out = _with_all_slicers(slicers, per, {"remote_jobs": 0, "hybrid_jobs": 0})
    return out.select("slicer_id", "remote_jobs", "pct_remote", "hybrid_jobs", "full_time_pct")


def coverage_measures(wh: Warehouse, slicers: DataFrame) -> DataFrame:
    """Countries covered and skills tracked, counted on the dimensions."""
    sl = normalise_slicers(slicers)

    def covered(list_col: str, dim: DataFrame, name: str, out: str) -> DataFrame:
        listed = (
            sl.filter(F.col(list_col).isNotNull())
            .select("slicer_id", F.explode(list_col).alias(name))
            .join(dim.select(name), name)
            .groupBy("slicer_id")
            .agg(F.count_distinct(name).alias(out))
        )
        every = dim.select(F.count_distinct(name)).scalar()
        return sl.select("slicer_id", F.col(list_col).isNull().alias("_all")).join(listed, "slicer_id", "left").select(
            "slicer_id", F.when(F.col("_all"), every).otherwise(F.coalesce(F.col(out), F.lit(0))).alias(out)
        )

    c = covered("countries", wh.locations, "country_name", "countries_covered")
    s = covered("skills", wh.skills, "skill_name", "skills_tracked")
    return c.join(s, "slicer_id")


def _skill_rows(wh: Warehouse, passing: DataFrame) -> DataFrame:
    return passing.join(wh.job_skills, "job_id").join(wh.skills, "skill_id")


def skill_share(wh: Warehouse, slicers: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per selection and shown skill: its rows among fully passing jobs over the base job count.

    Every shown skill that any job has is listed, with 0 where no passing job has it; the
    share is null where no job passes the other filters.
    """
    facts = facts if facts is not None else job_facts(wh)
    used = wh.skills.join(wh.job_skills.select("skill_id").distinct(), "skill_id", "left_semi").select("skill_name")
    every = used.agg(F.collect_list("skill_name")).scalar()  # as many as the vocabulary has terms
    shown = (
        normalise_slicers(slicers)
        .withColumn("_every", every)
        .select("slicer_id", F.explode(F.array_distinct(F.coalesce("skills", "_every"))).alias("skill_name"))
        .join(used, "skill_name")
    )
    base = passing_jobs(facts, slicers, ignore_skills=True).groupBy("slicer_id").agg(F.count(F.lit(1)).alias("_base"))
    rows = _skill_rows(wh, filtered_jobs(wh, slicers, facts=facts)).groupBy("slicer_id", "skill_name").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce("_n", F.lit(0))
    return (
        shown.join(rows, ["slicer_id", "skill_name"], "left")
        .join(base, "slicer_id", "left")
        .select("slicer_id", "skill_name", n.alias("skill_postings"), F.try_divide(n, F.col("_base")).alias("share"))
    )


def skill_kpis(wh: Warehouse, slicers: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    facts = facts if facts is not None else job_facts(wh)
    passing = filtered_jobs(wh, slicers, facts=facts)
    n_jobs = passing.groupBy("slicer_id").agg(F.count(F.lit(1)).alias("_jobs"))
    per_skill = _skill_rows(wh, passing).groupBy("slicer_id", "skill_name").agg(F.count(F.lit(1)).alias("_n"))
    per = per_skill.groupBy("slicer_id").agg(
        F.sum("_n").alias("_rows"), F.min(F.struct((-F.col("_n")).alias("k"), F.col("skill_name").alias("v")))["v"].alias("top_skill")
    )
    out = slicers.select("slicer_id").join(n_jobs, "slicer_id", "left").join(per, "slicer_id", "left")
    return out.select(
        "slicer_id",
        F.try_divide(F.coalesce(F.col("_rows"), F.lit(0)).cast("double"), F.col("_jobs")).alias("avg_skills_per_posting"),
        "top_skill",
    )


def restrict(wh: Warehouse, slicers: DataFrame, slicer_id: int, facts: DataFrame | None = None) -> Warehouse:
    """The warehouse narrowed to the jobs passing one saved selection.

    Jobs and both bridges are semi-joined with the passing job ids, so every report
    function can run under the selection without duplicating a job; dimensions stay
    whole, as report slicers narrow facts, not dimension members.
    """
    passing = filtered_jobs(wh, slicers.filter(F.col("slicer_id") == F.lit(slicer_id)), facts=facts).select("job_id")
    return Warehouse(
        jobs=wh.jobs.join(passing, "job_id", "left_semi"),
        companies=wh.companies,
        skills=wh.skills,
        locations=wh.locations,
        job_skills=wh.job_skills.join(passing, "job_id", "left_semi"),
        job_locations=wh.job_locations.join(passing, "job_id", "left_semi"),
        rejects=wh.rejects,
        clean=wh.clean,
    )
