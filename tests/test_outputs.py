"""What jobs write: warehouse checks, exports, views, and tables kept between sessions."""

import csv
import glob
import json
import os
import re
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hirelens import jobs
from hirelens.plans import dashboard, exports, views, warehouse
from hirelens.sources import store, tables


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return warehouse.open_warehouse(spark, sf001)


BROKEN = {
    "jobs": {"jobs.pk": "job_id", "jobs.job_url.unique": "job_url", "jobs.job_url.not_null": "job_url", "jobs.job_title.not_null": "job_title",
             "jobs.company_id.fk": "company_id", "jobs.primary_location_id.fk": "primary_location_id"},
    "companies": {"companies.pk": "company_id", "companies.name.unique": "company_name", "companies.name.not_null": "company_name"},
    "skills": {"skills.pk": "skill_id", "skills.name.unique": "skill_name", "skills.name.not_null": "skill_name"},
    "locations": {"locations.pk": "location_id", "locations.name.unique": "country_name", "locations.name.not_null": "country_name"},
    "job_skills": {"job_skills.pk": None, "job_skills.job_id.not_null": "job_id", "job_skills.skill_id.not_null": "skill_id",
                   "job_skills.job_id.fk": "job_id", "job_skills.skill_id.fk": "skill_id"},
    "job_locations": {"job_locations.pk": None, "job_locations.job_id.not_null": "job_id", "job_locations.location_id.not_null": "location_id",
                      "job_locations.job_id.fk": "job_id", "job_locations.location_id.fk": "location_id"},
}


@pytest.mark.parametrize("table", BROKEN)
def test_every_rule_finds_a_violation(wh, table):
    """One made-up row after another breaks each rule of the table; the loaded table breaks none."""
    df = wh.table(table)
    first = df.orderBy(df.columns[0]).limit(1)
    nobody = {c: F.lit(-5).cast(t) for c, t in df.dtypes}
    fresh = first.withColumns({c: nobody[c] for c, t in df.dtypes if t in ("bigint", "string")})
    for rule, column in BROKEN[table].items():
        if rule.endswith("not_null"):
            row = fresh.withColumn(column, F.lit(None).cast(dict(df.dtypes)[column]))
        elif rule.endswith(".fk"):
            row = fresh
        else:
            row = first
        broken = warehouse.check_constraints(replace(wh, **{table: df.unionByName(row)}))
        assert rule in {r["rule"] for r in broken.select("rule").distinct().collect()}, rule


def test_loaded_warehouse_is_valid(wh):
    assert warehouse.check_constraints(wh).count() == 0


def test_dashboard_files_are_json_documents(wh):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["name"]: r["records"] for r in exports.export_dashboard_data(wh, folder).collect()}
    assert len(counts) == 10 and counts["summary"] == 1 and counts["distributions"] == 3
    load = lambda path: json.load(open(path, encoding="utf-8"), parse_constant=pytest.fail)
    summary = load(f"{folder}/summary.json")
    assert summary["total_jobs"] == wh.jobs.count()
    levels = load(f"{folder}/distributions.json")["experience_level"]
    assert levels == {r["experience_level"]: r["postings"] for r in views.experience_distribution(wh).collect()}
    assert [next(iter(c.values())) for c in load(f"{folder}/companies.json")] == [r[0] for r in dashboard.company_stats(wh).collect()]
    for name in ("skills", "countries", "monthly_trend", "salary_by_experience", "skill_pairs"):
        assert len(load(f"{folder}/{name}.json")) == counts[name]
    parts = lambda name: [x for path in sorted(glob.glob(f"{folder}/{name}/part-*")) for x in load(path)]
    assert sorted(parts("salary_distribution")) == sorted(r["salary_usd"] for r in dashboard.salary_values(wh).collect())
    assert len(parts("jobs")) == counts["jobs"] == wh.jobs.count()
    assert {j["job_id"]: j["skills"] for j in parts("jobs")} == {r["job_id"]: r["skills"] for r in dashboard.jobs_with_skills(wh).collect()}


def test_star_schema_keeps_text(spark, wh):
    name = ' "Quoted", and  padded '
    odd = replace(wh, companies=wh.companies.withColumn("company_name", F.when(F.col("company_id") == 1, name).otherwise(F.col("company_name"))))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts = exports.export_star_schema(odd, folder)
    rows = []
    for path in glob.glob(f"{folder}/dim_companies/part-*"):
        with open(path, newline="", encoding="utf-8") as file:
            rows += list(csv.DictReader(file))
    assert {int(r["company_id"]): r["company_name"] for r in rows} == {r["company_id"]: r["company_name"] for r in odd.companies.collect()}
    assert len(os.listdir(folder)) == 7 and facts.count() == wh.jobs.count()


def test_report_views_can_be_queried(spark, sf001, wh):
    names = [r[0] for r in jobs.register_report_views(spark, sf001).collect()]
    assert len(names) == 11
    assert all(spark.table(n).columns for n in names)
    assert spark.sql("SELECT sum(postings) FROM v_monthly_trend").first()[0] == wh.jobs.filter("posting_date IS NOT NULL").count()


def test_retagging_matches_a_plain_search(spark, sf001, wh):
    terms = [r for r in tables.skill_terms(spark, sf001).orderBy("term_order").collect()]
    texts = {r["job_url"]: f"{r['job_title_clean'] or ''} {r['job_description']}".lower() for r in wh.clean.collect()}
    got = {}
    for r in jobs.retag_skills(spark, sf001).collect():
        got[r["job_url"]] = list(r[1]) if isinstance(r[1], (list, tuple)) else r[1]
    word = r"[^\W]"
    for url, found in list(got.items())[:300]:
        want = [t["term"] for t in terms if re.search(rf"(?<!{word}){re.escape(t['term'].lower())}(?!{word})", texts[url])]
        assert found == want, url


def test_later_sessions_find_the_same_tables(spark, sf001):
    """Spark gives every session another checkpoint folder below the one that was set."""
    before, folder = spark.sparkContext.getCheckpointDir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        spark.sparkContext.setCheckpointDir(folder)
        root = store.work_root(spark)
        seen = jobs.updated_seen_links(spark, sf001)
        files = sorted(seen.inputFiles())
        spark.sparkContext.setCheckpointDir(folder)
        assert store.work_root(spark) == root
        assert sorted(jobs.updated_seen_links(spark, sf001).inputFiles()) == files and seen.count() > 0
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(before.removeprefix("file:")))


def test_fingerprint_covers_every_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/t/part=1")
    path = f"{folder}/t/part=1/a"
    open(path, "w").write("one")
    old = store.input_fingerprint(spark, [f"{folder}/t"])
    open(path, "w").write("two")
    os.utime(path, (1, 1))
    assert store.input_fingerprint(spark, [f"{folder}/t"]) != old


def test_markers_are_complete_and_stay(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store.write_marker(spark, f"{folder}/m", "first")
    store.write_marker(spark, f"{folder}/m", "second")
    assert store.read_text(spark, f"{folder}/m") == "first" and [f for f in os.listdir(folder) if f[0] != "."] == ["m"]


def test_ledger_reads_each_committed_row_once(spark, monkeypatch):
    from hirelens.streaming import ledger as module

    monkeypatch.setattr(module, "SEGMENT", 3)
    ledger = module.Ledger(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert ledger.read("t", "n long").count() == 0
    for batch in range(8):
        spark.createDataFrame([(batch,)], "n long").write.parquet(ledger.part("t", batch))
        if batch < 7:  # the last attempt is not committed
            ledger.commit(batch, {})
            ledger.merge_segment(batch, {"t": "n long"})
        rows = ledger.read("t", "n long")
        assert sorted(r.n for r in rows.collect()) == list(range(min(batch, 6) + 1))
    assert sorted({f.split("/")[-2] for f in rows.inputFiles()}) == ["batch_id=000000000006", "segment=000000000000", "segment=000000000001"]
