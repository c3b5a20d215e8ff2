"""Round trips through the file sources and sinks, on small rows built here."""

import json
import os
import tempfile

from hirelens import schemas
from hirelens.plans import clean, warehouse
from hirelens.sources import files

# A posting made up for the test.
REC = {
    "job_url": "https://board.example/companies/a/jobs/x-1",
    "job_title": "Data, \"Senior\" Analyst",
    "company": "Acme, Inc.",
    "company_url": "",
    "city": None,
    "country": "Poland; Spain",
    "salary_min": "50000",
    "salary_max": None,
    "salary_currency": "EUR",
    "salary_period": "YEAR",
    "employment_type": "FULL_TIME",
    "work_setup": "Remote",
    "experience_level": "Mid Level",
    "required_skills": ["SQL", "Python"],
    "job_description": "line one\nline two, with comma",
    "posting_date": "2026-04-30",
    "valid_through": None,
    "scraped_at": "2026-05-01T10:00:00+00:00",
}


def test_json_array_batches_keep_file_and_position(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = dict(REC, job_url=REC["job_url"].replace("x-1", "x-2"))
    with open(os.path.join(d, "jobs_20260501_100000.json"), "w") as f:
        json.dump([REC, second], f)
    with open(os.path.join(d, "jobs_20260502_100000.json"), "w") as f:
        json.dump([dict(REC, job_title="changed")], f)
    raw = files.read_raw_json_arrays(spark, d)
    got = sorted((r.batch, r.position, r.job_url, r.job_title) for r in raw.collect())
    assert got == [
        ("jobs_20260501_100000", 0, REC["job_url"], REC["job_title"]),
        ("jobs_20260501_100000", 1, second["job_url"], REC["job_title"]),
        ("jobs_20260502_100000", 0, REC["job_url"], "changed"),
    ]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files.write_raw_batches(raw, f"{out}/raw")
    back = files.read_raw_batches(spark, f"{out}/raw")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))
    assert back.schema.fieldNames() == schemas.RAW_POSTINGS.fieldNames()


def test_cleaned_csv_round_trip(spark):
    raw = spark.createDataFrame([dict(REC, batch="b1", position=0)], schemas.RAW_POSTINGS)
    fx = spark.createDataFrame([("EUR", 0.8)], "currency string, units_per_usd double")
    c = clean.clean_postings(raw, fx)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files.write_cleaned(c, clean.posting_countries_long(c), clean.posting_skills_long(c), out)
    row, want = files.read_cleaned_records(spark, out).first(), c.first()
    for name in [name for name in c.columns if name != "company_url"]:
        assert row[name] == want[name], name
    assert row.company_url is None  # '' is an empty field


# Two postings made up for the test, as a spreadsheet program saves them: other column order, a
# byte-order mark, words that some readers take for null, and quotes, commas and line breaks inside fields.
JOBS_CSV = (
    "\ufeffcompany_clean,job_url,job_title_clean,job_description,salary_avg_usd_annual,posting_date,scraped_at,extra\n"
    'NA,u1,"Analyst, ""Data""","one\r\ntwo\n  three ",61000.5,2026-04-30,2026-05-01 10:00:00.123456+02:00,x\n'
    "null,u2,Engineer,,,not a date,,\n"
)


def write_csv(folder, jobs, countries, skills):
    for name, text in (("jobs_clean", jobs), ("job_countries", countries), ("job_skills", skills)):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_loading_changed_csv_files_keeps_known_ids(spark):
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    write_csv(folder, JOBS_CSV, "\ufeffjob_url,country\r\nu1,Spain\r\nu1,\r\nu1,Chile\r\n", "\ufeffjob_url,skill\r\nu2,SQL\r\nu1,R\r\nu1,SQL\r\n")
    wh = warehouse.load_cleaned_csv(spark, folder, root)
    one, two = wh.jobs.orderBy("job_id").collect()
    assert (one.job_id, one.job_url, one.job_title, one.job_description) == (1, "u1", 'Analyst, "Data"', "one\r\ntwo\n  three ")
    assert (one.salary_avg_usd_annual, str(one.posting_date)) == (61000.5, "2026-04-30")
    assert (one.scraped_at.second, one.scraped_at.microsecond) == (0, 123456)
    assert (two.job_id, two.job_description, two.posting_date, two.scraped_at, two.salary_avg_usd_annual) == (2, "", None, None, None)
    assert [r.company_name for r in wh.companies.orderBy("company_id").collect()] == ["NA", "null"]
    assert [r.skill_name for r in wh.skills.orderBy("skill_id").collect()] == ["R", "SQL"]
    assert [r.country_name for r in wh.locations.orderBy("location_id").collect()] == ["Spain", "Chile"]
    assert warehouse.load_cleaned_csv(spark, folder, root).parts == wh.parts  # nothing changed

    # u1 is gone from the files, u2 has new values, and u3 is new and comes first.
    jobs = "job_url,job_title_clean,company_clean\nu3,Tester,Acme\nu2,Chief Engineer,NA\n"
    write_csv(folder, jobs, "job_url,country\nu2,Peru\n", "job_url,skill\nu3,SQL\nu2,Go\n")
    wh = warehouse.load_cleaned_csv(spark, folder, root)
    assert [(r.job_id, r.job_url, r.job_title, r.company_id) for r in wh.jobs.orderBy("job_id").collect()] == [
        (1, "u1", 'Analyst, "Data"', 1), (2, "u2", "Chief Engineer", 1), (3, "u3", "Tester", 3)]
    named = wh.job_skills.join(wh.skills, "skill_id")
    assert sorted((r.job_id, r.skill_name) for r in named.collect()) == [(1, "R"), (1, "SQL"), (2, "Go"), (3, "SQL")]
    named = wh.job_locations.join(wh.locations, "location_id")
    assert sorted((r.job_id, r.country_name) for r in named.collect()) == [(1, "Chile"), (1, "Spain"), (2, "Peru")]
