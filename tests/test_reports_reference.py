"""History, pay models and reports for decision makers against plain Python over collected rows."""

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelens import jobs
from hirelens.plans import clean, measures
from hirelens.plans.warehouse import open_warehouse
from hirelens.sources import tables

SALARY = "salary_avg_usd_annual"


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return open_warehouse(spark, sf001)


@pytest.fixture(scope="module")
def facts(wh):
    return {r.job_id: r for r in measures.job_facts(wh).collect()}


def test_posting_history(spark, sf001, wh):
    raw, fx = tables.raw_postings(spark, sf001), tables.fx_rates(spark, sf001)
    tracked = ["job_title_clean", "company_clean", "salary_min_usd_annual", "salary_max_usd_annual"]
    records = defaultdict(dict)
    for r in clean.normalise(raw, fx).select("job_url", "batch", "position", *tracked).collect():
        records[r.job_url][r.batch, r.position] = tuple(r[c] for c in tracked)
    want = set()
    for url, rows in records.items():
        runs = []
        for (batch, _), values in sorted(rows.items()):
            if not runs or runs[-1][0] != values:
                runs.append([values, batch, batch, 0])
            runs[-1][2], runs[-1][3] = batch, runs[-1][3] + 1
        want |= {(url, i + 1, *v, a, b, n, i + 1 == len(runs)) for i, (v, a, b, n) in enumerate(runs)}
    got = jobs.posting_history(spark, sf001).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_salary_by_country_level(spark, sf001, facts):
    groups = defaultdict(list)
    for j in facts.values():
        for c in set(j.countries):
            groups[c, j.experience_level].append(j[SALARY])
    got = {(r.country_name, r.experience_level): r for r in jobs.salary_by_country_level(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        known, r = [v for v in values if v is not None], got[key]
        assert (r.postings, r.n_salaried) == (len(values), len(known))
        assert (r.median_salary is None) == (not known) and (not known or np.isclose(r.median_salary, statistics.median(known)))
        assert not known or np.isclose(r.avg_salary, statistics.mean(known))


def test_adjusted_skill_premium(spark, sf001, facts):
    """The amounts solve the ridge problem written out over single jobs."""
    sample = [j for j in facts.values() if j[SALARY] is not None and 15000 <= j[SALARY] <= 300000]
    names = sorted({("s", s) for j in sample for s in j.skills} | {("l", j.experience_level) for j in sample})
    x = np.array([[1.0] + [float(n == ("l", j.experience_level) or n[0] == "s" and n[1] in j.skills) for n in names] for j in sample])
    y = np.array([j[SALARY] for j in sample])
    free = np.diag([0.0] + [1.0] * len(names))
    solved = np.linalg.lstsq(np.vstack([x, free]), np.concatenate([y, np.zeros(len(free))]), rcond=None)[0]
    want = {name: a for (kind, name), a in zip(names, solved[1:]) if kind == "s"}
    counts = Counter(s for j in sample for s in j.skills)
    got = {r.skill_name: r for r in jobs.adjusted_skill_premium(spark, sf001).collect()}
    assert set(got) == set(want)
    for name, r in got.items():
        assert r.n_salaried == counts[name] and np.isclose(r.premium_usd, want[name], rtol=1e-6, atol=1e-3)


def test_salary_estimates_are_about_as_good_as_the_median_of_the_level(spark, sf001, facts):
    got = jobs.salary_estimates(spark, sf001).collect()
    assert {r.job_id for r in got} == set(facts) and all(r.estimate > 0 for r in got)
    salaried = [(r, facts[r.job_id].experience_level) for r in got if r.salary is not None]
    guesses = []
    for r, level in salaried:
        others = [o.salary for o, other in salaried if other == level and o.job_id != r.job_id]
        guesses.append(statistics.median(others or [o.salary for o, _ in salaried if o.job_id != r.job_id]))
    error = np.mean([abs(r.estimate - r.salary) for r, _ in salaried])
    assert error < 1.1 * np.mean([abs(g - r.salary) for g, (r, _) in zip(guesses, salaried)])


def test_emerging_words(spark, sf001, wh):
    split = lambda text: {w.lower() for w in re.findall(r"(?:[^\W_]|[+#])+", text) if re.search(r"[^\W\d_]", w)}
    known = {w for r in tables.skill_terms(spark, sf001).collect() for w in split(r.term)}
    dated = [j for j in wh.jobs.collect() if j.posting_date is not None]
    start = max(j.posting_date for j in dated) - dt.timedelta(days=89)
    counts, totals = defaultdict(Counter), Counter()
    for j in dated:
        recent = j.posting_date >= start
        totals[recent] += 1
        for w in split(f"{j.job_title} {j.job_description}") - known:
            counts[w][recent] += 1
    got = jobs.emerging_words(spark, sf001).collect()
    assert {r.word: (r.recent_jobs, r.earlier_jobs) for r in got} == {w: (c[True], c[False]) for w, c in counts.items()}
    assert all(np.isclose(r.growth, r.recent_jobs / totals[True] - r.earlier_jobs / totals[False]) for r in got)
    assert [r.word for r in got] == [r.word for r in sorted(got, key=lambda r: (-r.growth, r.word))]


def test_deduplicated_jobs(spark, sf001, wh, facts):
    cluster = {r.job_id: r.cluster_id for r in jobs.repost_clusters(spark, sf001).collect()}
    sizes, side = Counter(cluster.values()), {r.job_id: r.side for r in jobs.salary_outliers(spark, sf001).collect()}
    got = {r.job_id: r for r in jobs.deduplicated_jobs(spark, sf001).collect()}
    assert set(got) == {j for j in facts if cluster.get(j, j) == j}
    for j, r in got.items():
        assert r.reposts == (sizes[j] - 1 if j in cluster else 0) and r.salary_check == side.get(j)
        assert r[SALARY] == (None if j in side else facts[j][SALARY])
    assert len(got) + sum(r.reposts for r in got.values()) == len(facts)


def test_executive_dashboard(spark, sf001, facts):
    groups = defaultdict(list)
    for j in facts.values():
        for c in {None, *j.countries}:
            for level in (None, j.experience_level):
                for setup in (None, j.work_setup):
                    groups[c, level, setup].append(j)
    got = {(r.country_name, r.experience_level, r.work_setup): r for r in jobs.executive_dashboard(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        r, known = got[key], [j[SALARY] for j in members if j[SALARY] is not None]
        skills = Counter(s for j in members for s in j.skills)
        assert r.jobs == len(members) and r.companies == len({j.company_id for j in members} - {None}) and r.n_salaried == len(known)
        assert (r.median_salary is None) == (not known) and (not known or np.isclose(r.median_salary, statistics.median(known)))
        assert np.isclose(r.remote_share, sum(j.work_setup == "Remote" for j in members) / len(members))
        assert r.top_skill == min(skills, key=lambda s: (-skills[s], s), default=None)
