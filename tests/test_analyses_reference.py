"""Analyses whose results have no SQL statement, against brute force or their error bounds."""

import statistics

from hirelens import jobs
from hirelens.plans import measures
from hirelens.plans.warehouse import open_warehouse
from hirelens.sources import tables


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_repost_pairs_and_clusters(spark, sf001):
    rows = [
        r
        for r in jobs.jobs_enriched(spark, sf001).collect()
        if r.salary_avg_usd_annual is not None and r.company_name is not None
    ]
    blocks = {}
    for r in rows:
        blocks.setdefault((r.job_title.lower(), r.salary_min_usd_annual, r.salary_max_usd_annual), []).append(r)
    want = {}
    for members in blocks.values():
        for a in members:
            for b in members:
                if a.job_id < b.job_id:
                    d = _lev(a.company_name.lower(), b.company_name.lower())
                    if d <= 2:
                        want[(a.job_id, b.job_id)] = d
    got = {(r.job_id_a, r.job_id_b): r.distance for r in jobs.repost_candidates(spark, sf001).collect()}
    assert got == want

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want_c = {n: (min(m), len(m)) for m in comps.values() for n in m}
    got_c = {r.job_id: (r.cluster_id, r.cluster_size) for r in jobs.repost_clusters(spark, sf001).collect()}
    assert got_c == want_c

    per = {}
    for r in jobs.jobs_enriched(spark, sf001).collect():
        if r.company_name is not None:
            n, k = per.get(r.company_name, (0, 0))
            per[r.company_name] = (n + 1, k + (r.job_id in want_c))
    got_rate = {r.company_name: (r.postings, r.reposted, r.repost_share) for r in jobs.repost_rate_by_company(spark, sf001).collect()}
    assert got_rate == {c: (n, k, k / n) for c, (n, k) in per.items()}


def test_approximate_queries_meet_their_bounds(spark, sf001):
    wh = open_warehouse(spark, sf001)
    sal = {}
    for r in wh.jobs.collect():
        if r.salary_avg_usd_annual is not None:
            sal.setdefault(r.experience_level, []).append(r.salary_avg_usd_annual)
    for r in jobs.approx_salary_quantiles(spark, sf001).collect():
        vals = sal[r.experience_level]
        n = len(vals)
        assert r.n == n and r.value in vals
        assert sum(v < r.value for v in vals) <= (r.p + 0.01) * n
        assert sum(v <= r.value for v in vals) >= (r.p - 0.01) * n
    names = {c.company_id: c.company_name for c in wh.companies.collect()}
    company = {j.job_id: names.get(j.company_id) for j in wh.jobs.collect()}
    locs = {loc.location_id: loc.country_name for loc in wh.locations.collect()}
    per = {}
    for b in wh.job_locations.collect():
        per.setdefault(locs[b.location_id], []).append(company[b.job_id])
    got = {r.country_name: r for r in jobs.approx_distinct_companies(spark, sf001).collect()}
    assert set(got) == set(per)
    for country, comps in per.items():
        exact = len({c for c in comps if c is not None})
        assert got[country].postings == len(comps)
        assert abs(got[country].approx_companies - exact) <= 0.05 * exact


def test_salary_work_mix_coverage_and_share(spark, sf001):
    wh = open_warehouse(spark, sf001)
    facts = {r.job_id: r for r in measures.job_facts(wh).collect()}
    slicers = tables.slicer_sets(spark, sf001).collect()
    passing = {}
    for p in measures.filtered_jobs(wh, tables.slicer_sets(spark, sf001)).collect():
        passing.setdefault(p.slicer_id, []).append(facts[p.job_id])
    base = {}
    for p in measures.filtered_jobs(wh, tables.slicer_sets(spark, sf001), ignore_skills=True).collect():
        base.setdefault(p.slicer_id, []).append(facts[p.job_id])
    salary = {r.slicer_id: r for r in jobs.salary_measures(spark, sf001).collect()}
    mix = {r.slicer_id: r for r in jobs.work_mix_measures(spark, sf001).collect()}
    cover = {r.slicer_id: r for r in jobs.coverage_measures(spark, sf001).collect()}
    share = {(r.slicer_id, r.skill_name): r for r in jobs.skill_share(spark, sf001).collect()}
    all_countries = {r.country_name for r in wh.locations.collect()}
    all_skills = {r.skill_name for r in wh.skills.collect()}
    n_share = 0
    for s in slicers:
        js = passing.get(s.slicer_id, [])
        vals = [j.salary_avg_usd_annual for j in js if j.salary_avg_usd_annual is not None]
        row = salary[s.slicer_id]
        assert row.jobs_with_salary == len(vals)
        if vals:
            assert abs(row.median_salary - statistics.median(vals)) < 1e-6
        else:
            assert row.median_salary is None
        assert row.min_salary == min((j.salary_min_usd_annual for j in js if j.salary_min_usd_annual is not None), default=None)
        m = mix[s.slicer_id]
        assert m.remote_jobs == sum(j.work_setup == "Remote" for j in js)
        assert m.full_time_pct == (sum(j.employment_type == "FULL_TIME" for j in js) / len(js) if js else None)
        c = cover[s.slicer_id]
        assert c.countries_covered == (len(set(s.countries) & all_countries) if s.countries else len(all_countries))
        assert c.skills_tracked == (len(set(s.skills) & all_skills) if s.skills else len(all_skills))
        shown = set(s.skills) if s.skills else all_skills
        counts = dict.fromkeys(shown & {sk for j in facts.values() for sk in j.skills}, 0)
        for j in js:
            for sk in j.skills:
                if sk in shown:
                    counts[sk] += 1
        nb = len(base.get(s.slicer_id, []))
        for sk, k in counts.items():
            r = share[(s.slicer_id, sk)]
            assert r.skill_postings == k and (r.share is None if nb == 0 else abs(r.share - k / nb) < 1e-12)
            n_share += 1
    assert n_share == len(share)
