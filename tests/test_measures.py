"""Saved-filter measures and dashboard search against plain Python over collected rows."""

from hirelens import jobs
from hirelens.plans import dashboard, measures
from hirelens.plans.warehouse import open_warehouse
from hirelens.sources import tables


def _facts(spark, sf001):
    wh = open_warehouse(spark, sf001)
    return wh, {r.job_id: r for r in measures.job_facts(wh).collect()}


def _passes(s, j, ignore_skills=False):
    def listed(v):
        return v if v else None

    if listed(s.companies) and j.company_name not in s.companies:
        return False
    if not ignore_skills and listed(s.skills) and not set(s.skills) & set(j.skills):
        return False
    if listed(s.countries):
        if s.primary_country_only:
            if j.primary_country not in s.countries:
                return False
        elif not set(s.countries) & set(j.countries):
            return False
    if listed(s.experience_levels) and j.experience_level not in s.experience_levels:
        return False
    if listed(s.work_setups) and j.work_setup not in s.work_setups:
        return False
    if s.date_from is not None and (j.posting_date is None or j.posting_date < s.date_from):
        return False
    if s.date_to is not None and (j.posting_date is None or j.posting_date > s.date_to):
        return False
    return True


def test_filtered_jobs_equal_brute_force(spark, sf001):
    wh, facts = _facts(spark, sf001)
    slicers = tables.slicer_sets(spark, sf001)
    got = {(r.slicer_id, r.job_id) for r in measures.filtered_jobs(wh, slicers).collect()}
    want = {(s.slicer_id, j.job_id) for s in slicers.collect() for j in facts.values() if _passes(s, j)}
    assert got == want


def test_volume_and_skill_kpis_equal_brute_force(spark, sf001):
    wh, facts = _facts(spark, sf001)
    slicers = tables.slicer_sets(spark, sf001).collect()
    vol = {r.slicer_id: (r.total_jobs, r.total_companies) for r in jobs.volume_measures(spark, sf001).collect()}
    kpis = {r.slicer_id: r for r in jobs.skill_kpis(spark, sf001).collect()}
    for s in slicers:
        passing = [j for j in facts.values() if _passes(s, j)]
        assert vol[s.slicer_id] == (len(passing), len({j.company_id for j in passing if j.company_id is not None}))
        counts = {}
        for j in passing:
            for sk in j.skills:
                counts[sk] = counts.get(sk, 0) + 1
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if counts else None
        assert kpis[s.slicer_id].top_skill == top
        if passing:
            assert abs(kpis[s.slicer_id].avg_skills_per_posting - sum(counts.values()) / len(passing)) < 1e-9
        else:
            assert kpis[s.slicer_id].avg_skills_per_posting is None


def test_reports_under_a_selection_use_only_passing_jobs(spark, sf001):
    from hirelens.plans import analyses

    wh, facts = _facts(spark, sf001)
    slicers = tables.slicer_sets(spark, sf001)
    for s in slicers.collect()[:6]:
        passing = [j for j in facts.values() if _passes(s, j)]
        narrowed = measures.restrict(wh, slicers, s.slicer_id)
        assert narrowed.jobs.count() == len(passing)
        want = {}
        for j in passing:
            for c in set(j.countries):
                want[c] = want.get(c, 0) + 1
        got = {r.country_name: r.postings for r in analyses.country_profile(narrowed).collect()}
        assert got == want
