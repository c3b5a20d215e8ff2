"""Estimated seniority: useful where titles tell, no worse than plain guesses where they don't."""

import random
from collections import Counter
from types import SimpleNamespace

from hirelens.plans.level_model import LEVELS, experience_estimates

COLUMNS = "job_id long, experience_level string, job_title string, salary_avg_usd_annual double"


def estimates(spark, rows):
    return {r.job_id: r.estimate for r in experience_estimates(SimpleNamespace(jobs=spark.createDataFrame(rows, COLUMNS))).collect()}


def best_plain_guess(rows):
    """Share of tagged jobs that the better of two guesses gets right: the commonest level, or that of the title's other jobs."""
    tagged = [r for r in rows if r[1] in LEVELS]
    common = Counter(r[1] for r in tagged).most_common(1)[0][0]
    by_title = {}
    for r in tagged:
        by_title.setdefault(r[2], Counter())[r[1]] += 1
    right = 0
    for r in tagged:
        top = (by_title[r[2]] - Counter([r[1]])).most_common(2)
        clear = top and (len(top) == 1 or top[0][1] > top[1][1])
        right += (top[0][0] if clear else common) == r[1]
    return max(right, sum(r[1] == common for r in tagged)) / len(tagged)


def test_estimates_match_plain_guesses_and_ignore_the_own_level(spark):
    draw = random.Random(4)
    levels = [*LEVELS, "Not Specified"]
    telling = [(i, levels[i % 150 % 5] if draw.random() < 0.9 else draw.choice(levels), f"t{i % 150}", None) for i in range(600)]
    silent = [(i, draw.choices(levels, (3, 5, 3, 1, 3))[0], f"t{draw.randrange(40)}", draw.choice([None, 5e4, 9e4])) for i in range(600)]
    for rows in (telling, silent):
        got = estimates(spark, rows)
        tagged = [r for r in rows if r[1] in LEVELS]
        assert len(got) == len(rows) and set(got.values()) <= set(LEVELS)
        assert sum(got[r[0]] == r[1] for r in tagged) / len(tagged) >= best_plain_guess(rows) - 0.03
    for level in ("Lead/Principal", None):
        assert estimates(spark, [(0, level, *telling[0][2:]), *telling[1:]])[0] == estimates(spark, telling)[0]


def test_without_other_levels_there_is_no_estimate(spark):
    assert estimates(spark, [(1, "Mid Level", "a", 5e4), (2, None, "a", None)]) == {1: None, 2: "Mid Level"}
    assert estimates(spark, []) == {}
