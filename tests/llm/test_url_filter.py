import math
import random
import re

from pyspark.sql import functions as F

from hirelens.llm import url_filter
from hirelens.llm.url_filter import Rule

RULES = (Rule("allow", "good.example"), Rule("block", "bad.example"), Rule("allow", "bad.example", "/ok"), Rule("block", "www.good.example", "/x/"))


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x")).withColumn("known", F.lit(1))


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "https://WWW.Good.Example/x/1?q=/ok#a", "http://good.example?x=1/2", "x://bad.example/ok/a#b/c",
            "ftp://a.bad.example/OK", "http://notbad.example/", "http://É.GOOD.example/é\nz", "a://b://good.example/ok", "http://good.example/x/"]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages(spark, urls), RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.name), default=None)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, best and best.name), url
        assert best is None or got[i]["verdict"] == best.verdict


def test_models_tell_unseen_hosts_apart(spark):
    """Hosts that no rule names are judged by the spelling of hosts that rules decide."""
    draw = random.Random(2)
    name = lambda letters: "".join(draw.choices(letters, k=8))
    urls = [f"https://{name('aeioulmnr')}.good.example/{i}" for i in range(600)] + [f"https://{name('qxzkvjw')}.bad.example/{i}" for i in range(600)]
    new = [f"https://{name('aeioulmnr')}.example/{i}" for i in range(50)] + [f"https://{name('qxzkvjw')}.example/{i}" for i in range(50)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages(spark, urls + new), RULES).collect()}
    verdicts = [got[len(urls) + i] for i in range(100)]
    assert verdicts[:50].count("allow") >= 45 and verdicts[50:].count("block") >= 45


def test_probabilities_sum_to_one(spark):
    """For a context, the smoothed probabilities of all characters make a distribution."""
    urls = spark.createDataFrame([("^^^abcab", True), ("^^^abd", True), ("^^^xyz", False)], "folded string, good boolean")
    grams = url_filter._grams(urls)
    counts = grams.groupBy("gram").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    letters = [c for c in "abcdefghijklmnopqrstuvwxyz0-./:?=&_#%~^"]
    assert len(letters) == url_filter.ALPHABET
    wanted = spark.createDataFrame([(p + c,) for p in ("^ab", "zab", "qqq") for c in letters], "gram string")
    model = url_filter.probabilities(counts, wanted).withColumn("context", F.substring("gram", 1, 3))
    for r in model.groupBy("context").agg(F.sum("p_good").alias("good"), F.sum("p_bad").alias("bad")).collect():
        assert abs(r["good"] - 1) < 1e-9 and abs(r["bad"] - 1) < 1e-9


def test_without_examples_all_is_allowed(spark):
    urls = pages(spark, ["http://a.example/", "http://b.example/", "http://b.example/"])
    assert {r["verdict"] for r in url_filter.judge_urls(urls, ()).collect()} == {"allow"}
    assert url_filter.judge_urls(pages(spark, []), RULES).count() == 0


def test_allowed_losses_equal_the_plain_binomial_sum():
    chance = lambda k, n, rate: sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    for n in (0, 1, 30, 58, 59, 120, 500):
        for rate in (0.05, 0.2):
            want = max((k for k in range(int(n * rate) + 1) if chance(k, n, rate) <= 0.05), default=-1)
            assert url_filter.allowed_losses(n, rate, 0.05) == want, (n, rate)
    assert 49_000 < url_filter.allowed_losses(1_000_000, 0.05, 0.05) < 50_000


def test_with_few_examples_the_models_block_nothing(spark):
    """Forty accepted URLs leave some eight to calibrate on, too few to show any cutoff safe."""
    urls = [f"https://aeiou{i}.good.example/" for i in range(40)] + [f"https://qxzkv{i}.bad.example/" for i in range(40)]
    new = [f"https://qxzkv{i}.example/" for i in range(20)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages(spark, urls + new), RULES).collect()}
    assert {got[80 + i] for i in range(20)} == {"allow"}
