"""Allow or block URLs: host and path rules first, then character language models.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs,
give each character's probability after the longest context seen (Witten-Bell
interpolation down to a uniform distribution). A URL's score is the mean log ratio of the
two per character, and a cutoff decides that an exact binomial bound finds on labelled URLs
that the models have not seen. Characters are folded to a small alphabet, which bounds the number of contexts.
Everything is Spark SQL expressions, joins and aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.store import work_root

ORDER = 3
#: What a URL is folded to: lower-case letters, 0 for digits, these marks, and ~ for all else.
MARKS = "-./:?=&_#%"
ALPHABET = 26 + 1 + len(MARKS) + 2  # with ~ and the start sign ^


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host with A-Z lower-cased; both empty for null and for URLs without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (name, verdict); null if none does."""
    best = F.lit(None).cast("struct<name string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def _folded(url: Column) -> Column:
    kept = "".join("\\" + m for m in MARKS)
    digits = F.regexp_replace(F.lower(url), "[0-9]", "0")
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(digits, f"(?s)[^a-z0{kept}]", "~"))


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of each folded URL, with the characters before it."""
    places = F.sequence(F.lit(1), F.length("folded") - ORDER)
    size = ORDER + 1
    return urls.filter(F.length("folded") > ORDER).withColumn(
        "gram", F.explode(F.transform(places, lambda i: F.substring("folded", i, F.lit(size))))
    )


def probabilities(counts: DataFrame, grams: DataFrame) -> DataFrame:
    """(gram, p_good, p_bad): each gram's chance of its last character after the others, by either model.

    ``counts`` has the training URLs' grams with their numbers (``good``, ``bad``). Starting
    from a uniform distribution, each longer context that was seen corrects the shorter one's.
    """
    model = grams.select("gram", *[F.lit(1 / ALPHABET).alias(f"p_{c}") for c in ("good", "bad")])
    for length in range(1, ORDER + 2):
        tail = counts.groupBy(F.substring("gram", ORDER + 2 - length, length).alias("tail")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = tail.groupBy(F.expr("left(tail, length(tail) - 1)").alias("context")).agg(
            *[F.sum(c).alias(f"n_{c}") for c in ("good", "bad")], *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in ("good", "bad")]
        )
        model = model.withColumn("tail", F.substring("gram", ORDER + 2 - length, length)).withColumn("context", F.expr("left(tail, length(tail) - 1)"))
        model = model.join(tail, "tail", "left").join(context, "context", "left")
        for c in ("good", "bad"):
            seen, kinds = F.coalesce(f"n_{c}", F.lit(0)), F.coalesce(f"kinds_{c}", F.lit(0))
            smooth = (F.coalesce(c, F.lit(0)) + kinds * F.col(f"p_{c}")) / (seen + kinds)
            model = model.withColumn(f"p_{c}", F.when(seen > 0, smooth).otherwise(F.col(f"p_{c}")))
        model = model.select("gram", "p_good", "p_bad")
    return model


def allowed_losses(n: int, rate: float, risk: float) -> int:
    """The most losses among ``n`` examples that still show a rate below ``rate``; -1 if not even none does.

    "Show" means that so few losses have a probability of at most ``risk`` at that rate, by
    the exact binomial distribution.
    """

    def chance(k: int) -> float:
        log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
        total = term = math.exp(log_term)
        while k and term > total * 1e-17:
            term *= k * (1 - rate) / ((n - k + 1) * rate)
            total, k = total + term, k - 1
        return total

    low, high = -1, int(n * rate)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if chance(middle) <= risk else (low, middle - 1)
    return low


def _cutoff(held: DataFrame, max_false_block: float, risk: float) -> float:
    """Half-way between the tails of the two kinds, but never above what the accepted URLs allow.

    Where the held-out examples are too few to show that a cutoff is safe, or lack one of
    the kinds, nothing is blocked.
    """
    n = held.filter("known = 1").count()
    losses = allowed_losses(n, max_false_block, risk)
    if losses < 0:
        return -math.inf
    places = 100_000  # percentiles are exact to one part in so many
    of_kind = lambda kind: F.when(F.col("known") == kind, F.col("score"))
    share = (losses + 0.5) / n - 1 / places
    accepted, rejected = held.agg(F.percentile_approx(of_kind(1), max(share, 0.0), places), F.percentile_approx(of_kind(0), 1 - max_false_block, places)).first()
    return -math.inf if rejected is None else min(accepted, (accepted + rejected) / 2)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], max_false_block: float = 0.05, risk: float = 0.05, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score``.

    URLs that a rule decides are the labelled examples: four fifths of them, by hash, train
    the models and the rest set the cutoff. With probability 1 - ``risk`` it blocks at most
    ``max_false_block`` of URLs like the accepted ones. Rules always win. With too few
    examples of either kind, and for null and empty URLs, the models' verdict is "allow".
    Null and repeated ids are judged like any other.
    """
    work_root(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"))
    host, path = url_parts(F.col("_url"))
    rows = rows.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    urls = rows.filter(F.length("_url") > 0).groupBy("_url").agg(F.max((F.col("_rule.verdict") == "allow").cast("int")).alias("known"))
    urls = urls.select("_url", "known", _folded(F.col("_url")).alias("folded"), F.pmod(F.xxhash64("_url"), F.lit(5)).alias("fold"))
    grams = _grams(urls)
    learns = lambda kind: F.count_if((F.col("known") == kind) & (F.col("fold") > 0))
    counts = grams.groupBy("gram").agg(learns(1).alias("good"), learns(0).alias("bad")).checkpoint()
    ratio = (F.log("p_good") - F.log("p_bad")).alias("ratio")
    model = probabilities(counts, counts.select("gram")).select("gram", ratio).checkpoint()
    scored = grams.join(model, "gram").groupBy("_url", "known", "fold").agg(F.avg("ratio").alias("score")).checkpoint()

    cutoff = _cutoff(scored.filter("fold = 0"), max_false_block, risk)
    judged = F.when(F.col("score") < cutoff, "block").otherwise("allow")
    out = rows.join(scored.select("_url", "score"), "_url", "left")
    return out.select(
        F.col("_id").alias(id_col), "host", "path", F.col("_rule.name").alias("rule"), F.coalesce("_rule.verdict", judged).alias("verdict"), "score"
    )
