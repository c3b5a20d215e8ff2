"""Column functions on small hand-made inputs, including odd values."""

from pyspark.sql import functions as F

from hirelens.functions import dates, numeric, salary, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_name_collapses_unicode_whitespace(spark):
    assert one(spark, text.clean_name, "ACME\t inc ") == "ACME inc"
    assert one(spark, text.clean_name, " Lead  Data\x1cEngineer\n") == "Lead Data Engineer"
    assert one(spark, text.clean_name, " \t ") is None
    assert one(spark, text.clean_name, None) is None


def test_strip_html_decodes_after_removing_tags(spark):
    assert one(spark, text.strip_html, "<p>A&amp;B</p>&nbsp;&lt;b&gt;") == "A&B <b>"
    assert one(spark, text.strip_html, None) == ""
    assert one(spark, text.strip_html, "caf&eacute; &#8212; x<script>var t='R&D';</script>") == "café — x var t='R&D';"


def test_title_case_runs(spark):
    assert one(spark, text.title_case_runs, "ON_SITE") == "On_Site"
    assert one(spark, text.title_case_runs, "flexible") == "Flexible"
    assert one(spark, text.title_case_runs, "4DAY week") == "4Day Week"


def test_parse_iso_date_keeps_written_day(spark):
    assert str(one(spark, dates.parse_iso_date, "2026-04-30T23:30:00-05:00")) == "2026-04-30"
    assert one(spark, dates.parse_iso_date, "2026-02-30") is None
    assert one(spark, dates.parse_iso_date, "2026") is None
    assert one(spark, dates.parse_iso_date, "2026-04-30junk") is None
    assert one(spark, dates.parse_iso_date, None) is None


def test_parse_timestamp(spark):
    assert one(spark, dates.parse_timestamp, "not-a-timestamp") is None
    assert one(spark, dates.parse_timestamp, "2026-04-14T06:30:03.673597+00:00") is not None
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:  # what an instant is does not depend on the session's zone
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        seconds = lambda c: F.unix_timestamp(dates.parse_timestamp(c))
        same = {one(spark, seconds, t) for t in ("2026-04-14T06:30:03", "2026-04-14 06:30:03.000", "2026-04-14T06:30:03Z", "2026-04-14T08:30:03+02:00")}
        assert same == {1776148203}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_parse_amount(spark):
    for raw, want in [("85000", 85000.0), ("85000.0", 85000.0), (" 85000", 85000.0), ("85,000", None), ("n/a", None), ("", None), (None, None)]:
        assert one(spark, salary.parse_amount, raw) == want


def test_annualize_and_usd(spark):
    df = spark.createDataFrame(
        [(50.0, "hour", 1.0), (400.0, "DAY", 1.0), (900.0, "QUARTER", 1.0), (900.0, None, 1.0), (44000.0, "YEAR", 0.88)],
        "a double, p string, r double",
    )
    got = df.select(salary.to_usd(salary.annualize(F.col("a"), F.col("p")), F.col("r")).alias("u")).collect()
    assert [r.u for r in got] == [104000.0, 104000.0, 900.0, 900.0, 50000.0]


def test_midpoint(spark):
    df = spark.createDataFrame([(40.0, 60.0), (None, 60.0), (None, None)], "lo double, hi double")
    assert [r.m for r in df.select(salary.midpoint(F.col("lo"), F.col("hi")).alias("m")).collect()] == [50.0, 60.0, None]


def test_round_half_even_matches_numpy_rule(spark):
    import numpy as np

    values = [0.5, 1.5, 2.5, 2.675, 152112.675, 118739.83499999999, -0.5, 1234.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(numeric.round_half_even("v", 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    got0 = [r.r for r in df.select(numeric.round_half_even("v", 0).alias("r")).collect()]
    assert got0 == [float(np.round(v)) for v in values]
