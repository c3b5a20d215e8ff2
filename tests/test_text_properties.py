"""Whitespace and number parsing agree with Python's own string rules on generated text."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.functions import salary, text

ALPHABET = list("ab Z09.,+-_") + ["\t", "\n", "\xa0", " ", "　", "\x1c", "\x1f", "\x85", "​", "é"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_clean_name_and_amount_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text.clean_name(F.col("v")).alias("n"), salary.parse_amount(F.col("v")).alias("a")).collect()
    for v, row in zip(values, got):
        name = " ".join(v.split()) or None
        assert row.n == name, repr(v)
        t = v.strip()
        amount = float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t, flags=re.ASCII) else None
        assert row.a == amount, repr(v)


def test_entities_are_decoded_on_arrow_arrays():
    """Values made up for the test; only those with a reference are handled one by one."""
    values = pa.array(["a &amp; b", None, "plain", "&eacute;&#x27;", "R&D", ""])
    assert text.decode_entities.func(values).to_pylist() == ["a & b", None, "plain", "é'", "R&D", ""]
    assert text.decode_entities.func(pa.array([None, None], pa.string())).to_pylist() == [None, None]
