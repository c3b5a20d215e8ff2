"""Small document tables for the tests: ordinary texts and odd ones, all made up."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghinorst", k=draw.randint(2, 9))) for _ in range(words))


ODD = [
    (1, None, "en"),
    (2, "", None),
    (3, " \n\t ", "en"),
    (4, "one", "fr"),
    (5, prose(5), "en"),
    (5, prose(5), "en"),
    (6, prose(6, 6000), None),
    (None, prose(7), "en"),
    (8, "É́ ß\x1cx 日本語 \U0001f600 'tis <|endoftext|>", "de"),
]


def table(spark, rows, clashing=True):
    """A documents table, with extra columns named like ones that operators use inside."""
    docs = spark.createDataFrame(rows, SCHEMA)
    if clashing:
        for name in ("id", "n", "rep", "node", "stratum", "text_key", "length", "item_id", "level", "quality"):
            docs = docs.withColumn(name, F.lit("x"))
    return docs
