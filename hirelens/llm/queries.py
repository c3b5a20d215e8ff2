"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, jaccard_join, lexical_search, packing, personal_data, quality_ranking, quality_rules, repeated_text, sharding, tokens, url_filter, whitening
from hirelens.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document (or piece of a long one) goes in training sequences of 4096 tokens."""
    return packing.pack_documents(spark, _read(spark, tables_dir, "documents"), tokenizer_path())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return tokens.token_counts(spark, _read(spark, tables_dir, "documents"), tokenizer_path())


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repeat counts of each document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels of two thirds of the ids."""
    return quality_ranking.score_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of the documents into 40 shards."""
    return sharding.shard_documents(_read(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return jaccard_join.near_duplicates(_read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.find_items(spark, _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    return personal_data.personal_data(spark, _read(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(spark, _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the 16 leading components of their covariance, with variance one."""
    whitened = whitening.whiten(whitening.on_grid(_read(spark, tables_dir, "embeddings")))
    return whitened.withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere too."""
    left = repeated_text.remove_repeats(_read(spark, tables_dir, "documents"), keep_first=False)
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may split a character
    return left.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")
