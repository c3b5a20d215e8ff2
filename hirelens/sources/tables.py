"""Readers for the input tables.

Every table lives as ``<tables_dir>/<name>.parquet`` and is read with the explicit
schema from :mod:`hirelens.schemas`, so filters and projections written later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_postings")


def job_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_pages")


def seen_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_links")


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_rates")


def skill_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "skill_terms")


def slicer_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "slicer_sets")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")
