"""Readers of the stored tables, always with a declared schema."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import schema
from racetables.sources import storage as S


def _path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages ``(url, status, fetched_at, html)`` from one Parquet path.

    Parsing them takes much longer than reading them, so a table with fewer file splits
    than the cluster has cores is dealt over all cores.  The splits of the bare scan are
    known without running a job."""
    pages = spark.read.schema(schema.PAGES).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return pages if pages.rdd.getNumPartitions() >= cores else pages.repartition(cores)


def race_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, _path(data_dir, "race_pages"))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, _path(data_dir, "listing_pages"))


def placed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored pages as they lie in their files, with the ``place`` (file, row) of each."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    stored = [spark.read.schema(schema.PAGES).parquet(_path(data_dir, name)).select("*", place) for name in ("race_pages", "listing_pages")]
    return stored[0].unionByName(stored[1])


def page_rows(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Stored pages for jobs that need only keys and times: the table ``page_index``, if the folder
    has one, else the tables ``names`` as they lie in their files."""
    index = _path(data_dir, "page_index")
    if S._exists(spark, index):
        listings = F.col("kind").isin("index", "resultlist")
        rows = spark.read.schema(schema.PAGE_INDEX).parquet(index)
        return rows if len(names) > 1 else rows.where(listings if names == ("listing_pages",) else ~listings)
    return functools.reduce(DataFrame.unionByName, (spark.read.schema(schema.PAGES).parquet(_path(data_dir, name)) for name in names))


def damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race cards and results that arrived damaged."""
    return read_pages(spark, _path(data_dir, "damaged_pages"))


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_pages(spark, data_dir).unionByName(listing_pages(spark, data_dir))


def stored_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.MANIFEST).parquet(_path(data_dir, "stored_manifest"))


def race_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.LEDGER).parquet(_path(data_dir, "race_ledger"))


def past_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rows of an older archive, one per race and lane."""
    return spark.read.schema(schema.PAST_STARTS).parquet(_path(data_dir, "past_starts"))


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that the crawler sent."""
    return spark.read.schema(schema.FETCH_ATTEMPTS).parquet(_path(data_dir, "fetch_attempts"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schema.RUNS).parquet(_path(data_dir, "run_history"))
