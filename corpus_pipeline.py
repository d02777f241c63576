"""A text collection made ready for training: junk out, shared lines and near copies out, packed.

``run(spark, data_dir)`` takes the folder with the tables documents and labels.  Each stage is
written as Parquet to the shared folder that ``spark.checkpoint.dir`` names, and read from there
by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetables.llm import queries
from racetables.llm.common import stored, work_dir


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which the quality classifier approves; it learns from the table labels."""
    return queries.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that other documents keep."""
    return queries.without_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return queries.keep_first_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return queries.pack_tokens(docs)


STAGES = [
    ("quality", drop_junk),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over the table documents."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
