"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for the page jobs on a cluster: adaptive execution re-plans shuffles and
# splits skewed partitions (one venue holds a meeting every day); Arrow batches stay
# small because one page row carries up to ~20 KB of html.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the one that ``spark.checkpoint.dir`` names, else one in
    the warehouse, which a cluster also keeps on shared storage."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "racetables", f"{name}-{uuid.uuid4().hex[:12]}")
