"""Loads fed by pages arriving as a stream.

Both jobs read a folder of Parquet page files with Structured Streaming (declared
schema, progress in a checkpoint location, ``availableNow`` so a run drains what has
arrived and stops) and do their work in ``foreachBatch``:

* a batch parses only its own pages.  What the rules extract from them, one row per page
  version and no HTML, is stored under ``extracts/ym=<race month>/batch=<id>`` with overwrite,
  so a replayed batch rewrites the same files;
* the rows of the batch's races are built from **all** stored extracts of those races, so a race
  whose card and result arrive in different batches ends with both, and the latest version
  of each page wins whatever the arrival order;
* data is written before the ledger.

No watermark or state store is needed: the stored extracts are the state.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import schema
from racetables.operators import assemble as A
from racetables.operators import discovery as D
from racetables.operators import outages as OU
from racetables.operators import pages as P
from racetables.plans import load as L
from racetables.sources import storage as S

KEY = ["jcd", "hd", "rno"]


def _store_extracts(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Extract the batch's pages and store the result; returns all stored extracts."""
    found = A.page_extracts(batch).withColumn("ym", F.substring("hd", 1, 6)).withColumn("batch", F.lit(batch_id))
    S.write_partitions(found, path, ("ym", "batch"))
    return batch.sparkSession.read.schema(found.schema).option("basePath", path).parquet(path)


def stream_load(spark: SparkSession, landing: str, store: L.Store, checkpoint: str,
                files_per_batch: int = 1, saved_at: _dt.datetime | None = None) -> DataFrame:
    """Drain the page files in ``landing`` into the race store; returns the stored
    race table."""
    extracts_path = os.path.join(store.root, "extracts")

    def batch(df: DataFrame, batch_id: int) -> None:
        # A race is as fresh as its newest page.
        touched = P.race_page_keys(df).groupBy(*KEY).agg(F.max("fetched_at").alias("saved_at"))
        months = [r[0] for r in touched.select(F.substring("hd", 1, 6)).distinct().collect()]
        if not months:
            return
        touched = S.materialize(touched)
        known = _store_extracts(df, extracts_path, batch_id).where(F.col("ym").isin(*months))
        races = A.pair_pages(known.join(touched.select(*KEY), KEY, "left_semi"))
        L.merge_rows(spark, store, A.race_table_from(races))
        stamp = F.lit(saved_at).cast("timestamp") if saved_at else F.col("saved_at")
        ledger = S.read_ledger_store(spark, store.ledger)
        updates = touched.select(*KEY, F.lit(True).alias("done"), stamp.alias("saved_at"))
        earlier = ledger.join(touched.select(*KEY), KEY, "left_semi")
        L.merge_ledger(spark, store, ledger, S.ledger_state(updates.unionByName(earlier)))

    query = (
        spark.readStream.schema(schema.PAGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return L.stored_rows(spark, store)


def stream_outages(spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int = 1,
                   gap: int = OU.GAP) -> DataFrame:
    """Outages over all request logs delivered to ``landing``, in any order.  Each batch is kept as days of
    slim rows in ``path``; spells come from all of them, so late attempts correct earlier ones."""
    def batch(df: DataFrame, batch_id: int) -> None:
        slim = df.select("attempt_id", "url", "sent_at", "status", F.date_format("sent_at", "yyyyMMdd").alias("day"))
        S.write_partitions(slim.withColumn("batch", F.lit(batch_id)), path, ("day", "batch"))

    query = (
        spark.readStream.schema(schema.FETCH_ATTEMPTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not S._exists(spark, path):
        return OU.outages(spark.createDataFrame([], schema.FETCH_ATTEMPTS), gap)
    return OU.outages(spark.read.schema(schema.FETCH_ATTEMPTS).option("basePath", path).parquet(path), gap)


def stream_discovery(spark: SparkSession, landing: str, store: L.Store, checkpoint: str,
                     seed_manifest: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Keep the stored manifest equal to race discovery over every delivered listing
    page plus the seed manifest; returns (jcd, hd, rno, source).

    A batch parses only its own pages into discovery facts (links naming meetings and
    race numbers, one row per fact, per page version) and stores them as its own
    partition.  The manifest is computed from the facts of each URL's latest version, so
    no earlier page is parsed again and a stop at any point loses nothing."""
    links_path = os.path.join(store.root, "listing_links")
    manifest_path = os.path.join(store.root, "discovered_manifest")
    link_schema = "url string, fetched_at timestamp, kind string, jcd string, hd string, rno int"

    def batch(df: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces its own facts only.
        S.write_partitions(D.link_rows(df).withColumn("batch", F.lit(batch_id)), links_path, ("batch",))

    query = (
        spark.readStream.schema(schema.PAGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not S._exists(spark, links_path):
        return D.race_discovery(spark.createDataFrame([], schema.PAGES), seed_manifest)
    facts = spark.read.schema(link_schema + ", batch int").option("basePath", links_path).parquet(links_path).drop("batch")
    D.discovery_from_links(D.latest_link_rows(facts), seed_manifest).write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
