"""Monthly summaries of fixed size that answer questions about any span of months.

Each is written once per month with the library's other stores: months that are loaded again are
replaced, all others stay.  A span of months is answered by merging its summaries, so no page or
start is read again.

* Payouts: a KLL sketch per month and bet type; quantiles of merged sketches are off by well under
  one hundredth of the rank.
* Racers: a theta sketch per month and venue; unions and intersections of up to 32,768 racers are
  exact, larger ones within about 1 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.sources import storage as S

KLL_SIZE = 1000
THETA_LOG_SIZE = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_payout_sketches(payouts: DataFrame, path: str) -> None:
    """Summarise the amounts of ``payouts`` per month and bet type; other texts than ASCII digits are ignored."""
    amount = F.when(F.col("amount").rlike("^[0-9]+$"), F.col("amount").try_cast("long"))
    paid = payouts.select(F.substring("hd", 1, 6).alias("month"), "bet_type", amount.alias("amount")).where("amount is not null")
    S.write_partitions(paid.groupBy("month", "bet_type").agg(F.kll_sketch_agg_bigint("amount", KLL_SIZE).alias("sketch")), path, ("month",))


def read_sketches(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Stored summaries (``key``, sketch, month)."""
    return spark.read.schema(f"{key} string, sketch binary, month string").option("basePath", path).parquet(path)


def span_quantiles(sketches: DataFrame, span: Column) -> DataFrame:
    """(span, bet_type, n, p50, p90, p99) of all payouts in the months that share a value of ``span``."""
    merged = sketches.groupBy(span.alias("span"), "bet_type").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("span", "bet_type", F.kll_sketch_get_n_bigint("sketch").alias("n"),
                         *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def write_racer_sketches(starts: DataFrame, path: str) -> None:
    """Summarise the racers of ``starts`` per month and venue."""
    racers = starts.where("reg_no <> ''").select(F.substring("hd", 1, 6).alias("month"), "jcd", "reg_no")
    S.write_partitions(racers.groupBy("month", "jcd").agg(F.theta_sketch_agg("reg_no", THETA_LOG_SIZE).alias("sketch")), path, ("month",))


def span_overlap(sketches: DataFrame, span: Column) -> DataFrame:
    """(span, jcd_a, jcd_b, racers_a, racers_b, shared) for every two venues that had racers in a span."""
    venues = sketches.groupBy(span.alias("span"), "jcd").agg(F.theta_union_agg("sketch", THETA_LOG_SIZE).alias("sketch"))
    one, other = (venues.select("span", F.col("jcd").alias(f"jcd_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return one.join(other, "span").where("jcd_a < jcd_b").select(
        "span", "jcd_a", "jcd_b", *[F.theta_sketch_estimate(f"sketch_{x}").alias(f"racers_{x}") for x in "ab"],
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared"))
