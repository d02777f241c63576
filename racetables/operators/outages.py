"""Spells in which a crawler's requests kept failing.

A moment is a distinct time at which requests were sent; it is bad if all of them failed.  Bad moments
form a spell while each follows the one before within ``gap`` seconds and no good moment lies between.

Days are worked on apart from each other.  Only what touches a day's ends is looked at across days: one
row per day and at most two spells of each, as many as the calendar has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = 3600
ANSWERED = (200, 404)


def outages(attempts: DataFrame, gap: int = GAP) -> DataFrame:
    """(started_at, ended_at, failures, urls, recovered_at) for every spell in ``attempts`` (attempt_id,
    url, sent_at, status).  Rows that repeat an attempt count once."""
    good = F.coalesce(F.col("status").isin(*ANSWERED), F.lit(False))
    sent = attempts.dropDuplicates(["attempt_id"]).select(F.unix_micros("sent_at").alias("at"), "url", good.alias("good"))
    sent = sent.withColumn("day", F.expr("at div 86400000000"))
    in_day, limit = Window.partitionBy("day").orderBy("at"), gap * 1_000_000

    moments = sent.groupBy("day", "at").agg(F.max("good").alias("good")).withColumn("before", F.lag(F.struct("at", "good")).over(in_day))
    begins = F.col("before").isNull() | F.col("before.good") | (F.col("at") - F.col("before.at") >= limit)
    later = in_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    placed = moments.select(
        "day", "at", "good", F.col("before").isNull().alias("first"),
        F.last(F.when(~F.col("good") & begins, F.col("at")), ignorenulls=True).over(in_day).alias("run"),
        F.min(F.when(F.col("good"), F.col("at"))).over(later).alias("next_good"))
    runs = placed.where("not good").groupBy("day", "run").agg(
        F.max("at").alias("ended"), F.max("first").alias("first"), F.min("next_good").alias("next_good"))

    every_day = Window.orderBy("day")
    days = placed.groupBy("day").agg(F.max(F.struct("at", "good")).alias("last"), F.min(F.when(F.col("good"), F.col("at"))).alias("good"))
    days = days.select("day", F.lag("last").over(every_day).alias("eve"), F.col("last.at").alias("last"),
                       F.first("good", ignorenulls=True).over(every_day.rowsBetween(1, Window.unboundedFollowing)).alias("good_later"))
    goes_on = F.col("first") & F.coalesce(~F.col("eve.good") & (F.col("run") - F.col("eve.at") < limit), F.lit(False))
    runs = runs.join(F.broadcast(days), "day").select(
        "day", "run", F.coalesce("next_good", "good_later").alias("recovered"), goes_on.alias("goes_on"), (F.col("first") | (F.col("ended") == F.col("last"))).alias("edge"))
    # What goes on from the day before follows that day's last spell, which is an edge too.
    edges = runs.where("edge").withColumn("spell", F.last(F.when(~F.col("goes_on"), F.col("run")), ignorenulls=True).over(Window.orderBy("run")))
    runs = runs.where("not edge").withColumn("spell", F.col("run")).unionByName(edges).select("day", "run", "spell", "recovered")

    failed = sent.join(placed.where("not good").select("day", "at", "run"), ["day", "at"]).join(runs, ["day", "run"])
    at = lambda c: F.timestamp_micros(c)
    return failed.groupBy("spell").agg(
        F.max("at").alias("ended"), F.count("*").alias("failures"), F.count_distinct("url").alias("urls"), F.max("recovered").alias("recovered")).select(
        at(F.col("spell")).alias("started_at"), at(F.col("ended")).alias("ended_at"), "failures", "urls", at(F.col("recovered")).alias("recovered_at"))
