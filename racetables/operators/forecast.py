"""Forecasts of who wins a race, learned from an archive of starts.

The model is a small table ``(effect, name, value)``, so that it can be stored and later races be
forecast without learning again.  Its effects are ``racer`` and ``lane`` (both from finishing orders),
``grade`` (the mean strength of past starts in that grade, which stands in for a racer who isn't
known yet) and ``lane_share`` (the share of all wins that a lane has, to compare forecasts with).
It has one row per racer, and learning held those on the driver, so joins may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racetables.operators import racers as RC

RACE = ["jcd", "hd", "rno"]
MODEL = "effect string, name string, value double"
LEARNED_PERCENT = 80


def last_learned_day(starts: DataFrame, percent: int = LEARNED_PERCENT) -> str | None:
    """The first day by which at least ``percent`` of all races were held; None without races."""
    days = starts.select(*RACE).distinct().groupBy("hd").agg(F.count("*").alias("races"))
    # One row per calendar day, so a single task can hold them.
    so_far, whole = F.sum("races").over(Window.orderBy("hd")), F.sum("races").over(Window.partitionBy())
    return days.select("hd", (100 * so_far >= percent * whole).alias("reached")).where("reached").agg(F.min("hd")).first()[0]


def learn(starts: DataFrame) -> DataFrame:
    """The model (``MODEL``) of ``starts``."""
    spark = starts.sparkSession
    known, strengths, lanes = RC.fit_orders(starts)
    fitted = spark.createDataFrame(
        [("racer", r["reg_no"], float(s)) for r, s in zip(known, strengths)] + [("lane", str(at + 1), float(b)) for at, b in enumerate(lanes)], MODEL)
    rows = starts.dropDuplicates([*RACE, "waku"])
    grades = rows.where("grade <> ''").join(_effect(fitted, "racer", "reg_no"), "reg_no").groupBy("grade").agg(F.avg("of_racer").alias("value"))
    wins = rows.where("rank = 1").groupBy("waku").agg(F.count("*").alias("wins"))
    shares = wins.select(F.lit("lane_share"), F.col("waku").cast("string"), F.col("wins") / F.sum("wins").over(Window.partitionBy()))
    return fitted.union(grades.select(F.lit("grade"), "grade", "value")).union(shares)


def _effect(model: DataFrame, effect: str, key: str) -> DataFrame:
    return F.broadcast(model.where(F.col("effect") == effect).select(F.col("name").alias(key), F.col("value").alias(f"of_{effect}")))


def win_forecast(model: DataFrame, cards: DataFrame) -> DataFrame:
    """(jcd, hd, rno, waku, win_prob) for every distinct race and lane of ``cards``, which needs only
    ``jcd, hd, rno, waku, reg_no, grade``.  The chances of a race's entrants sum to 1; a racer without
    strength and grade counts as average."""
    rows = cards.dropDuplicates([*RACE, "waku"]).select(*RACE, "waku", "reg_no", "grade", F.col("waku").cast("string").alias("lane"))
    rated = rows.join(_effect(model, "racer", "reg_no"), "reg_no", "left").join(_effect(model, "grade", "grade"), "grade", "left") \
        .join(_effect(model, "lane", "lane"), "lane", "left")
    weight = F.exp(F.coalesce("of_racer", "of_grade", F.lit(0.0)) + F.coalesce("of_lane", F.lit(0.0)))
    return rated.withColumn("weight", weight).select(
        *RACE, "waku", (F.col("weight") / F.sum("weight").over(Window.partitionBy(*RACE))).alias("win_prob"))


def forecast_quality(model: DataFrame, forecasts: DataFrame, starts: DataFrame) -> DataFrame:
    """One row (races, log_loss, lane_log_loss): the mean of -ln of the winners' chances, as forecast and
    by lane shares alone, over the forecast races that have exactly one winner."""
    winners = starts.dropDuplicates([*RACE, "waku"]).where("rank = 1").groupBy(*RACE).agg(F.count("*").alias("n"), F.first("waku").alias("waku")).where("n = 1")
    scored = forecasts.join(winners, [*RACE, "waku"]).withColumn("lane", F.col("waku").cast("string")).join(_effect(model, "lane_share", "lane"), "lane", "left")
    return scored.agg(F.count("*").alias("races"), F.avg(_loss("win_prob")).alias("log_loss"), F.avg(_loss("of_lane_share")).alias("lane_log_loss"))


def _loss(chance: str) -> Column:
    return F.when(F.col(chance) > 0, -F.ln(chance)).otherwise(float("inf"))
