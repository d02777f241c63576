"""Racers over their careers: strength, grades and start timings from an archive of starts.

``starts`` is a table of one row per race and lane (``jcd, hd, rno, waku, reg_no, branch, grade,
st, rank``); rows that repeat a race and lane are copies and count once.  Windows over a racer's
starts are bounded by one career, a few thousand races.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from racetables.sources import storage as S

LANES = 6
MAX_ROUNDS = 300
MAX_GRADIENT = 1e-7
MIN_PART = 10
MIN_SHIFT = 12
_KEPT = 12  # steps that the optimiser remembers


def distinct_starts(starts: DataFrame) -> DataFrame:
    """One row per race and lane with a known racer."""
    return starts.dropDuplicates(["jcd", "hd", "rno", "waku"]).where("reg_no <> ''")


# ---------------------------------------------------------------------------
# Strength
# ---------------------------------------------------------------------------

def finishing_orders(starts: DataFrame) -> DataFrame:
    """(reg_nos, wakus) of every race that at least two racers finished, each in a place of their own."""
    finishers = distinct_starts(starts).where(F.col("rank").between(1, 6))
    races = finishers.groupBy("jcd", "hd", "rno").agg(F.array_sort(F.collect_list(F.struct("rank", "reg_no", "waku"))).alias("f"))
    apart = [F.size(F.array_distinct(f"f.{c}")) == F.size("f") for c in ("rank", "reg_no")]
    return races.where((F.size("f") > 1) & apart[0] & apart[1]).select(F.col("f.reg_no").alias("reg_nos"), F.col("f.waku").alias("wakus"))


def _likelihood(values: np.ndarray, n_racers: int):
    """Per task, the log-likelihood of its finishing orders (place -1) and its slope along each value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, total = np.zeros(len(values)), 0.0
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            racer, lane = (batch.column(c).flatten().to_numpy() for c in (0, 1))
            race, place = np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths]) if len(lengths) else lengths
            v = np.full((len(lengths), LANES), -np.inf)
            v[race, place] = values[racer] + values[n_racers + lane]
            top = v.max(1, keepdims=True, initial=-1e300)
            weight = np.exp(v - top)
            behind = np.cumsum(weight[:, ::-1], 1)[:, ::-1]  # of each place and all after it
            total += float((v[race, place] - top[race, 0] - np.log(behind[race, place])).sum())
            inverse = np.divide(1, behind, out=np.zeros_like(behind), where=behind > 0)
            pull = 1 - (np.cumsum(inverse, 1) * weight)[race, place]
            slope += np.bincount(racer, pull, len(values)) + np.bincount(n_racers + lane, pull, len(values))
        at = np.nonzero(slope)[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(slope[at], total))], ["at", "value"])
    return run


def _minimise(function, start: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The minimum of a smooth convex function (value and gradient), by limited-memory BFGS.
    ``scale`` estimates the inverse curvature along each coordinate."""
    x, (f, g), steps = start, function(start), []
    for _ in range(MAX_ROUNDS):
        if np.linalg.norm(g) <= MAX_GRADIENT:
            return x
        d, factors = -g, []
        for s, y in reversed(steps):
            factors.append(s @ d / (s @ y))
            d = d - factors[-1] * y
        d = d * scale
        for (s, y), a in zip(steps, reversed(factors)):
            d = d + s * (a - y @ d / (s @ y))
        length = 1.0
        while True:
            new = x + length * d
            value, slope = function(new)
            if value <= f + 1e-4 * length * (g @ d) + 1e-12 * abs(f) or length < 1e-9:
                break
            length /= 2
        if (new - x) @ (slope - g) > 0:
            steps = [*steps[1 - _KEPT:], (new - x, slope - g)]
        x, f, g = new, value, slope
    raise RuntimeError(f"no convergence after {MAX_ROUNDS} rounds: the gradient is still {np.linalg.norm(g):.3g}")


def fit_orders(starts: DataFrame) -> tuple[list[Row], np.ndarray, np.ndarray]:
    """Racers (reg_no, races) with their strengths, and the effects of lanes 1 to 6, by a Plackett-Luce
    model of finishing orders.

    The chance to finish next grows with exp(s + b), s for the racer and b for the lane; s and b
    maximise the likelihood of all orders less half the sum of their squares.  Finishing orders stay
    distributed; each round sends the current values out and brings one slope per racer back.  Fails
    if the fit doesn't converge."""
    spark = starts.sparkSession
    orders = S.materialize(finishing_orders(starts).withColumn("race", F.monotonically_increasing_id()))
    racers = orders.select(F.explode("reg_nos").alias("reg_no")).groupBy("reg_no").agg(F.count("*").alias("races")).orderBy("reg_no").collect()
    if not racers:
        return [], np.zeros(0), np.zeros(LANES)
    n = len(racers)
    numbers = F.broadcast(spark.createDataFrame([(r["reg_no"], at) for at, r in enumerate(racers)], "reg_no string, at int"))
    placed = orders.select("race", F.posexplode(F.arrays_zip("reg_nos", "wakus")).alias("place", "f")).select("race", "place", "f.reg_nos", "f.wakus")
    coded = placed.join(numbers, F.col("reg_nos") == F.col("reg_no")).groupBy("race").agg(
        F.array_sort(F.collect_list(F.struct("place", "at", (F.col("wakus") - 1).alias("lane")))).alias("f"))
    coded = S.materialize(coded.select("f.at", "f.lane"))

    def loss(values: np.ndarray) -> tuple[float, np.ndarray]:
        found = coded.mapInArrow(_likelihood(values, n), "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        slope, total = np.zeros(len(values)), found["value"][found["at"] < 0].sum()
        found = found[found["at"] >= 0]
        slope[found["at"]] = found["value"]
        return values @ values / 2 - total, values - slope

    appearances = np.array([r["races"] for r in racers] + [sum(r["races"] for r in racers) / LANES] * LANES)
    values = _minimise(loss, np.zeros(n + LANES), 1 / (1 + appearances / 5))
    return racers, values[:n], values[n:]


def racer_strength(starts: DataFrame) -> DataFrame:
    """(reg_no, races, strength): exp(s) of every racer in :func:`fit_orders`."""
    racers, strengths, _ = fit_orders(starts)
    return starts.sparkSession.createDataFrame(
        [(r["reg_no"], r["races"], float(np.exp(s))) for r, s in zip(racers, strengths)], "reg_no string, races long, strength double")


# ---------------------------------------------------------------------------
# Grades
# ---------------------------------------------------------------------------

def graded_starts(starts: DataFrame) -> DataFrame:
    """Every start with ``valid_grade`` and ``valid_branch``, which the racer held on that day, and the day
    ``since`` which they held both; null before the first day with a known grade and branch.

    A day's grade and branch are those of its last race, by race number, venue and lane."""
    rows = distinct_starts(starts)
    state = F.when((F.col("grade") != "") & (F.col("branch") != ""), F.struct("grade", "branch"))
    days = rows.withColumn("state", state).groupBy("reg_no", "hd").agg(
        F.max_by("state", F.when(F.col("state").isNotNull(), F.struct("rno", "jcd", "waku"))).alias("state")).where("state is not null")
    in_order = Window.partitionBy("reg_no").orderBy("hd")
    before = F.lag("state").over(in_order)
    changes = days.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("state"))).select(
        "reg_no", "hd", F.struct("hd", "state").alias("held"))
    # A start's period is the last change up to its day: both in one order instead of a join by range.
    both = rows.withColumn("start", F.struct(*rows.columns)).select("reg_no", "hd", "start").unionByName(changes, allowMissingColumns=True)
    held = both.withColumn("held", F.max("held").over(in_order))
    return held.where("start is not null").select("start.*", F.col("held.state.grade").alias("valid_grade"), F.col("held.state.branch").alias("valid_branch"),
                                                  F.col("held.hd").alias("since"))


def grade_history(graded: DataFrame) -> DataFrame:
    """(reg_no, grade, branch, from_hd, to_hd, starts): the periods behind :func:`graded_starts`."""
    periods = graded.where("since is not null").groupBy("reg_no", "since", "valid_grade", "valid_branch").agg(F.count("*").alias("starts"))
    following = F.lead("since").over(Window.partitionBy("reg_no").orderBy("since"))
    return periods.select("reg_no", F.col("valid_grade").alias("grade"), F.col("valid_branch").alias("branch"),
                          F.col("since").alias("from_hd"), following.alias("to_hd"), "starts")


# ---------------------------------------------------------------------------
# Start timings
# ---------------------------------------------------------------------------

def timing_shifts(starts: DataFrame, min_part: int = MIN_PART, min_shift: float = MIN_SHIFT) -> DataFrame:
    """(reg_no, shift_hd, starts_before, starts_after, mean_before, mean_after): racers whose start timing
    changed lastingly.

    Of all ways to cut a racer's timings in two parts of at least ``min_part``, the best one lowers the
    squared deviation most; it counts if it explains ``min_shift`` times what one degree of freedom
    leaves.  Running sums give every cut's gain without looking at the timings again."""
    order = ["hd", "rno", "jcd", "waku"]
    timed = distinct_starts(starts).where("st is not null").withColumn("st", F.col("st").cast("long"))
    so_far = Window.partitionBy("reg_no").orderBy(*order)
    rows, whole = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy("reg_no")
    cuts = timed.select(
        "reg_no", F.lead("hd").over(so_far).alias("shift_hd"), F.count("*").over(rows).alias("n1"), F.sum("st").over(rows).alias("s1"),
        F.count("*").over(whole).alias("n"), F.sum("st").over(whole).alias("s"), F.sum(F.col("st") * F.col("st")).over(whole).alias("q"))
    cuts = cuts.where((F.col("n1") >= min_part) & (F.col("n") - F.col("n1") >= min_part))
    # Gains are n times the sums of squares; whole numbers until the division, so equal gains are equal.
    apart = F.col("n") * F.col("s1") - F.col("n1") * F.col("s")
    gain = (apart * apart).cast("double") / (F.col("n1") * (F.col("n") - F.col("n1"))).cast("double")
    best = cuts.withColumn("gain", gain).groupBy("reg_no").agg(
        F.max_by(F.struct("gain", "shift_hd", "n1", "s1", "n", "s", "q"), F.struct("gain", -F.col("n1"))).alias("b")).select("reg_no", "b.*")
    rest = F.col("n") * F.col("q") - F.col("s") * F.col("s") - F.col("gain")
    return best.where((F.col("gain") > 0) & (F.col("gain") * (F.col("n") - 2) >= min_shift * rest)).select(
        "reg_no", "shift_hd", F.col("n1").alias("starts_before"), (F.col("n") - F.col("n1")).alias("starts_after"),
        (F.col("s1") / F.col("n1")).alias("mean_before"), ((F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))).alias("mean_after"))
