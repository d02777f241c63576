"""Racers' careers, monthly summaries and outages against plain-Python versions."""

import collections
import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from racetables import jobs, schema
from racetables.operators import forecast, outages, racers, sketches
from racetables.sources import tables as TB
from racetables.streaming import stream


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip("no such tables")
    return path


@pytest.fixture(scope="module")
def starts(spark, folder):
    """Distinct rows with a racer, as dicts."""
    rows = {(r["jcd"], r["hd"], r["rno"], r["waku"]): r for r in TB.past_starts(spark, folder).collect()}
    return [r for r in rows.values() if r["reg_no"]]


def test_racer_strength(spark, folder, starts):
    races = collections.defaultdict(list)
    for r in starts:
        if r["rank"] and 1 <= r["rank"] <= 6:
            races[r["jcd"], r["hd"], r["rno"]].append((r["rank"], r["reg_no"], r["waku"]))
    orders = [sorted(f) for f in races.values() if len(f) > 1 and len({x[0] for x in f}) == len({x[1] for x in f}) == len(f)]
    names = sorted({x[1] for f in orders for x in f})
    number = {name: at for at, name in enumerate(names)}
    x = np.zeros(len(names) + 6)
    for _ in range(30):  # Newton's method with the full matrix of second derivatives
        slope, curve = -x.copy(), np.eye(len(x))
        for f in orders:
            at = [(number[name], len(names) + waku - 1) for _, name, waku in f]
            for k in range(len(f)):
                p = np.exp([x[i] + x[j] for i, j in at[k:]])
                p /= p.sum()
                mean = np.zeros(len(x))
                for share, (i, j) in zip(p, at[k:]):
                    mean[i] += share
                    mean[j] += share
                    curve[np.ix_([i, j], [i, j])] += share
                curve -= np.outer(mean, mean)
                slope[list(at[k])] += 1
                slope -= mean
        step = np.linalg.solve(curve, slope)
        x += step
        if np.abs(step).max() < 1e-12:
            break
    counts = collections.Counter(n for f in orders for _, n, _ in f)
    got = {r["reg_no"]: (r["races"], r["strength"]) for r in jobs.racer_strength(spark, folder).collect()}
    assert {k: n for k, (n, _) in got.items()} == dict(counts)
    assert all(abs(got[name][1] - np.exp(x[at])) < 1e-6 for name, at in number.items())


def test_fit_that_does_not_converge_fails(spark, folder, monkeypatch):
    monkeypatch.setattr(racers, "MAX_ROUNDS", 1)
    with pytest.raises(RuntimeError, match="no convergence"):
        jobs.racer_strength(spark, folder)
    assert racers.racer_strength(spark.createDataFrame([], schema.PAST_STARTS)).count() == 0


def later_races(path, spark):
    """Distinct rows of the archive by race, and the races after the day by which 80% were held."""
    races = collections.defaultdict(dict)
    for r in TB.past_starts(spark, path).collect():
        races[r["jcd"], r["hd"], r["rno"]][r["waku"]] = r
    days = sorted(key[1] for key in races)
    last = next(d for at, d in enumerate(days) if 5 * sum(x <= d for x in days) >= 4 * len(days))
    return races, last, {key for key in races if key[1] > last}


def test_win_forecast_covers_later_races_and_ignores_their_results(spark, folder, workdir):
    races, last, later = later_races(folder, spark)
    got = {(r["jcd"], r["hd"], r["rno"], r["waku"]): r["win_prob"] for r in jobs.win_forecast(spark, folder).collect()}
    assert later and got.keys() == {(*key, waku) for key in later for waku in races[key]}
    for key in later:
        assert abs(sum(got[*key, waku] for waku in races[key]) - 1) < 1e-9
    other = TB.past_starts(spark, folder).withColumns({
        name: F.when(F.col("hd") > last, F.lit(value)).otherwise(F.col(name)) for name, value in (("rank", 1), ("course", None), ("st", 3))})
    other.write.parquet(f"{workdir}/past_starts.parquet")
    again = {(r["jcd"], r["hd"], r["rno"], r["waku"]): r["win_prob"] for r in jobs.win_forecast(spark, workdir).collect()}
    assert again.keys() == got.keys() and all(abs(again[k] - p) < 1e-6 for k, p in got.items())


def test_win_forecast_beats_lane_shares(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    races, last, later = later_races(path, spark)
    won = collections.Counter(w for key, rows in races.items() if key[1] <= last for w, r in rows.items() if r["rank"] == 1)
    winners = {key: [w for w, r in races[key].items() if r["rank"] == 1] for key in later}
    lanes = [-np.log(won[w[0]] / won.total()) for w in winners.values() if len(w) == 1]
    quality = jobs.forecast_quality(spark, path).first()
    assert quality["races"] == len(lanes) >= 300
    assert abs(quality["lane_log_loss"] - np.mean(lanes)) < 1e-9
    assert quality["log_loss"] < quality["lane_log_loss"] - 0.05


def test_stored_model_forecasts_new_cards(spark):
    model = spark.createDataFrame([("racer", "4001", 1.0), ("grade", "A1", 0.5), ("lane", "1", 0.7), ("lane", "2", 0.1)], forecast.MODEL)
    cards = [("01", "20270101", 1, 1, "4001", "B1"), ("01", "20270101", 1, 2, "4999", "A1"), ("01", "20270101", 1, 3, None, None),
             ("01", "20270101", 1, 3, None, None), ("01", "20270101", 2, 1, "", "")]
    got = forecast.win_forecast(model, spark.createDataFrame(cards, "jcd string, hd string, rno int, waku int, reg_no string, grade string"))
    weights = np.exp([1.7, 0.6, 0])
    assert [r["win_prob"] for r in got.orderBy("rno", "waku").collect()] == pytest.approx([*weights / weights.sum(), 1])


def test_forecast_without_past_races(spark, workdir):
    spark.createDataFrame([], schema.PAST_STARTS).write.parquet(f"{workdir}/past_starts.parquet")
    assert jobs.win_forecast(spark, workdir).count() == 0
    assert jobs.forecast_quality(spark, workdir).first()["races"] == 0


def test_grade_history(spark, folder, starts):
    own = collections.defaultdict(list)
    for r in starts:
        own[r["reg_no"]].append(r)
    want = []
    for name, rows in own.items():
        days, periods = collections.defaultdict(list), []
        for r in rows:
            if r["grade"] and r["branch"]:
                days[r["hd"]].append((r["rno"], r["jcd"], r["waku"], r["grade"], r["branch"]))
        for hd in sorted(days):
            state = max(days[hd])[3:]
            if not periods or periods[-1][1] != state:
                periods.append((hd, state))
        for (hd, state), (until, _) in zip(periods, [*periods[1:], (None, None)]):
            want.append((name, *state, hd, until, sum(hd <= r["hd"] and (until is None or r["hd"] < until) for r in rows)))
    assert sorted(map(tuple, jobs.grade_history(spark, folder).collect()), key=str) == sorted(want, key=str)
    graded = racers.graded_starts(TB.past_starts(spark, folder))
    assert graded.count() == len(starts)


def test_timing_shifts(spark, folder, starts):
    def shifts(rows):
        own, want = collections.defaultdict(list), {}
        for r in rows:
            if r["st"] is not None:
                own[r["reg_no"]].append((r["hd"], r["rno"], r["jcd"], r["waku"], r["st"]))
        for name, of in own.items():
            of.sort()
            st, best = np.array([r[4] for r in of], float), None
            for k in range(10, len(st) - 9):
                rest = ((st[:k] - st[:k].mean()) ** 2).sum() + ((st[k:] - st[k:].mean()) ** 2).sum()
                gain = ((st - st.mean()) ** 2).sum() - rest
                if best is None or gain > best[0] + 1e-9:
                    best = gain, rest, k
            if best and best[0] > 1e-9 and best[0] * (len(st) - 2) >= 12 * best[1]:
                k = best[2]
                want[name] = of[k][0], k, len(st) - k, round(st[:k].mean(), 9), round(st[k:].mean(), 9)
        return want

    def found(df):
        return {r[0]: (*r[1:4], round(r[4], 9), round(r[5], 9)) for r in df.collect()}

    assert found(jobs.timing_shifts(spark, folder)) == shifts(starts)
    rng = np.random.default_rng(1)  # made-up careers, some with a lasting change
    rows = [("01", f"2024{1 + k // 28:02d}{1 + k % 28:02d}", 1, 1 + n, f"r{n}", "b", "A1", 1, int(rng.integers(10, 20) + 9 * (n % 2 and k >= 40)), 1)
            for n in range(6) for k in range(100)] + [("02", f"2024010{k % 9 + 1}", k, 1, "even", "b", "A1", 1, 15, 1) for k in range(30)]
    table = spark.createDataFrame(rows, schema.PAST_STARTS)
    want = shifts(table.collect())
    assert found(racers.timing_shifts(table)) == want and {"r1", "r3", "r5"} <= set(want) and "even" not in want
    assert {want[r][1] for r in ("r1", "r3", "r5")} <= set(range(38, 43))


def test_payout_sketches(spark, folder, workdir):
    payouts = jobs.payouts(spark, folder)
    amounts = collections.defaultdict(list)
    for r in payouts.collect():
        if r["amount"] and r["amount"].isascii() and r["amount"].isdigit():
            amounts[r["hd"][:4], r["bet_type"]].append(int(r["amount"]))
    got = {(r["year"], r["bet_type"]): r for r in jobs.payout_sketches(spark, folder).collect()}
    assert {k: r["n"] for k, r in got.items()} == {k: len(v) for k, v in amounts.items()}
    for key, values in amounts.items():
        for name, q in sketches.QUANTILES.items():
            value, n = got[key][name], len(values)
            assert value in values and sum(v < value for v in values) <= q * n + 0.01 * n and sum(v <= value for v in values) >= q * n - 0.01 * n


def test_summaries_of_other_months_stay(spark, workdir):
    rows = [("20240105", "win", str(k)) for k in range(100_000)] + [("20240205", "win", "7"), ("20240205", "win", "-7"), ("20240205", "win", "７")]
    table = spark.createDataFrame(rows, "hd string, bet_type string, amount string")
    sketches.write_payout_sketches(table, workdir)
    sketches.write_payout_sketches(spark.createDataFrame([("20240206", "win", "8")] * 2, table.schema), workdir)
    stored = sketches.read_sketches(spark, workdir, "bet_type")
    months = {r["span"]: r for r in sketches.span_quantiles(stored, F.col("month")).collect()}
    assert (months["202402"]["n"], months["202402"]["p50"], months["202401"]["n"]) == (2, 8, 100_000)
    assert abs(months["202401"]["p90"] - 90_000) <= 1000 and stored.agg(F.max(F.length("sketch"))).first()[0] < 50_000


def test_racer_overlap(spark, folder, starts):
    held = collections.defaultdict(set)
    for r in starts:
        held[r["hd"][:4], r["jcd"]].add(r["reg_no"])
    want = {(y, a, b): (len(held[y, a]), len(held[y, b]), len(held[y, a] & held[y, b])) for (y, a), (z, b) in itertools.product(held, held) if y == z and a < b}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.racer_overlap(spark, folder).collect()} == want


def spells(rows, gap=3600):
    """(started, ended, failures, urls, recovered) from attempts (id, url, time, status)."""
    moments = collections.defaultdict(list)
    for _, url, at, status in {r[0]: r for r in rows}.values():
        moments[at].append((url, status in (200, 404)))
    out, previous = [], None
    for at in sorted(moments):
        good = any(ok for _, ok in moments[at])
        if good:
            for spell in out:
                spell[4] = spell[4] or at
        elif previous and not previous[1] and (at - previous[0]).total_seconds() < gap:
            out[-1][1] = at
            out[-1][2] += [url for url, _ in moments[at]]
        else:
            out.append([at, at, [url for url, _ in moments[at]], None, None])
        previous = at, good
    return sorted(((a, b, len(u), len(set(u)), r) for a, b, u, _, r in out), key=str)


def test_outages_in_batch_and_as_a_stream(spark, folder, workdir):
    table = TB.fetch_attempts(spark, folder)
    want = spells([tuple(r) for r in table.select("attempt_id", "url", "sent_at", "status").collect()])
    assert sorted(map(tuple, jobs.collection_outages(spark, folder).collect()), key=str) == want
    for k in range(2):  # half of the attempts arrive late, some of them twice
        part = table.where(F.pmod("attempt_id", F.lit(2)) == 1 - k)
        part.unionByName(part.limit(20)).coalesce(1).write.parquet(f"{workdir}/landing/{k}")
        got = stream.stream_outages(spark, f"{workdir}/landing/*", f"{workdir}/attempts", f"{workdir}/checkpoint")
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_outages_over_midnight(spark):
    rng, start = np.random.default_rng(5), dt.datetime(2024, 1, 1)
    rows, at = [], start
    for k in range(600):  # made-up requests with long failures
        at += dt.timedelta(minutes=int(rng.choice([1, 20, 50, 60, 90, 700], p=[0.2, 0.3, 0.3, 0.1, 0.08, 0.02])))
        rows.append((k, f"u{k % 7}", at, None if (k // 60) % 2 else int(rng.choice([200, 404, 500, 503], p=[0.2, 0.1, 0.4, 0.3]))))
    table = spark.createDataFrame(rows, "attempt_id long, url string, sent_at timestamp, status int")
    want = spells(table.collect())
    assert sorted(map(tuple, outages.outages(table).collect()), key=str) == want
    assert any(a.date() < b.date() for a, b, *_ in want) and outages.outages(table.limit(0)).count() == 0
