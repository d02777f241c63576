"""Reports equal plain-Python aggregates of the plain-Python race tables."""

import collections
import os
import re

import duckdb
import pytest

from racetables import jobs, schema

import bruteforce

SINGLE = ["3連単", "3連複", "2連単", "2連複", "単勝"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def plain(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')"
    ).fetchall()
    return bruteforce.race_table(rows), bruteforce.long_tables(rows)


def got(spark, folder, name):
    return sorted(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())


def test_racer_summary(spark, folder, plain):
    table, _ = plain
    acc = {}
    for r in table:
        reg, date, rank = r[6], r[1], r[13]
        if reg == "":
            continue
        a = acc.setdefault(reg, [0, 0, 0, date, date])
        a[0] += 1
        a[1] += rank == "1"
        a[2] += rank in ("1", "2", "3")
        a[3], a[4] = min(a[3], date), max(a[4], date)
    assert got(spark, folder, "racer_summary") == sorted((k, *v) for k, v in acc.items())


def test_venue_month_summary(spark, folder, plain):
    table, _ = plain
    acc = {}
    for r in table:
        a = acc.setdefault((r[2], r[1][:7]), [r[3], set(), set(), 0])
        a[1].add(r[1])
        a[2].add(r[0])
        a[3] += r[13] != ""
    want = sorted((j, m, v[0], len(v[1]), len(v[2]), v[3]) for (j, m), v in acc.items())
    assert got(spark, folder, "venue_month_summary") == want


def test_lane_win_share(spark, folder, plain):
    _, long = plain
    winners = [f for f in long["finishes"] if f[4] == "1"]
    races = collections.Counter(j for j in {(f[0], f[1], f[2]) for f in winners} for j in [j[0]])
    wins = collections.Counter((f[0], f[3]) for f in winners if f[3] in "123456" and len(f[3]) == 1)
    want = sorted((j, str(w), n, wins[(j, str(w))], wins[(j, str(w))] / n) for j, n in races.items() for w in range(1, 7))
    assert got(spark, folder, "lane_win_share") == want


def test_payout_consistency_and_dead_heats(spark, folder, plain):
    table, long = plain
    by_race = collections.defaultdict(list)
    for r in table:
        by_race[r[0]].append(r)
    want = []
    for rid, rows in by_race.items():
        combo, tansho = rows[0][17], rows[0][27]
        if combo == "":
            continue
        lane = {}
        for k in "123":
            hits = [r[5] for r in rows if r[13] == k]
            lane[k] = hits[0] if len(hits) == 1 else None
        top3 = "-".join(lane[k] for k in "123") if all(lane.values()) else None
        win = None if tansho == "" or lane["1"] is None else tansho == lane["1"]
        want.append((rid, top3, combo, tansho, None if top3 is None else top3 == combo, win))
    result = [tuple(r) for r in jobs.payout_consistency_check(spark, folder).collect()]
    assert sorted(result, key=repr) == sorted(want, key=repr)
    counts = collections.Counter(p[:4] for p in long["payouts"] if p[3] in SINGLE)
    assert got(spark, folder, "dead_heat_races") == sorted(k + (n,) for k, n in counts.items() if n > 1)


def test_start_timing_summary(spark, folder, plain):
    _, long = plain
    acc = {}
    for course, raw in long["start_raw"]:
        token = raw.split()[0] if raw.split() else ""
        a = acc.setdefault(course, [0, 0, 0, []])
        a[0] += 1
        a[1] += token.startswith("F")
        a[2] += token.startswith("L")
        if not token.startswith(("F", "L")) and re.fullmatch(r"[0-9]*\.[0-9]+|[0-9]+", token):
            a[3].append(float(token))
    want = {c: (v[0], v[1], v[2], (sum(v[3]) / len(v[3])) if v[3] else None) for c, v in acc.items()}
    result = {r[0]: r[1:] for r in got(spark, folder, "start_timing_summary")}
    assert result.keys() == want.keys()
    for c, (n, fl, late, mean) in want.items():
        assert result[c][:3] == (n, fl, late)
        assert (mean is None and result[c][3] is None) or abs(result[c][3] - mean) < 1e-9


def test_approximate_reports_within_their_error(spark, folder, plain):
    _, long = plain
    amounts = collections.defaultdict(list)
    for p in long["payouts"]:
        if re.fullmatch(r"[0-9]+", p[6]):
            amounts[p[3]].append(int(p[6]))
    for bet, n, p50, p90, p99 in got(spark, folder, "payout_quantiles"):
        vals = amounts[bet]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            le = sum(x <= v for x in vals)
            lt = sum(x < v for x in vals)
            assert v in vals and lt - 0.01 * n <= q * n <= le + 0.01 * n
    racers = collections.defaultdict(set)
    for e in long["entries"]:
        if e[4] != "":
            racers[e[1][:4] + "-" + e[1][4:6]].add(e[4])
    est = dict(got(spark, folder, "racer_count_approx"))
    assert est.keys() == racers.keys()
    for m, s in racers.items():
        assert abs(est[m] - len(s)) <= max(0.03 * len(s), 2)


def timing(raw):
    token = (raw.split() or [""])[0]
    return float(token) if re.fullmatch(r"[0-9]*\.[0-9]+|[0-9]+", token) else None


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_payout_returns(spark, folder, plain):
    _, long = plain
    races, hits, paid = (collections.defaultdict(set), collections.defaultdict(set), collections.Counter())
    for jcd, hd, rno, bet, _, combo, amount in long["payouts"]:
        if re.fullmatch(r"[0-9]+", amount):
            races[jcd, bet].add((hd, rno))
            hits[jcd, bet, combo].add((hd, rno))
            paid[jcd, bet, combo] += int(amount)
    want = [(*k, len(races[k[:2]]), len(h), paid[k], paid[k] / (100 * len(races[k[:2]]))) for k, h in hits.items()]
    assert rounded(jobs.payout_returns(spark, folder).collect()) == rounded(want)


def test_racer_form(spark, folder, plain):
    _, long = plain
    reg = {e[:4]: e[4] for e in long["entries"]}
    rank = {f[:4]: int(f[4]) for f in long["finishes"]}
    starts, want = collections.defaultdict(list), []
    for s in sorted(long["start_blocks"]):
        if reg.get(s[:4]):
            last = starts[reg[s[:4]], s[0]]
            last.append((rank.get(s[:4]), timing(s[4])))
            ranks, times = zip(*last[-10:])
            want.append((reg[s[:4]], *s[:4], len(ranks), list(ranks), mean(ranks), mean(times)))
    assert rounded(jobs.racer_form(spark, folder).collect()) == rounded(want)


def test_race_preview_counts_only_earlier_days(spark, folder):
    rows = jobs.typed_race_table(spark, folder).select("race_id", "date", "waku", "reg_no", "jcd", "motor_no", "course", "rank").collect()
    rows = [r for r in rows if r.date]
    by = [collections.defaultdict(list) for _ in range(3)]

    def keys(r):
        return r.reg_no, (r.reg_no, r.waku), (r.jcd, r.motor_no)

    for r in rows:
        if r.course is not None:
            for group, key in zip(by, keys(r)):
                group[key].append((r.date, r["rank"] in (1, 2)))
    want = []
    for r in rows:
        if r.reg_no is not None:
            counts = []
            for group, key in zip(by, keys(r)):
                before = [top for day, top in group[key] if 1 <= (r.date - day).days <= 365]
                counts += [len(before), sum(before)]
            want.append((r.race_id, r.date, r.waku, r.reg_no, *counts[:4], *(counts[4:] if r.motor_no is not None else (None, None))))
    assert rounded(jobs.race_preview(spark, folder).collect()) == rounded(want)


def test_load_corrections(spark, folder, plain):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    pages = con.execute(f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/race_pages.parquet')").fetchall()
    loaded = {tuple(r[:3]): r[3] for r in con.execute(
        f"select jcd, hd, rno, max(saved_at)::timestamp from read_parquet('{folder}/race_ledger.parquet') where done group by all").fetchall()}

    def race(url):
        found = dict(re.findall(r"[?&](\w+)=([^&]*)", url))
        return found.get("jcd"), found.get("hd"), int(found.get("rno", 0))

    earlier = [p for p in pages if race(p[0]) in loaded and p[2] <= loaded[race(p[0])]]
    old = {(r[0], r[5]): r for r in bruteforce.race_table(earlier)}
    names, want = schema.RACE_COLUMNS, []
    times = {f"{hd}{jcd}{rno:02d}": t for (jcd, hd, rno), t in loaded.items()}
    for r in plain[0]:
        if r[0] in times:
            before = old.get((r[0], r[5]), [""] * len(names))
            want += [(r[0], r[5], names[i], before[i], r[i], times[r[0]]) for i in range(6, len(names)) if before[i] != r[i]]
    assert want and got(spark, folder, "load_corrections") == sorted(want)
