"""A plain-Python race table for comparison: a small tree DOM over html.parser and the
field rules written directly over it, page by page, with no Spark and no digest."""

import re
from html.parser import HTMLParser

VOID = set("area base br col embed hr img input keygen link menuitem meta param source track wbr "
           "basefont bgsound command frame image isindex nextid spacer".split())
HIDDEN = {"script", "style", "template", "rt", "rp"}
VENUES = ["桐生", "戸田", "江戸川", "平和島", "多摩川", "浜名湖", "蒲郡", "常滑", "津", "三国", "びわこ", "住之江",
          "尼崎", "鳴門", "丸亀", "児島", "宮島", "徳山", "下関", "若松", "芦屋", "福岡", "唐津", "大村"]


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find_all(self, tag, pred=lambda n: True):
        return [n for n in self.iter() if n.tag == tag and pred(n)]

    def find(self, tag, pred=lambda n: True):
        hits = self.find_all(tag, pred)
        return hits[0] if hits else None

    def strings(self):
        for c in self.children:
            if isinstance(c, Node):
                yield from c.strings()
            else:
                yield c

    def text(self, sep=""):
        return sep.join(s.strip() for s in self.strings() if s.strip())


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.buf = []

    def flush(self):
        if self.buf:
            s = "".join(self.buf)
            self.buf = []
            if not any(a.tag in HIDDEN for a in self.ancestors()):
                self.cur.children.append(s)

    def ancestors(self):
        n = self.cur
        while n is not None:
            yield n
            n = n.parent

    def handle_starttag(self, tag, attrs):
        self.flush()
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.flush()
        for a in self.ancestors():
            if a.tag == tag:
                self.cur = a.parent
                return

    def handle_data(self, data):
        self.buf.append(data)

    def handle_comment(self, data):
        self.flush()

    def handle_decl(self, decl):
        self.flush()


def parse(html):
    b = Builder()
    b.feed(html)
    b.close()
    b.flush()
    return b.root


FW = str.maketrans("０１２３４５６７８９", "0123456789")


def first(pattern, s, group=1):
    m = re.search(pattern, s)
    return m.group(group) if m else ""


def card_players(root):
    players = {}
    for tr in root.find_all("tr"):
        tds = tr.find_all("td")
        if len(tds) < 8 or tds[0].text() not in ("１", "２", "３", "４", "５", "６"):
            continue
        divs = tds[2].find_all("div")
        if not divs:
            continue
        d0 = divs[0].text(" ")
        d2 = divs[2].text(" ") if len(divs) > 2 else ""
        m = re.search(r"(\S+)/\S+\s+(\d+)歳", d2)
        players[tds[0].text().translate(FW)] = {
            "reg_no": first(r"(\d{4})", d0), "grade": first(r"([A-Ba-b]\d)", d0).upper(),
            "player_name": divs[1].text() if len(divs) > 1 else "",
            "branch": m.group(1) if m else "", "age": m.group(2) if m else "",
            "motor_no": first(r"^(\d+)", tds[6].text()), "boat_no": first(r"^(\d+)", tds[7].text()),
        }
    return players


def result_fields(root):
    tables = root.find_all("table", lambda n: "is-w495" in n.classes())
    finish, starts, pay = {}, {}, {}
    if tables:
        for tr in tables[0].find_all("tr"):
            tds = tr.find_all("td")
            if len(tds) >= 4 and re.fullmatch(r"[1-6]", tds[0].text().translate(FW)):
                finish[tds[1].text()] = (tds[0].text().translate(FW), tds[3].text())
    if len(tables) > 1:
        for tr in tables[1].find_all("tr"):
            blk = tr.find("div", lambda n: any("table1_boatImage1" in c for c in n.classes()))
            if blk is None:
                continue
            cs = blk.find("span", lambda n: any("table1_boatImage1Number" in c for c in n.classes()))
            img = blk.find("img")
            ts = blk.find("span", lambda n: "table1_boatImage1TimeInner" in n.classes())
            lane = first(r"img_boat2_(\d)", img.attrs.get("src") or "") if img is not None else ""
            course = cs.text() if cs is not None else ""
            raw = ts.text() if ts is not None else ""
            st = first(r"\.(\d+)", raw)
            if lane and course:
                starts[lane] = (course, "." + st if st else "", raw)
    if len(tables) > 2:
        cur = ""
        for tr in tables[2].find_all("tr"):
            cells = [td.text() for td in tr.find_all("td")]
            if len(cells) == 4:
                cur = cells[0] or cur
                combo, amt = cells[1], cells[2]
            elif len(cells) == 3:
                combo, amt = cells[0], cells[1]
            else:
                continue
            amt = re.sub("[¥,￥]", "", amt).strip()
            if cur and combo and amt:
                pay.setdefault(cur, []).append((combo, amt))
    wx = {}
    for name, cls in [("temp", "is-direction"), ("weather", "is-weather"), ("wind_speed", "is-wind"),
                      ("water_temp", "is-waterTemperature"), ("wave_height", "is-wave")]:
        d = root.find("div", lambda n, c=cls: " ".join(n.classes()) == "weather1_bodyUnit " + c)
        raw = d.text() if d is not None else ""
        wx[name] = raw if name == "weather" else first(r"([\d.]+)", raw)
    kimari = ""
    for blk in root.find_all("div", lambda n: "table1" in n.classes()):
        th, td = blk.find("th"), blk.find("td")
        if th is not None and "決まり手" in th.text() and td is not None:
            kimari = td.text()
    wx["kimari_te"] = kimari
    return finish, starts, pay, wx


def race_rows(jcd, hd, rno, card_html, result_html):
    players = card_players(parse(card_html)) if card_html is not None else {}
    finish, starts, pay, wx = result_fields(parse(result_html)) if result_html is not None else ({}, {}, {}, {})

    def one(t, i):
        e = pay.get(t, [])
        return e[0][i] if e else ""

    def joined(t, i):
        return "|".join(x[i] for x in pay.get(t, []))

    venue = VENUES[int(jcd) - 1] if re.fullmatch(r"0[1-9]|1[0-9]|2[0-4]", jcd) else jcd
    out = []
    for w in "123456":
        p = players.get(w, {})
        f = finish.get(w, ("", ""))
        s = starts.get(w, ("", "", ""))
        out.append((
            f"{hd}{jcd}{rno:02d}", f"{hd[:4]}-{hd[4:6]}-{hd[6:8]}", jcd, venue, rno, w,
            p.get("reg_no", ""), p.get("player_name", ""), p.get("branch", ""), p.get("age", ""),
            p.get("grade", ""), p.get("motor_no", ""), p.get("boat_no", ""), f[0], f[1], s[0], s[1],
            one("3連単", 0), one("3連単", 1), one("3連複", 0), one("3連複", 1), one("2連単", 0), one("2連単", 1),
            one("2連複", 0), one("2連複", 1), joined("拡連複", 0), joined("拡連複", 1), one("単勝", 0), one("単勝", 1),
            joined("複勝", 0), joined("複勝", 1), wx.get("temp", ""), wx.get("weather", ""), wx.get("wind_speed", ""),
            wx.get("water_temp", ""), wx.get("wave_height", ""), wx.get("kimari_te", ""),
        ))
    return out


def race_table(page_rows):
    """page_rows: (url, status, fetched_at, html) tuples; returns race-table tuples."""
    latest = {}
    for url, status, fetched_at, html in set(page_rows):
        if status not in (None, 200) or html is None:
            continue
        kind = first(r"^[^?#]*/([^/?#]*)", url)
        if kind not in ("racelist", "raceresult"):
            continue
        q = "&" + first(r"\?([^#]*)", url)
        if "&jcd=" not in q or "&hd=" not in q or not re.fullmatch(r"[0-9]+", first(r"&rno=([^&]*)", q)):
            continue
        key = (first(r"&jcd=([^&]*)", q), first(r"&hd=([^&]*)", q), int(first(r"&rno=([^&]*)", q)))
        slot = latest.setdefault(key, {})
        if kind not in slot or (fetched_at, url) > slot[kind][0]:
            slot[kind] = ((fetched_at, url), html)
    rows = []
    for (jcd, hd, rno), slot in latest.items():
        rows += race_rows(jcd, hd, rno, slot.get("racelist", (None, None))[1], slot.get("raceresult", (None, None))[1])
    return rows


def latest_race_pages(page_rows):
    """{(jcd, hd, rno): {kind: html}} for the latest usable card and result pages."""
    latest = {}
    for url, status, fetched_at, html in set(page_rows):
        if status not in (None, 200) or html is None:
            continue
        kind = first(r"^[^?#]*/([^/?#]*)", url)
        if kind not in ("racelist", "raceresult"):
            continue
        q = "&" + first(r"\?([^#]*)", url)
        if "&jcd=" not in q or "&hd=" not in q or not re.fullmatch(r"[0-9]+", first(r"&rno=([^&]*)", q)):
            continue
        key = (first(r"&jcd=([^&]*)", q), first(r"&hd=([^&]*)", q), int(first(r"&rno=([^&]*)", q)))
        slot = latest.setdefault(key, {})
        if kind not in slot or (fetched_at, url) > slot[kind][0]:
            slot[kind] = ((fetched_at, url), html)
    return {k: {kind: v[1] for kind, v in slot.items()} for k, slot in latest.items()}


def long_tables(page_rows):
    """entries, finishes, starts, payouts, weather and technique rows."""
    out = {"entries": [], "finishes": [], "starts": [], "payouts": [], "weather": [], "winning_technique": [],
           "start_raw": [], "start_blocks": []}
    for key, slot in latest_race_pages(page_rows).items():
        if "racelist" in slot:
            for w, p in card_players(parse(slot["racelist"])).items():
                out["entries"].append(key + (w, p["reg_no"], p["player_name"], p["branch"], p["age"],
                                             p["grade"], p["motor_no"], p["boat_no"]))
        if "raceresult" in slot:
            finish, starts, pay, wx = result_fields(parse(slot["raceresult"]))
            out["finishes"] += [key + (w, r, t) for w, (r, t) in finish.items()]
            out["starts"] += [key + (w, c, s) for w, (c, s, _) in starts.items()]
            out["start_raw"] += [(c, raw) for w, (c, _, raw) in starts.items()]
            out["start_blocks"] += [key + (w, raw) for w, (_, _, raw) in starts.items()]
            for bet, items in pay.items():
                out["payouts"] += [key + (bet, i, c, a) for i, (c, a) in enumerate(items)]
            out["weather"].append(key + tuple(wx[n] for n in ("temp", "weather", "wind_speed", "water_temp", "wave_height")))
            out["winning_technique"].append(key + (wx["kimari_te"],))
    return out


def latest_pages(page_rows):
    """{url: html} of the latest usable version of every URL."""
    best = {}
    for url, status, fetched_at, html in set(page_rows):
        if status in (None, 200) and html is not None and (url not in best or fetched_at > best[url][0]):
            best[url] = (fetched_at, html)
    return {u: h for u, (_, h) in best.items()}


def html_links(page_rows):
    out = []
    for url, html in latest_pages(page_rows).items():
        hrefs = [a.attrs["href"] for a in parse(html).find_all("a", lambda n: "href" in n.attrs)]
        out += [(url, i, h) for i, h in enumerate(hrefs)]
    return out


def html_table_rows(page_rows, table_class=None):
    out = []
    for url, html in latest_pages(page_rows).items():
        tables = parse(html).find_all("table", lambda n: table_class is None or table_class in n.classes())
        for ti, t in enumerate(tables):
            for ri, tr in enumerate(t.find_all("tr")):
                out.append((url, ti, ri, [td.text() for td in tr.find_all("td")]))
    return out


def html_class_text(page_rows, tag, cls):
    def match(n):
        return " ".join(n.classes()) == cls if " " in cls else cls in n.classes()

    out = []
    for url, html in latest_pages(page_rows).items():
        out += [(url, i, n.text()) for i, n in enumerate(parse(html).find_all(tag, match))]
    return out


def field_cleaning(page_rows):
    results = [r for r in page_rows if first(r"^[^?#]*/([^/?#]*)", r[0]) == "raceresult"]
    out = []
    for url, ti, ri, cells in html_table_rows(results, "is-w495"):
        for ci, raw in enumerate(cells):
            st = first(r"\.(\d+)", raw)
            out.append((url, ti, ri, ci, raw, raw.translate(FW), re.sub("[¥,￥]", "", raw).strip(),
                        "." + st if st else "", first(r"([\d.]+)", raw), first(r"^(\d+)", raw)))
    return out


def _dec(text, scale):
    import decimal

    t = text.translate(FW)
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    q = decimal.Decimal(1).scaleb(-scale)
    v = decimal.Decimal(t).quantize(q, rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal(10) ** (4 - scale) else None


def typed_facts(page_rows):
    """Per (race, lane): motor and boat from the first text node, timing value and
    flag, finish code; per race: signed air temperature and payout arrays."""
    lanes, races = {}, {}
    for key, slot in latest_race_pages(page_rows).items():
        if "racelist" in slot:
            for tr in parse(slot["racelist"]).find_all("tr"):
                tds = tr.find_all("td")
                if len(tds) < 8 or tds[0].text() not in ("１", "２", "３", "４", "５", "６") or not tds[2].find_all("div"):
                    continue

                def first_node(td):
                    nodes = [x.strip() for x in td.strings() if x.strip()]
                    d = first(r"^(\d+)", nodes[0]) if nodes else ""
                    return int(d.translate(FW)) if d else None

                lanes.setdefault(key + (tds[0].text().translate(FW),), {}).update(
                    motor=first_node(tds[6]), boat=first_node(tds[7]))
        if "raceresult" in slot:
            root = parse(slot["raceresult"])
            tables = root.find_all("table", lambda n: "is-w495" in n.classes())
            ok, rejected = {}, {}
            if tables:
                for tr in tables[0].find_all("tr"):
                    tds = tr.find_all("td")
                    if len(tds) >= 4:
                        target = ok if re.fullmatch(r"[1-6]", tds[0].text().translate(FW)) else rejected
                        target[tds[1].text()] = tds[0].text()
            for w in "123456":
                if w not in ok and rejected.get(w):
                    lanes.setdefault(key + (w,), {})["finish_code"] = rejected[w]
            if len(tables) > 1:
                for tr in tables[1].find_all("tr"):
                    blk = tr.find("div", lambda n: any("table1_boatImage1" in c for c in n.classes()))
                    if blk is None:
                        continue
                    cs = blk.find("span", lambda n: any("table1_boatImage1Number" in c for c in n.classes()))
                    img = blk.find("img")
                    ts = blk.find("span", lambda n: "table1_boatImage1TimeInner" in n.classes())
                    lane = first(r"img_boat2_(\d)", img.attrs.get("src") or "") if img is not None else ""
                    if lane and cs is not None and cs.text():
                        raw = ts.text() if ts is not None else ""
                        token = raw.split()[0] if raw.split() else ""
                        flag = "F" if token.startswith("F") else "L" if token.startswith("L") else None
                        lanes.setdefault(key + (lane,), {}).update(st=_dec(first(r"(\d*\.\d+)", raw), 2), flag=flag)
            d = root.find("div", lambda n: " ".join(n.classes()) == "weather1_bodyUnit is-direction")
            _, _, pay, _ = result_fields(root)
            races[key] = {
                "temp": _dec(first(r"(-?[\d.]+)", d.text() if d is not None else ""), 1),
                "kakuren": [int(a) if a.isdigit() else None for _, a in pay.get("拡連複", [])],
                "fukusho": [int(c) if c.isdigit() else None for c, _ in pay.get("複勝", [])],
            }
    return lanes, races


def card_row_wins(page_rows):
    """(jcd, hd, rno, waku, winner_row_idx, accepted_rows) of each card."""
    out = []
    for key, slot in latest_race_pages(page_rows).items():
        if "racelist" not in slot:
            continue
        seen = {}
        for i, tr in enumerate(parse(slot["racelist"]).find_all("tr")):
            tds = tr.find_all("td")
            if len(tds) >= 8 and tds[0].text() in ("１", "２", "３", "４", "５", "６") and tds[2].find_all("div"):
                w = tds[0].text().translate(FW)
                seen[w] = (i, seen.get(w, (0, 0))[1] + 1)
        out += [key + (w, i, n) for w, (i, n) in seen.items()]
    return out


def payout_rows_filled(page_rows):
    """(jcd, hd, rno, row_idx, n_cells, bet_type) of every row of result table 2."""
    out = []
    for key, slot in latest_race_pages(page_rows).items():
        if "raceresult" not in slot:
            continue
        tables = parse(slot["raceresult"]).find_all("table", lambda n: "is-w495" in n.classes())
        if len(tables) < 3:
            continue
        cur = None
        for i, tr in enumerate(tables[2].find_all("tr")):
            cells = tr.find_all("td")
            if len(cells) == 4 and cells[0].text():
                cur = cells[0].text()
            out.append(key + (i, len(cells), cur))
    return out
