"""Generic HTML operators and the scalar cleaning rules against the tree-DOM build."""

import os

import duckdb
import pytest

from racetables.operators import fields as FD
from racetables.operators import html as H
from racetables.sources import tables as TB

import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = []
    for t in ("race_pages", "listing_pages"):
        rows += con.execute(
            f"select url, status, fetched_at::timestamp, html from read_parquet('{folder}/{t}.parquet')").fetchall()
    return folder, rows


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_links(spark, data):
    folder, rows = data
    assert _sorted(H.html_links(TB.all_pages(spark, folder))) == sorted(bruteforce.html_links(rows), key=repr)


@pytest.mark.parametrize("table_class", [None, "is-w495"])
def test_table_rows(spark, data, table_class):
    folder, rows = data
    got = [(u, t, r, list(c)) for u, t, r, c in _sorted(H.html_table_rows(TB.all_pages(spark, folder), table_class))]
    assert got == sorted(bruteforce.html_table_rows(rows, table_class), key=repr)


@pytest.mark.parametrize("tag,cls", [("div", "table1"), ("div", "weather1_bodyUnit is-wind"), ("span", "is-payout1")])
def test_class_text(spark, data, tag, cls):
    folder, rows = data
    got = _sorted(H.html_class_text(TB.all_pages(spark, folder), tag, cls))
    assert got == sorted(bruteforce.html_class_text(rows, tag, cls), key=repr)


def test_field_cleaning(spark, data):
    folder, rows = data
    race_rows = [r for r in rows if "/race/race" in r[0]]
    assert _sorted(FD.field_cleaning(TB.race_pages(spark, folder))) == sorted(
        bruteforce.field_cleaning(race_rows), key=repr)
