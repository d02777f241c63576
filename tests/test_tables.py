"""Invariants of the race tables over the stored test tables, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

from racetables import schema
from racetables.operators import analytics as AN
from racetables.operators import assemble as A
from racetables.operators import fields as FD
from racetables.sources import tables as TB


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def race_pages(spark, data_root, request):
    return TB.race_pages(spark, os.path.join(data_root, request.param))


def test_six_lanes_unique_keys_constant_race_fields(race_pages):
    rt = A.race_table(race_pages).cache()
    report = AN.race_invariant_check(rt).collect()
    assert report and all(r["bad_lanes"] == 0 and r["duplicate_keys"] == 0 and r["inconsistent"] == 0 for r in report)
    assert rt.columns == schema.RACE_COLUMNS
    spine = A.lane_spine(race_pages).select(
        A.T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"), F.col("waku").cast("string"))
    assert sorted(spine.collect()) == sorted(rt.select("race_id", "waku").collect())
    rt.unpersist()


def test_typed_has_same_keys(race_pages):
    text = A.race_table(race_pages).select("race_id", F.col("waku").cast("int")).collect()
    typed = A.typed_race_table(race_pages)
    assert [(f.name, f.dataType.simpleString()) for f in typed.schema] == [
        (f.name, f.dataType.simpleString()) for f in schema.TYPED_RACE_TABLE]
    assert sorted(text) == sorted(typed.select("race_id", "waku").collect())


def test_long_tables_agree_with_race_table(race_pages):
    rt = A.race_table(race_pages)
    lanes = A.lane_assembly(race_pages).select(
        A.T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"), "waku", "reg_no", "rank", "st")
    assert sorted(lanes.collect()) == sorted(rt.select("race_id", "waku", "reg_no", "rank", "st").collect())
    ent = FD.entries(race_pages).where(F.col("waku").isin("1", "2", "3", "4", "5", "6")).select(
        A.T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"), "waku", "reg_no", "motor_no")
    joined = ent.join(rt.select("race_id", "waku", "reg_no", "motor_no"), ["race_id", "waku"])
    assert joined.count() == ent.count()
    assert joined.toDF("race_id", "waku", "a", "b", "c", "d").where("a != c or b != d").count() == 0


def test_result_independent_of_partitioning(spark, race_pages):
    a = sorted(A.race_table(race_pages).collect())
    b = sorted(A.race_table(race_pages.repartition(7)).collect())
    assert a == b


def test_invariant_check_counts_violations(spark):
    from racetables import schema as SC

    # made-up rows: race A correct, race B with a repeated lane, race C with a differing payout
    def row(rid, waku, pay="100"):
        vals = {c: "" for c in SC.RACE_COLUMNS}
        vals.update(race_id=rid, date="2024-01-05", jcd="01", race_no=1, waku=waku, sanrentan_payout=pay)
        return tuple(vals[c] for c in SC.RACE_COLUMNS)

    rows = [row("A", str(w)) for w in range(1, 7)]
    rows += [row("B", str(w)) for w in range(1, 7)] + [row("B", "3")]
    rows += [row("C", str(w), "100" if w < 6 else "200") for w in range(1, 7)]
    rep = AN.race_invariant_check(spark.createDataFrame(rows, SC.RACE_TABLE)).collect()[0]
    assert (rep["races"], rep["row_count"], rep["bad_lanes"], rep["duplicate_keys"], rep["inconsistent"]) == (3, 19, 1, 1, 1)


def test_month_summary_from_keys_equals_summary_of_the_table(race_pages):
    assert sorted(AN.month_summary_from_pages(race_pages).collect()) == sorted(
        AN.month_summary(A.race_table(race_pages)).collect())
