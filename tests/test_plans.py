"""Physical plan of the flagship: one Python pass, one shuffle on the race key."""

import os
import re

from racetables import jobs
from racetables.operators import assemble as A
from racetables.sources import tables as TB


def test_race_table_has_one_python_pass_and_one_key_shuffle(spark, sf_small):
    df = A.race_table(TB.race_pages(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    hash_exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hash_exchanges) == 1 and all(k in hash_exchanges[0] for k in ("jcd", "hd", "rno"))
    # filters reach the scan, and only the four page columns are read
    assert "PushedFilters: [Or(IsNull(status),EqualTo(status,200)), IsNotNull(html)]" in plan
    assert os.path.basename(sf_small) in plan


def test_key_only_jobs_never_parse_html(spark, sf_small):
    rp = TB.race_pages(spark, sf_small)
    for df in (A.lane_spine(rp), A.page_pairing(rp), A.venue_lookup(rp)):
        assert "MapInArrow" not in df._jdf.queryExecution().executedPlan().toString()


def test_page_scan_shuffles_no_html(spark, sf_small):
    plan = jobs.page_scan(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any("html" in line for line in plan.split("\n") if "Exchange" in line)


def test_key_only_jobs_read_the_page_index(spark, sf_small, workdir):
    for name in ("race_pages", "listing_pages", "stored_manifest", "race_ledger"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    names = ("month_summary", "lane_spine", "races_missing_pages", "missing_pages")
    before = {name: sorted(getattr(jobs, name)(spark, workdir).collect(), key=str) for name in names}
    jobs.page_index(spark, workdir).write.parquet(f"{workdir}/page_index.parquet")
    for name in names:
        assert sorted(getattr(jobs, name)(spark, workdir).collect(), key=str) == before[name]
    summary = jobs.month_summary(spark, workdir)
    assert summary.inputFiles() and all("page_index" in file for file in summary.inputFiles())
    assert "html:string" not in summary._jdf.queryExecution().executedPlan().toString()


def test_layout_drift_report_parses_race_pages_once(spark, sf_small):
    plan = jobs.layout_drift_report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "race_pages" in line and "html" in line]
    assert len(scans) == 1
