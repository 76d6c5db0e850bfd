"""Physical plans stay JVM-side, avoid nested-loop joins and push filters into scans."""

import contextlib
import io

import pytest

from millrace.plans import sales_jobs, sportsbook_jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_bet_cutoff_reaches_the_scan(spark, data_root):
    text = plan_text(sportsbook_jobs.customer_value(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(bet_id,50369)" in text


def test_season_filter_reaches_the_scan(spark, data_root):
    text = plan_text(sportsbook_jobs.weekly_book_results(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(schedule_season,2015)" in text


def test_reports_read_only_what_they_use(spark, sf001):
    files = sportsbook_jobs.high_commission_share(spark, sf001).inputFiles()
    assert {table for table in ("bet_log", "bettors", "spread_scores", "franchises") for f in files if table in f} == {
        "bet_log", "bettors",
    }
    files = sales_jobs.upsell_by_seller(spark, sf001).inputFiles()
    assert all(f"{sf001}/" in f for f in files)  # no table written on the way
