"""Checks and reports over stored tables, and loads that add to a filled store."""

import datetime as dt

from pyspark.sql import functions as F

from millrace.plans import sales_jobs, sportsbook_jobs
from millrace.plans import sportsbook as sb
from millrace.plans import warehouse_reports as wr
from tests.conftest import as_rows


def test_references_and_figures_come_from_the_stored_tables(spark, odd_dir, tmp_path):
    root = str(tmp_path)
    sportsbook_jobs.build_sportsbook_warehouse(spark, odd_dir, root)
    missing = f"{root}/no-such-extracts"
    got = {r.child_column: r for r in wr.check_warehouse_references(spark, missing, root).collect()}
    assert list(got) == list(wr.REFERENCES)
    for child, parent in wr.REFERENCES.items():
        values, known = ([r[0] for r in wr._column(wr.Warehouse(spark, root), c).collect()] for c in (child, parent))
        orphans = [v for v in values if v is not None and v not in set(known)]
        assert tuple(got[child])[2:] == (len(values), values.count(None), len(orphans), len(set(orphans)))

    figures = wr.report_from_warehouse(spark, missing, root).collect()
    for name in ("high_commission_share", "top_commission_customers", "top_win_rates", "costliest_customers",
                 "weekly_book_results", "team_season_record"):
        report = getattr(sportsbook_jobs, name)(spark, odd_dir)
        label = next((c for c in ("customer_id", "schedule_week", "team_name") if c in report.columns), None)
        want = [(str(r[label]) if label else "all", c, None if r[c] is None else float(r[c]))
                for r in report.collect() for c in report.columns if c != label and not isinstance(r[c], str)]
        assert as_rows(want) == as_rows([tuple(f)[1:] for f in figures if f.report == name])


def test_stadium_names_with_differing_entries(spark):
    stadiums = spark.createDataFrame(
        [(1, "Dome", 10, None), (2, "Dome", 10, "Turf"), (3, "Field", 5, None), (4, "Field", 5, None), (5, "Park", 1, "x")],
        "stadium_id long, stadium_name string, stadium_capacity int, stadium_surface string",
    )
    teams = spark.createDataFrame([("b", 2), ("a", 2), ("c", 4), ("d", None)], "team_name string, stadium_id int")
    got = [tuple(r) for r in sb.stadium_name_conflicts(stadiums, teams).collect()]
    assert got == [("Dome", [1, 2], ["stadium_surface"], 2, ["a", "b"])]


def test_a_second_merge_adds_only_new_orders(spark, sf001, tmp_path):
    ts = dt.datetime(2024, 5, 1)
    got = sales_jobs.merge_branch_batches(spark, sf001, str(tmp_path), run_ts=ts).collect()
    runs = {n: sorted(r.orderid for r in got if r.load_run == n) for n in (1, 2)}
    assert runs[1] == list(range(1, len(runs[1]) + 1))
    assert runs[2] == list(range(runs[1][-1] + 3, runs[1][-1] + 3 + len(runs[2])))
    assert all((r.odate < dt.date(2022, 1, 1)) == (r.load_run == 1) for r in got)

    whole = sales_jobs.consolidate_sites(spark, sf001)
    assert sorted((r.site, r.txid) for r in got) == sorted((r.site, r.txid) for r in whole.collect())
    names = sales_jobs.ConsolidationLoad(spark, sf001, str(tmp_path)).customers().groupBy("custfname", "custlname")
    assert names.count().filter(F.col("count") > 1).count() == 0
    assert not sales_jobs.ConsolidationLoad(spark, sf001, str(tmp_path), ts).run()
