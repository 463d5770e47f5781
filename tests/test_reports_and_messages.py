"""Extracts, file names, division runs, messages and reloaded sheets with expected rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from samplefunnel.functions.text import safe_name
from samplefunnel.operators import extracts, facts, funnel, grids, outbox, quality, rules, trends
from samplefunnel.plans import reports
from samplefunnel.sources import tables
from tests.test_stored_runs import CELLS, MERGES, sheet
from tests.test_trends_and_exports import tracker

AS_OF = dt.datetime(2025, 1, 2, 9, 5, 7)


@pytest.fixture(scope="module")
def answers(spark):
    sheet = [(1, "delivered", "Delivered"), (2, "return", "Return")]
    return rules.compile_rules(spark.createDataFrame(sheet, "rule_ord long, status_1 string, final_answer string"))


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_division_extract_and_run(spark, answers, tmp_path):
    lines = tracker(spark, [
        {"request_id": "b", "division_code": " 10 ", "division_name": "Ten", "affiliate": "AF", "area_code": " A2", "request_date": "31/12/2024"},
        {"request_id": "a", "division_code": "10", "status": "return", "zone_code": None, "rto_reason": "incomplete address"},
        {"request_id": None, "division_code": "20", "area_code": "A1"}, {"request_id": "c", "division_code": " ", "area_code": "A1"},
        {"request_id": "a", "division_code": "10", "area_manager": None}])
    extract = extracts.division_extract(lines, answers)
    assert extract.columns == ["group_key", "row_ord", *extracts.DIVISION_EXTRACT_COLUMNS]
    assert found(extract, "group_key", "row_ord", "area_code", "final_status", "request_date", "zone_code") == [
        ("10", 0, "A2", "Delivered", dt.date(2024, 12, 31), "ZN1"), ("10", 1, "A1", "Return", None, None), ("20", 2, "A1", None, None, "ZN1")]
    manifest = reports.complete_division_reports(lines, answers, "run", AS_OF, str(tmp_path))
    assert found(manifest, "kind", "group_key", "n_rows", "file_name") == [
        ("division_extract", "10", 2, "Division_Consolidated_10_Ten_20250102_090507.xlsx"),
        ("division_extract", "20", 1, "Division_Consolidated_20_None_20250102_090507.xlsx"),
        ("division_summary", "10", 1, "Division_Summary_10_Ten_20250102.xlsx")]
    summary = spark.read.parquet(f"{tmp_path}/run/division_summary")
    assert found(summary, "division_code", "requests_raised", "delivered", "rto", "rto_incomplete_address") == [("10", 2, 1, 1, 1)]


def test_extract_without_rules_preview_and_widths(spark):
    lines = tracker(spark, [{"request_id": r, "status": s, "area_code": a, "sku": k, "request_date": "01/02/2025"} for r, s, a, k in
                            ((None, "x", "A1", "s"), ("b", "y", "A1", "n" * 80), ("a", "z", "A2", None), ("a", "w", "A1", None))])
    extract = extracts.zone_extract(lines, None)
    assert found(extract, "row_ord", "status", "final_status") == [(0, "x", "x"), (1, "y", "y"), (2, "z", "z"), (3, "w", "w")]
    preview = extracts.extract_preview(extract).select("position", "row_ord", "request_id")
    assert found(preview) == [(1, 3, "a"), (2, 1, "b"), (3, 0, None)]
    widths = {r["column_name"]: r["width"] for r in extracts.column_widths(extract).collect()}
    assert (widths["sku"], widths["request_date"], widths["status"], widths["area_code"]) == (50, 14, 8, 11)
    assert set(widths) == set(extracts.ZONE_EXTRACT_COLUMNS)


def test_file_names(spark):
    labels = spark.createDataFrame([("C1", "A B/C\\D"), ("C2", None)], "code string, name string")
    zones, divisions = labels.toDF("zone_code", "zone_name"), labels.toDF("division_code", "division_name")
    assert [r[0] for r in labels.orderBy("code").select(safe_name("name")).collect()] == ["A_B_C_D", None]
    names = found(reports.artifact_names(zones, zones.limit(0), divisions, AS_OF), "kind", "group_key", "file_name")
    assert len(names) == 6
    assert ("zone_summary", "C1", "ZBM_Summary_C1_A_B_C_D_20250102.xlsx") in names
    assert ("division_extract", "C2", "Division_Consolidated_C2_None_20250102_090507.xlsx") in names


def test_zone_and_division_messages(spark):
    zones = spark.createDataFrame([("Z1", "One & <1>", " z1@x "), ("Z2", "Two", "0"), ("Z3", "Three", "z3@x"), ("Z4", None, "z4@x")],
                                  "zone_code string, zone_name string, zone_email string")
    manifest = spark.createDataFrame(
        [("r", "zone_summary", "Z1", "/s1"), ("r", "zone_extract", "Z1", "/e1"), ("r", "zone_extract", "Z3", "/e3"), ("r", "zone_summary", "Z4", "/s4"),
         ("old", "zone_summary", "Z3", "/s3"), ("old", "zone_extract", "Z4", "/e4"), ("r", "division_extract", "10", "/d10")],
        "run_id string, kind string, group_key string, path string")
    html = spark.createDataFrame([("Z1", "<table>1</table>")], "zone_code string, html string")
    got = outbox.zone_outbox(zones, manifest, html, "r", AS_OF, "me@x", ["b@x"])
    assert found(got, "group_key", "attachment", "skip_reason") == [
        ("Z1", "/e1", None), ("Z2", None, "no valid address"), ("Z3", "/e3", "no summary"), ("Z4", None, "no extract")]
    first = got.filter("group_key = 'Z1'").first()
    assert (first["to"], first["cc"], first["bcc"], first["sender"]) == (["z1@x"], [], ["b@x"], "me@x")
    assert first["subject"] == "Sample request status - Z1 - One & <1> - 02/01/2025"
    assert first["html_body"] == ("<p>Dear One &amp; &lt;1&gt;,</p><p>Please find the sample request status for Z1 as on 02/01/2025.</p>"
                                  "<table>1</table><p>The line-level extract is attached.</p>")

    divisions = spark.createDataFrame([("10", "Ten"), ("20", None), ("30", "Thirty")], "division_code string, division_name string")
    recipients = spark.createDataFrame([("10", ["a@x", "a@x"]), ("20", []), ("30", ["c@x"])], "division_code string, to array<string>")
    copies = spark.createDataFrame([("10", ["cc@x"])], "division_code string, cc array<string>")
    counts = {c: F.lit(7).cast("long") for c in funnel.COUNT_COLUMNS}
    summary = divisions.withColumns({"affiliate": F.lit(None).cast("string"), **counts})
    got = outbox.division_outbox(divisions, recipients, copies, summary, manifest, "r", AS_OF, "me@x")
    assert found(got, "group_key", "to", "cc", "attachment", "skip_reason") == [
        ("10", ["a@x", "a@x"], ["cc@x"], "/d10", None), ("20", [], [], None, "no valid address"), ("30", ["c@x"], [], None, "no extract")]
    assert "<td>-</td><td>10</td><td>Ten</td><td>7</td>" in got.filter("group_key = '10'").first()["html_body"]


def test_gaps_between_extract_and_summary_reach_the_findings(spark, answers):
    lines = tracker(spark, [{"request_id": str(i), "zone_code": zone} for zone in ("ZN1", "ZN2") for i in range(zone == "ZN2", 10)])
    summary = funnel.zone_summary(lines, answers)
    gaps = quality.extract_vs_summary(extracts.zone_extract(lines.filter("zone_code = 'ZN1' or request_id < '9'"), answers), summary)
    assert found(gaps, "zone_code", "extract_requests", "summary_requests", "flagged") == [("ZN1", 10, 10, False), ("ZN2", 8, 9, True)]
    unmatched = quality.unmatched_rules(lines.withColumn("status", F.lit("new")), answers)
    findings = quality.quality_findings({"extract_vs_summary": gaps, "unmatched_rules": unmatched, "tally_check": quality.tally_check(summary)})
    assert found(findings) == [("extract_vs_summary", "ZN2", 1), ("unmatched_rules", "", 10)]


def test_reach_estimates_and_optional_columns(spark):
    lines = tracker(spark, [{"rep_email": f"r{i % 40}", "hcp_code": None if i % 2 else f"h{i}"} for i in range(200)] + [{"zone_code": None}])
    got = funnel.approx_reach_counts(lines).first()
    assert got["n_lines"] == 200 and abs(got["approx_reps"] - 40) <= 2 and abs(got["approx_hcps"] - 100) <= 5
    assert tables.conform_tracker(lines.drop("area_hq")).filter("area_hq is null").count() == 201


def test_reloaded_sheets_and_their_history(spark):
    header = [" Area Name", "ABM Name", "# Requests Raised\n(A+B+C)", "Delivered (G)", "RTO (I)"]
    run = lambda day: f"/r/ZBM_Reports_{day}/ZBM_Summary_ZN1_x_{day}.xlsx"
    cells = sheet(run("20250101"), header, [" IA1 ", "Ann", "5", "3", "x"], [None, "Bob", " 2 ", "1", "1"], ["Total", None, "7", "4", "1"])
    cells += sheet(run("20250201"), header, ["IA1", "Ann", "9", "3", "2"]) + sheet("no anchor", ["Area"], ["IA1"])
    division = [(3, 1, "Affiliate"), (3, 2, "Code"), (3, 3, "Name"), (3, 4, "# Requests Raised (A+B+C)"), (3, 5, "RTO (I)"),
                (9, 1, "AF"), (9, 2, " 10 "), (9, 3, "Ten"), (9, 4, "12"), (9, 5, "n/a")]
    cells += [("d", "Division", *cell) for cell in division]
    cells, merges = spark.createDataFrame(cells, CELLS), spark.createDataFrame([(run("20250101"), "ZBM", 4, 5, 1, 1)], MERGES)
    mapped = grids.map_headers(cells, merges, grids.locate_table(cells)).filter(F.col("path") == run("20250201"))
    assert found(mapped, "field", "col") == [("area_label", 1), ("area_manager", 2), ("delivered", 4), ("requests_raised", 3), ("rto", 5)]
    reloaded = grids.reload_summaries(cells, merges)
    assert found(reloaded.drop("path")) == [(4, "IA1", "Ann", 5, 3, None, False), (4, "IA1", "Ann", 9, 3, 2, False),
                                            (5, "IA1", "Bob", 2, 1, 1, False), (6, "Total", None, 7, 4, 1, True)]
    assert found(grids.reload_division_summaries(cells)) == [("d", 9, "AF", "10", "Ten", 12, None, False)]
    files = spark.createDataFrame([("/r", run(day), f"ZBM_Reports_{day}", "ZN1", "zone_summary") for day in ("20250101", "20250201")],
                                  "report_root string, path string, run_id string, group_key string, kind string")
    history = trends.zone_report_history(files, reloaded)
    assert found(history, "run_id", "n_areas", "requests_raised", "delivered", "previous_run_id", "requests_raised_change") == [
        ("ZBM_Reports_20250101", 2, 7, 4, None, None), ("ZBM_Reports_20250201", 1, 9, 3, "ZBM_Reports_20250101", 2)]


def test_no_cell_table_is_broadcast(spark, tmp_path):
    header = ["Area Name", "ABM Name", "# Requests Raised", "Delivered (G)", "RTO (I)"]
    cells = [cell for i in range(200) for cell in sheet(f"/r/{i}", header, ["IA1", "Ann", "5", "3", "1"])]
    spark.createDataFrame(cells, CELLS).write.parquet(f"{tmp_path}/cells")  # few bytes for many cells
    spark.createDataFrame([(f"/r/{i}", "ZBM", 4, 5, 1, 1) for i in range(200)], MERGES).write.parquet(f"{tmp_path}/merges")
    cells, merges = spark.read.parquet(f"{tmp_path}/cells"), spark.read.parquet(f"{tmp_path}/merges")
    located = grids.locate_table(cells)
    for job in (located, grids.table_body(cells, located), grids.fill_merged(cells, merges), grids.map_headers(cells, merges, located),
                grids.reload_summaries(cells, merges), grids.reload_division_summaries(cells)):
        assert "Broadcast" not in job._jdf.queryExecution().executedPlan().toString()
    reloaded = grids.reload_summaries(cells, merges)
    files = reloaded.select(F.lit("/r").alias("report_root"), "path", F.col("path").alias("run_id"), F.lit("ZN1").alias("group_key"),
                            F.lit("zone_summary").alias("kind"))
    history = trends.zone_report_history(files, reloaded)
    assert "Broadcast" not in history._jdf.queryExecution().executedPlan().toString()
    assert history.count() == reloaded.count() == 200
