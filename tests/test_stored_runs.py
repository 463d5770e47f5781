"""Messages, logs and audits of stored report runs, and files as storage lists them. All rows are made up for the tests."""

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from samplefunnel.functions import text
from samplefunnel.operators import extracts, grids, outbox, rules
from samplefunnel.operators.sheet_html import sheet_html
from samplefunnel.plans import intake, reports
from samplefunnel.sources import exports, tables
from tests.test_trends_and_exports import tracker

CELLS = "path string, sheet string, row int, col int, value string"
MERGES = "path string, sheet string, min_row int, max_row int, min_col int, max_col int"
AS_OF = dt.datetime(2025, 1, 2, 9)


@pytest.fixture(scope="module")
def delivered(spark):
    return rules.compile_rules(spark.createDataFrame([(1, "delivered", "Delivered")], "rule_ord long, status_1 string, final_answer string"))


def sheet(path, *rows, first=3):
    """The cells of a sheet from its rows; None leaves a cell out."""
    return [(path, "ZBM", first + i, 1 + j, value) for i, row in enumerate(rows) for j, value in enumerate(row) if value is not None]


def html_of(spark, cells, merges):
    cells = spark.createDataFrame(cells, CELLS)
    located = grids.locate_table(cells)
    found = sheet_html(cells, spark.createDataFrame(merges, MERGES), located, grids.table_body(cells, located))
    return {r["path"]: (r["n_body_rows"], re.findall(r"<tr.*?</tr>", r["html"], re.S)) for r in found.collect()}


def test_merged_cells_are_shown_once(spark):
    cells = sheet("f", [" Area Name", "ABM\nName", "# <Raised>"], ["IA1 & co", "Ann", "1"], [None, "Bob", " 2 "], [None, None, None],
                  ["IA2", "Wide", None], ["Total", None, "3"])
    merges = [("f", "ZBM", 1, 2, 1, 9),   # a title above the table
              ("f", "ZBM", 4, 6, 1, 1),   # a label over two rows and a blank one, which isn't shown
              ("f", "ZBM", 7, 7, 2, 5),   # goes on to the right of the table
              ("other", "ZBM", 3, 9, 1, 3)]
    n, rows = html_of(spark, cells + sheet("plain", ["Area Name"], ["IA3"]) + sheet("none", ["Zone"]), merges)["f"]
    assert n == 4
    assert rows == ["<tr><th>Area Name</th><th>ABM\nName</th><th># &lt;Raised&gt;</th></tr>",
                    '<tr><td rowspan="2">IA1 &amp; co</td><td>Ann</td><td>1</td></tr>', "<tr><td>Bob</td><td>2</td></tr>",
                    '<tr><td>IA2</td><td colspan="2">Wide</td></tr>',
                    '<tr class="total" style="font-weight:bold;background:#e8e8e8"><td>Total</td><td>-</td><td>3</td></tr>']


def test_rows_wholly_inside_a_merged_range_stay_rows(spark):
    cells = sheet("f", ["Area Name", "ABM Name"], ["Both", None], ["hidden", "hidden"])
    n, rows = html_of(spark, cells, [("f", "ZBM", 4, 5, 1, 2)])["f"]
    assert n == 2 and rows[1:] == ['<tr><td rowspan="2" colspan="2">Both</td></tr>', "<tr></tr>"]


def test_log_keeps_one_copy_of_each_run(spark, tmp_path):
    path = str(tmp_path / "log")

    def log(run, day, *groups, fail=False):
        rows = spark.createDataFrame([(dt.datetime(2025, 1, day), "zone", g, None, "a@x", dt.date(2025, 1, day), run) for g in groups],
                                     outbox.SEND_LOG_SCHEMA)
        if fail:
            lost = F.when(F.col("group_key") == groups[-1], F.raise_error(F.lit("lost input")).cast("string")).otherwise("a@x")
            rows = rows.repartition(4, "group_key").withColumn("recipients", lost)
        outbox.append_send_log(rows, path, run)

    def logged():
        return sorted((r["run_id"], r["run_date"].day, r["group_key"]) for r in outbox.read_send_log(spark, path).collect())

    log("r1", 1, "Z1", "Z2")
    log("r2", 1, "Z1")
    log("r1", 2, "Z2")  # repeated on a later day, with fewer messages
    assert logged() == [("r1", 2, "Z2"), ("r2", 1, "Z1")]
    with pytest.raises(Exception, match="lost input"):
        log("r1", 3, "Z1", "Z2", "Z3", "Z4", fail=True)
    assert logged() == [("r1", 2, "Z2"), ("r2", 1, "Z1")]
    log("r1", 3)  # repeated without any message
    assert logged() == [("r2", 1, "Z1")]


def test_csv_exports_load_by_their_headers(spark, tmp_path):
    names = [name for name in tables.REQUIRED_COLUMNS if name not in ("request_id", "status", "rto_reason", "quantity")]
    rest, blanks = ",".join(names), "," * (len(names) - 1)
    (tmp_path / "a.csv").write_text(f'﻿request_id,status,rto_reason,quantity,{rest}\nR1,Delivered,"two\nlines, ""quoted""",NA,{blanks}\n'
                                    f'R2, NA ,N/A,3,{blanks}\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(f"extra,{rest},quantity,rto_reason,status,request_id\n?,{blanks},4.0,Refused,Return,R3\n")
    got = tables.tracker_load(spark, str(tmp_path), fmt="csv")
    assert got.dtypes == spark.createDataFrame([], tables.TRACKER_SCHEMA).dtypes
    assert [tuple(r) for r in got.orderBy("row_ord").select("request_id", "status", "rto_reason", "quantity").collect()] == [
        ("R1", "Delivered", 'two\nlines, "quoted"', None), ("R2", None, None, 3), ("R3", "Return", "Refused", 4)]
    assert {os.path.basename(r["source_file"]) for r in got.select("source_file").collect()} == {"a.csv", "b.csv"}
    (tmp_path / "c.csv").write_text(f"request_id,status,{rest.replace('zone_code,', '')}\n")
    with pytest.raises(tables.MissingColumnsError, match="quantity, rto_reason, zone_code"):
        tables.tracker_load(spark, str(tmp_path), fmt="csv")
    headers = spark.createDataFrame([("Req No", "request_id", True), ("State", "status", True)], "header string, column_name string, required boolean")
    (tmp_path / "own").mkdir()
    (tmp_path / "own/d.csv").write_text("State,Req No\nopen,R9\n")
    assert exports.load_csv(spark, str(tmp_path / "own"), headers).select("request_id", "status").collect() == [("R9", "open")]


def test_more_rows_are_written_by_more_tasks_in_order(spark, delivered, tmp_path, monkeypatch):
    lines = tracker(spark, [{"request_id": f"R{i * 7 % 90:02}", "zone_code": "ZN1" if i % 10 else "ZN2", "area_code": f"A{i % 3}"} for i in range(90)])
    extract = extracts.zone_extract(lines, delivered)
    counts = []
    for size in (1000, 10):
        monkeypatch.setattr(extracts, "ROWS_PER_TASK", size)
        extracts.write_extracts(extract, f"{tmp_path}/{size}", 90)
        parts = sorted((tmp_path / str(size) / "group_key=ZN1").glob("*.parquet"))
        counts.append(len(parts))
        rows = [tuple(r) for part in parts for r in spark.read.parquet(str(part)).select("area_code", "request_id", "row_ord").collect()]
        assert len(rows) == 81 and rows == sorted(rows)
    assert counts[0] == 1 and counts[1] > 5


def test_intake_refreshes_changed_zones_once(spark, delivered, tmp_path):
    lines = tracker(spark, [{"request_id": "a", "zone_code": "ZN1"}, {"request_id": "b", "zone_code": "ZN2"}, {"request_id": "c", "zone_code": "ZN3"}])
    names = ["request_id", "status", "zone_code", "area_code", "area_manager", "rep_email", "hcp_code"]
    headers = spark.createDataFrame([(n.upper(), n, n in ("request_id", "status")) for n in names], "header string, column_name string, required boolean")
    rows = [("new", 1, [n.upper() for n in names]), ("new", 2, ["d", "delivered", "ZN1", "A1", "Ann", "r", "h"]),
            ("new", 3, ["b", "lost", "ZN4", "A1", "Ann", "r", "h"]),  # also takes ZN2's request out of 'delivered'
            ("new", 4, [None, "delivered", "ZN3", "A1", "Ann", "r", "h"]), ("bad", 1, ["STATUS"]), ("bad", 2, ["x"])]
    rows = spark.createDataFrame(rows, "path string, sheet_row long, cells array<string>")
    got = intake.export_intake(lines, delivered, rows, headers, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {("ZN1", 1, 1, 2, 1, 2, 0, 0, True), ("ZN2", 0, 1, 1, 1, 0, 0, 0, True),
                                                 ("ZN3", 1, 1, 1, 1, 1, 0, 0, False), ("ZN4", 1, 0, 1, 0, 0, 0, 0, True)}
    assert sorted(os.listdir(tmp_path / "intake/zone_summary"))[-3:] == ["group_key=ZN1", "group_key=ZN2", "group_key=ZN4"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/intake/exports/rejected").collect()] == [("bad", ["request_id"])]
    held = spark.read.parquet(f"{tmp_path}/intake/tracker")
    assert held.count() == 6 and held.filter("source_file = 'new'").agg(F.min("row_ord")).first()[0] > 2
    again = intake.export_intake(held, delivered, rows, headers, str(tmp_path / "again"))
    assert {(r["new_lines"], r["summary_changed"]) for r in again.collect()} == {(0, False)}


def test_interrupted_run_is_finished(spark, delivered, tmp_path):
    lines = tracker(spark, [{"request_id": str(i), "zone_code": f"ZN{i % 3}"} for i in range(12)])
    run = lines, delivered, "run", AS_OF, str(tmp_path)
    whole = {(r["kind"], r["group_key"]): r["n_rows"] for r in reports.complete_zone_reports(*run).collect()}
    extract = tmp_path / "run/zone_extract"
    kept = {p: p.stat().st_mtime_ns for p in extract.glob("group_key=ZN2/*.parquet")}
    shutil.rmtree(extract / "group_key=ZN0")
    two = spark.read.parquet(str(extract / "group_key=ZN1")).limit(2).toPandas()
    shutil.rmtree(extract / "group_key=ZN1")
    os.makedirs(extract / "group_key=ZN1")
    two.to_parquet(extract / "group_key=ZN1/part-0.parquet")
    shutil.rmtree(tmp_path / "run/zone_summary")

    got = reports.resume_zone_reports(*run).collect()
    assert {(r["kind"], r["group_key"]): r["n_rows"] for r in got} == whole and all(r["stored_rows"] == r["n_rows"] for r in got)
    assert {r["group_key"]: (r["found"], r["rewritten"]) for r in got if r["kind"] == "zone_extract"} == {
        "ZN0": ("missing", True), "ZN1": ("incomplete", True), "ZN2": ("whole", False)}
    assert {r["found"] for r in got if r["kind"] == "zone_summary"} == {"missing"}
    assert kept == {p: p.stat().st_mtime_ns for p in extract.glob("group_key=ZN2/*.parquet")}
    assert spark.read.parquet(str(extract)).select("row_ord").distinct().count() == 12
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "run").glob("zone_*/*/*.parquet")}
    assert not any(r["rewritten"] for r in reports.resume_zone_reports(*run).collect())
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "run").glob("zone_*/*/*.parquet")}


def test_written_extracts_equal_the_resolved_ones(spark, delivered, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_TASK", 5)
    # Requests in several areas and zones, one without an id, a late status without a rule, repeated lines.
    lines = tracker(spark, [{"row_ord": i // 2, "request_id": None if i % 8 < 2 else f"R{i // 2 % 5}", "zone_code": f" ZN{i // 2 % 2}", "area_code": f"A{i // 2 % 3}",
                             "division_code": "D1 ", "request_date": "02/01/2025", "status": "lost" if i // 2 == 17 else "delivered"} for i in range(40)])
    for kind, parts_of, whole in (("zone", extracts.zone_parts, extracts.zone_extract), ("division", extracts.division_parts, extracts.division_extract)):
        rows, statuses = parts_of(lines, delivered)
        plan = extracts._resolved_in_order(rows, statuses, 8)._jdf.queryExecution().executedPlan().toString()
        wide = [line for line in plan.splitlines() if "Exchange " in line and "rangepartitioning" in line]
        assert len(wide) == 1 and "hashpartitioning(group_key" not in plan  # sorted as they were dealt out
        extracts.write_extracts(rows, f"{tmp_path}/{kind}", 40, statuses)
        want = whole(lines, delivered)
        got = spark.read.schema(want.schema).parquet(f"{tmp_path}/{kind}").select(want.columns)
        assert got.count() == 40 and got.exceptAll(want).count() == 0
        for group in (tmp_path / kind).glob("group_key=*"):
            parts = [spark.read.parquet(str(part)).collect() for part in sorted(group.glob("*.parquet"))]
            order = [(r["area_code"], r["request_id"] is None, r["request_id"] or "", r["row_ord"]) for part in parts for r in part]
            assert order == sorted(order)


def test_resuming_stores_no_copy_of_the_extract_lines(spark, delivered, tmp_path, monkeypatch):
    stored, store = [], reports.cut_lineage
    monkeypatch.setattr(reports, "cut_lineage", lambda df: stored.append(df.columns) or store(df))
    lines = tracker(spark, [{"request_id": str(i), "zone_code": f"ZN{i % 3}"} for i in range(6)])
    got = reports.resume_zone_reports(lines, delivered, "run", AS_OF, str(tmp_path)).collect()
    assert len(got) == 6 and all(r["found"] == "missing" and r["stored_rows"] == r["n_rows"] for r in got)
    assert stored and not any("docket_no" in columns for columns in stored)


def test_trimming_tells_bare_texts_from_spaced_ones(spark):
    texts = [t for c in map(chr, [*range(1, 0x2100), 0x3000, 0x1F600]) for t in (c, f"{c}a", f"a{c}", f"a{c}b")] + ["", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.filter(~text.strip_ws("t").eqNullSafe(F.regexp_replace("t", text._EDGE_WS, ""))).count() == 0
