"""Trends, raw exports, report runs and text rules on small tables made up for the tests."""

import datetime as dt
import os
import re
import unicodedata
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from samplefunnel import jobs
from samplefunnel.functions.dates import to_day
from samplefunnel.functions.text import casefold, norm
from samplefunnel.operators import extracts, funnel, grids, outbox, quality, rules, trends
from samplefunnel.operators.facts import collapse
from samplefunnel.plans import release, reports
from samplefunnel.sources import exports
from samplefunnel.sources.tables import MissingColumnsError, TRACKER_SCHEMA


DEFAULTS = {"source_file": "x_2025-01.xlsx", "status": "delivered", "zone_code": "ZN1", "zone_manager": "Zed",
            "area_code": "A1", "area_manager": "Ann", "rep_email": "rep@x", "hcp_code": "H1"}


def tracker(spark, rows):
    """Tracker lines with sensible values where a row names none."""
    names = TRACKER_SCHEMA.names
    return spark.createDataFrame(
        [tuple({**DEFAULTS, "row_ord": i, **r}.get(n) for n in names) for i, r in enumerate(rows)], TRACKER_SCHEMA)


@pytest.fixture(scope="module")
def rule_table(spark):
    sheet = [(1, "delivered", None, "Delivered"), (2, "return", None, "Return"), (3, "pending", None, "Request Raised"),
             (4, "delivered", "return", "Return")]
    return rules.compile_rules(spark.createDataFrame(sheet, "rule_ord long, status_1 string, status_2 string, final_answer string"))


def test_case_folding_is_complete(spark):
    # Python and Java know different newest characters; those of Unicode 3.2 are in both.
    characters = [c for c in map(chr, range(1, 0x1F000)) if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs")]
    texts = ["".join(characters[i:i + 7]) for i in range(0, len(characters), 7)] + ["ΑΣ ΑΣ", "Straße", "STRASSE", "😀ß"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", casefold(F.col("t"))).collect()
    wrong = [(t, f) for t, f in got if f != t.casefold()]
    assert not wrong, wrong[:5]
    assert spark.createDataFrame([(" Groß\t",)], "t string").select(norm("t")).first()[0] == "gross"


def test_numbers_of_any_length(spark):
    days = spark.createDataFrame([("0000045000",), ("45000",), ("99999999999999999999",), ("2958466",)], "t string")
    assert [r[0] for r in days.select(to_day("t")).collect()] == [dt.date(2023, 3, 15)] * 2 + [None, None]
    counts = spark.createDataFrame([("1234567890123456789",), ("9" * 30,), ("x",)], "t string")
    assert [r[0] for r in counts.select(grids._as_int(F.col("t"))).collect()] == [1234567890123456789, None, None]


def test_lines_without_request_keep_a_null_status(spark, rule_table):
    lines = tracker(spark, [{"request_id": "a", "status": "Delivered"}, {"request_id": None}, {"request_id": None}])
    got = rules.line_status(lines, rule_table).select("request_id", "final_status").collect()
    assert sorted(map(tuple, got), key=str) == [("a", "Delivered"), (None, None), (None, None)]


def test_trend_keeps_the_month_of_the_first_export(spark, rule_table):
    lines = tracker(spark, [
        {"request_id": "a", "status": "pending", "source_file": "x_2025-01.xlsx"},
        {"request_id": "b", "status": "delivered", "source_file": "x_2025-01.xlsx"},
        {"request_id": "b", "status": "return", "source_file": "x_2025-02.xlsx"},
        {"request_id": "c", "status": "odd", "source_file": "nodate"}])
    facts = collapse(lines, rule_table)
    got = {r["export_month"]: r.asDict() for r in trends.zone_status_trend(facts, lines).collect()}
    assert set(got) == {"2025-01", None}
    assert (got["2025-01"]["requests_raised"], got["2025-01"]["pending_ho"], got["2025-01"]["rto"], got["2025-01"]["delivered"]) == (2, 1, 1, 0)
    assert got[None]["unmapped"] == 1


def test_rep_activity_adds_up_to_the_summary(spark, sf001):
    rows = jobs.rep_activity(spark, sf001)
    sums = rows.groupBy(*funnel.AREA_KEYS).agg(F.sum("requests_raised"), F.sum("delivered"), F.sum("returned"), F.count("rep_email"))
    summary = jobs.zone_summary(spark, sf001).select(*funnel.AREA_KEYS, "requests_raised", "delivered", "rto", "unique_reps")
    assert sums.exceptAll(summary).count() == 0 and summary.exceptAll(sums).count() == 0


def test_open_requests(spark, rule_table):
    lines = tracker(spark, [
        {"request_id": "a", "status": "pending", "request_date": "2025-03-01"},
        {"request_id": "a", "status": "pending", "request_date": "27/02/2025"},
        {"request_id": "b", "status": "delivered", "request_date": "2025-03-05"},
        {"request_id": "c", "status": "pending", "request_date": "soon"}])
    got = trends.open_requests(collapse(lines, rule_table), lines).select("request_id", "stage", "opened_on", "age_days")
    assert sorted(map(tuple, got.collect())) == [("a", "pending_ho", dt.date(2025, 2, 27), 6), ("c", "pending_ho", None, None)]


def test_carriers_count_each_line_once(spark):
    day = lambda n: {"transporter": " Fast\t", "status": "DELIVERED", "dispatch_date": "2025-01-01", "delivery_date": f"2025-01-{n:02}"}
    lines = tracker(spark, [day(3), day(5), day(11), day(2), {**day(4), "row_ord": 0}, {**day(1), "dispatch_date": "2025-01-02"},
                            {"transporter": "FAST", "status": "return "}, {"transporter": " "}, {"transporter": None}])
    lines = lines.filter("not (row_ord = 0 and delivery_date = '2025-01-04')").unionAll(lines.filter("delivery_date = '2025-01-05'"))
    assert [tuple(r) for r in trends.carrier_performance(lines).collect()] == [("fast", 6, 5, 1, 1 / 6, 4, 3.0, 10)]


def test_raw_exports_load_by_header(spark, tmp_path):
    headers = [("Request No", "request_id", True), ("Req. No", "request_id", True), ("Status", "status", True),
               ("Qty", "quantity", False), ("Reason", "rto_reason", False)]
    rows = [("b", 1, ["Qty", "extra", "Status", "Req. No", "Status"]), ("b", 2, ["12.0", "?", "open", "R1", "other"]),
            ("b", 3, ["two boxes", None, " NA ", "R2"]), ("b", 4, []), ("b", 5, ["-7", "", "", "line\nbreak"]),
            ("a", 1, ["Request No", "Status", "Reason"]), ("a", 2, ["R0", "n/a", "#N/A"]), ("a", 3, [None, "x", " kept "]),
            ("c", 1, ["Request No", "Qty"]), ("c", 2, ["R9", "1"]), ("d", 2, ["no header row"])]
    got = exports.load_exports(spark.createDataFrame(rows, "path string, sheet_row long, cells array<string>"),
                               spark.createDataFrame(headers, "header string, column_name string, required boolean"), str(tmp_path))
    assert [tuple(r) for r in got.orderBy("row_ord").select("source_file", "sheet_row", "request_id", "status", "quantity", "rto_reason").collect()] == [
        ("a", 2, "R0", "n/a", None, None), ("a", 3, None, "x", None, " kept "), ("b", 2, "R1", "open", 12, None),
        ("b", 3, "R2", None, None, None), ("b", 4, None, None, None, None), ("b", 5, "line\nbreak", None, -7, None)]
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert {r["path"]: r["missing"] for r in rejected} == {"c": ["status"], "d": ["request_id", "status"]}


def test_report_run_lists_paths_that_open(spark, rule_table, tmp_path):
    lines = tracker(spark, [{"request_id": "a", "zone_code": "ZN1 "}, {"request_id": "b", "zone_code": "ZN2"},
                            {"request_id": "c", "zone_code": "ZN%+"}])
    run = lambda source: reports.complete_zone_reports(source, rule_table, "run1", dt.datetime(2025, 1, 2), str(tmp_path))
    for _ in range(2):  # a repeated run replaces its files
        manifest = run(lines).collect()
        assert sorted((r["kind"], r["group_key"], r["n_rows"]) for r in manifest) == [
            ("zone_extract", "ZN%+", 1), ("zone_extract", "ZN1", 1), ("zone_extract", "ZN2", 1),
            ("zone_summary", "ZN%+", 2), ("zone_summary", "ZN1 ", 2), ("zone_summary", "ZN2", 2)]
        assert all(os.path.isdir(urlparse(r["path"]).path if "%" not in r["path"] else re.sub("^file:/*", "/", r["path"])) for r in manifest)
    lost = F.when(F.col("request_id") == "c", F.raise_error(F.lit("lost input")).cast("string")).otherwise("x")
    with pytest.raises(Exception, match="lost input"):
        run(lines.withColumn("sku", lost))  # read by the extracts only, after the summaries are replaced
    assert spark.read.parquet(f"{tmp_path}/run1/manifest_zone").count() == 0


def test_log_and_totals_of_a_mailing_run(spark, tmp_path):
    schema = "group_key string, to array<string>, skip_reason string"
    zones = spark.createDataFrame([("Z1", ["a@x", "a@x"], None), ("Z2", [], "no valid address"), ("Z3", ["b@x"], None)], schema)
    none = zones.limit(0)
    assert [tuple(r) for r in outbox.run_totals(zones, none).collect()] == [("zone", 3, 2, 3), ("division", 0, 0, 0)]
    names = spark.createDataFrame([("Z1", "One")], "zone_code string, zone_name string")
    divisions = names.toDF("division_code", "division_name")
    path = str(tmp_path / "log")
    for run, day in (("r1", 1), ("r2", 1), ("r1", 2)):
        outbox.append_send_log(outbox.send_log_rows(zones, names, none, divisions, run, dt.datetime(2025, 1, day, 9)), path, run)
    got = outbox.read_send_log(spark, path).select("run_id", "run_date", "group_key").collect()
    assert sorted(map(tuple, got)) == [("r1", dt.date(2025, 1, 2), "Z1"), ("r1", dt.date(2025, 1, 2), "Z3"),
                                       ("r2", dt.date(2025, 1, 1), "Z1"), ("r2", dt.date(2025, 1, 1), "Z3")]


def test_schema_check_names_missing_columns(spark, tmp_path):
    tracker(spark, [{}]).drop("status", "sku").write.parquet(f"{tmp_path}/request_lines.parquet")
    with pytest.raises(MissingColumnsError, match="status, sku"):
        jobs.schema_check(spark, str(tmp_path))


def test_summary_table_marks_and_escapes(spark, rule_table):
    lines = tracker(spark, [{"request_id": "a", "area_manager": "A & <B>"}])
    html = outbox.html_table(funnel.zone_totals(funnel.zone_summary(lines, rule_table))).first()["html"]
    rows = re.findall(r"<tr[^>]*>.*?</tr>", html)
    assert len(rows) == 3 and "<td>A &amp; &lt;B&gt;</td>" in rows[1] and "<td>-</td><td>Total</td>" in rows[2]


def test_top_values_cut_before_the_shuffle(spark, sf001):
    top = jobs.top_values(spark, sf001)
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_extract_rows_come_from_the_source(spark, rule_table):
    lines = tracker(spark, [{"request_id": "b", "area_code": "A2"}, {"request_id": "a", "area_code": "A1", "request_date": "01/02/2025"}])
    extract = extracts.zone_extract(lines, rule_table)
    assert [tuple(r) for r in extract.orderBy(*extracts.extract_order()).select("group_key", "request_id", "request_date").collect()] == [
        ("ZN1", "a", dt.date(2025, 2, 1)), ("ZN1", "b", None)]
    foreign = extract.unionByName(extract.limit(1).withColumn("sku", F.lit("other")))
    assert [tuple(r) for r in quality.source_check(foreign, lines).collect()] == [("ZN1", 3, 1)]
    assert [tuple(r) for r in quality.source_check(extract, lines).collect()] == [("ZN1", 2, 0)]
    moved = extract.withColumns({"sku": F.col("hcp_code"), "hcp_code": F.col("sku")})  # same values, another column
    assert [tuple(r) for r in quality.source_check(moved.unionByName(extract.limit(1)), lines.limit(1)).collect()] == [("ZN1", 3, 2)]


def test_release_holds_only_faulty_zones(spark, rule_table, tmp_path):
    lines = tracker(spark, [{"request_id": "a", "zone_email": "z1@x"}, {"request_id": "b", "zone_email": "z1@x"},
                            {"request_id": "c", "zone_code": "ZN2", "zone_email": "0"},
                            {"request_id": "d", "zone_code": "ZN3 ", "zone_email": "z3@x"}])
    run = lambda: release.daily_release(lines, rule_table, "run1", dt.datetime(2025, 1, 2), str(tmp_path), "me@x")
    for _ in range(2):  # a repeated run replaces its messages and log
        assert sorted(map(tuple, run().collect())) == [
            ("ZN1", 2, 0, 2, 2, 0.0, None, True), ("ZN2", 1, 0, 1, 1, 0.0, "no valid address", False),
            ("ZN3", 1, 0, 1, None, None, "no summary", False)]
        assert [r["to"] for r in spark.read.parquet(f"{tmp_path}/run1/released").collect()] == [["z1@x"]]
        assert [r["recipients"] for r in spark.read.parquet(f"{tmp_path}/run1/release_log").collect()] == ["z1@x"]


def test_release_checks_find_foreign_rows_and_gaps(spark):
    lines = tracker(spark, [{"zone_code": z} for z in ("ZN1", " ZN1", "ZN2", "ZN2", "ZN3")])
    messages = spark.createDataFrame([(z, None) for z in ("ZN1", "ZN2", "ZN3", "ZN4")], "group_key string, skip_reason string")
    written = spark.createDataFrame([(0, "a", "ZN1"), (1, None, "ZN1"), (2, "b", "ZN2"), (4, "c", "ZN2"), (4, "c", "ZN3")], release.EXTRACT_KEYS)
    summary = spark.createDataFrame([("ZN1", True, 1), ("ZN1", False, 9), ("ZN2", True, 2), ("ZN3", True, 2), ("ZN4", True, 0)],
                                    "zone_code string, is_total boolean, requests_raised long")
    assert sorted(map(tuple, release.release_checks(messages, written, summary, lines).collect())) == [
        ("ZN1", 2, 0, 1, 1, 0.0, None, True), ("ZN2", 2, 1, 2, 2, 0.0, "foreign rows", False),
        ("ZN3", 1, 0, 1, 2, 0.5, "count gap", False), ("ZN4", 0, 0, 0, 0, None, "count gap", False)]
