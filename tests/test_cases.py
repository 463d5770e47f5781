"""Hand-built edge cases: small tables made up for the tests, with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from samplefunnel.functions.text import NO_RULE
from samplefunnel.operators import cleaning, facts, funnel, grids, outbox, quality, rules
from samplefunnel.sources.tables import (RULE_SCHEMA, TRACKER_FIELDS, TRACKER_SCHEMA,
                                         MissingColumnsError, conform_tracker, creator_column)

NAMES = [n for n, _ in TRACKER_FIELDS]

BASE = dict(source_file="export_a.xlsx", hcp_code="H1", rep_email="rep1@example.com",
            rep_hq="Town A", area_manager="Area Mgr", area_code="IA000001",
            zone_manager="Zone Mgr", zone_code="ZN000001", zone_email="zone1@example.com",
            area_email="area1@example.com", area_hq="HQ A", division_code="1001",
            affiliate="AF01", division_name="Div One", created_by="Rep One")


def tracker(spark, rows):
    """Tracker lines from dicts; unspecified columns take BASE or null."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {**BASE, "row_ord": i, **r}
        out.append(tuple(full.get(n) for n in NAMES))
    return spark.createDataFrame(out, TRACKER_SCHEMA)


def rule_table(spark, rows):
    return spark.createDataFrame(
        [(i, *(list(sts) + [None] * (4 - len(sts))), ans) for i, (sts, ans) in enumerate(rows, 1)],
        RULE_SCHEMA)


@pytest.fixture
def basic_rules(spark):
    return rules.compile_rules(rule_table(spark, [
        (["Delivered"], "Delivered"), (["Return"], "Return"),
        (["Delivered", "Return"], "Return")]))


def statuses(df):
    return {r["request_id"]: (r["final_status"], r["rule_matched"]) for r in df.collect()}


def test_status_normalised_and_resolved(spark, basic_rules):
    lines = tracker(spark, [
        dict(request_id="R1", status=" DELIVERED "), dict(request_id="R1", status="delivered"),
        dict(request_id="R2", status="Return"), dict(request_id="R2", status="Delivered"),
        dict(request_id="R2", status="On hold"),
        dict(request_id="R3", status="Delivered"), dict(request_id="R3", status=None),
        dict(request_id="R4", status=" Return\t"),
    ])
    got = statuses(rules.final_status(lines, basic_rules))
    assert got == {"R1": ("Delivered", True), "R2": (NO_RULE, False),
                   "R3": (NO_RULE, False), "R4": ("Return", True)}
    sets = {r["request_id"]: r["status_set"] for r in rules.status_sets(lines).collect()}
    assert sets["R3"] == ["delivered", "nan"]


def test_rule_compile_last_row_wins_and_keeps_answers(spark):
    compiled = rules.compile_rules(rule_table(spark, [
        (["Delivered"], "Delivered"), ([" DELIVERED"], "Late answer"),
        (["Return", "Delivered"], None), (["On hold"], "delivered"), ([], "Orphan")]))
    got = {tuple(r["status_set"]): r["final_answer"] for r in compiled.collect()}
    assert got == {("delivered",): "Late answer", ("delivered", "return"): None,
                   ("on hold",): "delivered"}


def test_blank_answer_is_matched_but_unmapped(spark):
    rule_sheet = rules.compile_rules(rule_table(spark, [(["Return"], None),
                                                        (["On hold"], "delivered")]))
    lines = tracker(spark, [dict(request_id="R1", status="Return"),
                            dict(request_id="R2", status="On hold")])
    assert statuses(rules.final_status(lines, rule_sheet)) == {
        "R1": (None, True), "R2": ("delivered", True)}
    f = facts.collapse(lines, rule_sheet)
    unmapped = {r["final_status"]: r["n_facts"] for r in quality.unmapped_statuses(f).collect()}
    assert unmapped == {None: 1, "delivered": 1}


def test_first_non_null_reason_per_column(spark, basic_rules):
    lines = tracker(spark, [
        dict(request_id="R1", status="Return", rto_reason=None, hcp_code=None),
        dict(request_id="R1", status="Return", rto_reason="Doctor Refused to Accept"),
        dict(request_id="R1", status="Return", rto_reason="Incomplete Address", hcp_code="H9"),
    ])
    row = facts.request_reasons(lines, basic_rules).collect()[0]
    assert row["reason_gated"] == "refused"
    fact = facts.request_fact(lines, basic_rules).collect()[0]
    assert fact["hcp_code"] == "H1" and fact["rto_reason"] == "Doctor Refused to Accept"


@pytest.mark.parametrize("status,reason,gated,independent,hold", [
    ("Return", "Non contactable; incomplete address", "incomplete_address",
     "incomplete_address", "incomplete_address"),
    ("Return", None, "non_contactable", None, None),
    ("Return", "Hold Delivery", "non_contactable", None, "hold_delivery"),
    ("Delivered", "Incomplete Address", None, "incomplete_address", "incomplete_address"),
    ("Return", "dr non-contactable", "non_contactable", None, None),
])
def test_reason_policies(spark, basic_rules, status, reason, gated, independent, hold):
    lines = tracker(spark, [dict(request_id="R1", status=status, rto_reason=reason)])
    row = facts.request_reasons(lines, basic_rules).collect()[0]
    assert (row["reason_gated"], row["reason_independent"], row["reason_hold"]) == \
        (gated, independent, hold)
    for policy, expected in (("return_gated", gated), ("independent", independent),
                             ("independent_hold", hold)):
        s = funnel.zone_summary(lines, basic_rules, policy).collect()[0]
        counts = {c: s[f"rto_{c}"] for c in ("incomplete_address", "non_contactable",
                                               "refused", "hold_delivery")}
        want = {c: int(c == expected) for c in counts}
        assert counts == want, policy


def test_request_in_two_areas_counts_in_both(spark, basic_rules):
    lines = tracker(spark, [
        dict(request_id="R1", status="Delivered", area_code="IA1", hcp_code="H1"),
        dict(request_id="R1", status="Delivered", area_code="IA2", hcp_code="H1"),
        dict(request_id="R2", status="Delivered", area_code="IA2", area_manager=None),
    ])
    f = facts.collapse(lines, basic_rules)
    summary = funnel.zone_summary_from_facts(f)
    assert sorted(r["requests_raised"] for r in summary.collect()) == [1, 1]
    totals = funnel.zone_totals(summary).filter("is_total").collect()[0]
    assert totals["unique_hcps"] == 2 and totals["position"] == 3
    # R1 counts in two areas (+1) while R2 is dropped for its missing manager (-1).
    assert quality.zone_total_check(f).count() == 0
    only_r1 = facts.collapse(lines.filter("request_id = 'R1'"), basic_rules)
    check = quality.zone_total_check(only_r1).collect()
    assert [(r["distinct_requests"], r["area_sum"], r["difference"]) for r in check] == [(1, 2, 1)]


def test_status_resolved_before_zone_filter(spark, basic_rules):
    lines = tracker(spark, [dict(request_id="R1", status="Delivered"),
                            dict(request_id="R1", status="Return", zone_code=None)])
    summary = funnel.zone_summary(lines, basic_rules).collect()[0]
    assert summary["rto"] == 1
    extract = cleaning.clean_zone_lines(lines)
    assert extract.count() == 1


def test_dates(spark):
    lines = tracker(spark, [dict(request_date=v) for v in
                            ("13/04/2025", "31/02/2025", "pending", " 2025-04-13 10:30:00",
                             "45000", "", None, "2025-4-13")])
    got = [r["request_date"] for r in cleaning.coerce_dates(lines).orderBy("row_ord").collect()]
    assert got == [dt.date(2025, 4, 13), None, None, dt.date(2025, 4, 13),
                   dt.date(2023, 3, 15), None, None, None]


def test_addresses_and_routes(spark):
    directory = spark.createDataFrame(
        [(1, "AF01", " 1001 ", "Div One", " a@example.com ", None),
         (2, "AF01", "1001", "Div One", "0", None), (3, "AF01", "1001", "Div One", "0.0", None),
         (4, "AF01", "1001", "Div One", "", None), (5, "AF01", "1001", "Div One", None, None),
         (6, "AF01", "1001", "Div One", "a@example.com", None),
         (7, "AF02", "2002", "Div Two", "0", None)],
        "row_ord long, affiliate string, division_code string, division_name string, "
        "email_id string, team string")
    divisions = spark.createDataFrame([("1001", "AF01"), ("2002", "AF09"), ("3003", None)],
                                      "division_code string, affiliate string")
    to = {r["division_code"]: (r["to"], r["skip_reason"])
          for r in outbox.attach_recipients(divisions, directory).collect()}
    assert to == {"1001": (["a@example.com", "a@example.com"], None),
                  "2002": ([], "no valid address"), "3003": ([], "no valid address")}
    routes = spark.createDataFrame(
        [(1, "AF01", "x@example.com"), (2, "AF01", " X@EXAMPLE.COM "), (3, None, "d@example.com")],
        "route_ord long, affiliate string, address string")
    cc = {r["division_code"]: (r["cc"], r["used_default"])
          for r in outbox.route_cc(divisions, routes).collect()}
    assert cc == {"1001": (["x@example.com"], False), "2002": (["d@example.com"], True),
                  "3003": (["d@example.com"], True)}


def test_grid_body_stops_at_two_blank_rows(spark):
    cells = spark.createDataFrame(
        [("f", "ZBM", 1, 1, "Title"), ("f", "ZBM", 3, 1, "Area Name"), ("f", "ZBM", 3, 2, "ABM Name"),
         ("f", "ZBM", 4, 1, "IA1 - X"), ("f", "ZBM", 6, 2, "Mgr"), ("f", "ZBM", 7, 1, " Total "),
         ("f", "ZBM", 10, 1, "Footer"), ("f", "ZBM", 3, 2, "ABM Name")],
        "path string, sheet string, row int, col int, value string")
    located = grids.locate_table(cells).collect()[0]
    assert (located["header_row"], located["header_col"], located["n_headers"],
            located["total_row"]) == (3, 1, 2, 7)
    body = grids.table_body(cells, grids.locate_table(cells)).orderBy("row").collect()
    assert [(r["row"], r["position"], r["is_total"]) for r in body] == [
        (4, 1, False), (6, 2, False), (7, 3, True)]


def test_fill_merged(spark):
    cells = spark.createDataFrame([("f", "ZBM", 1, 1, "Band"), ("f", "ZBM", 1, 2, "own"),
                                   ("f", "ZBM", 5, 5, "alone")],
                                  "path string, sheet string, row int, col int, value string")
    merges = spark.createDataFrame([("f", "ZBM", 1, 2, 1, 2), ("g", "ZBM", 1, 1, 1, 3)],
                                   "path string, sheet string, min_row int, max_row int, "
                                   "min_col int, max_col int")
    got = {(r["row"], r["col"]): (r["value"], r["from_merge"])
           for r in grids.fill_merged(cells, merges).collect()}
    assert got == {(1, 1): ("Band", False), (1, 2): ("Band", True), (2, 1): ("Band", True),
                   (2, 2): ("Band", True), (5, 5): ("alone", False)}


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "x")], "row_ord long, request_id string")
    with pytest.raises(MissingColumnsError) as err:
        conform_tracker(df)
    assert "status" in err.value.missing and "zone_code" in err.value.missing
    assert creator_column(["a", "Input Sample Request: Created By"]) == \
        "Input Sample Request: Created By"
    assert creator_column(["a"]) == "rep_email"


def test_summary_survives_repartitioning(spark, basic_rules):
    lines = tracker(spark, [dict(request_id=f"R{i % 7}", status=("Delivered", "Return")[i % 2],
                                 area_code=f"IA{i % 3}", hcp_code=f"H{i % 5}") for i in range(60)])
    a = funnel.zone_summary(lines, basic_rules)
    b = funnel.zone_summary(lines.repartition(7), basic_rules)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert F is not None


def test_late_lines_revise_status(spark, basic_rules):
    lines = tracker(spark, [
        dict(request_id="R1", status="Delivered", source_file="export_01.xlsx"),
        dict(request_id="R2", status="Delivered", source_file="export_01.xlsx"),
        dict(request_id="R1", status="Return", source_file="export_02.xlsx"),
        dict(request_id="R2", status="Delivered", source_file="export_02.xlsx"),
        dict(request_id="R3", status="Return", source_file="export_02.xlsx"),
    ])
    got = {r["request_id"]: (r["first_source_file"], r["n_lines"], r["n_late_lines"],
                             r["status_before"], r["status_after"], r["changed"])
           for r in quality.late_lines(lines, basic_rules).collect()}
    assert got == {"R1": ("export_01.xlsx", 2, 1, "Delivered", "Return", True),
                   "R2": ("export_01.xlsx", 2, 1, "Delivered", "Delivered", False)}
