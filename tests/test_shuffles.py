"""What large trackers shuffle and hold in memory. All rows are made up for the tests."""

import pytest

from samplefunnel.operators import extracts, facts, followup, rules
from tests.test_trends_and_exports import tracker


@pytest.fixture(scope="module")
def answers(spark):
    sheet = [(1, "delivered", None, "Delivered"), (2, "delivered", "return", "Partly returned")]
    return rules.compile_rules(spark.createDataFrame(sheet, "rule_ord long, status_1 string, status_2 string, final_answer string"))


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_widths_shuffle_only_keys_of_lines(spark, answers, capsys):
    lines = tracker(spark, [{"row_ord": 1, "request_id": "a", "status": "delivered", "hcp_name": "x" * 20}])
    out = extracts.column_widths(extracts.zone_extract(lines, answers))
    steps = plan(out, capsys)
    shuffled = [below for step, below in zip(steps, steps[1:]) if "Exchange hashpartitioning(_id" in step]
    assert shuffled and not any("hcp_name" in columns for columns in shuffled)
    widths = {r["column_name"]: r["width"] for r in out.collect()}
    assert len(widths) == len(extracts.ZONE_EXTRACT_COLUMNS)
    assert (widths["hcp_name"], widths["final_status"]) == (22, len("final_status") + 2)


def test_item_demand_counts_without_copying_lines(spark, answers, capsys):
    lines = tracker(spark, [
        {"row_ord": i, "request_id": request, "hcp_code": hcp, "item_code": "I", "quantity": 2, "request_date": day, "status": "delivered"}
        for i, request, hcp, day in ((1, "a", "h", "01/12/2024"), (2, "b", "h", "31/12/2024"), (2, "b", "h", "31/12/2024"), (3, None, None, "never"))])
    out = followup.item_demand(lines, answers)
    assert not any("Expand" in step for step in plan(out, capsys))
    got = {str(r["month"]): (r["n_requests"], r["n_hcps"], int(r["requested"]), int(r["delivered"]), int(r["unmapped"])) for r in out.collect()}
    assert got == {"2024-12-01": (2, 1, 4, 4, 0), "None": (0, 0, 2, 0, 2)}


def test_facts_shuffle_lines_once(spark, answers, capsys):
    lines = tracker(spark, [
        {"row_ord": 1, "request_id": "a", "status": "return", "rto_reason": None, "rep_hq": None},
        {"row_ord": 2, "request_id": "a", "status": "delivered", "rto_reason": "moved away", "rep_hq": "first"},
        {"row_ord": 3, "request_id": "a", "status": "delivered", "rto_reason": "refused to accept", "rep_hq": "second"},
        {"row_ord": 4, "request_id": "b", "status": "delivered", "zone_code": None}])
    out = facts.collapse(lines, answers, values=("rep_hq",), reason_categories=True)
    assert sum("Exchange hashpartitioning(request_id" in line for line in plan(out, capsys)) == 1
    assert [(r["request_id"], r["rep_hq"], r["_reason_cat"], r["final_status"]) for r in out.collect()] == [
        ("a", "first", None, "Partly returned")]


def test_days_are_parsed_before_lines_are_shuffled(spark, answers, capsys):
    lines = tracker(spark, [{"row_ord": 1, "request_id": "a", "division_code": "D", "request_date": "31/12/2024"}])
    steps = plan(extracts.division_extract(lines, answers), capsys)
    assert any("Exchange hashpartitioning(_id" in step and "dd/MM/yyyy" in below for step, below in zip(steps, steps[1:]))
