"""How extracts find the status of each line's request."""

import pytest

from samplefunnel.operators import extracts, rules
from tests.test_trends_and_exports import tracker


@pytest.mark.parametrize("extract", [extracts.zone_extract, extracts.division_extract])
def test_lines_are_not_sorted_for_their_status(spark, capsys, extract):
    sheet = spark.createDataFrame([(1, "delivered", "Delivered")], "rule_ord long, status_1 string, final_answer string")
    rows = [{"row_ord": i, "request_id": request, "division_code": "D"} for i, request in ((1, "a"), (2, "a"), (3, None))]
    lines = tracker(spark, rows)
    out = extract(lines, rules.compile_rules(sheet))
    out.explain()
    assert "ShuffledHashJoin [_id" in capsys.readouterr().out
    assert {r["row_ord"]: r["final_status"] for r in out.collect()} == {1: "Delivered", 2: "Delivered", 3: None}
