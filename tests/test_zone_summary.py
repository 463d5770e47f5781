import pytest

from samplefunnel.functions.sqltext import zone_summary_sql
from samplefunnel.operators.funnel import zone_summary
from samplefunnel.operators.rules import compile_rules
from samplefunnel.sources.tables import read_lines, read_rules
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("policy,rep", [("return_gated", "rep_email"), ("independent", "rep_email"),
                                         ("independent_hold", "created_by")])
def test_zone_summary_matches_sql(spark, request, which, policy, rep):
    root = request.getfixturevalue(which)
    lines = read_lines(spark, root)
    rules = compile_rules(read_rules(spark, root))
    df = zone_summary(lines, rules, policy, rep)
    assert_same_as_sql(df, root, zone_summary_sql(policy, rep))
