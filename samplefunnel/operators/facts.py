"""Request facts: lines collapsed to one row per request and hierarchy key.

One fact per (request_id, key...) takes, independently for each column, the
first non-null value among its lines in ``row_ord`` order, so a fact can mix
lines. The fact carries its request's final status, resolved over *all* the
request's lines, whatever their keys.

Plan: lines are shuffled once, by request_id, with only the columns that facts
need, and sorted once. A window over the request gives its status set, one over
(request_id, keys) the facts; then a broadcast join with the compiled rules.
Lines whose key is null take part in the status set and are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.buckets import classify_reason, line_reason_categories
from samplefunnel.functions.text import status_token
from samplefunnel.operators.rules import resolve

# All rows of a window's group.
WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

ZONE_KEYS = ("zone_code", "area_code")
DIVISION_KEYS = ("division_code",)

# Fact columns in output order (keys excluded).
ZONE_FACT_VALUES = ("zone_manager", "zone_email", "area_manager", "area_email", "rep_hq",
                    "rep_email", "created_by", "hcp_code", "rto_reason", "area_hq")
DIVISION_FACT_VALUES = ("affiliate", "division_name", "rep_email", "created_by", "hcp_code",
                        "rto_reason")


def collapse(lines: DataFrame, rules: DataFrame, keys: Sequence[str] = ZONE_KEYS,
             values: Sequence[str] = ZONE_FACT_VALUES, reason_categories: bool = False) -> DataFrame:
    """Facts per (request_id, *keys) with ``final_status`` and ``rule_matched``.

    ``lines`` are the lines over which statuses are resolved (all lines for
    summaries, the cleaned lines for extract-side reports). With
    ``reason_categories`` the first reason is carried as its categories
    (``_reason_cat``) rather than as text: reasons can be
    long remarks, and summaries need only the category.
    """
    categories = line_reason_categories() if reason_categories else {}
    # A reason without a category is still the first one: a struct that holds null isn't null.
    firsts = {c: F.when(F.col("rto_reason").isNotNull(), F.struct(category.alias("v"))) for c, category in categories.items()}
    keyed = lines.filter(F.col("request_id").isNotNull()).select(
        "request_id", *keys, "row_ord", *values, *[first.alias(c) for c, first in firsts.items()],
        status_token("status").alias("_status"))
    # Both windows need the same order, so that lines are sorted once.
    per_request = Window.partitionBy("request_id").orderBy(*keys, "row_ord").rowsBetween(*WHOLE)
    per_fact = Window.partitionBy("request_id", *keys).orderBy("row_ord")
    groups = (keyed.withColumn("status_set", F.array_sort(F.collect_set("_status").over(per_request)))
              .withColumns({c: F.first(c, ignorenulls=True).over(per_fact.rowsBetween(*WHOLE)) for c in (*values, *firsts)}
                           | {"_line": F.row_number().over(per_fact)})
              .filter("_line = 1").dropna(subset=list(keys)))
    return resolve(groups, rules).select(
        "request_id", *keys, *values, *[F.col(c)["v"].alias(c) for c in firsts], "final_status", "rule_matched")


def request_fact(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Zone facts with the output columns of the request-fact table."""
    facts = collapse(lines, rules)
    return facts.select("request_id", "zone_code", "area_code", "zone_manager", "zone_email",
                        "area_manager", "area_email", "rep_hq", "rep_email", "created_by",
                        "hcp_code", "final_status", "rto_reason", "area_hq")


def request_reasons(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Each zone fact's return-reason category under the three reason policies."""
    facts = collapse(lines, rules)
    return facts.select(
        "request_id", "zone_code", "area_code", "final_status",
        classify_reason("rto_reason", "final_status", "return_gated").alias("reason_gated"),
        classify_reason("rto_reason", "final_status", "independent").alias("reason_independent"),
        classify_reason("rto_reason", "final_status", "independent_hold").alias("reason_hold"),
    )


# Reference SQL (see samplefunnel.functions.sqltext).
_FACTS = f"WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()},{sqltext.facts_cte()}"

REQUEST_FACT_SQL = f"""{_FACTS}
SELECT request_id, zone_code, area_code, zone_manager, zone_email, area_manager, area_email,
       rep_hq, rep_email, created_by, hcp_code, final_status, rto_reason, area_hq
FROM facts"""

REQUEST_REASONS_SQL = f"""{_FACTS}
SELECT request_id, zone_code, area_code, final_status,
       {sqltext.reason_case('return_gated')} AS reason_gated,
       {sqltext.reason_case('independent')} AS reason_independent,
       {sqltext.reason_case('independent_hold')} AS reason_hold
FROM facts"""
