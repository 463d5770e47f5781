"""Funnel summaries: reach, status buckets and return reasons per area or division.

Every summary is one aggregation over request facts, so the partial
aggregation runs on the map side and a zone that holds a large share of
all facts is combined before the shuffle. Distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions.buckets import (BUCKETS, COUNT_COLUMNS, classify_reason, fact_reason,
                                            funnel_aggregates, in_any_bucket, with_subtotals)
from samplefunnel.functions import sqltext
from samplefunnel.functions.text import first_nn
from samplefunnel.operators.cleaning import clean_division_lines, clean_zone_lines
from samplefunnel.operators.dimensions import division_labels
from samplefunnel.operators.facts import DIVISION_KEYS, ZONE_KEYS, collapse
from samplefunnel.session import cut_lineage

AREA_KEYS = ("zone_code", "area_code", "area_manager")
# Fact columns that label a summary row.
ZONE_LABEL_VALUES = ("area_manager", "rep_hq", "area_hq")

SUMMARY_COLUMNS = ("zone_code", "area_code", "area_label", "area_manager") + COUNT_COLUMNS
DIVISION_SUMMARY_COLUMNS = ("division_code", "affiliate", "division_name") + COUNT_COLUMNS


def area_facts(facts: DataFrame) -> DataFrame:
    """Facts that form summary rows: an area manager is required."""
    return facts.filter(F.col("area_manager").isNotNull())


def area_label_aggregates() -> list[Column]:
    """First rep and area HQs by request id, per summary row (for the area label)."""
    return [
        first_nn("rep_hq", "request_id").alias("rep_hq"),
        first_nn("area_hq", "request_id").alias("area_hq"),
    ]


def area_label(code: str = "area_code") -> Column:
    """'code - area HQ', falling back to the rep HQ, or the code alone."""
    hq = F.coalesce(F.col("area_hq"), F.col("rep_hq"))
    return F.when(hq.isNull(), F.col(code)).otherwise(F.concat(F.col(code), F.lit(" - "), hq))


def reach_counts(facts: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Distinct reps and doctors reached, and the fact count, per area row."""
    return (area_facts(facts).groupBy(*keys)
            .agg(F.countDistinct("rep_email").alias("n_reps"),
                 F.countDistinct("hcp_code").alias("n_hcps"),
                 F.count(F.lit(1)).alias("n_facts")))


def bucket_counts(facts: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Facts per bucket, the two subtotals and the unmapped rest, per area row."""
    fs = F.col("final_status")
    out = (area_facts(facts).groupBy(*keys)
           .agg(*[F.count_if(F.coalesce(fs.isin(*BUCKETS[b]), F.lit(False))).alias(b)
                  for b in BUCKETS],
                F.count_if(~in_any_bucket(fs)).alias("unmapped"),
                F.count(F.lit(1)).alias("n_facts")))
    out = with_subtotals(out)
    return out.select(*keys, "cancelled", "pending_ho", "pending_invoice", "pending_dispatch",
                      "delivered", "in_transit", "rto", "dispatched", "sent_to_hub",
                      "unmapped", "n_facts")


def summary_facts(lines: DataFrame, rules: DataFrame, rep_col: str = "rep_email",
                  keys: Sequence[str] = ZONE_KEYS, labels: Sequence[str] = ZONE_LABEL_VALUES) -> DataFrame:
    """Facts with just what summaries need: labels, reach columns and reason categories."""
    values = list(dict.fromkeys([*labels, rep_col, "hcp_code"]))
    return collapse(lines, rules, keys, values, reason_categories=True)


def funnel_summary(facts: DataFrame, keys: Sequence[str], policy: str = "return_gated",
                   rep_col: str = "rep_email", extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The 16 summary counts per ``keys`` over ``facts`` under a reason policy."""
    if "_reason_cat" in facts.columns:
        reason = fact_reason(policy)
    else:
        reason = classify_reason("rto_reason", "final_status", policy)
    classified = facts.withColumn("_reason", reason)
    agg = classified.groupBy(*keys).agg(
        F.countDistinct(rep_col).alias("unique_reps"),
        F.countDistinct("hcp_code").alias("unique_hcps"),
        F.count(F.lit(1)).alias("requests_raised"),
        *funnel_aggregates(),
        *extra_aggs,
    )
    return with_subtotals(agg)


def zone_summary_from_facts(facts: DataFrame, policy: str = "return_gated",
                            rep_col: str = "rep_email") -> DataFrame:
    """Area rows of the zone summary (labels computed in the same aggregation)."""
    out = funnel_summary(area_facts(facts), AREA_KEYS, policy, rep_col, area_label_aggregates())
    return out.withColumn("area_label", area_label()).select(*SUMMARY_COLUMNS)


def zone_summary(lines: DataFrame, rules: DataFrame, policy: str = "return_gated",
                 rep_col: str = "rep_email", clean: bool = False) -> DataFrame:
    """Funnel per (zone, area, area manager).

    Statuses are resolved over all lines before any key filter. With
    ``clean=True`` the lines are first cleaned as for zone extracts (keys
    trimmed, blank keys dropped) and statuses come from the kept lines.
    """
    if clean:
        lines = clean_zone_lines(lines, keep_all_columns=True)
    facts = summary_facts(lines, rules, rep_col)
    return zone_summary_from_facts(facts, policy, rep_col)


def zone_totals(summary: DataFrame) -> DataFrame:
    """Area rows plus one Total row per zone summing them, in report order.

    ``position`` numbers the rows: zones by code, areas by code then manager,
    the total last in its zone. Rows are numbered within each zone in
    parallel; only the per-zone row counts pass through a global window. The
    summary is stored first, so its lines are read once for all of this.
    """
    summary = cut_lineage(summary)
    counts = list(COUNT_COLUMNS)
    body = summary.withColumn("is_total", F.lit(False))
    totals = (summary.groupBy("zone_code")
              .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
              .select("zone_code", F.lit(None).cast("string").alias("area_code"),
                      F.lit(None).cast("string").alias("area_label"),
                      F.lit(None).cast("string").alias("area_manager"), *counts,
                      F.lit(True).alias("is_total")))
    rows = body.select(*SUMMARY_COLUMNS, "is_total").unionByName(totals)
    in_zone = Window.partitionBy("zone_code").orderBy(
        F.col("is_total").asc(), F.col("area_code").asc_nulls_last(),
        F.col("area_manager").asc_nulls_last())
    rows = rows.withColumn("_pos_in_zone", F.row_number().over(in_zone))
    sizes = rows.groupBy("zone_code").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(F.col("zone_code").asc_nulls_last())
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = rows.join(offsets.select("zone_code", "_offset"), "zone_code")
    return out.select(*SUMMARY_COLUMNS, "is_total",
                      (F.col("_offset") + F.col("_pos_in_zone")).cast("long").alias("position"))


def division_summary(lines: DataFrame, rules: DataFrame, policy: str = "return_gated") -> DataFrame:
    """Funnel per division over cleaned division lines; a request counts once per division."""
    kept = clean_division_lines(lines, keep_all_columns=True)
    facts = summary_facts(kept, rules, "rep_email", DIVISION_KEYS, labels=())
    counts = funnel_summary(facts, DIVISION_KEYS, policy)
    labels = division_labels(lines)
    return (counts.join(labels, "division_code", "left")
            .select(*DIVISION_SUMMARY_COLUMNS))


def approx_reach_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw zone code: estimated distinct reps and doctors, exact line count.

    HyperLogLog++ sketches merge map-side in fixed memory, so the cost does
    not grow with the number of distinct values; ``rsd`` 0.01 keeps the
    estimates well inside a 5% error.
    """
    return (lines.filter(F.col("zone_code").isNotNull()).groupBy("zone_code")
            .agg(F.approx_count_distinct("rep_email", rsd).cast("double").alias("approx_reps"),
                 F.approx_count_distinct("hcp_code", rsd).cast("double").alias("approx_hcps"),
                 F.count(F.lit(1)).alias("n_lines")))


def area_labels(facts: DataFrame) -> DataFrame:
    """One row per (zone, area code, manager): modal address, first HQs and the label."""
    out = area_facts(facts).groupBy(*AREA_KEYS).agg(
        F.mode("area_email", True).alias("area_email"), *area_label_aggregates())
    return out.select(*AREA_KEYS, "area_email", "rep_hq", "area_hq",
                      area_label().alias("area_label"))


# Reference SQL for the summaries (see samplefunnel.functions.sqltext).
ZONE_SUMMARY_SQL = sqltext.zone_summary_sql("return_gated")
ZONE_SUMMARY_INDEPENDENT_SQL = sqltext.zone_summary_sql("independent")
ZONE_SUMMARY_HOLD_SQL = sqltext.zone_summary_sql("independent_hold", rep_col="created_by")
ZONE_SUMMARY_BY_CREATOR_SQL = sqltext.zone_summary_sql("independent", rep_col="created_by")

_FACTS = f"WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()},{sqltext.facts_cte()}"
_AREA = "zone_code, area_code, area_manager"

REACH_COUNTS_SQL = f"""{_FACTS}
SELECT {_AREA}, count(DISTINCT rep_email)::BIGINT AS n_reps,
       count(DISTINCT hcp_code)::BIGINT AS n_hcps, count(*)::BIGINT AS n_facts
FROM facts WHERE area_manager IS NOT NULL GROUP BY {_AREA}"""


def _bucket_counts_sql() -> str:
    b = {n: f"count(*) FILTER (WHERE {sqltext.in_bucket(n)})" for n in
         ("cancelled", "pending_ho", "pending_invoice", "pending_dispatch", "delivered",
          "in_transit", "rto")}
    any_bucket = " OR ".join(sqltext.in_bucket(n) for n in b)
    return f"""{_FACTS}
SELECT {_AREA}, {b['cancelled']}::BIGINT AS cancelled, {b['pending_ho']}::BIGINT AS pending_ho,
  {b['pending_invoice']}::BIGINT AS pending_invoice,
  {b['pending_dispatch']}::BIGINT AS pending_dispatch, {b['delivered']}::BIGINT AS delivered,
  {b['in_transit']}::BIGINT AS in_transit, {b['rto']}::BIGINT AS rto,
  ({b['delivered']} + {b['in_transit']} + {b['rto']})::BIGINT AS dispatched,
  ({b['pending_invoice']} + {b['pending_dispatch']} + {b['delivered']} + {b['in_transit']}
   + {b['rto']})::BIGINT AS sent_to_hub,
  count(*) FILTER (WHERE NOT ({any_bucket}))::BIGINT AS unmapped, count(*)::BIGINT AS n_facts
FROM facts WHERE area_manager IS NOT NULL GROUP BY {_AREA}"""


BUCKET_COUNTS_SQL = _bucket_counts_sql()

ZONE_SUMMARY_CLEAN_SQL = sqltext.zone_summary_sql(
    "return_gated", src="zone_clean", prelude=sqltext.clean_zone_cte().lstrip() + ",")

_COUNTS = ", ".join(COUNT_COLUMNS)
ZONE_TOTALS_SQL = f"""WITH s AS ({ZONE_SUMMARY_SQL}),
rows AS (
  SELECT *, false AS is_total FROM s
  UNION ALL
  SELECT zone_code, NULL, NULL, NULL,
         {", ".join(f"sum({c})::BIGINT" for c in COUNT_COLUMNS)}, true
  FROM s GROUP BY zone_code)
SELECT *, row_number() OVER (ORDER BY zone_code, is_total, area_code NULLS LAST,
                                      area_manager NULLS LAST)::BIGINT AS position
FROM rows"""


def _division_summary_sql(policy: str) -> str:
    keys = "division_code"
    values = ("affiliate", "division_name", "rep_email", "created_by", "hcp_code", "rto_reason")
    return f"""WITH {sqltext.clean_division_cte().lstrip()},{sqltext.rules_ctes()},
{sqltext.resolved_ctes('division_clean')},{sqltext.facts_cte('division_clean', ('division_code',), values)},
labels AS (
  SELECT division_code,
         arg_min(affiliate, row_ord) FILTER (WHERE affiliate IS NOT NULL) AS affiliate,
         arg_min(division_name, row_ord) FILTER (WHERE division_name IS NOT NULL) AS division_name
  FROM division_clean GROUP BY division_code),
counts AS ({sqltext.summary_select('facts', keys, policy)})
SELECT c.division_code, l.affiliate, l.division_name, c.* EXCLUDE (division_code)
FROM counts c LEFT JOIN labels l USING (division_code)"""


DIVISION_SUMMARY_SQL = _division_summary_sql("return_gated")
DIVISION_SUMMARY_HOLD_SQL = _division_summary_sql("independent_hold")

AREA_LABELS_SQL = f"""{_FACTS},
area_facts AS (SELECT * FROM facts WHERE area_manager IS NOT NULL),
{sqltext.modal('area_facts', _AREA, 'area_email', 'emails').lstrip()},
hqs AS (
  SELECT {_AREA},
         arg_min(rep_hq, request_id) FILTER (WHERE rep_hq IS NOT NULL) AS rep_hq,
         arg_min(area_hq, request_id) FILTER (WHERE area_hq IS NOT NULL) AS area_hq
  FROM area_facts GROUP BY {_AREA})
SELECT h.zone_code, h.area_code, h.area_manager, e.area_email, h.rep_hq, h.area_hq,
       CASE WHEN coalesce(h.area_hq, h.rep_hq) IS NULL THEN h.area_code
            ELSE h.area_code || ' - ' || coalesce(h.area_hq, h.rep_hq) END AS area_label
FROM hqs h LEFT JOIN emails e USING ({_AREA})"""

APPROX_REACH_COUNTS_SQL = """
SELECT zone_code, count(DISTINCT rep_email)::DOUBLE AS approx_reps,
       count(DISTINCT hcp_code)::DOUBLE AS approx_hcps, count(*)::BIGINT AS n_lines
FROM request_lines WHERE zone_code IS NOT NULL GROUP BY zone_code"""
