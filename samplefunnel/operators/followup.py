"""Lists for people who follow up: statuses without a rule, repeated samples, demand by item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.buckets import in_any_bucket, in_bucket
from samplefunnel.functions.dates import to_day
from samplefunnel.functions.text import first_nn
from samplefunnel.operators.rules import final_status, resolve, status_sets
from samplefunnel.operators.trends import OPEN_STAGES


def missing_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Status sets that no rule covers, most frequent first, each with the closest rule.

    A status is unknown if it is in no rule; without unknown ones only the combination
    is new. The closest rule shares the largest part of the statuses of both; ties go to
    the smaller set. Rules are met through shared statuses, not one by one.
    """
    uncovered = (resolve(status_sets(lines), rules).filter("not rule_matched").groupBy("status_set")
                 .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("n_lines").alias("n_lines")))
    in_rules = rules.select(F.col("status_set").alias("closest_set"), F.col("final_answer").alias("closest_answer"),
                            F.explode("status_set").alias("status"))
    members = uncovered.select("status_set", F.explode("status_set").alias("status"))
    known = in_rules.select("status").distinct()
    unknown = members.join(known, "status", "left_anti").groupBy("status_set").agg(F.array_sort(F.collect_set("status")).alias("unknown"))
    shared = members.join(in_rules, "status").groupBy("status_set", "closest_set", "closest_answer").agg(F.count(F.lit(1)).alias("n"))
    similarity = F.col("n") / (F.size("status_set") + F.size("closest_set") - F.col("n"))
    closest = shared.groupBy("status_set").agg(
        F.min(F.struct((-similarity).alias("distance"), "closest_set", "closest_answer")).alias("rule"))
    by_frequency = Window.orderBy(F.desc("n_requests"), "status_set")  # one row per distinct set
    return (uncovered.join(unknown, "status_set", "left").join(closest, "status_set", "left")
            .select(F.row_number().over(by_frequency).cast("long").alias("position"), "status_set", "n_requests", "n_lines",
                    F.coalesce("unknown", F.array().cast("array<string>")).alias("unknown_statuses"),
                    "rule.closest_set", "rule.closest_answer"))


def repeat_samples(lines: DataFrame, rules: DataFrame, max_days: int = 30) -> DataFrame:
    """Requests of an item for a doctor at most ``max_days`` after the one before, whoever raised them.

    Both requests' final statuses are given, as a cancelled or returned one may justify
    the repeat. A request counts once for an item, from its earliest date.
    """
    order = ("hcp_code", "item_code", "request_id")
    raised = (lines.dropna(subset=list(order)).groupBy(*order)
              .agg(F.min(to_day("request_date")).alias("requested_on"), first_nn("rep_email").alias("rep_email"))
              .filter(F.col("requested_on").isNotNull())
              .join(final_status(lines, rules).select("request_id", "final_status"), "request_id"))
    before = Window.partitionBy("hcp_code", "item_code").orderBy("requested_on", "request_id")
    details = ("request_id", "requested_on", "rep_email", "final_status")
    repeats = (raised.withColumns({f"previous_{c}": F.lag(c).over(before) for c in details})
               .withColumn("days_between", F.date_diff("requested_on", "previous_requested_on")))
    return repeats.filter(F.col("days_between") <= max_days).select(
        "hcp_code", "item_code", *details, *[f"previous_{c}" for c in details], "days_between")


def item_demand(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Quantities requested per item and month, and what became of them.

    Repeated deliveries of a line count once. Lines whose date can't be read form a
    month of their own (null). The parts always add up to the quantity requested.
    """
    items = lines.filter(F.col("item_code").isNotNull()).withColumn("month", F.trunc(to_day("request_date"), "month"))
    statuses = final_status(lines, rules).select("request_id", "final_status")
    once = items.select("row_ord", "item_code", "month", "request_id", "quantity").dropDuplicates(["row_ord"])
    demand = once.join(statuses, "request_id", "left")

    def quantity(counts: Column) -> Column:
        return F.sum(F.when(counts, F.coalesce("quantity", F.lit(0))).otherwise(0).cast("decimal(28,0)")).cast("decimal(38,0)")

    status = F.col("final_status")
    still_open = F.lit(False)
    for stage in OPEN_STAGES:
        still_open = still_open | in_bucket(status, stage)
    parts = {"delivered": in_bucket(status, "delivered"), "returned": in_bucket(status, "rto"),
             "cancelled": in_bucket(status, "cancelled"), "still_open": still_open, "unmapped": ~in_any_bucket(status)}
    per_month = demand.groupBy("item_code", "month").agg(
        quantity(F.lit(True)).alias("requested"), *[quantity(test).alias(name) for name, test in parts.items()])

    def distinct(column: str, name: str) -> DataFrame:
        counted = items.groupBy("item_code", "month").agg(F.countDistinct(column).alias(name))
        return counted.withColumnsRenamed({"item_code": f"_item_{name}", "month": f"_month_{name}"})

    # Counted one by one: together with the sums, each request and doctor would carry all of these in memory.
    for column, name in (("request_id", "n_requests"), ("hcp_code", "n_hcps")):
        same = (F.col("item_code") == F.col(f"_item_{name}")) & F.col("month").eqNullSafe(F.col(f"_month_{name}"))
        per_month = per_month.join(distinct(column, name), same)
    names = items.groupBy("item_code", "sku").agg(F.min("row_ord").alias("row_ord")).groupBy("item_code").agg(first_nn("sku").alias("sku"))
    return per_month.join(names, "item_code").select("item_code", "month", "sku", "n_requests", "n_hcps", "requested", *parts)


# Reference SQL (see samplefunnel.functions.sqltext).
_RESOLVED = f"WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()}"

MISSING_RULES_SQL = f"""{_RESOLVED},
u AS (SELECT s.status_set, count(*)::BIGINT AS n_requests, sum(s.n_lines)::BIGINT AS n_lines
      FROM sets s JOIN resolved r USING (request_id) WHERE NOT r.rule_matched GROUP BY s.status_set),
known AS (SELECT list_distinct(flatten(list(status_set))) AS statuses FROM rules),
near AS (
  SELECT u.status_set, r.status_set AS closest_set, r.final_answer AS closest_answer,
         len(list_intersect(u.status_set, r.status_set)) AS n,
         row_number() OVER (PARTITION BY u.status_set ORDER BY
           len(list_intersect(u.status_set, r.status_set))
             / len(list_distinct(list_concat(u.status_set, r.status_set))) DESC, r.status_set) AS rn
  FROM u, rules r WHERE list_has_any(u.status_set, r.status_set))
SELECT row_number() OVER (ORDER BY n_requests DESC, u.status_set)::BIGINT AS position, u.status_set, n_requests, n_lines,
       list_filter(u.status_set, lambda s: NOT list_contains(known.statuses, s)) AS unknown_statuses, closest_set, closest_answer
FROM u CROSS JOIN known LEFT JOIN near ON near.status_set = u.status_set AND rn = 1"""

REPEAT_SAMPLES_SQL = f"""{_RESOLVED},
o AS (
  SELECT hcp_code, item_code, request_id, min({sqltext.to_day('request_date')}) AS requested_on,
         arg_min(rep_email, row_ord) FILTER (WHERE rep_email IS NOT NULL) AS rep_email
  FROM request_lines WHERE hcp_code IS NOT NULL AND item_code IS NOT NULL AND request_id IS NOT NULL GROUP BY ALL),
p AS (
  SELECT o.*, r.final_status, lag(o.request_id) OVER w AS previous_request_id, lag(requested_on) OVER w AS previous_requested_on,
         lag(rep_email) OVER w AS previous_rep_email, lag(r.final_status) OVER w AS previous_final_status
  FROM o JOIN resolved r USING (request_id) WHERE requested_on IS NOT NULL
  WINDOW w AS (PARTITION BY hcp_code, item_code ORDER BY requested_on, o.request_id))
SELECT hcp_code, item_code, request_id, requested_on, rep_email, final_status, previous_request_id, previous_requested_on,
       previous_rep_email, previous_final_status, (requested_on - previous_requested_on)::INTEGER AS days_between
FROM p WHERE requested_on - previous_requested_on <= 30"""


def _quantity_sql(name: str, *buckets: str) -> str:
    test = " OR ".join(sqltext.in_bucket(bucket) for bucket in buckets)
    return f"sum(CASE WHEN {test} THEN q ELSE 0 END)::DECIMAL(38,0) AS {name}"


ITEM_DEMAND_SQL = f"""{_RESOLVED},
l AS (
  SELECT DISTINCT ON (row_ord) l.*, r.final_status, coalesce(quantity, 0) AS q,
         date_trunc('month', {sqltext.to_day('l.request_date')})::DATE AS requested_in
  FROM request_lines l LEFT JOIN resolved r USING (request_id) WHERE item_code IS NOT NULL),
names AS (SELECT item_code, arg_min(sku, row_ord) FILTER (WHERE sku IS NOT NULL) AS sku FROM l GROUP BY item_code),
d AS (
  SELECT item_code, requested_in AS month, count(DISTINCT request_id)::BIGINT AS n_requests, count(DISTINCT hcp_code)::BIGINT AS n_hcps,
         sum(q)::DECIMAL(38,0) AS requested, {_quantity_sql("delivered", "delivered")}, {_quantity_sql("returned", "rto")},
         {_quantity_sql("cancelled", "cancelled")}, {_quantity_sql("still_open", *OPEN_STAGES)}
  FROM l GROUP BY ALL)
SELECT item_code, month, sku, n_requests, n_hcps, requested, delivered, returned, cancelled, still_open,
       (requested - delivered - returned - cancelled - still_open)::DECIMAL(38,0) AS unmapped
FROM d JOIN names USING (item_code)"""
