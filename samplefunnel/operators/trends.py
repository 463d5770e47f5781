"""Trends and follow-up lists over request facts, lines and published reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions.buckets import BUCKETS, in_bucket
from samplefunnel.functions.dates import to_day
from samplefunnel.functions.text import norm
from samplefunnel.operators import funnel
from samplefunnel.session import cut_lineage

# Buckets of requests that are still on their way.
OPEN_STAGES = ("pending_ho", "pending_invoice", "pending_dispatch", "in_transit")


def zone_status_trend(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Bucket counts per zone and month of the export in which a request first appears.

    A request keeps its month when later lines change its status, so a zone's
    months add up to its summary total.
    """
    month = F.regexp_extract(F.min_by("source_file", "row_ord"), r"\d{4}-\d{2}", 0)
    first = (lines.filter(F.col("request_id").isNotNull()).groupBy("request_id")
             .agg(F.nullif(month, F.lit("")).alias("export_month")))
    counts = funnel.bucket_counts(facts.join(first, "request_id"), ("zone_code", "export_month"))
    return counts.select("zone_code", "export_month", F.col("n_facts").alias("requests_raised"),
                         "cancelled", "pending_ho", "sent_to_hub", "pending_invoice", "pending_dispatch",
                         "dispatched", "delivered", "in_transit", "rto", "unmapped")


def rep_activity(facts: DataFrame) -> DataFrame:
    """Requests raised, delivered and returned per rep of each area; a missing rep has a row too."""
    facts = cut_lineage(funnel.area_facts(facts))
    counts = facts.groupBy(*funnel.AREA_KEYS, "rep_email").agg(
        F.count(F.lit(1)).alias("requests_raised"),
        F.count_if(in_bucket("final_status", "delivered")).alias("delivered"),
        F.count_if(in_bucket("final_status", "rto")).alias("returned"))
    labels = funnel.area_labels(facts).select(*funnel.AREA_KEYS, "area_label")
    return counts.join(labels, list(funnel.AREA_KEYS)).select(
        *funnel.AREA_KEYS, "rep_email", "area_label", "requests_raised", "delivered", "returned")


def open_requests(facts: DataFrame, lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Requests still on their way, with their stage and the days since they were raised.

    ``as_of`` is by default the latest day on which any request was raised.
    """
    if as_of is None:
        as_of = lines.agg(F.max(to_day("request_date"))).first()[0]
    stage = F.coalesce(*[F.when(F.col("final_status").isin(*BUCKETS[b]), F.lit(b)) for b in OPEN_STAGES])
    waiting = facts.withColumn("stage", stage).filter(F.col("stage").isNotNull())
    opened = (lines.filter(F.col("request_id").isNotNull()).groupBy("request_id")
              .agg(F.min(to_day("request_date")).alias("opened_on")))
    return waiting.join(opened, "request_id").select(
        "request_id", "zone_code", "area_code", "area_manager", "rep_email", "hcp_code", "stage", "opened_on",
        F.date_diff(F.lit(as_of).cast("date"), "opened_on").alias("age_days"))


def carrier_performance(lines: DataFrame) -> DataFrame:
    """Per courier: distinct lines, outcomes, and the days from dispatch to delivery."""
    status = norm("status")
    sent, arrived = to_day("dispatch_date"), to_day("delivery_date")
    carried = (lines.select("row_ord", norm("transporter").alias("carrier"), status.alias("status"),
                            F.when(arrived >= sent, F.date_diff(arrived, sent)).alias("days"))
               .filter(F.col("carrier") != "").dropDuplicates(["row_ord"]))
    out = carried.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "return").alias("returned"),
        F.count("days").alias("n_timed"), F.percentile("days", 0.5).alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"))
    ended = F.col("delivered") + F.col("returned")
    return out.select("carrier", "n_lines", "delivered", "returned",
                      F.when(ended > 0, F.col("returned") / ended).alias("return_rate"),
                      "n_timed", "median_days", "p90_days")


def zone_report_history(artifacts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each run's published figures per zone, and their change since the zone's previous run."""
    figures = ("requests_raised", "delivered", "rto")
    is_total = F.coalesce(F.lower("area_label") == "total", F.lit(False)) \
        | F.coalesce(F.lower("area_manager") == "total", F.lit(False))
    sums = summaries.groupBy("path").agg(
        F.count_if(~is_total).alias("n_areas"),
        *[F.coalesce(F.sum(F.when(~is_total, F.col(c))), F.lit(0)).alias(c) for c in figures])
    files = artifacts.filter(F.col("kind") == "zone_summary").withColumnRenamed("group_key", "zone_code")
    keys = ("report_root", "zone_code", "run_id")
    # Sums look small by the size of the cell files; there is one for each sheet ever published.
    chosen = (files.join(sums.hint("merge"), "path").groupBy(*keys)
              .agg(F.min_by(F.struct("n_areas", *figures), "path").alias("f")).select(*keys, "f.*"))
    runs = Window.partitionBy("report_root", "zone_code").orderBy("run_id")
    return chosen.select(*keys, "n_areas", *figures, F.lag("run_id").over(runs).alias("previous_run_id"),
                         *[(F.col(c) - F.lag(c).over(runs)).alias(f"{c}_change") for c in figures])
