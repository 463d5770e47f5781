"""The daily run in one job: write the zone reports, check them, release the messages that pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.functions.text import strip_ws
from samplefunnel.operators import dimensions, outbox
from samplefunnel.plans import reports
from samplefunnel.session import cut_lineage

FOREIGN_ROWS = "foreign rows"
COUNT_GAP = "count gap"
EXTRACT_KEYS = "row_ord long, request_id string, group_key string"


def release_checks(messages: DataFrame, extract_rows: DataFrame, summary: DataFrame, lines: DataFrame,
                   max_gap: float = 0.05) -> DataFrame:
    """One row per message's zone: what its files hold, and why its message is held back, if it is.

    ``extract_rows`` (row_ord, request_id, group_key) and ``summary`` are the files
    that the run wrote. A row is foreign if its tracker line is of another zone. The
    requests of the extract and of the summary's total row may differ by ``max_gap``
    of the latter; without a total, or with one of 0, the zone is held.
    """
    origin = lines.groupBy("row_ord").agg(F.min(strip_ws("zone_code")).alias("_zone"))
    extracted = (extract_rows.join(origin, "row_ord", "left").groupBy("group_key")
                 .agg(F.count(F.lit(1)).alias("extract_lines"),
                      F.count_if(~F.col("_zone").eqNullSafe(F.col("group_key"))).alias("foreign_rows"),
                      F.countDistinct("request_id").alias("extract_requests")))
    totals = summary.filter("is_total").select(F.col("zone_code").alias("group_key"),
                                               F.col("requests_raised").cast("long").alias("summary_requests"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("extract_lines", "foreign_rows", "extract_requests")]
    checked = (messages.select("group_key", "skip_reason").join(extracted, "group_key", "left")
               .join(totals, "group_key", "left")
               .select(F.col("group_key").alias("zone_code"), *counts, "summary_requests", "skip_reason"))
    gap = F.abs(F.col("extract_requests") - F.col("summary_requests")) / F.nullif("summary_requests", F.lit(0))
    checked = checked.withColumn("gap_ratio", gap)
    hold = (F.when(F.col("skip_reason").isNotNull(), F.col("skip_reason"))
            .when(F.col("foreign_rows") > 0, FOREIGN_ROWS)
            .when(F.col("gap_ratio").isNull() | (F.col("gap_ratio") > max_gap), COUNT_GAP))
    return (checked.withColumn("hold_reason", hold).withColumn("released", F.col("hold_reason").isNull())
            .drop("skip_reason"))


def daily_release(lines: DataFrame, rules: DataFrame, run_id: str, as_of: dt.datetime, out_root: str,
                  sender: str, bcc: Sequence[str] = ()) -> DataFrame:
    """Write all zone reports of a run, check what was written, and release the messages of sound zones.

    Nothing is sent: released messages are stored in the run's folder ``released``,
    with one row each in ``release_log``. Repeating a run replaces both; until it
    has finished there are none. Returns the checks, one row per zone.
    """
    spark = lines.sparkSession
    base = f"{out_root.rstrip('/')}/{run_id}"
    for name, schema in (("released", outbox.OUTBOX_SCHEMA), ("release_log", outbox.SEND_LOG_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{base}/{name}")
    manifest = reports.complete_zone_reports(lines, rules, run_id, as_of, out_root)
    summary = spark.read.parquet(f"{base}/zone_summary")
    extract_rows = spark.read.schema(EXTRACT_KEYS).parquet(f"{base}/zone_extract")
    zones = dimensions.zone_list(lines)
    messages = cut_lineage(outbox.zone_outbox(zones, manifest, outbox.html_table(summary), run_id, as_of, sender, bcc))
    checks = cut_lineage(release_checks(messages, extract_rows, summary, lines))
    passed = checks.filter("released").select(F.col("zone_code").alias("group_key"))
    released = messages.join(passed, "group_key", "left_semi")
    released.write.mode("overwrite").parquet(f"{base}/released")
    log = outbox.log_rows(released, zones, "zone", "zone_code", "zone_name", run_id, as_of)
    log.write.mode("overwrite").parquet(f"{base}/release_log")
    return checks
