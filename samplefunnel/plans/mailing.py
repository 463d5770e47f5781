"""Messages from report files that are already there: nothing is computed again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.operators import grids, outbox
from samplefunnel.operators.sheet_html import sheet_html
from samplefunnel.session import cut_lineage
from samplefunnel.sources import artifacts


def latest_run_outbox(zones: DataFrame, manifest: DataFrame, cells: DataFrame, merges: DataFrame, as_of: dt.datetime,
                      sender: str, bcc: Sequence[str] = (), subject: str = outbox.DEFAULT_SUBJECT,
                      body: str = outbox.DEFAULT_BODY, area_cc: DataFrame | None = None) -> DataFrame:
    """One message per report root and zone, built from the root's newest run, or the reason to skip it.

    ``manifest`` is a result of ``list_artifacts``; ``cells`` and ``merges`` hold the sheets
    of its summaries, of which only those of the newest runs are read. Summaries and
    extracts are of the same day: if the newest folders differ, the earlier one counts
    as missing. A zone with several files gets the first by path, passing over summaries
    without a table. The message shows the summary as its sheet does.
    """
    files = cut_lineage(artifacts.newest_files(manifest))  # small tables that are used several times are stored
    summaries = files.filter("kind = 'zone_summary'")
    cells = cut_lineage(cells.join(summaries.select("path"), "path", "left_semi").filter(F.col("sheet") == grids.ZONE_SHEET))
    located = cut_lineage(grids.locate_table(cells))
    zone_file = ["report_root", "group_key"]
    summary = (summaries.join(located.filter("header_row is not null").select("path"), "path")
               .groupBy(*zone_file).agg(F.min("path").alias("summary_path")))
    extract = files.filter("kind = 'zone_extract'").groupBy(*zone_file).agg(F.min("path").alias("attachment"))
    tables = sheet_html(cells, merges, located, cut_lineage(grids.table_body(cells, located))).select(
        F.col("path").alias("summary_path"), "n_body_rows", "html")

    roots = files.select("report_root").distinct()
    messages = (roots.crossJoin(zones.withColumnRenamed("zone_code", "group_key"))  # every root reports every zone
                .join(summary, zone_file, "left").join(extract, zone_file, "left").join(tables, "summary_path", "left"))
    if area_cc is not None:
        messages = messages.join(area_cc.select(F.col("zone_code").alias("group_key"), "cc_list"), "group_key", "left")
    fields = outbox.zone_fields(F.col("group_key"), as_of)
    skip = (F.when(F.size("to") == 0, outbox.NO_ADDRESS).when(F.col("attachment").isNull(), outbox.NO_EXTRACT)
            .when(F.col("summary_path").isNull(), outbox.NO_SUMMARY))
    return messages.select(
        "report_root", "group_key", outbox.zone_recipient().alias("to"), outbox.zone_copies(area_cc is not None).alias("cc"),
        F.array(*map(F.lit, bcc)).cast("array<string>").alias("bcc"), F.lit(sender).alias("sender"),
        outbox.fill_pattern(subject, fields).alias("subject"),
        F.when(F.col("html").isNotNull(), outbox.fill_body(body, fields, F.col("html"))).alias("html_body"),
        "n_body_rows", "summary_path", "attachment").withColumn("skip_reason", skip)
