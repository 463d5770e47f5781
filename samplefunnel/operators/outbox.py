"""Message assembly: recipients, copy lists, HTML summary tables and the outbox.

Messages are built as rows of an outbox table, never sent. Every list is
built from aggregated rows (one per group and address); lookups against
the small recipient and route tables use size-checked broadcasts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.buckets import COUNT_COLUMNS
from samplefunnel.functions.text import display_cell, html_escape, strip_ws, valid_address
from samplefunnel.operators.cleaning import clean_zone_lines

SEND_LOG_SCHEMA = ("logged_at timestamp, kind string, group_key string, group_name string, "
                   "recipients string, run_date date, run_id string")

ATTEMPT_SCHEMA = "run_id string, number long, attempt string"

NO_ADDRESS = "no valid address"
NO_SUMMARY = "no summary"
NO_EXTRACT = "no extract"

# The folder of a written zone extract in a part file's path, and the zone's code in it.
EXTRACT_FOLDER = r"^(.*/zone_extract[^/]*/(?:.*/)?group_key=([^/]*)(?:/.*)?)/[^/]*$"

# Column titles of the message table, in summary order.
SUMMARY_TITLES = (
    "Area Name", "ABM Name", "# Unique TBMs", "# Unique HCPs", "# Requests Raised (A+B+C)",
    "Request Cancelled / Out of Stock (A)", "Action pending / In Process At HO (B)",
    "Sent to HUB (C) (D+E+F)", "Pending for Invoicing (D)", "Pending for Dispatch (E)",
    "# Requests Dispatched (F) (G+H+I)", "Delivered (G)", "Dispatched & In Transit (H)",
    "RTO (I)", "Incomplete Address", "Doctor Non Contactable", "Doctor Refused to Accept",
    "Hold Delivery",
)
DIVISION_TITLES = ("Affiliate", "Division Code", "Division Name") + SUMMARY_TITLES[2:]

DEFAULT_SUBJECT = "Sample request status - {code} - {name} - {date}"
DEFAULT_BODY = ("<p>Dear {name},</p><p>Please find the sample request status for {code} "
                "as on {date}.</p>{table}<p>The line-level extract is attached.</p>")

OUTBOX_SCHEMA = ("group_key string, to array<string>, cc array<string>, bcc array<string>, sender string, "
                 "subject string, html_body string, attachment string, skip_reason string")


def _ordered_join(items: Column, order: str, value: str, sep: str = "; ") -> Column:
    """Join ``value`` of collected structs in ``order`` (an aggregate's result)."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x[value]), sep)


def area_cc_lists(lines: DataFrame) -> DataFrame:
    """Per cleaned zone: its distinct valid area-manager addresses in sheet order, '; '-joined."""
    kept = clean_zone_lines(lines, keep_all_columns=True)
    zones = kept.select("zone_code").distinct()
    firsts = (kept.filter(valid_address("area_email"))
              .groupBy("zone_code", strip_ws("area_email").alias("address"))
              .agg(F.min("row_ord").alias("ord")))
    lists = firsts.groupBy("zone_code").agg(
        _ordered_join(F.collect_list(F.struct("ord", "address")), "ord", "address").alias("cc_list"),
        F.count(F.lit(1)).alias("n_addresses"))
    return (zones.join(lists, "zone_code", "left")
            .select("zone_code", F.coalesce("cc_list", F.lit("")).alias("cc_list"),
                    F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses")))


def _directory_addresses(directory: DataFrame) -> DataFrame:
    return (directory.withColumn("division_code", strip_ws("division_code"))
            .filter(F.col("division_code").isNotNull() & (F.col("division_code") != ""))
            .withColumn("_valid", valid_address("email_id"))
            .withColumn("address", strip_ws("email_id")))


def directory_lists(directory: DataFrame) -> DataFrame:
    """Per directory division: valid addresses in directory order, repeats kept."""
    d = _directory_addresses(directory)
    valid = F.when(F.col("_valid"), F.struct("row_ord", "address"))
    out = d.groupBy("division_code").agg(F.collect_list(valid).alias("_items"))
    return out.select("division_code",
                      _ordered_join(F.col("_items"), "row_ord", "address").alias("address_list"),
                      F.size("_items").cast("long").alias("n_addresses"))


def attach_recipients(divisions: DataFrame, directory: DataFrame) -> DataFrame:
    """Each reported division's To list from the directory, or a skip reason."""
    d = _directory_addresses(directory).filter("_valid")
    lists = d.groupBy("division_code").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_ord", "address"))),
                    lambda x: x["address"]).alias("to"))
    out = divisions.select("division_code").join(lists, "division_code", "left")
    to = F.coalesce(F.col("to"), F.array().cast("array<string>"))
    return out.select("division_code", to.alias("to"),
                      F.when(F.size(to) == 0, F.lit(NO_ADDRESS)).alias("skip_reason"))


def route_cc(divisions: DataFrame, routes: DataFrame) -> DataFrame:
    """Each division's copy list by its affiliate, or the default list (null affiliate)."""
    clean = routes.select(strip_ws("affiliate").alias("affiliate"),
                          F.lower(strip_ws("address")).alias("address"))
    by_affiliate = (clean.filter(F.col("affiliate").isNotNull()).groupBy("affiliate")
                    .agg(F.array_sort(F.collect_set("address")).alias("_cc")))
    default = (clean.filter(F.col("affiliate").isNull())
               .agg(F.array_sort(F.collect_set("address")).alias("_default"))
               .withColumn("_k", F.lit(1)))
    d = divisions.select("division_code", strip_ws("affiliate").alias("affiliate"))
    out = (d.join(by_affiliate, "affiliate", "left")
           .withColumn("_k", F.lit(1)).join(F.broadcast(default), "_k", "left"))
    used_default = F.col("_cc").isNull()
    return out.select("division_code", "affiliate",
                      F.when(used_default, F.coalesce("_default", F.array().cast("array<string>")))
                      .otherwise(F.col("_cc")).alias("cc"),
                      used_default.alias("used_default"))


def _cells_html(values: Sequence[Column], tag: str = "td") -> Column:
    parts = []
    for v in values:
        parts += [F.lit(f"<{tag}>"), html_escape(display_cell(v)), F.lit(f"</{tag}>")]
    return F.concat(*parts)


def _header_html(titles: Sequence[str]) -> str:
    import html
    return "<tr>" + "".join(f"<th>{html.escape(t, quote=True)}</th>" for t in titles) + "</tr>"


def html_table(rows: DataFrame, key: str = "zone_code") -> DataFrame:
    """One HTML table per group from its zone_totals rows, in position order, total last."""
    manager = F.when(F.col("is_total"), F.lit("Total")).otherwise(F.col("area_manager"))
    values = [F.col("area_label"), manager] + [F.col(c) for c in COUNT_COLUMNS]
    tr = F.concat(
        F.when(F.col("is_total"), F.lit('<tr class="total" style="font-weight:bold;'
                                        'background:#e8e8e8">'))
        .otherwise(F.lit("<tr>")), _cells_html(values), F.lit("</tr>"))
    per_group = rows.groupBy(key).agg(
        F.collect_list(F.struct("position", tr.alias("tr"))).alias("_rows"))
    body = _ordered_join(F.col("_rows"), "position", "tr", "")
    table = F.concat(F.lit('<table border="1" cellspacing="0" cellpadding="4">'
                           + _header_html(SUMMARY_TITLES)), body, F.lit("</table>"))
    return per_group.select(key, F.size("_rows").cast("long").alias("n_body_rows"),
                            table.alias("html"))


def division_html(summary: DataFrame) -> DataFrame:
    """One HTML table per division from its single summary row."""
    values = [F.col("affiliate"), F.col("division_code"), F.col("division_name")] + \
        [F.col(c) for c in COUNT_COLUMNS]
    table = F.concat(F.lit('<table border="1" cellspacing="0" cellpadding="4">'
                           + _header_html(DIVISION_TITLES) + "<tr>"),
                     _cells_html(values), F.lit("</tr></table>"))
    return summary.select("division_code", table.alias("html"))


def fill_pattern(pattern: str, fields: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders of a text pattern with column values."""
    out = F.lit(pattern)
    for name, value in fields.items():
        out = F.replace(out, F.lit("{" + name + "}"), F.coalesce(value, F.lit("")))
    return out


def fill_body(pattern: str, fields: dict[str, Column], table: Column) -> Column:
    """Fill an HTML pattern with escaped fields and a finished table."""
    return fill_pattern(pattern, {name: html_escape(value) for name, value in fields.items()} | {"table": table})


def zone_fields(code: Column, as_of: dt.datetime) -> dict[str, Column]:
    """What subject and body of a zone's message can name."""
    return {"code": code, "name": F.col("zone_name"), "date": F.lit(as_of.strftime("%d/%m/%Y"))}


def zone_recipient() -> Column:
    """The zone's own address, if it is usable."""
    return F.when(valid_address("zone_email"), F.array(strip_ws("zone_email"))).otherwise(F.array().cast("array<string>"))


def zone_copies(copy_areas: bool) -> Column:
    """The addresses of the zone's area managers (``cc_list``), or none."""
    if not copy_areas:
        return F.array().cast("array<string>")
    return F.filter(F.split(F.coalesce("cc_list", F.lit("")), "; "), lambda x: x != "")


def _manifest_paths(manifest: DataFrame, run_id: str, kind: str, alias: str) -> DataFrame:
    return (manifest.filter((F.col("run_id") == run_id) & (F.col("kind") == kind))
            .groupBy("group_key").agg(F.min("path").alias(alias)))


def zone_outbox(zones: DataFrame, manifest: DataFrame, tables: DataFrame, run_id: str,
                as_of: dt.datetime, sender: str, bcc: Sequence[str] = (),
                subject: str = DEFAULT_SUBJECT, body: str = DEFAULT_BODY,
                area_cc: DataFrame | None = None) -> DataFrame:
    """One message row per mailed zone, or a skip reason; only the given run is read.

    ``zones`` has zone_code, zone_name, zone_email; ``tables`` has zone_code and
    html; ``area_cc`` (zone_code, cc_list) switches on area-manager copies.
    """
    summaries = _manifest_paths(manifest, run_id, "zone_summary", "_summary")
    extracts = _manifest_paths(manifest, run_id, "zone_extract", "attachment")
    z = (zones.join(summaries.withColumnRenamed("group_key", "zone_code"), "zone_code", "left")
         .join(extracts.withColumnRenamed("group_key", "zone_code"), "zone_code", "left")
         .join(tables.select("zone_code", "html"), "zone_code", "left"))
    if area_cc is not None:
        z = z.join(area_cc.select("zone_code", "cc_list"), "zone_code", "left")
    skip = (F.when(~valid_address("zone_email"), F.lit(NO_ADDRESS))
            .when(F.col("_summary").isNull(), F.lit(NO_SUMMARY))
            .when(F.col("attachment").isNull(), F.lit(NO_EXTRACT)))
    fields = zone_fields(F.col("zone_code"), as_of)
    return z.select(
        F.col("zone_code").alias("group_key"), zone_recipient().alias("to"), zone_copies(area_cc is not None).alias("cc"),
        F.array(*[F.lit(a) for a in bcc]).cast("array<string>").alias("bcc"),
        F.lit(sender).alias("sender"), fill_pattern(subject, fields).alias("subject"),
        fill_body(body, fields, F.col("html")).alias("html_body"),
        "attachment", skip.alias("skip_reason"))


def division_outbox(divisions: DataFrame, recipients: DataFrame, routes_cc: DataFrame,
                    summary: DataFrame, manifest: DataFrame, run_id: str, as_of: dt.datetime,
                    sender: str, bcc: Sequence[str] = (), subject: str = DEFAULT_SUBJECT,
                    body: str = DEFAULT_BODY) -> DataFrame:
    """One message row per reported division, or a skip reason."""
    extracts = _manifest_paths(manifest, run_id, "division_extract", "attachment") \
        .withColumnRenamed("group_key", "division_code")
    d = (divisions.select("division_code", "division_name")
         .join(recipients.select("division_code", "to"), "division_code", "left")
         .join(routes_cc.select("division_code", "cc"), "division_code", "left")
         .join(division_html(summary), "division_code", "left")
         .join(extracts, "division_code", "left"))
    to = F.coalesce(F.col("to"), F.array().cast("array<string>"))
    skip = (F.when(F.size(to) == 0, F.lit(NO_ADDRESS))
            .when(F.col("attachment").isNull(), F.lit(NO_EXTRACT)))
    date = as_of.strftime("%d/%m/%Y")
    fields = {"code": F.col("division_code"), "name": F.col("division_name"), "date": F.lit(date)}
    return d.select(
        F.col("division_code").alias("group_key"), to.alias("to"),
        F.coalesce(F.col("cc"), F.array().cast("array<string>")).alias("cc"),
        F.array(*[F.lit(a) for a in bcc]).cast("array<string>").alias("bcc"),
        F.lit(sender).alias("sender"), fill_pattern(subject, fields).alias("subject"),
        fill_body(body, fields, F.col("html")).alias("html_body"),
        "attachment", skip.alias("skip_reason"))


def log_rows(messages: DataFrame, names: DataFrame, kind: str, code: str, name: str, run_id: str,
             as_of: dt.datetime) -> DataFrame:
    """One log row per prepared (not skipped) message; ``names`` has the columns ``code`` and ``name``."""
    return (messages.filter(F.col("skip_reason").isNull())
            .join(names.select(F.col(code).alias("group_key"), F.col(name).alias("group_name")),
                  "group_key", "left")
            .select(F.lit(run_id).alias("run_id"),
                    F.lit(as_of.date()).cast("date").alias("run_date"),
                    F.lit(as_of).cast("timestamp").alias("logged_at"),
                    F.lit(kind).alias("kind"), "group_key", "group_name",
                    F.array_join("to", "; ").alias("recipients")))


def send_log_rows(zone_messages: DataFrame, zone_names: DataFrame, division_messages: DataFrame,
                  division_names: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Log rows for the prepared zone and division messages of one run."""
    return (log_rows(zone_messages, zone_names, "zone", "zone_code", "zone_name", run_id, as_of)
            .unionByName(log_rows(division_messages, division_names, "division", "division_code",
                                  "division_name", run_id, as_of)))


def append_send_log(rows: DataFrame, log_path: str, run_id: str) -> None:
    """Append the log rows of one run, partitioned by run date, in place of those it logged before.

    Rows are written under an attempt of their own, and count only once the attempt is
    noted as the run's last. So a repeated run leaves one copy, also if its date or its
    messages changed or it has none, and one that fails half-way leaves the earlier copy.
    """
    spark = rows.sparkSession
    attempts = f"{log_path}/attempts"
    spark.createDataFrame([], ATTEMPT_SCHEMA).write.mode("append").parquet(attempts)  # there may be none yet
    earlier = spark.read.schema(ATTEMPT_SCHEMA).parquet(attempts).filter(F.col("run_id") == run_id)
    number = (earlier.agg(F.max("number")).first()[0] or 0) + 1
    attempt = uuid.uuid4().hex
    (rows.withColumn("attempt", F.lit(attempt)).write.mode("append")
         .partitionBy("run_date", "attempt").parquet(f"{log_path}/rows"))
    spark.createDataFrame([(run_id, number, attempt)], ATTEMPT_SCHEMA).coalesce(1).write.mode("append").parquet(attempts)


def read_send_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The send log with one copy of each run: that of its last finished attempt."""
    attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{log_path}/attempts")
    last = attempts.groupBy("run_id").agg(F.max(F.struct("number", "attempt"))["attempt"].alias("attempt"))
    logged = spark.read.schema(f"{SEND_LOG_SCHEMA}, attempt string").parquet(f"{log_path}/rows")
    return logged.join(last, ["run_id", "attempt"], "left_semi").select(
        "run_id", "run_date", "logged_at", "kind", "group_key", "group_name", "recipients")


def run_totals(zone_messages: DataFrame, division_messages: DataFrame) -> DataFrame:
    """Per kind of message: groups addressed, messages built and addresses written to."""
    def totals(messages: DataFrame, kind: str) -> DataFrame:
        sent = F.col("skip_reason").isNull()
        return messages.agg(F.count(F.lit(1)).alias("n_groups"), F.count_if(sent).alias("n_messages"),
                            F.coalesce(F.sum(F.when(sent, F.size("to"))), F.lit(0)).alias("n_recipients")) \
            .select(F.lit(kind).alias("kind"), "n_groups", "n_messages", "n_recipients")
    return totals(zone_messages, "zone").unionByName(totals(division_messages, "division"))


def delivery_audit(files: DataFrame, messages: DataFrame, extract_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per zone of a run: foreign extract rows, extracts and messages, and whether all is well.

    ``files`` lists the run's folder as it is on storage. Each folder of a zone's part
    files is one extract, wherever it lies there, so copies and left-overs show.
    ``extract_rows`` are the written extracts read back (group_key, row_ord); each row's
    source zone is found by its ``row_ord``.
    """
    origin = (lines.select("row_ord", strip_ws("zone_code").alias("_zone"))
              .dropDuplicates(["row_ord"]))
    foreign = (extract_rows.select("group_key", "row_ord").join(origin, "row_ord", "left")
               .groupBy("group_key")
               .agg(F.count_if(~F.coalesce(F.col("_zone") == F.col("group_key"), F.lit(False)))
                    .alias("foreign_rows")))
    key = F.regexp_extract("path", EXTRACT_FOLDER, 2)
    files = (files.filter(F.col("path").rlike(EXTRACT_FOLDER))
             .select(F.url_decode(F.replace(key, F.lit("+"), F.lit("%2B"))).alias("group_key"),
                     F.regexp_extract("path", EXTRACT_FOLDER, 1).alias("folder"))
             .groupBy("group_key").agg(F.countDistinct("folder").alias("n_extract_files")))
    sent = (messages.filter(F.col("skip_reason").isNull()).groupBy("group_key")
            .agg(F.count(F.lit(1)).alias("n_messages")))
    out = foreign.join(files, "group_key", "full").join(sent, "group_key", "full")
    out = out.select(F.col("group_key").alias("zone_code"),
                     F.coalesce("foreign_rows", F.lit(0)).cast("long").alias("foreign_rows"),
                     F.coalesce("n_extract_files", F.lit(0)).cast("long").alias("n_extract_files"),
                     F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"))
    ok = (F.col("foreign_rows") == 0) & (F.col("n_extract_files") == 1) & (F.col("n_messages") == 1)
    return out.withColumn("ok", ok)


# Reference SQL (see samplefunnel.functions.sqltext).
AREA_CC_LISTS_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()},
firsts AS (
  SELECT zone_code, {sqltext.strip('area_email')} AS address, min(row_ord) AS ord
  FROM zone_clean WHERE {sqltext.valid_address('area_email')} GROUP BY ALL),
lists AS (
  SELECT zone_code, string_agg(address, '; ' ORDER BY ord) AS cc_list, count(*) AS n
  FROM firsts GROUP BY zone_code)
SELECT z.zone_code, coalesce(l.cc_list, '') AS cc_list, coalesce(l.n, 0)::BIGINT AS n_addresses
FROM (SELECT DISTINCT zone_code FROM zone_clean) z LEFT JOIN lists l USING (zone_code)"""

DIRECTORY_LISTS_SQL = f"""WITH d AS (
  SELECT {sqltext.strip('division_code')} AS division_code, row_ord,
         {sqltext.valid_address('email_id')} AS valid, {sqltext.strip('email_id')} AS address
  FROM division_directory)
SELECT division_code,
       coalesce(string_agg(address, '; ' ORDER BY row_ord) FILTER (WHERE valid), '') AS address_list,
       count(*) FILTER (WHERE valid)::BIGINT AS n_addresses
FROM d WHERE division_code IS NOT NULL AND division_code <> '' GROUP BY division_code"""
