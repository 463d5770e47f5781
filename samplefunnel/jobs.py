"""Named jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the tables as ``{root}/{name}.parquet``. A job reads what it
needs, checks the tracker's columns before any work, and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplefunnel.operators import (cleaning, dimensions, extracts, facts, followup, funnel, grids, outbox,
                                    quality, rules, trends)
from samplefunnel.plans import intake, mailing, release, reports
from samplefunnel.session import cut_lineage
from samplefunnel.sources import artifacts, exports, tables

# Run identity used by the named jobs; a run's time is a parameter, never the clock.
RUN_ID = "run_20251101_093000"
AS_OF = dt.datetime(2025, 11, 1, 9, 30, 0)
# Sender and blind-copy list of the prepared messages.
SENDER = "sample-reports@example.com"
BCC = ("sample-reports-archive@example.com",)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_lines(spark, root)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.compile_rules(tables.read_rules(spark, root))


def _zone_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.collapse(_lines(spark, root), _rules(spark, root))


# --- loading and rules -----------------------------------------------------

def tracker_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports under fixed names and types, store the typed table and return it."""
    typed = tables.tracker_load(spark, tables.table_path(root, "request_lines"))
    return tables.write_tracker(typed, f"{reports.output_root(spark)}/typed_tracker")


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Stop and name every missing column, or list the required ones."""
    lines = tables.read_table(spark, root, "request_lines")
    tables.require_columns(lines)
    return tables.schema_check(lines)


def rule_compile(spark: SparkSession, root: str) -> DataFrame:
    return _rules(spark, root).select("status_set", "final_answer", "rule_ord")


def status_sets(spark: SparkSession, root: str) -> DataFrame:
    return rules.status_sets(_lines(spark, root))


def final_status(spark: SparkSession, root: str) -> DataFrame:
    return rules.final_status(_lines(spark, root), _rules(spark, root))


def line_status(spark: SparkSession, root: str) -> DataFrame:
    return rules.line_status(_lines(spark, root), _rules(spark, root))


def pending_flag(spark: SparkSession, root: str) -> DataFrame:
    return rules.pending_flag(_lines(spark, root))


# --- facts, labels, summaries ------------------------------------------------

def request_fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.request_fact(_lines(spark, root), _rules(spark, root))


def request_reasons(spark: SparkSession, root: str) -> DataFrame:
    return facts.request_reasons(_lines(spark, root), _rules(spark, root))


def reach_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.reach_counts(_zone_facts(spark, root))


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.bucket_counts(_zone_facts(spark, root))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.zone_summary(_lines(spark, root), _rules(spark, root), "return_gated")


def zone_summary_independent(spark: SparkSession, root: str) -> DataFrame:
    return funnel.zone_summary(_lines(spark, root), _rules(spark, root), "independent")


def zone_summary_hold(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    creator = tables.creator_column(lines.columns)
    return funnel.zone_summary(lines, _rules(spark, root), "independent_hold", rep_col=creator)


def zone_summary_by_creator(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    creator = tables.creator_column(lines.columns)
    return funnel.zone_summary(lines, _rules(spark, root), "independent", rep_col=creator)


def zone_summary_clean(spark: SparkSession, root: str) -> DataFrame:
    return funnel.zone_summary(_lines(spark, root), _rules(spark, root), "return_gated", clean=True)


def zone_totals(spark: SparkSession, root: str) -> DataFrame:
    return funnel.zone_totals(zone_summary(spark, root))


def division_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.division_summary(_lines(spark, root), _rules(spark, root), "return_gated")


def division_summary_hold(spark: SparkSession, root: str) -> DataFrame:
    return funnel.division_summary(_lines(spark, root), _rules(spark, root), "independent_hold")


def zone_labels(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.zone_labels(_zone_facts(spark, root))


def extract_zone_labels(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.extract_zone_labels(_lines(spark, root))


def division_labels(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.division_labels(_lines(spark, root))


def area_labels(spark: SparkSession, root: str) -> DataFrame:
    return funnel.area_labels(_zone_facts(spark, root))


def zone_list(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.zone_list(_lines(spark, root))


def approx_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.approx_reach_counts(_lines(spark, root))


# --- cleaning ---------------------------------------------------------------

def clean_zone_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_zone_lines(_lines(spark, root))


def clean_division_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_division_lines(_lines(spark, root))


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.coerce_dates(_lines(spark, root))



# --- extracts ---------------------------------------------------------------

def zone_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.zone_extract(_lines(spark, root), _rules(spark, root))


def division_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.division_extract(_lines(spark, root), _rules(spark, root))


def extract_without_rules(spark: SparkSession, root: str) -> DataFrame:
    return extracts.zone_extract(_lines(spark, root), None)


def column_widths(spark: SparkSession, root: str) -> DataFrame:
    return extracts.column_widths(zone_extract(spark, root))


def extract_preview(spark: SparkSession, root: str) -> DataFrame:
    return extracts.extract_preview(zone_extract(spark, root))


def artifact_names(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    zone_facts = facts.collapse(lines, _rules(spark, root))
    return reports.artifact_names(dimensions.zone_labels(zone_facts),
                                  dimensions.extract_zone_labels(lines),
                                  dimensions.division_labels(lines), AS_OF)


# --- quality ----------------------------------------------------------------

def volume_stats(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return quality.volume_stats(lines, facts.collapse(lines, _rules(spark, root)))


def unmatched_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_rules(_lines(spark, root), _rules(spark, root))


def unmapped_statuses(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_statuses(_zone_facts(spark, root))


def tally_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.tally_check(zone_summary(spark, root))


def reason_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.reason_check(_zone_facts(spark, root))


def zone_total_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_total_check(_zone_facts(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_conflicts(_lines(spark, root))


def duplicate_area_managers(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_area_managers(area_labels(spark, root))


def extract_vs_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.extract_vs_summary(zone_extract(spark, root), zone_summary(spark, root))


def source_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_check(zone_extract(spark, root), _lines(spark, root))


def value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_profile(_lines(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_values(value_profile(spark, root))


def address_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.address_check(_lines(spark, root),
                                 tables.read_table(spark, root, "division_directory"))


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    rule_table = _rules(spark, root)
    zone_facts = cut_lineage(facts.collapse(lines, rule_table))
    summary = funnel.zone_summary_from_facts(zone_facts)
    return quality.quality_findings({
        "unmatched_rules": quality.unmatched_rules(lines, rule_table),
        "unmapped_statuses": quality.unmapped_statuses(zone_facts),
        "tally_check": quality.tally_check(summary),
        "reason_check": quality.reason_check(zone_facts),
        "zone_total_check": quality.zone_total_check(zone_facts),
        "label_conflicts": quality.label_conflicts(lines),
        "duplicate_area_managers": quality.duplicate_area_managers(funnel.area_labels(zone_facts)),
        "extract_vs_summary": quality.extract_vs_summary(
            extracts.zone_extract(lines, rule_table), summary),
    })


# --- complete runs ----------------------------------------------------------

def complete_zone_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.complete_zone_reports(_lines(spark, root), _rules(spark, root), RUN_ID, AS_OF,
                                         reports.output_root(spark))


def complete_division_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.complete_division_reports(_lines(spark, root), _rules(spark, root), RUN_ID,
                                             AS_OF, reports.output_root(spark))


# --- report files and grids -------------------------------------------------

def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.list_artifacts(tables.read_table(spark, root, "report_files"))


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.latest_run(list_artifacts(spark, root))


def match_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.match_artifacts(list_artifacts(spark, root))


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "report_cells")


def _merges(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "report_merges")


def fill_merged(spark: SparkSession, root: str) -> DataFrame:
    return grids.fill_merged(_cells(spark, root), _merges(spark, root))


def locate_table(spark: SparkSession, root: str) -> DataFrame:
    return grids.locate_table(_cells(spark, root))


def table_body(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells(spark, root)
    return grids.table_body(cells, grids.locate_table(cells))


def map_headers(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells(spark, root)
    return grids.map_headers(cells, _merges(spark, root), grids.locate_table(cells))


def reload_summaries(spark: SparkSession, root: str) -> DataFrame:
    return grids.reload_summaries(_cells(spark, root), _merges(spark, root))


def reload_division_summaries(spark: SparkSession, root: str) -> DataFrame:
    return grids.reload_division_summaries(_cells(spark, root))


# --- recipients and messages ------------------------------------------------

def _directory(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "division_directory")


def area_cc_lists(spark: SparkSession, root: str) -> DataFrame:
    return outbox.area_cc_lists(_lines(spark, root))


def directory_lists(spark: SparkSession, root: str) -> DataFrame:
    return outbox.directory_lists(_directory(spark, root))


def attach_recipients(spark: SparkSession, root: str) -> DataFrame:
    return outbox.attach_recipients(division_labels(spark, root), _directory(spark, root))


def route_cc(spark: SparkSession, root: str) -> DataFrame:
    return outbox.route_cc(division_labels(spark, root), tables.read_table(spark, root, "cc_routes"))


def html_table(spark: SparkSession, root: str) -> DataFrame:
    return outbox.html_table(zone_totals(spark, root))


def _zone_messages(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    rule_table = _rules(spark, root)
    manifest = reports.complete_zone_reports(lines, rule_table, RUN_ID, AS_OF,
                                             reports.output_root(spark))
    written = spark.read.parquet(f"{reports.output_root(spark)}/{RUN_ID}/zone_summary")
    tables_html = outbox.html_table(written)
    return outbox.zone_outbox(dimensions.zone_list(lines), manifest, tables_html, RUN_ID, AS_OF,
                              SENDER, BCC)


def _division_messages(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    rule_table = _rules(spark, root)
    manifest = reports.complete_division_reports(lines, rule_table, RUN_ID, AS_OF,
                                                 reports.output_root(spark))
    labels = dimensions.division_labels(lines)
    return outbox.division_outbox(
        labels, outbox.attach_recipients(labels, _directory(spark, root)),
        outbox.route_cc(labels, tables.read_table(spark, root, "cc_routes")),
        spark.read.parquet(f"{reports.output_root(spark)}/{RUN_ID}/division_summary"), manifest, RUN_ID, AS_OF, SENDER, BCC)


def zone_outbox(spark: SparkSession, root: str) -> DataFrame:
    return _zone_messages(spark, root)


def latest_run_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Messages from the newest finished run of each report root; no report is computed."""
    return mailing.latest_run_outbox(zone_list(spark, root), list_artifacts(spark, root), _cells(spark, root),
                                     _merges(spark, root), AS_OF, SENDER, BCC)


def division_outbox(spark: SparkSession, root: str) -> DataFrame:
    return _division_messages(spark, root)


def mail_run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Closing totals of a mailing run, for zones and divisions."""
    return outbox.run_totals(_zone_messages(spark, root), _division_messages(spark, root))


def send_log(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    rows = outbox.send_log_rows(_zone_messages(spark, root), dimensions.zone_list(lines),
                                _division_messages(spark, root), dimensions.division_labels(lines),
                                RUN_ID, AS_OF)
    log_path = reports.output_root(spark) + "/send_log"
    outbox.append_send_log(rows, log_path, RUN_ID)
    return outbox.read_send_log(spark, log_path).filter(F.col("run_id") == RUN_ID)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    rule_table = _rules(spark, root)
    out_root = reports.output_root(spark)
    manifest = reports.complete_zone_reports(lines, rule_table, RUN_ID, AS_OF, out_root)
    tables_html = outbox.html_table(spark.read.parquet(f"{out_root}/{RUN_ID}/zone_summary"))
    messages = outbox.zone_outbox(dimensions.zone_list(lines), manifest, tables_html, RUN_ID,
                                  AS_OF, SENDER, BCC)
    extract_rows = reports.read_back(spark, f"{out_root}/{RUN_ID}/zone_extract",
                                     extracts.zone_extract(lines, rule_table).schema)
    files = artifacts.list_files(spark, f"{out_root}/{RUN_ID}", "*.parquet")
    return outbox.delivery_audit(files, messages, extract_rows, lines)


def daily_release(spark: SparkSession, root: str) -> DataFrame:
    """Write all zone reports, check them, and release only the messages of zones that pass."""
    return release.daily_release(_lines(spark, root), _rules(spark, root), RUN_ID, AS_OF,
                                 reports.output_root(spark), SENDER, BCC)


# --- trends and follow-up ----------------------------------------------------

def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_lines(_lines(spark, root), _rules(spark, root))


def zone_status_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and export month, how far that month's new requests have come."""
    return trends.zone_status_trend(_zone_facts(spark, root), _lines(spark, root))


def rep_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per rep within each area: requests raised, delivered and returned."""
    return trends.rep_activity(_zone_facts(spark, root))


def open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests still on their way, their stage and their age on the latest request day."""
    return trends.open_requests(_zone_facts(spark, root), _lines(spark, root))


def missing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Status sets without a rule, with the closest one, to complete the rule sheet."""
    return followup.missing_rules(_lines(spark, root), _rules(spark, root))


def repeat_samples(spark: SparkSession, root: str) -> DataFrame:
    """Items requested again for the same doctor within 30 days."""
    return followup.repeat_samples(_lines(spark, root), _rules(spark, root))


def item_demand(spark: SparkSession, root: str) -> DataFrame:
    """Quantities per sample item and month, and what became of them."""
    return followup.item_demand(_lines(spark, root), _rules(spark, root))


def carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per courier: lines carried, delivered and returned, and days to delivery."""
    return trends.carrier_performance(_lines(spark, root))


def zone_report_history(spark: SparkSession, root: str) -> DataFrame:
    """How each zone's published figures moved from run to run."""
    return trends.zone_report_history(list_artifacts(spark, root), reload_summaries(spark, root))


def export_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take the raw exports into the tracker and refresh the zone summaries that they change."""
    rows, headers = (tables.read_table(spark, root, name) for name in ("export_rows", "export_headers"))
    return intake.export_intake(_lines(spark, root), _rules(spark, root), rows, headers, reports.output_root(spark))


def raw_tracker_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw exports by their headers, store the typed table and the rejected files, and return the table."""
    rows, headers = (tables.read_table(spark, root, name) for name in ("export_rows", "export_headers"))
    return exports.load_exports(rows, headers, f"{reports.output_root(spark)}/tracker")
