"""Data-quality checks and run profiles, each returned as a DataFrame of findings.

The checks reconcile the funnel (buckets against requests raised, reasons
against returns, zone totals against area rows), expose label conflicts and
split areas, compare extracts with summaries and with their source, and
profile values. Every check is an aggregation over lines or facts; only
aggregated rows reach windows or joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.buckets import BUCKETS, POLICIES, classify_reason, in_any_bucket
from samplefunnel.functions.text import NO_RULE, status_token, strip_ws, valid_address
from samplefunnel.operators.cleaning import clean_division_lines, clean_zone_lines, is_zone_line, parse_dates
from samplefunnel.operators.funnel import AREA_KEYS, area_facts
from samplefunnel.operators.rules import resolve, status_sets
from samplefunnel.session import cut_lineage


def volume_stats(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows, distinct requests, zones and areas at the line, fact and cleaned-line stages."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                      F.countDistinct("request_id").alias("n_requests"),
                      F.countDistinct("zone_code").alias("n_zones"),
                      F.countDistinct("area_code").alias("n_areas"))
    return (stage(lines, "lines").unionByName(stage(facts, "facts"))
            .unionByName(stage(clean_zone_lines(lines), "zone_clean")))


def unmatched_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Lines and distinct requests whose status set matches no rule (one row)."""
    resolved = resolve(status_sets(lines), rules).filter(~F.col("rule_matched"))
    return resolved.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                        F.count(F.lit(1)).alias("n_requests"))


def unmapped_statuses(facts: DataFrame) -> DataFrame:
    """Per area row and final status: facts whose status falls in no funnel bucket."""
    return (area_facts(facts).filter(~in_any_bucket("final_status"))
            .groupBy(*AREA_KEYS, "final_status").agg(F.count(F.lit(1)).alias("n_facts")))


def tally_check(summary: DataFrame) -> DataFrame:
    """Summary rows whose cancelled + pending_ho + sent_to_hub differs from requests raised."""
    total = F.col("cancelled") + F.col("pending_ho") + F.col("sent_to_hub")
    return (summary.withColumn("calculated_total", total)
            .filter(F.col("calculated_total") != F.col("requests_raised"))
            .select("zone_code", "area_code", "area_manager", "requests_raised",
                    "calculated_total",
                    (F.col("requests_raised") - F.col("calculated_total")).alias("gap")))


def reason_check(facts: DataFrame) -> DataFrame:
    """Area rows, per reason policy, whose reason counts do not add up to returns.

    All three policies are counted in one aggregation over the facts: a fact
    has at most one category per policy, so a policy's reason total is the
    number of facts it classifies.
    """
    aggs = [F.count_if(F.col("final_status") == "Return").alias("rto")]
    for p in POLICIES:
        aggs.append(F.count_if(classify_reason("rto_reason", "final_status", p).isNotNull())
                    .alias(p))
    per_area = area_facts(facts).groupBy(*AREA_KEYS).agg(*aggs)
    long_form = per_area.unpivot([*AREA_KEYS, "rto"], list(POLICIES), "policy", "reason_total")
    return (long_form.filter(F.col("reason_total") != F.col("rto"))
            .select("policy", *AREA_KEYS, "rto", "reason_total",
                    (F.col("rto") - F.col("reason_total")).alias("gap")))


def zone_total_check(facts: DataFrame) -> DataFrame:
    """Zones whose distinct requests differ from the sum of their area rows."""
    per_zone = facts.groupBy("zone_code").agg(
        F.countDistinct("request_id").alias("distinct_requests"),
        F.count_if(F.col("area_manager").isNotNull()).alias("area_sum"))
    return (per_zone.withColumn("difference", F.col("area_sum") - F.col("distinct_requests"))
            .filter(F.col("difference") != 0)
            .select("zone_code", "distinct_requests", "area_sum", "difference"))


def _variants(df: DataFrame, key: str, value: str, check: str) -> DataFrame:
    counts = (df.filter(F.col(value).isNotNull()).groupBy(key, value)
              .agg(F.count(F.lit(1)).alias("n_lines")))
    n_variants = F.count(F.lit(1)).over(Window.partitionBy(key))
    return (counts.withColumn("_n", n_variants).filter(F.col("_n") > 1)
            .select(F.lit(check).alias("check"), F.col(key).alias("group_key"),
                    F.col(value).alias("variant"), "n_lines"))


def label_conflicts(lines: DataFrame) -> DataFrame:
    """Zone and division codes carrying several names or affiliates, lines per variant."""
    zones = clean_zone_lines(lines)
    divisions = clean_division_lines(lines)
    return (_variants(zones, "zone_code", "zone_manager", "zone_name")
            .unionByName(_variants(divisions, "division_code", "division_name", "division_name"))
            .unionByName(_variants(divisions, "division_code", "affiliate", "affiliate")))


def duplicate_area_managers(area_labels: DataFrame) -> DataFrame:
    """Area codes that appear under more than one manager within a zone."""
    return (area_labels.groupBy("zone_code", "area_code")
            .agg(F.count(F.lit(1)).alias("n_managers"),
                 F.array_sort(F.collect_set("area_manager")).alias("managers"))
            .filter(F.col("n_managers") > 1))


def extract_vs_summary(extract: DataFrame, summary: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per zone: extract lines and requests against the summary's requests raised."""
    e = extract.groupBy(F.col("group_key").alias("zone_code")).agg(
        F.count(F.lit(1)).alias("extract_lines"),
        F.countDistinct("request_id").alias("extract_requests"))
    s = summary.groupBy("zone_code").agg(F.sum("requests_raised").cast("long")
                                         .alias("summary_requests"))
    j = e.join(s, "zone_code", "full")
    ratio = F.when(F.col("summary_requests") != 0,
                   F.abs(F.col("extract_requests") - F.col("summary_requests")).cast("double")
                   / F.col("summary_requests"))
    j = j.withColumn("gap_ratio", ratio)
    return j.select("zone_code", "extract_lines", "extract_requests", "summary_requests",
                    "gap_ratio",
                    F.coalesce(F.col("gap_ratio") > threshold, F.lit(True)).alias("flagged"))


def _group_sums(rows: DataFrame) -> DataFrame:
    """Per group: the number of rows, and two sums of row hashes that any order of the same rows gives."""
    columns = [F.col(c) for c in rows.columns]
    nulls = F.array(*[c.isNull() for c in columns])  # hashes pass over nulls
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns, nulls).cast("decimal(38,0)"))
    return rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_rows"), F.struct(F.count(F.lit(1)), total(1), total(2)).alias("sums"))


def source_check(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """Per extract group: rows, and rows without a matching source copy (multiset match).

    Rows are compared on the group key and every column the extract shares
    with the cleaned, date-parsed source, final status excepted. Groups with equal
    checksums hold the same rows; only the rows of others are shuffled and matched.
    """
    source = parse_dates(clean_zone_lines(lines, keep_all_columns=True)) \
        .withColumn("group_key", F.col("zone_code"))
    shared = [c for c in extract.columns if c in source.columns and c != "final_status"]
    extract, source = extract.select(*shared), source.select(*shared)
    sums = _group_sums(extract).join(_group_sums(source).select("group_key", F.col("sums").alias("source_sums")), "group_key", "left")
    groups = cut_lineage(sums.select("group_key", "n_rows", F.col("sums").eqNullSafe(F.col("source_sums")).alias("equal")))
    different = groups.filter("not equal").select("group_key")
    if different.isEmpty():
        return groups.select("group_key", "n_rows", F.lit(0).cast("long").alias("n_unmatched"))
    leftover = (extract.join(different, "group_key", "left_semi")
                .exceptAll(source.join(different, "group_key", "left_semi")))
    unmatched = leftover.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_unmatched"))
    return (groups.join(unmatched, "group_key", "left")
            .select("group_key", "n_rows",
                    F.coalesce(F.col("n_unmatched"), F.lit(0)).cast("long").alias("n_unmatched")))


def value_profile(lines: DataFrame) -> DataFrame:
    """Value frequencies (null included) of reasons and rep HQs overall, and reasons per zone.

    One read of the lines counts every value and every total; the few totals are then
    joined to the values.
    """
    marked = lines.select("rto_reason", "rep_hq", F.when(is_zone_line(), strip_ws("zone_code")).alias("zone_code"))
    sets = [["rto_reason"], ["rep_hq"], ["zone_code", "rto_reason"], [], ["zone_code"]]
    counts = cut_lineage(marked.groupingSets(sets, "rto_reason", "rep_hq", "zone_code").agg(
        F.grouping("rto_reason").alias("_no_reason"), F.grouping("rep_hq").alias("_no_hq"), F.grouping("zone_code").alias("_no_zone"),
        F.count(F.lit(1)).alias("n_lines"), F.count("rto_reason").alias("_reasons"), F.count("rep_hq").alias("_hqs")))
    # Lines that no zone extract keeps have no zone here.
    counts = counts.filter("_no_zone = 1 or zone_code is not null").withColumn("_zone", F.coalesce("zone_code", F.lit("")))
    totals = counts.filter("_no_reason = 1 and _no_hq = 1").select("_zone", F.col("_reasons").alias("_all_reasons"), F.col("_hqs").alias("_all_hqs"))
    is_hq = F.col("_no_hq") == 0
    return (counts.filter("_no_reason = 0 or _no_hq = 0").join(totals, "_zone")
            .select(F.when(F.col("_no_zone") == 1, "all").otherwise("zone").alias("scope"),
                    F.when(is_hq, "rep_hq").otherwise("rto_reason").alias("column_name"), "zone_code",
                    F.when(is_hq, F.col("rep_hq")).otherwise(F.col("rto_reason")).alias("value"), "n_lines",
                    F.when(is_hq, F.col("_all_hqs")).otherwise(F.col("_all_reasons")).alias("non_null")))


def top_values(profile: DataFrame, k_all: int = 10, k_zone: int = 5) -> DataFrame:
    """Most frequent values per scope, column and zone; ties to the smaller value, null last.

    Each scope is ranked up to a fixed rank, so tasks drop lower values before the shuffle.
    """
    def top(scope: str, k: int) -> DataFrame:
        w = Window.partitionBy("column_name", "zone_code").orderBy(
            F.col("n_lines").desc(), F.col("value").asc_nulls_last())
        ranked = profile.filter(F.col("scope") == scope).withColumn("rank", F.row_number().over(w))
        return ranked.filter(F.col("rank") <= k).select("scope", "column_name", "zone_code",
                                                        F.col("rank").cast("int"), "value", "n_lines")
    return top("all", k_all).unionByName(top("zone", k_zone))


def address_check(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Every distinct address per source, whether it is usable, and how many rows carry it."""
    tagged = lines.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("source"), F.col(c).alias("address"))
          for c in ("zone_email", "area_email", "rep_email")])).alias("a")).select("a.*")
    tagged = tagged.unionByName(directory.select(F.lit("directory").alias("source"),
                                                 F.col("email_id").alias("address")))
    return (tagged.groupBy("source", "address").agg(F.count(F.lit(1)).alias("n"))
            .select("source", "address", valid_address("address").alias("valid"), "n"))


def _subject(*cols: str):
    return F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def quality_findings(checks: dict[str, DataFrame]) -> DataFrame:
    """Gather the checks' findings into one table of (check, subject, n_findings).

    ``checks`` maps check names to their result DataFrames; the subject is
    the finding's key joined with ' | '.
    """
    keys = {
        "unmapped_statuses": ("zone_code", "area_code", "area_manager", "final_status"),
        "tally_check": ("zone_code", "area_code", "area_manager"),
        "reason_check": ("policy", "zone_code", "area_code", "area_manager"),
        "zone_total_check": ("zone_code",),
        "label_conflicts": ("check", "group_key", "variant"),
        "duplicate_area_managers": ("zone_code", "area_code"),
        "extract_vs_summary": ("zone_code",),
    }
    parts = []
    if "unmatched_rules" in checks:
        parts.append(checks["unmatched_rules"].filter(F.col("n_requests") > 0).select(
            F.lit("unmatched_rules").alias("check"), F.lit("").alias("subject"),
            F.col("n_requests").cast("long").alias("n_findings")))
    for name, key in keys.items():
        if name not in checks:
            continue
        df = checks[name]
        if name == "extract_vs_summary":
            df = df.filter(F.col("flagged"))
        parts.append(df.select(F.lit(name).alias("check"), _subject(*key).alias("subject"),
                               F.lit(1).cast("long").alias("n_findings")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check", "subject").agg(F.sum("n_findings").cast("long").alias("n_findings"))



# Reference SQL (see samplefunnel.functions.sqltext).
_RESOLVED = f"WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()}"
_FACTS = f"{_RESOLVED},{sqltext.facts_cte()}"
_AREA = "zone_code, area_code, area_manager"

UNMATCHED_RULES_SQL = f"""{_RESOLVED}
SELECT coalesce(sum(n_lines), 0)::BIGINT AS n_lines, count(*)::BIGINT AS n_requests
FROM resolved WHERE NOT rule_matched"""

UNMAPPED_STATUSES_SQL = f"""{_FACTS}
SELECT {_AREA}, final_status, count(*)::BIGINT AS n_facts
FROM facts
WHERE area_manager IS NOT NULL
  AND NOT coalesce(final_status IN ({sqltext.quoted([t for ts in BUCKETS.values() for t in ts])}), false)
GROUP BY {_AREA}, final_status"""

TALLY_CHECK_SQL = f"""WITH s AS ({sqltext.zone_summary_sql()})
SELECT {_AREA}, requests_raised, cancelled + pending_ho + sent_to_hub AS calculated_total,
       requests_raised - (cancelled + pending_ho + sent_to_hub) AS gap
FROM s WHERE cancelled + pending_ho + sent_to_hub <> requests_raised"""

REASON_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH s AS ({sqltext.zone_summary_sql(p)})
SELECT '{p}' AS policy, {_AREA}, rto,
       rto_incomplete_address + rto_non_contactable + rto_refused + rto_hold_delivery AS reason_total,
       rto - (rto_incomplete_address + rto_non_contactable + rto_refused + rto_hold_delivery) AS gap
FROM s WHERE rto_incomplete_address + rto_non_contactable + rto_refused + rto_hold_delivery <> rto)"""
    for p in POLICIES)

ZONE_TOTAL_CHECK_SQL = f"""{_FACTS}
SELECT zone_code, count(DISTINCT request_id)::BIGINT AS distinct_requests,
       count(*) FILTER (WHERE area_manager IS NOT NULL)::BIGINT AS area_sum,
       (count(*) FILTER (WHERE area_manager IS NOT NULL) - count(DISTINCT request_id))::BIGINT AS difference
FROM facts GROUP BY zone_code
HAVING count(*) FILTER (WHERE area_manager IS NOT NULL) <> count(DISTINCT request_id)"""

VOLUME_STATS_SQL = f"""{_FACTS},{sqltext.clean_zone_cte().lstrip()}
SELECT 'lines' AS stage, count(*)::BIGINT AS n_rows, count(DISTINCT request_id)::BIGINT AS n_requests,
       count(DISTINCT zone_code)::BIGINT AS n_zones, count(DISTINCT area_code)::BIGINT AS n_areas
FROM request_lines
UNION ALL
SELECT 'facts', count(*), count(DISTINCT request_id), count(DISTINCT zone_code),
       count(DISTINCT area_code) FROM facts
UNION ALL
SELECT 'zone_clean', count(*), count(DISTINCT request_id), count(DISTINCT zone_code),
       count(DISTINCT area_code) FROM zone_clean"""

LABEL_CONFLICTS_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()},{sqltext.clean_division_cte()},
v AS (
  SELECT 'zone_name' AS "check", zone_code AS group_key, zone_manager AS variant, count(*) AS n
  FROM zone_clean WHERE zone_manager IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'division_name', division_code, division_name, count(*)
  FROM division_clean WHERE division_name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'affiliate', division_code, affiliate, count(*)
  FROM division_clean WHERE affiliate IS NOT NULL GROUP BY ALL)
SELECT "check", group_key, variant, n::BIGINT AS n_lines FROM (
  SELECT *, count(*) OVER (PARTITION BY "check", group_key) AS k FROM v) WHERE k > 1"""

VALUE_PROFILE_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()},
p AS (
  SELECT 'all' AS scope, 'rto_reason' AS column_name, NULL::VARCHAR AS zone_code,
         rto_reason AS value, count(*) AS n FROM request_lines GROUP BY rto_reason
  UNION ALL
  SELECT 'all', 'rep_hq', NULL, rep_hq, count(*) FROM request_lines GROUP BY rep_hq
  UNION ALL
  SELECT 'zone', 'rto_reason', zone_code, rto_reason, count(*) FROM zone_clean
  GROUP BY zone_code, rto_reason)
SELECT scope, column_name, zone_code, value, n::BIGINT AS n_lines,
       (sum(CASE WHEN value IS NOT NULL THEN n ELSE 0 END)
          OVER (PARTITION BY scope, column_name, zone_code))::BIGINT AS non_null
FROM p"""

TOP_VALUES_SQL = f"""WITH vp AS ({VALUE_PROFILE_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY scope, column_name, zone_code
                               ORDER BY n_lines DESC, value ASC NULLS LAST) AS rank
  FROM vp)
SELECT scope, column_name, zone_code, rank::INTEGER AS rank, value, n_lines FROM r
WHERE (scope = 'all' AND rank <= 10) OR (scope = 'zone' AND rank <= 5)"""

ADDRESS_CHECK_SQL = f"""WITH a AS (
  SELECT 'zone_email' AS source, zone_email AS address FROM request_lines
  UNION ALL SELECT 'area_email', area_email FROM request_lines
  UNION ALL SELECT 'rep_email', rep_email FROM request_lines
  UNION ALL SELECT 'directory', email_id FROM division_directory)
SELECT source, address, coalesce({sqltext.valid_address('address')}, false) AS valid,
       count(*)::BIGINT AS n
FROM a GROUP BY source, address"""

DUPLICATE_AREA_MANAGERS_SQL = f"""{_FACTS}
SELECT zone_code, area_code, count(DISTINCT area_manager)::BIGINT AS n_managers,
       list_sort(list(DISTINCT area_manager)) AS managers
FROM facts WHERE area_manager IS NOT NULL GROUP BY zone_code, area_code
HAVING count(DISTINCT area_manager) > 1"""




def late_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests with lines that arrived in a later export file than their first line.

    Export files are ordered by their first ``row_ord``. Per request: its first
    file, its line count, how many lines came in later files, and the final
    status resolved over the first file's lines only against the status over
    all lines, so one can see how often late rows revise earlier reports.

    Lines are aggregated once per (request, file) with map-side combine; the
    request-level comparison runs over those few rows with a window.
    """
    keyed = lines.filter(F.col("request_id").isNotNull())
    files = lines.groupBy("source_file").agg(F.min("row_ord").alias("_file_ord"))
    per_file = keyed.groupBy("request_id", "source_file").agg(
        F.collect_set(status_token("status")).alias("_set"), F.count(F.lit(1)).alias("_n"))
    per_file = per_file.join(files, "source_file")
    w = Window.partitionBy("request_id")
    per_file = per_file.withColumn("_first_ord", F.min("_file_ord").over(w))
    is_first = F.col("_file_ord") == F.col("_first_ord")
    per_request = per_file.groupBy("request_id").agg(
        F.min_by("source_file", "_file_ord").alias("first_source_file"),
        F.sum("_n").alias("n_lines"),
        F.sum(F.when(~is_first, F.col("_n")).otherwise(0)).alias("n_late_lines"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(is_first, F.col("_set"))))))
        .alias("_before_set"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_set")))).alias("status_set"))
    late = per_request.filter(F.col("n_late_lines") > 0)
    after = resolve(late, rules).withColumnRenamed("final_status", "status_after").drop("rule_matched")
    before = resolve(after.select("request_id", F.col("_before_set").alias("status_set")), rules) \
        .select("request_id", F.col("final_status").alias("status_before"))
    out = after.join(before, "request_id")
    return out.select("request_id", "first_source_file", F.col("n_lines").cast("long"),
                      F.col("n_late_lines").cast("long"), "status_before", "status_after",
                      (~F.col("status_before").eqNullSafe(F.col("status_after"))).alias("changed"))

LATE_LINES_SQL = f"""WITH {sqltext.rules_ctes()},
files AS (SELECT source_file, min(row_ord) AS file_ord FROM request_lines GROUP BY source_file),
l AS (SELECT l.*, f.file_ord FROM request_lines l JOIN files f USING (source_file)
      WHERE l.request_id IS NOT NULL),
r AS (SELECT request_id, min(file_ord) AS first_ord FROM l GROUP BY request_id),
agg AS (
  SELECT request_id, count(*) AS n_lines,
         count(*) FILTER (WHERE file_ord > first_ord) AS n_late,
         arg_min(source_file, file_ord) AS first_source_file,
         list_sort(list_distinct(list(coalesce({sqltext.norm('status')}, 'nan')))) AS after_set,
         list_sort(list_distinct(list(coalesce({sqltext.norm('status')}, 'nan'))
                                 FILTER (WHERE file_ord = first_ord))) AS before_set
  FROM l JOIN r USING (request_id) GROUP BY request_id),
res AS (
  SELECT a.request_id, a.first_source_file, a.n_lines::BIGINT AS n_lines,
         a.n_late::BIGINT AS n_late_lines,
         CASE WHEN rb.rule_ord IS NOT NULL THEN rb.final_answer ELSE '{NO_RULE}' END AS status_before,
         CASE WHEN ra.rule_ord IS NOT NULL THEN ra.final_answer ELSE '{NO_RULE}' END AS status_after
  FROM agg a LEFT JOIN rules rb ON a.before_set = rb.status_set
             LEFT JOIN rules ra ON a.after_set = ra.status_set
  WHERE a.n_late > 0)
SELECT *, status_before IS DISTINCT FROM status_after AS changed FROM res"""
