"""Plain-SQL statements of the core semantics, for checking the jobs.

Each job whose result can be stated in SQL carries a reference statement
(a module constant named after what it computes). The statements run in an
embedded SQL engine over the same tables registered as views under their
table names, and the tests compare them with the Spark jobs. This module
holds the shared pieces: Unicode trimming, normalisation, compiled rules,
resolved requests and request facts.

The statements use DuckDB's dialect.
"""

from __future__ import annotations

from samplefunnel.functions.buckets import BUCKETS, REASON_PHRASES, RETURN_STATUS
from samplefunnel.functions.text import NO_RULE

# Unicode white space (RE2 has an ASCII-only \s) plus the separator controls.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm(x: str) -> str:
    return f"lower(upper({strip(x)}))"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def valid_address(x: str) -> str:
    return f"({x} IS NOT NULL AND {strip(x)} NOT IN ('', '0', '0.0'))"


def in_bucket(bucket: str, col: str = "final_status") -> str:
    return f"coalesce({col} IN ({quoted(BUCKETS[bucket])}), false)"


def reason_case(policy: str, reason: str = "rto_reason", status: str = "final_status") -> str:
    phrases = REASON_PHRASES if policy == "independent_hold" else REASON_PHRASES[:3]
    whens = " ".join(f"WHEN contains(lower({reason}), '{p}') THEN '{c}'" for c, p in phrases)
    if policy == "return_gated":
        return (f"CASE WHEN {status} = '{RETURN_STATUS}' THEN "
                f"CASE {whens} ELSE 'non_contactable' END END")
    return f"CASE {whens} END"


def rules_ctes() -> str:
    """CTEs ``rule_sets`` and ``rules`` (one row per distinct set, last row wins)."""
    return f"""
rule_sets AS (
  SELECT rule_ord, final_answer,
         list_sort(list_distinct(list_transform(
           list_filter([status_1, status_2, status_3, status_4], lambda x: x IS NOT NULL),
           lambda x: {norm('x')}))) AS status_set
  FROM status_rules),
rules AS (
  SELECT status_set, final_answer, rule_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY status_set ORDER BY rule_ord DESC) AS rn
    FROM rule_sets WHERE len(status_set) > 0)
  WHERE rn = 1)"""


def resolved_ctes(src: str = "request_lines") -> str:
    """CTEs ``sets`` and ``resolved`` over the lines in ``src``."""
    return f"""
sets AS (
  SELECT request_id, list_sort(list_distinct(list(coalesce({norm('status')}, 'nan')))) AS status_set,
         count(*)::BIGINT AS n_lines
  FROM {src} WHERE request_id IS NOT NULL GROUP BY request_id),
resolved AS (
  SELECT s.request_id, s.status_set, s.n_lines, r.rule_ord IS NOT NULL AS rule_matched,
         CASE WHEN r.rule_ord IS NOT NULL THEN r.final_answer ELSE '{NO_RULE}' END AS final_status
  FROM sets s LEFT JOIN rules r ON s.status_set = r.status_set)"""


ZONE_FACT_VALUES = ("zone_manager", "zone_email", "area_manager", "area_email", "rep_hq",
                    "rep_email", "created_by", "hcp_code", "rto_reason", "area_hq")


def facts_cte(src: str = "request_lines", keys=("zone_code", "area_code"),
              values=ZONE_FACT_VALUES) -> str:
    """CTE ``facts``: first non-null values per (request_id, keys) plus the request's status."""
    firsts = ", ".join(f"arg_min({v}, row_ord) FILTER (WHERE {v} IS NOT NULL) AS {v}" for v in values)
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in ("request_id",) + tuple(keys))
    return f"""
groups AS (
  SELECT request_id, {k}, {firsts}
  FROM {src} WHERE {not_null} GROUP BY request_id, {k}),
facts AS (
  SELECT g.*, r.final_status, r.rule_matched
  FROM groups g JOIN resolved r USING (request_id))"""


def summary_select(src: str, keys: str, policy: str, rep_col: str = "rep_email") -> str:
    """Aggregate with the 16 funnel counts over ``src`` grouped by ``keys``."""
    b = {name: f"count(*) FILTER (WHERE {in_bucket(name)})" for name in BUCKETS}
    return f"""
  SELECT {keys},
    count(DISTINCT {rep_col})::BIGINT AS unique_reps,
    count(DISTINCT hcp_code)::BIGINT AS unique_hcps,
    count(*)::BIGINT AS requests_raised,
    {b['cancelled']}::BIGINT AS cancelled,
    {b['pending_ho']}::BIGINT AS pending_ho,
    ({b['pending_invoice']} + {b['pending_dispatch']} + {b['delivered']} + {b['in_transit']} + {b['rto']})::BIGINT AS sent_to_hub,
    {b['pending_invoice']}::BIGINT AS pending_invoice,
    {b['pending_dispatch']}::BIGINT AS pending_dispatch,
    ({b['delivered']} + {b['in_transit']} + {b['rto']})::BIGINT AS dispatched,
    {b['delivered']}::BIGINT AS delivered,
    {b['in_transit']}::BIGINT AS in_transit,
    {b['rto']}::BIGINT AS rto,
    count(*) FILTER (WHERE _reason = 'incomplete_address')::BIGINT AS rto_incomplete_address,
    count(*) FILTER (WHERE _reason = 'non_contactable')::BIGINT AS rto_non_contactable,
    count(*) FILTER (WHERE _reason = 'refused')::BIGINT AS rto_refused,
    count(*) FILTER (WHERE _reason = 'hold_delivery')::BIGINT AS rto_hold_delivery
  FROM (SELECT *, {reason_case(policy)} AS _reason FROM {src})
  GROUP BY {keys}"""


def zone_summary_sql(policy: str = "return_gated", rep_col: str = "rep_email",
                     src: str = "request_lines", prelude: str = "") -> str:
    """Full statement of a zone summary under a reason policy."""
    keys = "zone_code, area_code, area_manager"
    return f"""WITH {prelude}{rules_ctes()},{resolved_ctes(src)},{facts_cte(src)},
area_facts AS (SELECT * FROM facts WHERE area_manager IS NOT NULL),
hqs AS (
  SELECT {keys},
         arg_min(rep_hq, request_id) FILTER (WHERE rep_hq IS NOT NULL) AS rep_hq,
         arg_min(area_hq, request_id) FILTER (WHERE area_hq IS NOT NULL) AS area_hq
  FROM area_facts GROUP BY {keys}),
counts AS ({summary_select('area_facts', keys, policy, rep_col)})
SELECT c.zone_code, c.area_code,
       CASE WHEN coalesce(h.area_hq, h.rep_hq) IS NULL THEN c.area_code
            ELSE c.area_code || ' - ' || coalesce(h.area_hq, h.rep_hq) END AS area_label,
       c.area_manager, c.* EXCLUDE (zone_code, area_code, area_manager)
FROM counts c JOIN hqs h USING ({keys})"""


def clean_zone_cte(name: str = "zone_clean") -> str:
    """CTE of zone-cleaned lines: keys present, codes non-blank, zone code and name trimmed."""
    return f"""
{name} AS (
  SELECT * REPLACE ({strip('zone_code')} AS zone_code, {strip('zone_manager')} AS zone_manager)
  FROM request_lines
  WHERE zone_code IS NOT NULL AND zone_manager IS NOT NULL AND area_code IS NOT NULL
    AND area_manager IS NOT NULL AND {strip('zone_code')} <> '' AND {strip('area_code')} <> '')"""


def clean_division_cte(name: str = "division_clean") -> str:
    """CTE of division-cleaned lines: keys present, codes non-blank and trimmed."""
    return f"""
{name} AS (
  SELECT * REPLACE ({strip('division_code')} AS division_code, {strip('area_code')} AS area_code)
  FROM request_lines
  WHERE division_code IS NOT NULL AND area_code IS NOT NULL AND area_manager IS NOT NULL
    AND {strip('division_code')} <> '' AND {strip('area_code')} <> '')"""


def to_day(x: str) -> str:
    """A raw date text as a day, or NULL (same formats as the Spark parser)."""
    s = strip(x)
    return f"""(CASE
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
    THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match({s}, '\\d{{1,7}}') AND TRY_CAST({s} AS INTEGER) <= 2958465
    THEN CAST(DATE '1899-12-30' + TRY_CAST({s} AS INTEGER) AS DATE)
END)"""


def modal(src: str, keys: str, col: str, alias: str) -> str:
    """Most frequent non-null ``col`` per ``keys``, ties to the smallest value."""
    return f"""
{alias} AS (
  SELECT {keys}, {col} FROM (
    SELECT {keys}, {col},
           row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {col}) AS rn
    FROM {src} WHERE {col} IS NOT NULL GROUP BY {keys}, {col})
  WHERE rn = 1)"""
