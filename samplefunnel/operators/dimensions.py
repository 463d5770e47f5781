"""Group labels: one name and address per zone, area or division.

Summaries and messages label a group by its most frequent value (ties to
the smallest); extracts by the first non-null value in sheet order. Both are
aggregations whose partial step runs map-side, so a hot zone is collapsed
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.text import first_nn
from samplefunnel.operators.cleaning import clean_division_lines, clean_zone_lines

MAILED_ZONE_PREFIX = "ZN"


def zone_labels(facts: DataFrame) -> DataFrame:
    """Per raw zone code of the facts: the modal zone name and address (counted over facts)."""
    return (facts.groupBy("zone_code")
            .agg(F.mode("zone_manager", True).alias("zone_name"),
                 F.mode("zone_email", True).alias("zone_email")))


def _variants(lines: DataFrame, *columns: str) -> DataFrame:
    """Each combination of values once, where it comes first. It is found by hashing; first texts are found by sorting."""
    return lines.groupBy(*columns).agg(F.min("row_ord").alias("row_ord"))


def extract_zone_labels(lines: DataFrame) -> DataFrame:
    """Per cleaned zone code: the first trimmed zone name and first address in sheet order."""
    kept = _variants(clean_zone_lines(lines, keep_all_columns=True), "zone_code", "zone_manager", "zone_email")
    return (kept.groupBy("zone_code")
            .agg(first_nn("zone_manager").alias("zone_name"),
                 first_nn("zone_email").alias("zone_email")))


def division_labels(lines: DataFrame) -> DataFrame:
    """Per cleaned division code: the first affiliate and division name in sheet order."""
    kept = _variants(clean_division_lines(lines), "division_code", "affiliate", "division_name")
    return (kept.groupBy("division_code")
            .agg(first_nn("affiliate").alias("affiliate"),
                 first_nn("division_name").alias("division_name")))


def zone_list(lines: DataFrame, prefix: str = MAILED_ZONE_PREFIX) -> DataFrame:
    """The zones a mailing run addresses: cleaned codes starting with ``prefix``, each once.

    The name and address are the modal values over the zone's kept lines, so
    variants never give a zone two messages.
    """
    kept = clean_zone_lines(lines, keep_all_columns=True).filter(
        F.col("zone_code").startswith(prefix))
    return (kept.groupBy("zone_code")
            .agg(F.mode("zone_manager", True).alias("zone_name"),
                 F.mode("zone_email", True).alias("zone_email")))


# Reference SQL (see samplefunnel.functions.sqltext).
ZONE_LABELS_SQL = f"""WITH {sqltext.rules_ctes()},{sqltext.resolved_ctes()},{sqltext.facts_cte()},
zones AS (SELECT DISTINCT zone_code FROM facts),
{sqltext.modal('facts', 'zone_code', 'zone_manager', 'names').lstrip()},
{sqltext.modal('facts', 'zone_code', 'zone_email', 'emails').lstrip()}
SELECT z.zone_code, n.zone_manager AS zone_name, e.zone_email
FROM zones z LEFT JOIN names n USING (zone_code) LEFT JOIN emails e USING (zone_code)"""

EXTRACT_ZONE_LABELS_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()}
SELECT zone_code,
       arg_min(zone_manager, row_ord) FILTER (WHERE zone_manager IS NOT NULL) AS zone_name,
       arg_min(zone_email, row_ord) FILTER (WHERE zone_email IS NOT NULL) AS zone_email
FROM zone_clean GROUP BY zone_code"""

DIVISION_LABELS_SQL = f"""WITH {sqltext.clean_division_cte().lstrip()}
SELECT division_code,
       arg_min(affiliate, row_ord) FILTER (WHERE affiliate IS NOT NULL) AS affiliate,
       arg_min(division_name, row_ord) FILTER (WHERE division_name IS NOT NULL) AS division_name
FROM division_clean GROUP BY division_code"""

ZONE_LIST_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()},
mailed AS (SELECT * FROM zone_clean WHERE starts_with(zone_code, '{MAILED_ZONE_PREFIX}')),
zones AS (SELECT DISTINCT zone_code FROM mailed),
{sqltext.modal('mailed', 'zone_code', 'zone_manager', 'names').lstrip()},
{sqltext.modal('mailed', 'zone_code', 'zone_email', 'emails').lstrip()}
SELECT z.zone_code, n.zone_manager AS zone_name, e.zone_email
FROM zones z LEFT JOIN names n USING (zone_code) LEFT JOIN emails e USING (zone_code)"""
