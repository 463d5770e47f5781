"""Key cleaning before extracts, and date coercion.

Cleaning is a narrow, per-row filter and projection: it never shuffles and
Catalyst pushes the null tests into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplefunnel.functions import sqltext
from samplefunnel.functions.dates import DATE_COLUMNS, display_date, to_day
from samplefunnel.functions.text import strip_ws


def _not_blank(c: str) -> Column:
    return strip_ws(c) != ""


def is_zone_line() -> Column:
    """True for lines that zone extracts keep."""
    return (F.col("zone_code").isNotNull() & F.col("zone_manager").isNotNull()
            & F.col("area_code").isNotNull() & F.col("area_manager").isNotNull()
            & _not_blank("zone_code") & _not_blank("area_code"))


def clean_zone_lines(lines: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Lines with zone code and name and area code and manager present and non-blank codes.

    Zone code and zone name are trimmed; area code and manager stay as given.
    Case is untouched.
    """
    kept = lines.filter(is_zone_line())
    kept = kept.withColumns({"zone_code": strip_ws("zone_code"),
                             "zone_manager": strip_ws("zone_manager")})
    if keep_all_columns:
        return kept
    return kept.select("row_ord", "request_id", "zone_code", "zone_manager", "area_code",
                       "area_manager")


def clean_division_lines(lines: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    """Lines with division code, area code and area manager present and non-blank codes.

    Division and area codes are trimmed; zone keys play no part.
    """
    kept = lines.filter(
        F.col("division_code").isNotNull() & F.col("area_code").isNotNull()
        & F.col("area_manager").isNotNull()
        & _not_blank("division_code") & _not_blank("area_code"))
    kept = kept.withColumns({"division_code": strip_ws("division_code"),
                             "area_code": strip_ws("area_code")})
    if keep_all_columns:
        return kept
    return kept.select("row_ord", "request_id", "division_code", "affiliate", "division_name",
                       "area_code", "area_manager")


def parse_dates(lines: DataFrame) -> DataFrame:
    """Replace the four raw date texts with calendar days."""
    return lines.withColumns({c: to_day(c) for c in DATE_COLUMNS})


def coerce_dates(lines: DataFrame) -> DataFrame:
    """Parsed days and their day-first display texts, one row per line."""
    days = lines.select("row_ord", *[to_day(c).alias(c) for c in DATE_COLUMNS])
    return days.select("row_ord", *DATE_COLUMNS,
                       *[display_date(c).alias(f"{c}_text") for c in DATE_COLUMNS])


# Reference SQL (see samplefunnel.functions.sqltext).
CLEAN_ZONE_LINES_SQL = f"""WITH {sqltext.clean_zone_cte().lstrip()}
SELECT row_ord, request_id, zone_code, zone_manager, area_code, area_manager FROM zone_clean"""

CLEAN_DIVISION_LINES_SQL = f"""WITH {sqltext.clean_division_cte().lstrip()}
SELECT row_ord, request_id, division_code, affiliate, division_name, area_code, area_manager
FROM division_clean"""

COERCE_DATES_SQL = f"""WITH d AS (
  SELECT row_ord, {", ".join(f"{sqltext.to_day(c)} AS {c}" for c in DATE_COLUMNS)}
  FROM request_lines)
SELECT row_ord, {", ".join(DATE_COLUMNS)},
       {", ".join(f"strftime({c}, '%d/%m/%Y') AS {c}_text" for c in DATE_COLUMNS)}
FROM d"""
