"""Line-level extracts: cleaned lines with their request's final status, one file set per group.

Extracts resolve statuses over the *kept* lines (after key cleaning), parse
the four date texts, and sort within each group by area code, request id
(nulls last) and sheet order. Writing range-partitions on the full sort key,
so a zone holding a large share of all lines is spread over many tasks and
its part files stay in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions.dates import display_date
from samplefunnel.operators.cleaning import clean_division_lines, clean_zone_lines, parse_dates
from samplefunnel.operators.facts import collapse
from samplefunnel.operators.rules import attach_status, final_status

# Extract columns after group_key and row_ord, in file order.
ZONE_EXTRACT_COLUMNS = (
    "request_id", "hcp_sap_code", "hcp_code", "hcp_name", "item_code", "sku", "quantity",
    "division_code", "affiliate", "division_name", "request_date", "month", "invoice_no",
    "invoice_date", "dispatch_date", "delivery_date", "docket_no", "transporter", "status",
    "final_status", "rto_reason", "created_by", "rep_hq", "area_manager", "area_code",
)
DIVISION_EXTRACT_COLUMNS = ZONE_EXTRACT_COLUMNS + ("zone_manager", "zone_code")

# Rows that one task sorts and writes, about 200 MB of text.
ROWS_PER_TASK = 1_000_000

# Widest column in an extract sheet, in characters.
MAX_WIDTH = 50


def extract_order(prefix: Sequence[str] = ("group_key",)) -> list[Column]:
    return [*[F.col(c).asc() for c in prefix], F.col("area_code").asc(),
            F.col("request_id").asc_nulls_last(), F.col("row_ord").asc()]


def _with_status(kept: DataFrame, rules: DataFrame | None) -> DataFrame:
    if rules is None:
        return kept.withColumn("final_status", F.col("status"))
    resolved = final_status(kept, rules)
    return attach_status(kept, resolved, cols=("final_status",))


def zone_extract(lines: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Cleaned zone lines with final status and parsed dates; ``group_key`` is the zone code.

    ``rules=None`` is the explicit request to run without a rule table: each
    line's own status stands in for the final status.
    """
    kept = clean_zone_lines(lines, keep_all_columns=True)
    out = _with_status(parse_dates(kept), rules)  # days take less room in the join's shuffle than their texts
    return out.select(F.col("zone_code").alias("group_key"), "row_ord", *ZONE_EXTRACT_COLUMNS)


def division_extract(lines: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Cleaned division lines with final status, parsed dates and the zone columns."""
    kept = clean_division_lines(lines, keep_all_columns=True)
    out = _with_status(parse_dates(kept), rules)
    return out.select(F.col("division_code").alias("group_key"), "row_ord",
                      *DIVISION_EXTRACT_COLUMNS)


def zone_parts(lines: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``zone_extract`` is made of, for ``write_extracts``: its lines as they are, and the statuses."""
    return _parts(clean_zone_lines(lines, keep_all_columns=True), rules, "zone_code", ZONE_EXTRACT_COLUMNS)


def division_parts(lines: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``division_extract`` is made of, for ``write_extracts``: its lines as they are, and the statuses."""
    return _parts(clean_division_lines(lines, keep_all_columns=True), rules, "division_code", DIVISION_EXTRACT_COLUMNS)


def _parts(kept: DataFrame, rules: DataFrame, code: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    rows = kept.select(F.col(code).alias("group_key"), "row_ord", *[c for c in columns if c != "final_status"])
    statuses = collapse(kept, rules, (code, "area_code"), ())
    return rows, statuses.select(F.col(code).alias("group_key"), "area_code", "request_id", "final_status")


def _resolved_in_order(rows: DataFrame, statuses: DataFrame, n_tasks: int) -> DataFrame:
    """Extract rows with their statuses and parsed dates, dealt out and sorted for writing.

    Each status is laid before its request's lines in an area and dealt out with them. So
    the lines, which are wide, are shuffled once, not once for their status and once to be
    sorted. Lines without a request are keys of their own, and spread over the tasks.
    """
    both = rows.withColumn("_line", F.lit(True)).unionByName(statuses.withColumn("_line", F.lit(False)), allowMissingColumns=True)
    no_request = F.col("request_id").isNull()
    both = both.withColumns({"_no_request": no_request, "_own": F.when(no_request, F.col("row_ord"))})
    request = ["group_key", "area_code", "_no_request", "request_id", "_own"]
    status = F.first("final_status").over(Window.partitionBy(*request).orderBy("_line", "row_ord"))
    filled = both.repartitionByRange(n_tasks, *request).withColumn("final_status", status).filter("_line")
    return parse_dates(filled.sortWithinPartitions(*request, "_line", "row_ord")).drop("_line", "_no_request", "_own")


def write_extracts(df: DataFrame, path: str, n_rows: int, statuses: DataFrame | None = None, whole: bool = True) -> None:
    """Write one sorted folder per ``group_key`` under ``path``, replacing earlier output.

    ``n_rows``, the number of rows of ``df``, sets the number of tasks, whatever the
    session's settings. They divide the full sort order (group_key, area_code,
    request_id, row_ord), so a large group gets many of them, its parts are in sort
    order by part number, and a task retry rewrites only its own files. With ``statuses``,
    ``df`` are lines still without one (see ``zone_parts``). Unless ``whole``, groups that
    ``df`` lacks stay as they are.
    """
    order, n_tasks = extract_order(), max(1, -(-n_rows // ROWS_PER_TASK))
    if statuses is None:
        ordered = df.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
    else:
        ordered = _resolved_in_order(df, statuses, n_tasks)
    (ordered.write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy("group_key")
       .parquet(path))


def displayed(c: str, dtype) -> Column:
    """A value as the text shown in an extract sheet (dates day-first, null empty)."""
    if dtype == "date":
        text = display_date(c)
    else:
        text = F.col(c).cast("string")
    return F.coalesce(text, F.lit(""))


def column_widths(extract: DataFrame, columns: Sequence[str] = ZONE_EXTRACT_COLUMNS) -> DataFrame:
    """Per (group_key, column): longest displayed text or header, plus two, at most 50.

    Lines are joined to find their ``final_status``. It is measured apart, so that only
    keys are shuffled for that join: Spark leaves it out where just the lines' own columns
    are read, as these are combined where they are. Only the small result is unpivoted.
    """
    types = dict(extract.dtypes)

    def longest_texts(names: Sequence[str]) -> DataFrame:
        return extract.groupBy("group_key").agg(*[F.max(F.length(displayed(c, types[c]))).alias(c) for c in names])

    longest = longest_texts([c for c in columns if c != "final_status"])
    if "final_status" in columns:
        status = longest_texts(["final_status"]).withColumnRenamed("group_key", "_group")
        longest = longest.join(status, F.col("group_key").eqNullSafe(F.col("_group"))).drop("_group")
    long_form = longest.unpivot("group_key", list(columns), "column_name", "longest")
    width = F.least(F.greatest(F.col("longest"), F.length("column_name")) + 2, F.lit(MAX_WIDTH))
    return long_form.select("group_key", "column_name", width.cast("int").alias("width"))


def extract_preview(extract: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of each group in extract order.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows on the map
    side before the shuffle, so a large group costs only ``n`` rows per task.
    """
    w = Window.partitionBy("group_key").orderBy(*extract_order(prefix=()))
    ranked = extract.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("group_key", F.col("position").cast("int"), "row_ord", "area_manager",
                         "request_id", "status", "final_status", "rto_reason")

