"""Report grids: finished report sheets as cell tables, read back into typed rows.

A sheet is a table of cells (path, sheet, row, col, value) plus merged
ranges. These jobs fill merged ranges, find the summary table by its anchor
header, read its body up to a run of blank rows, map header texts to
summary fields and parse the counts. Each sheet's cells are grouped by
(path, sheet); windows only ever span one sheet.

Cells repeat so much that a file of them is a small part of their size in memory.
Spark would take such a table for small enough to broadcast, so joins with cells
ask for a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.functions.text import strip_ws
from samplefunnel.session import cut_lineage

SHEET = ("path", "sheet")
CELL = ("path", "sheet", "row", "col")

# Anchor text of the summary table's first header cell, per sheet kind.
ZONE_SHEET = "ZBM"
DIVISION_SHEET = "Division"
ZONE_ANCHOR = "Area Name"
DIVISION_ANCHOR = "Affiliate"
# Rows searched for the anchor.
ANCHOR_ROWS = 14

# Header tests, in order: field, then (substrings that must all be present)
# alternatives; a leading '=' means the header must equal the text.
HEADER_TESTS: tuple[tuple[str, tuple[tuple[str, ...], ...]], ...] = (
    ("area_label", (("Area Name",),)),
    ("area_manager", (("ABM Name",),)),
    ("unique_reps", (("Unique TBMs",),)),
    ("unique_hcps", (("Unique HCPs",),)),
    ("requests_raised", (("Requests Raised",),)),
    ("cancelled", (("Request Cancelled",), ("Out of Stock",))),
    ("pending_ho", (("Action pending", "HO"),)),
    ("sent_to_hub", (("Sent to HUB",),)),
    ("pending_invoice", (("Pending for Invoicing",),)),
    ("pending_dispatch", (("Pending for Dispatch",),)),
    ("dispatched", (("Requests Dispatched",),)),
    ("delivered", (("=Delivered",), ("Delivered (G)",))),
    ("in_transit", (("Dispatched & In Transit",), ("Dispatched In Transit",))),
    ("rto", (("=RTO",), ("RTO (I)",))),
    ("rto_incomplete_address", (("Incomplete Address",),)),
    ("rto_non_contactable", (("Doctor Non Contactable",), ("Dr. Non contactable",))),
    ("rto_refused", (("Doctor Refused",), ("Refused to Accept",))),
    ("rto_hold_delivery", (("Hold Delivery",),)),
)


def distinct_cells(cells: DataFrame) -> DataFrame:
    return cells.dropDuplicates(list(CELL))


def fill_merged(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Every cell, with positions inside a merged range taking its top-left value."""
    cells = distinct_cells(cells).select(*CELL, "value")
    ranges = merges.dropDuplicates(["path", "sheet", "min_row", "min_col", "max_row", "max_col"])
    top_left = cells.select("path", "sheet", F.col("row").alias("min_row"),
                            F.col("col").alias("min_col"), F.col("value").alias("_tl"))
    valued = ranges.join(top_left.hint("merge"), ["path", "sheet", "min_row", "min_col"])
    covered = (valued
               .withColumn("row", F.explode(F.sequence("min_row", "max_row")))
               .withColumn("col", F.explode(F.sequence("min_col", "max_col")))
               .withColumn("_from", ~((F.col("row") == F.col("min_row"))
                                      & (F.col("col") == F.col("min_col")))))
    # A range's value goes before the cell's own; of several ranges, the first counts.
    filled = covered.select(*CELL, F.struct(F.lit(0).alias("own"), "min_row", "min_col").alias("place"),
                            F.struct(F.col("_tl").alias("value"), F.col("_from").alias("from_merge")).alias("v"))
    own = cells.select(*CELL, F.struct(F.lit(1).alias("own"), F.col("row").alias("min_row"), F.col("col").alias("min_col")).alias("place"),
                       F.struct("value", F.lit(False).alias("from_merge")).alias("v"))
    return filled.unionByName(own).groupBy(*CELL).agg(F.min_by("v", "place").alias("v")).select(*CELL, "v.value", "v.from_merge")


def _anchor(sheet: Column) -> Column:
    return F.when(sheet == ZONE_SHEET, F.lit(ZONE_ANCHOR)).otherwise(F.lit(DIVISION_ANCHOR))


def _non_blank(value: Column) -> Column:
    return value.isNotNull() & (strip_ws(value) != "")


def _is_total(value: Column) -> Column:
    return F.coalesce(F.lower(strip_ws(value)) == "total", F.lit(False))


def locate_table(cells: DataFrame) -> DataFrame:
    """Per sheet: the anchor header cell, the header width and the Total row."""
    row, col, value = F.col("row"), F.col("col"), F.col("value")
    hit = (row >= 1) & (row <= ANCHOR_ROWS) & value.contains(_anchor(F.col("sheet")))
    anchor = F.min(F.when(hit, F.struct("row", "col"))).over(Window.partitionBy(*SHEET))
    cells = distinct_cells(cells).withColumn("_a", anchor)
    header_row, header_col = F.col("_a.row"), F.col("_a.col")
    # Header width: the run of consecutive non-blank cells starting at the anchor.
    in_header = F.coalesce((row == header_row) & (col >= header_col) & _non_blank(value), F.lit(False))
    rn = F.row_number().over(Window.partitionBy(*SHEET, "_in_header").orderBy("col"))
    cells = cells.withColumn("_in_header", in_header).withColumn("_rn", rn)
    is_total = (row > header_row) & (col == header_col) & _is_total(value)
    return cells.groupBy(*SHEET).agg(
        F.first(header_row).cast("int").alias("header_row"), F.first(header_col).cast("int").alias("header_col"),
        F.count_if(F.col("_in_header") & (col - F.col("_rn") == header_col - 1)).alias("_n"),
        F.min(F.when(is_total, row)).cast("int").alias("total_row")).select(
        *SHEET, "header_row", "header_col",
        F.when(F.col("header_row").isNotNull(), F.col("_n")).cast("int").alias("n_headers"), "total_row")


def table_body(cells: DataFrame, located: DataFrame, max_blank: int = 2) -> DataFrame:
    """Body rows below each header, up to the first run of ``max_blank`` empty rows."""
    cells = distinct_cells(cells)
    loc = located.filter(F.col("header_row").isNotNull())
    in_table = (cells.hint("merge").join(loc, list(SHEET))
                .filter((F.col("row") > F.col("header_row"))
                        & (F.col("col") >= F.col("header_col"))
                        & (F.col("col") < F.col("header_col") + F.col("n_headers"))))
    rows = in_table.groupBy(*SHEET, "row", "header_row").agg(
        F.bool_or(_non_blank(F.col("value"))).alias("_filled"),
        F.bool_or((F.col("col") == F.col("header_col")) & _is_total(F.col("value")))
        .alias("is_total"))
    rows = rows.filter("_filled")
    by_row = Window.partitionBy(*SHEET).orderBy("row")
    prev = F.coalesce(F.lag("row").over(by_row), F.col("header_row"))
    rows = rows.withColumn("_cut", ((F.col("row") - prev - 1) >= max_blank).cast("int"))
    rows = rows.withColumn("_cuts", F.sum("_cut").over(
        by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    body = rows.filter(F.col("_cuts") == 0)
    return body.select(*SHEET, F.col("row").cast("int"),
                       F.row_number().over(by_row).cast("int").alias("position"), "is_total")


def _header_test(text: Column, alternatives: tuple[tuple[str, ...], ...]) -> Column:
    test = None
    for parts in alternatives:
        part_test = None
        for p in parts:
            t = (text == p[1:]) if p.startswith("=") else text.contains(p)
            part_test = t if part_test is None else part_test & t
        test = part_test if test is None else test | part_test
    return test


def map_headers(cells: DataFrame, merges: DataFrame, located: DataFrame) -> DataFrame:
    """Per zone sheet: the column of each summary field, by ordered header-text tests."""
    return _header_fields(fill_merged(cells, merges), located)


def _header_fields(filled: DataFrame, located: DataFrame) -> DataFrame:
    """``map_headers`` for cells whose merged ranges are filled."""
    loc = located.filter((F.col("sheet") == ZONE_SHEET) & F.col("header_row").isNotNull())
    header = (filled.hint("merge").join(loc.select(*SHEET, "header_row"), list(SHEET))
              .filter(F.col("row") == F.col("header_row"))
              .withColumn("_text", strip_ws("value")))
    field = None
    for name, alternatives in HEADER_TESTS:
        test = _header_test(F.col("_text"), alternatives)
        field = F.when(test, F.lit(name)) if field is None else field.when(test, F.lit(name))
    mapped = header.withColumn("field", field).filter(F.col("field").isNotNull())
    return mapped.groupBy(*SHEET, "field").agg(F.max("col").cast("int").alias("col"))


def _as_int(value: Column) -> Column:
    text = strip_ws(value)
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))


def reload_summaries(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Zone summary sheets read back into typed rows, one per body row."""
    in_zones = F.col("sheet") == ZONE_SHEET
    cells = cut_lineage(distinct_cells(cells.filter(in_zones)))  # tables that are used several times are stored
    located = cut_lineage(locate_table(cells))
    filled = cut_lineage(fill_merged(cells, merges.filter(in_zones)))
    wanted = ("area_label", "area_manager", "requests_raised", "delivered", "rto")
    columns = _header_fields(filled, located).groupBy(*SHEET).agg(
        *[F.max(F.when(F.col("field") == name, F.col("col"))).alias(f"_{name}") for name in wanted])
    body = table_body(cells, located).join(columns.hint("merge"), list(SHEET), "left")
    values = body.join(filled.select(*SHEET, "row", "col", "value").hint("merge"), [*SHEET, "row"], "left")
    out = values.groupBy(*SHEET, "row", "is_total").agg(
        *[F.max(F.when(F.col("col") == F.col(f"_{name}"), F.col("value"))).alias(name) for name in wanted])
    return out.select(
        "path", "row",
        strip_ws("area_label").alias("area_label"), strip_ws("area_manager").alias("area_manager"),
        _as_int(F.col("requests_raised")).alias("requests_raised"),
        _as_int(F.col("delivered")).alias("delivered"), _as_int(F.col("rto")).alias("rto"),
        "is_total")


def reload_division_summaries(cells: DataFrame, max_blank: int = 6) -> DataFrame:
    """Division summary sheets read back into one typed row per body row."""
    cells = distinct_cells(cells)
    located = locate_table(cells).filter(F.col("sheet") == DIVISION_SHEET)
    body = table_body(cells, located, max_blank=max_blank)
    header = (cells.hint("merge").join(located.filter(F.col("header_row").isNotNull()), list(SHEET))
              .filter(F.col("row") == F.col("header_row")))
    cols = header.groupBy(*SHEET).agg(
        F.min(F.when(F.col("value").contains("Requests Raised"), F.col("col"))).alias("_rr_col"),
        F.min(F.when(F.col("value").contains("RTO (I)"), F.col("col"))).alias("_rto_col"))
    frame = body.hint("merge").join(located, list(SHEET)).join(cols.hint("merge"), list(SHEET), "left")
    values = frame.join(cells.select(*SHEET, "row", "col", "value").hint("merge"), [*SHEET, "row"], "left")
    hc = F.col("header_col")

    def at(offset_or_col: Column) -> Column:
        return F.max(F.when(F.col("col") == offset_or_col, F.col("value")))
    per_row = values.groupBy(*SHEET, "row").agg(
        at(hc).alias("affiliate"), at(hc + 1).alias("division_code"),
        at(hc + 2).alias("division_name"), at(F.col("_rr_col")).alias("_rr"),
        at(F.col("_rto_col")).alias("_rto"))
    total = _is_total(F.col("affiliate")) | _is_total(F.col("division_code")) \
        | _is_total(F.col("division_name"))
    return per_row.select(
        "path", F.col("row").cast("int"),
        strip_ws("affiliate").alias("affiliate"), strip_ws("division_code").alias("division_code"),
        strip_ws("division_name").alias("division_name"),
        _as_int(F.col("_rr")).alias("requests_raised"), _as_int(F.col("_rto")).alias("rto"),
        total.alias("is_total"))
