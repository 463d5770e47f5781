"""Report sheets as HTML tables, with merged ranges shown as one cell.

Ranges rarely end where the shown table does: titles are merged above it, and rows
that are left out can lie inside a label. A cell therefore spans the rows and columns
of its range that are shown, and stands where the first of them is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.functions.text import display_cell, html_escape
from samplefunnel.operators.grids import CELL, SHEET, distinct_cells


def _owners(merges: DataFrame, shown: DataFrame) -> DataFrame:
    """The top-left cell of the range that each merged position of a shown table lies in."""
    tables = shown.groupBy(*SHEET).agg(F.min("row").alias("top"), F.max("row").alias("bottom"),
                                       F.min("header_col").alias("left"), F.max("last_col").alias("right"))
    inside = (merges.join(tables, list(SHEET))
              .withColumns({"from_row": F.greatest("min_row", "top"), "to_row": F.least("max_row", "bottom"),
                            "from_col": F.greatest("min_col", "left"), "to_col": F.least("max_col", "right")})
              .filter("from_row <= to_row and from_col <= to_col"))
    places = (inside.withColumn("row", F.explode(F.sequence("from_row", "to_row")))
              .withColumn("col", F.explode(F.sequence("from_col", "to_col"))))
    return places.groupBy(*CELL).agg(F.min(F.struct("min_row", "min_col")).alias("owner"))


def sheet_html(cells: DataFrame, merges: DataFrame, located: DataFrame, body: DataFrame) -> DataFrame:
    """Per sheet with a located table: its number of body rows and the table as HTML.

    ``located`` and ``body`` are results of ``locate_table`` and ``table_body``. Texts are
    trimmed and escaped; a missing cell reads '-'.
    """
    tables = located.filter(F.col("header_row").isNotNull()).select(
        *SHEET, "header_row", "header_col", (F.col("header_col") + F.greatest("n_headers", F.lit(1)) - 1).alias("last_col"))
    header = tables.select(*SHEET, F.col("header_row").alias("row"), F.lit(0).alias("position"), F.lit(False).alias("is_total"))
    shown = header.unionByName(body.select(*SHEET, "row", "position", "is_total")).join(tables.drop("header_row"), list(SHEET))

    places = shown.withColumn("col", F.explode(F.sequence("header_col", "last_col")))
    owner = F.coalesce("owner", F.struct(F.col("row").alias("min_row"), F.col("col").alias("min_col")))
    merged = (places.join(_owners(merges, shown), list(CELL), "left").withColumn("owner", owner)
              .groupBy(*SHEET, "owner")
              .agg(F.min(F.struct("position", "col")).alias("first"), F.countDistinct("position").alias("n_rows"),
                   F.countDistinct("col").alias("n_cols")))
    values = distinct_cells(cells).select(*SHEET, F.struct(F.col("row").alias("min_row"), F.col("col").alias("min_col")).alias("owner"), "value")
    tag = F.when(F.col("first.position") == 0, "th").otherwise("td")
    span = lambda name, n: F.when(F.col(n) > 1, F.concat(F.lit(f' {name}="'), F.col(n), F.lit('"'))).otherwise("")
    cell = F.concat(F.lit("<"), tag, span("rowspan", "n_rows"), span("colspan", "n_cols"), F.lit(">"),
                    html_escape(display_cell("value")), F.lit("</"), tag, F.lit(">"))
    row_cells = (merged.join(values, [*SHEET, "owner"], "left")
                 .groupBy(*SHEET, F.col("first.position").alias("position"))
                 .agg(F.array_sort(F.collect_list(F.struct("first.col", cell.alias("html")))).alias("cells")))

    # A row that lies wholly in ranges from above has no cells of its own.
    texts = F.coalesce(F.array_join(F.transform("cells", lambda c: c["html"]), ""), F.lit(""))
    opening = F.when(F.col("is_total"), '<tr class="total" style="font-weight:bold;background:#e8e8e8">').otherwise("<tr>")
    rows = shown.join(row_cells, [*SHEET, "position"], "left").select(
        *SHEET, F.struct("position", F.concat(opening, texts, F.lit("</tr>")).alias("html")).alias("tr"))
    lines = F.transform(F.array_sort(F.collect_list("tr")), lambda r: r["html"])
    return rows.groupBy(*SHEET).agg(
        (F.count(F.lit(1)) - 1).alias("n_body_rows"),
        F.concat(F.lit('<table border="1" cellspacing="0" cellpadding="4">'), F.array_join(lines, ""), F.lit("</table>")).alias("html"))
