"""Raw tracker exports, one row per sheet row, loaded by their headers.

Exports differ in column order, in header names and in extra columns. Each
file's header row tells where the tracker's columns stand; a file without all
required columns is set aside with the names of those it lacks. CSV files are read
into such rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samplefunnel.functions.text import strip_ws
from samplefunnel.session import cut_lineage
from samplefunnel.sources.tables import NULL_TOKENS, REQUIRED_COLUMNS, TRACKER_FIELDS, MissingColumnsError

DATA_FIELDS = tuple(name for name, _ in TRACKER_FIELDS if name not in ("row_ord", "source_file"))
# Rows a sheet can have at most; row_ord counts sheets in steps of it.
SHEET_ROWS = 1 << 40
# Columns of a CSV file that are read; a required one further right counts as missing.
CSV_COLUMNS = 128


def csv_rows(spark: SparkSession, paths: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """The rows of CSV files as lists of cells, with each file's path and row number (from 1).

    Values in quotes may hold line breaks; a doubled quote stands for one.
    """
    names = [f"c{i}" for i in range(CSV_COLUMNS)]
    cells = (spark.read.options(multiLine=True, escape='"').options(**(options or {})).option("header", False)
             .schema(", ".join(f"{name} string" for name in names)).csv(paths))
    # A file with line breaks in values is read by one task, so its rows are numbered in order.
    read = cut_lineage(cells.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("id"),
                                    F.array(*names).alias("cells")))
    first = read.groupBy("path").agg(F.min("id").alias("first"))
    return read.join(first, "path").select("path", (F.col("id") - F.col("first") + 1).alias("sheet_row"), "cells")


def load_csv(spark: SparkSession, paths: str | Sequence[str], headers: DataFrame | None = None,
             null_tokens: Sequence[str] = NULL_TOKENS, options: dict | None = None) -> DataFrame:
    """The typed tracker of CSV files, each with its own column order.

    ``headers`` maps original headers to columns, as for ``load_exports``; without it the
    files use the tracker's names, and may hold its row order and source file too. Raises
    ``MissingColumnsError`` with all required columns that any file lacks.
    """
    fields = [name for name, _ in TRACKER_FIELDS]
    if headers is None:
        headers = spark.createDataFrame([(name, name, name in REQUIRED_COLUMNS) for name in fields],
                                        "header string, column_name string, required boolean")
    rows = csv_rows(spark, paths, options)
    places = cut_lineage(header_places(rows, headers, fields))
    missing = places.select(F.explode("missing").alias("name")).distinct().orderBy("name").collect()
    if missing:
        raise MissingColumnsError([row["name"] for row in missing])
    return typed_rows(rows, places, null_tokens, fields).select(fields)


def header_places(rows: DataFrame, headers: DataFrame, fields: Sequence[str] = DATA_FIELDS) -> DataFrame:
    """Per file: the leftmost position of each tracker column (null: none), and the required ones it lacks."""
    first = rows.filter(F.col("sheet_row") == 1)
    cells = first.select("path", F.posexplode("cells").alias("at", "header"))
    places = (cells.join(headers, "header").groupBy("path").pivot("column_name", list(fields))
              .agg(F.min("at")))
    required = headers.filter("required").agg(F.array_sort(F.collect_set("column_name")).alias("required"))
    found = F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in fields])
    files = rows.select("path").distinct().join(places, "path", "left").crossJoin(F.broadcast(required))
    return files.withColumn("missing", F.array_except("required", F.array_compact(found))).drop("required")


def _text(cell: Column, null_tokens: Sequence[str]) -> Column:
    """A cell's text, null where it is empty or a mark for no value."""
    return F.when((cell != "") & ~strip_ws(cell).isin(*null_tokens), cell)


def _whole_number(text: Column) -> Column:
    digits = F.regexp_extract(strip_ws(text), r"^(-?[0-9]+)(?:\.0)?$", 1)
    return digits.try_cast("long")


def typed_rows(rows: DataFrame, places: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS,
               fields: Sequence[str] = DATA_FIELDS) -> DataFrame:
    """The tracker rows of all files that lack no column, below their header rows.

    ``row_ord`` rises with the file's path, then the sheet row, unless the files have one.
    """
    usable = places.filter(F.size("missing") == 0)
    number = F.row_number().over(Window.orderBy("path"))  # one row per file
    files = usable.select("path", number.cast("long").alias("_file"), F.struct(*fields).alias("_at"))
    joined = rows.filter(F.col("sheet_row") > 1).join(files, "path")
    values = {c: _text(F.get("cells", F.col("_at")[c]), null_tokens) for c in fields}
    own_order = _whole_number(values["row_ord"]) if "row_ord" in values else F.lit(None)
    return joined.select(
        F.coalesce(values.get("source_file", F.lit(None)), "path").alias("source_file"), "sheet_row",
        F.coalesce(own_order, F.col("_file") * SHEET_ROWS + F.col("sheet_row")).alias("row_ord"),
        *[(_whole_number(values[c]) if c == "quantity" else values[c]).alias(c) for c in DATA_FIELDS])


def load_exports(rows: DataFrame, headers: DataFrame, path: str) -> DataFrame:
    """Store the typed tracker under ``path``/lines and rejected files, with the columns
    each lacks, under ``path``/rejected; returns the stored tracker."""
    spark = rows.sparkSession
    places = header_places(rows, headers)
    places.filter(F.size("missing") > 0).select("path", "missing").write.mode("overwrite").parquet(f"{path}/rejected")
    typed_rows(rows, places).write.mode("overwrite").parquet(f"{path}/lines")
    return spark.read.parquet(f"{path}/lines")
